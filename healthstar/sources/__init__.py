"""Readers and writers: tables folders, API pages, the CSV landing zone, REST and JDBC."""
