"""Spark jobs that turn messy restaurant-inspection records into an analytics-ready star schema.

Packages:
  functions  column expressions (text, numbers, dates, seeded draws)
  sources    readers and writers: tables folder, API pages, landing zone CSV, REST, JDBC
  operators  DataFrame -> DataFrame steps: cleaning, fault injection, dimensional, checks
  plans      reports, the star store and the load pipelines
  streaming  continuous loading of landed batches
  jobs       one ready-to-run job per query, taking (spark, tables_dir)
"""
