"""Training-data operators: encoding, de-duplication, extraction, filtering and sharding of text.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``jobs`` applies them to
the tables of a tables folder.
"""
