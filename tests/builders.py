"""Small tables folders built by the tests, with the odd rows the real tables may hold."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from healthstar.schema import DIM_LOCATION_SCHEMA, DIM_RESTAURANT_SCHEMA, FACT_SCHEMA


def write_tables(spark, tables: dict) -> str:
    """Write each (rows, schema) as ``<name>.parquet`` in a new folder and return the folder."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def odd_star(spark) -> str:
    """A star schema breaking every declared constraint at least once, plus report edge cases."""
    d = dt.date
    restaurants = [
        ("1", "Joe'S Pizza", "Pizza"),
        ("1", "Joe'S Pizza", "Pizza"),  # repeated primary key
        ("2", "Joe'S Pizza", "Pizza"),  # same name and category as 1: merges in group reports
        ("3", None, None),  # null name and category
        (None, "Ghost", "Thai"),  # null primary key
        ("4", "x" * 256, "Thai"),  # name over its limit
        ("5", "Trailing" + " " * 300, "Thai  "),  # only trailing spaces over the limit
        ("6", "Nan", "Unknown"),
    ]
    locations = [
        (1, "Riverbend", "10001"),
        (2, "Riverbend", "10002"),
        (2, "Hillcrest", "20001"),  # repeated location id
        (3, "Hillcrest", "20001"),  # repeated (borough, zipcode)
        (4, "Hillcrest", None),
        (5, "Hillcrest", None),  # null zipcode pairs are exempt from the unique check
        (6, None, "0"),
        (None, "Lakeside", "30001"),
    ]
    facts = []
    fid = 0

    def fact(rid, lid, day, score, grade="A", flag="Critical", text="Cold food"):
        nonlocal fid
        fid += 1
        facts.append((fid, rid, lid, day, score, grade, text, flag))

    for i in range(5):
        fact("1", 1, d(2024, 1, 1 + i), 10 + i)
    for i in range(4):
        fact("2", 2, d(2024, 2, 1 + i), 3, flag="Not Critical")
    for i in range(3):
        fact("3", 3, d(2023, 12, 5), None, flag=None)  # null scores only
    fact("4", 1, d(1900, 1, 1), -2, grade="Not Yet Graded")  # negative score, grade too long
    fact("9", 1, d(2024, 1, 9), 7)  # no such restaurant
    fact("1", 99, d(2024, 1, 9), 7)  # no such location
    fact("9", 99, d(2024, 1, 9), 7)  # neither
    fact(None, None, None, 5)  # nulls everywhere
    fact("5", 4, d(2024, 3, 3), 4, flag="critical")  # lower-case flag is not critical
    fact("6", 6, d(2024, 3, 3), 0)
    fact("6", 6, d(2024, 3, 3), 0)  # exact copy of the previous fact under a new id
    facts.append((1, "6", 6, d(2024, 3, 4), 1, "B", "Repeated id", "Critical"))  # repeated inspection id
    return write_tables(
        spark,
        {
            "dim_restaurant": (restaurants, DIM_RESTAURANT_SCHEMA),
            "dim_location": (locations, DIM_LOCATION_SCHEMA),
            "fact_inspection": (facts, FACT_SCHEMA),
            "removal_requests": (
                [(1, "1", dt.datetime(2025, 1, 1), "closed"), (2, "1", dt.datetime(2025, 1, 2), None), (3, "404", dt.datetime(2025, 1, 3), "typo"), (4, "3", dt.datetime(2025, 1, 3), None)],
                "request_id bigint, restaurant_id string, requested_at timestamp, reason string",
            ),
        },
    )
