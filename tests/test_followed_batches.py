"""What is kept up to date while batches land: report figures, overdue restaurants; and batches that overlap."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from healthstar import jobs
from healthstar.operators import cleaning
from healthstar.operators.overlap import OVERLAPPING_BATCHES_SQL, overlapping_batches
from healthstar.schema import CLEAN_SCHEMA, LANDED_SCHEMA
from healthstar.streaming import overdue_visits
from healthstar.streaming.landed_stream import landed_stream
from healthstar.streaming.report_upkeep import ReportUpkeep, follow_loads
from oracle import assert_same, duck

# Made up for the tests: what restaurants are called and when they were visited.
RESTAURANTS = [("1", "Joe", "Pizza"), ("2", "Ann", None), ("4", "Bo", "Thai")]
LOCATIONS = [(1, "Riverbend", "10001"), (2, "Hillcrest", "20001")]
STORED = [
    ("1", 1, "2024-01-05", 10, "Critical"), ("1", 2, "2024-02-05", 13, "Not Critical"), ("2", 1, "2024-01-09", None, "Critical"),
    ("3", 2, "2024-01-09", 4, "Critical"), ("3", 9, "2024-03-01", 5, None), (None, None, "2024-01-01", 7, "Critical"),
]
BATCHES = {
    "a": [("1", "Riverbend", "Pizza", "2024-02-01", 8, "Critical"), ("3", "Hillcrest", "Deli", "2024-03-02", 2, "Critical")],
    "b": [("1", "Riverbend", "Deli", "2024-04-01", 9, "Critical"), ("1", "Lakeside", "Thai", "2024-04-02", 1, "Critical")],
    "c": [(None, "Riverbend", "Thai", "2024-05-01", 3, "Critical")],  # no restaurant: the batch is rejected
    "d": [("2", "Hillcrest", "Thai", "2024-02-01", 5, "critical"), ("5", "Hillcrest", "Pizza", "2024-02-01", 6, "Critical")],
    "e": [("1", "Riverbend", "Pizza", "2024-04-01", 9, "Critical"), ("3", "Hillcrest", "Deli", "2024-03-09", 2, "Critical")],
}


def _key(name: str) -> str:
    return f"raw/raw_restaurant_data_2025010{'abcde'.index(name) + 1}_000000.csv"


def _land(spark, folder: str, *names: str) -> None:
    rows = [
        (_key(n), i, dt.datetime(2025, 1, 1 + "abcde".index(n)), r, "Joe", borough, "10001", category, day, str(score), "A", "Cold food", flag)
        for n in names
        for i, (r, borough, category, day, score, flag) in enumerate(BATCHES[n])
    ]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _recomputed() -> Counter:
    """The figures after each accepted batch, from all facts and the categories of that moment."""
    category = {r: c for r, _, c in RESTAURANTS}
    borough = {i: b for i, b, _ in LOCATIONS}
    facts = [(r, borough.get(at), day, score, flag) for r, at, day, score, flag in STORED]
    out = Counter()
    for name, lines in BATCHES.items():
        if any(line[0] is None for line in lines):
            continue
        category.update({r: c for r, _, c, *_ in reversed(lines)})
        facts += [(r, b, day, score, flag) for r, b, _, day, score, flag in lines]
        groups: dict = {}
        for r, b, day, score, flag in facts:
            where = [("month", day[:7])] + [("category", category.get(r))] * (r in category) + [("borough", b)] * (b is not None)
            for g in where:
                groups.setdefault(g, []).append((score, flag))
        for (grouping, value), found in groups.items():
            scores = [s for s, _ in found if s is not None]
            mean = int(sum(scores) * 100 / len(scores) + 0.5) / 100 if scores else None
            out[_key(name), grouping, value, len(found), sum(f == "Critical" for _, f in found), mean] += 1
    return out


def test_late_batch_closes_a_gap(spark):
    root = tempfile.mkdtemp(prefix="overdue-", dir="/tmp")

    def land(key: str, *visits: tuple) -> set:
        rows = [(key, i, None, r, "Joe", "X", "1", "Thai", day, "1", "A", "Cold food", "Critical") for i, (r, day) in enumerate(visits)]
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        overdue_visits.watch(landed_stream(spark, f"{root}/landed"), f"{root}/state")
        return {(r[0], str(r[1]), r[2] and str(r[2]), r[3]) for r in overdue_visits.overdue(spark, f"{root}/state", 100).collect()}

    gap = ("1", "2024-01-01", "2024-12-01", 335)
    assert land(_key("a"), ("1", "2024-01-01"), ("1", "2024-12-01"), ("2", "2024-11-01"), ("2", "1900-01-01"), (None, "2023-01-01")) == {gap}
    # A batch without any usable line still moves the day.
    later = {("1", "2024-12-01", None, 182), ("2", "2024-11-01", None, 212)}
    assert land("raw/raw_restaurant_data_20250601_000000.csv", (None, "no date")) == {gap, *later}
    assert land(_key("b"), ("1", "2024-04-01"), ("1", "2024-07-01"), ("1", "2024-09-01"), ("1", "2024-04-01")) == later


def test_overlap_counts_different_lines_once(spark):
    def line(key: str, n: int, score: int | None) -> tuple:
        return (key, n, "1", "Joe", "X", "1", "Thai", dt.date(2024, 1, 1), score, "A", "Cold food", None)

    lines = [line("a", i, i) for i in range(10)] + [line("a", 10, 0)] + [line("b", i, i + 9) for i in range(20)]
    lines += [line("c", i, i % 2) for i in range(30)] + [line("d", 0, None)]
    schema = "landing_key string, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    found = overlapping_batches(spark.createDataFrame(lines, schema), 0.1).collect()
    assert {tuple(r) for r in found} == {("a", "b", 1, 0.1), ("a", "c", 2, 1.0)}


def test_many_lines_are_compared_in_more_tasks(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 5)
    monkeypatch.setattr(DataFrame, "repartition", lambda df, *to, deal=DataFrame.repartition: asked.append(to[0]) or deal(df, *to))
    lines = spark.range(100).select(F.lit("a").alias("landing_key"), *(F.col("id").alias(f) for f in CLEAN_SCHEMA.fieldNames() if f not in ("landing_key", "line_no")))
    assert overlapping_batches(lines.unionByName(lines.withColumn("landing_key", F.lit("b"))), lines=200).collect() == [("a", "b", 100, 1.0)]
    assert asked == [40]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_batches_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck(tables_dir)
    assert_same(jobs.overlapping_batches(spark, tables_dir), con, OVERLAPPING_BATCHES_SQL)
    assert_same(jobs.stream_overdue_restaurants(spark, tables_dir), con, overdue_visits.OVERDUE_RESTAURANTS_SQL)
