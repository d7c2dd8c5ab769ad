"""Dates read in their batch's order, inspections under past names, and percentiles at every level."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from builders import odd_star
from oracle import assert_same, duck
from pyspark.sql import functions as F

from healthstar import jobs
from healthstar.operators import date_order, noise
from healthstar.plans import audits, percentiles
from healthstar.schema import LANDED_SCHEMA, RAW_COLUMNS


def _landed(spark, lines: list[tuple[str, int, str | None]]):
    """Lines (landing_key, line_no, date text) that differ in nothing else."""
    rows = [(k, n, dt.datetime(2025, 6, 1), str(n), "Door", "Riverbend", "1", "Thai", text, "7", "A", "Cold food", "Critical") for k, n, text in lines]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _key(day: str) -> str:
    return f"raw/raw_restaurant_data_{day}_120000.csv"


def test_dates_follow_the_order_of_their_batch(spark):
    first, second, odd = _key("20250601"), _key("20250602"), "raw/no_time.csv"
    lines = [
        (first, 1, "04/03/2025"), (first, 2, "25/03/2025"), (first, 3, "26/4/2025"), (first, 4, "03/14/2025"),  # day first, but for one line
        (first, 5, "04-03-2025"), (first, 6, "2025-03-04"), (first, 7, "2025-03-04T00:00:00.000"),
        (first, 8, "30/02/2025"), (first, 9, "N/A"), (first, 10, None), (first, 11, "TBD"),
        (second, 1, "05/07/2025"), (second, 2, "01/02/2025"),  # the first date is still to come if the day is first
        (second, 3, "07-05-2025"), (odd, 1, "04/03/2025"), (odd, 2, "25/03/2025"),
    ]
    found = {(r.landing_key, r.line_no): (r.inspection_date, r.corrected) for r in date_order.recover_misread_dates(_landed(spark, lines)).collect()}
    march, d = dt.date(2025, 3, 4), dt.date
    assert found == {
        (first, 1): (march, True), (first, 2): (d(2025, 3, 25), False), (first, 3): (d(2025, 4, 26), False), (first, 4): (d(2025, 3, 14), False),
        (first, 5): (d(2025, 4, 3), False), (first, 6): (march, False), (first, 7): (march, False),
        (second, 1): (d(2025, 5, 7), False), (second, 2): (d(2025, 1, 2), False),
        (second, 3): (d(2025, 5, 7), True),  # the 5th of July is still to come
        (odd, 1): (d(2025, 4, 3), False), (odd, 2): (d(2025, 3, 25), False),
    }


def test_fewer_damaged_dates_are_misread(spark):
    draw = random.Random(4)
    truth = {n: dt.date(2025, 6, 1) - dt.timedelta(draw.randrange(1, 300)) for n in range(2000)}
    clean = _landed(spark, [(_key("20250601"), n, day.isoformat()) for n, day in truth.items()])
    damaged = noise.inject_date_formats(clean.withColumn("run_id", F.lit(1)).withColumn("record_no", F.col("line_no")))
    found = date_order.recover_misread_dates(damaged.select("landing_key", "line_no", "landed_at", *RAW_COLUMNS)).collect()
    assert len(found) == len(truth)
    wrong = sum(r.inspection_date != truth[r.line_no] for r in found)
    corrected = sum(r.corrected for r in found)
    assert wrong == 0 and corrected > 50


def test_dates_of_all_lines_are_kept(spark, sf0001):
    found = jobs.recover_misread_dates(spark, sf0001)
    assert found.count() == jobs.clean_dataset(spark, sf0001).count()
    unchanged = found.where(~F.col("corrected")).select("landing_key", "line_no", "inspection_date")
    assert unchanged.exceptAll(jobs.clean_dataset(spark, sf0001).select(unchanged.columns)).count() == 0


def _past_names(facts: list, versions: list) -> Counter:
    out = Counter()
    for f in facts:
        own = sorted((v for v in versions if v.restaurant_id == f.restaurant_id), key=lambda v: v.version)
        valid = [v for v in own if v.valid_from is None or v.valid_from.date() <= f.inspection_date] or own[:1]
        names = (valid[-1].name, valid[-1].category, own[-1].name, own[-1].category) if own else (None,) * 4
        out[f.inspection_id, f.restaurant_id, f.inspection_date, *names] += 1
    return out


def test_inspections_keep_the_name_of_their_day(spark):
    day = dt.datetime(2025, 3, 1, 9)
    versions = [
        ("1", 1, "Old Door", "Thai", None), ("1", 2, "Noon Door", "Thai", day), ("1", 3, "Red Door", None, day.replace(hour=15)), ("1", 4, "New Door", "Thai", day.replace(month=5)),
        ("2", 1, "Late Place", "Thai", day), ("2", 2, "Later Place", "Thai", day.replace(month=6)), ("3", 1, None, None, None),
    ]
    versions = spark.createDataFrame(versions, "restaurant_id string, version int, name string, category string, valid_from timestamp")
    dates = [dt.date(1900, 1, 1), dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 4, 30), dt.date(2025, 5, 1), dt.date(2025, 12, 1)]
    facts = [(10 * i + j, r, d) for i, r in enumerate(["1", "2", "3", "4", None, "1"]) for j, d in enumerate(dates)]
    facts = spark.createDataFrame(facts, "inspection_id long, restaurant_id string, inspection_date date")
    found = audits.inspections_under_past_names(facts, versions)
    assert Counter(map(tuple, found.collect())) == _past_names(facts.collect(), versions.collect())


def test_stored_inspections_under_past_names(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/fact_inspection.parquet")
    expected = _past_names(facts.collect(), jobs.restaurant_history(spark, sf0001).collect())
    assert Counter(map(tuple, jobs.inspections_under_past_names(spark, sf0001).collect())) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd", "built"])
def test_percentiles_at_every_level(spark, request, folder):
    tables_dir = odd_star(spark) if folder == "built" else request.getfixturevalue(folder)
    if folder == "built":
        con = duck("")
        for t in ("fact_inspection", "dim_restaurant", "dim_location"):
            con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet/*.parquet')")
    else:
        con = duck(tables_dir)
    assert_same(jobs.score_percentiles(spark, tables_dir), con, percentiles.SCORE_PERCENTILES_SQL)


def test_accepted_batches_are_found_once(spark, sf0001):
    assert not [f for f in jobs.restaurant_history(spark, sf0001).inputFiles() if "landed_rows" in f]
