"""End-to-end jobs: ingestion into the landing zone, ingest-then-load, one-batch loads and JDBC export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from healthstar import jobs
from healthstar.plans import ingestion
from healthstar.schema import RAW_COLUMNS
from healthstar.sources import api, tables


def test_ingestion_lands_each_run_once(spark, sf0001):
    pages = tables.api_pages(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(dir="/tmp"), "landing")
    first = {r.run_id: r for r in ingestion.land_runs(spark, pages, root).collect()}
    records = api.map_api_fields(pages).collect()
    with_records = {r.run_id for r in records}
    assert {k for k, r in first.items() if r.landed} == with_records
    assert all(not r.landed and r.records == 0 for k, r in first.items() if k not in with_records)
    again = ingestion.land_runs(spark, pages, root)
    assert not any(r.landed for r in again.collect())
    assert ingestion.landed_lines(spark, root, again).count() == 0
    assert ingestion.landed_lines(spark, root, ingestion.land_runs(spark, pages.limit(0), root)).count() == 0


def test_ingest_api_run_equals_mapped_records(spark, sf0001):
    got = Counter((r.run_id, r.line_no, *[getattr(r, c) for c in RAW_COLUMNS]) for r in jobs.ingest_api_run(spark, sf0001).collect())
    want = Counter(
        (r.run_id, r.record_no, *[None if getattr(r, c) == "" else getattr(r, c) for c in RAW_COLUMNS])
        for r in api.map_api_fields(tables.api_pages(spark, sf0001)).collect()
    )
    assert got == want
    keys = {r.landing_key for r in jobs.ingest_api_run(spark, sf0001).collect()}
    assert all(k.startswith("raw/raw_restaurant_data_") and k.endswith(".csv") for k in keys)


def test_runs_ending_in_one_second_all_land(spark):
    at = dt.datetime(2025, 3, 1, 23, 59, 58, 500_000)
    ends = {5: at, 3: at, 4: at + dt.timedelta(seconds=1), 9: at + dt.timedelta(seconds=2), 1: at + dt.timedelta(hours=5)}
    body = '[{"camis": "10000001", "dba": "Made Up"}]'
    rows = [(i, run, 0, 1000, end, 200, body) for i, (run, end) in enumerate(ends.items())]
    pages = spark.createDataFrame(
        rows, "request_id long, run_id long, page_offset long, page_limit int, requested_at timestamp, http_status int, body string"
    )
    runs = ingestion.land_runs(spark, pages, os.path.join(tempfile.mkdtemp(dir="/tmp"), "l")).collect()
    assert all(r.landed for r in runs)
    assert {r.run_id: r.landing_key[-19:-4] for r in runs} == {
        3: "20250301_235958",
        5: "20250301_235959",
        4: "20250302_000000",
        9: "20250302_000001",
        1: "20250302_045958",
    }


def test_corrupted_runs_land_with_their_copies(spark, sf0001):
    pages = tables.api_pages(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(dir="/tmp"), "landing")
    runs = ingestion.land_runs(spark, pages, root, corrupt=True)
    landed = ingestion.landed_lines(spark, root, runs).groupBy("run_id").count().collect()
    clean = {r.run_id: r["count"] for r in api.map_api_fields(pages).groupBy("run_id").count().collect()}
    assert {r.run_id for r in landed} == set(clean)
    assert all(r["count"] >= clean[r.run_id] for r in landed)
    assert sum(r["count"] for r in landed) > sum(clean.values())


def test_run_without_records_lands_nothing(spark, sf0001):
    pages = tables.api_pages(spark, sf0001)
    empty_runs = [r.run_id for r in ingestion.land_runs(spark, pages, os.path.join(tempfile.mkdtemp(dir="/tmp"), "l")).collect() if not r.landed]
    if not empty_runs:
        pytest.skip("every run in these tables has records")
    with pytest.raises(ingestion.NothingLanded):
        jobs.ingest_then_load(spark, sf0001, run_id=empty_runs[0])


def test_ingest_then_load_adds_the_run(spark, sf0001):
    out = jobs.ingest_then_load(spark, sf0001)
    facts = tables.fact_inspection(spark, sf0001).count()
    assert out.count() > facts
    assert out.select("inspection_id").distinct().count() == out.count()


def test_load_landed_batch_output(spark, sf001):
    ready = {r.landing_key: r.ready for r in jobs.batch_load_readiness(spark, sf001).collect()}
    key = sorted(k for k, ok in ready.items() if ok)[0]
    out = jobs.load_landed_batch(spark, sf001, landing_key=key)
    clean = jobs.clean_dataset(spark, sf001).where(F.col("landing_key") == key).count()
    assert out.count() == jobs.denormalized_inspections(spark, sf001).count() + clean
    names = {r.restaurant_id: r.name for r in jobs.first_row_per_restaurant(spark, sf001).where(F.col("landing_key") == key).collect()}
    shown = {r.restaurant_id: r.name for r in out.select("restaurant_id", "name").distinct().collect() if r.restaurant_id in names}
    assert shown == names


def test_jdbc_export_round_trips(spark, sf0001):
    rows = {r.table_name: r for r in jobs.jdbc_star_export(spark, sf0001).collect()}
    assert set(rows) == {"dim_restaurant", "dim_location", "fact_inspection"}
    for name, r in rows.items():
        assert r.matching and r.rows_written == r.rows_read_back == tables.read_table(spark, sf0001, name).count()
