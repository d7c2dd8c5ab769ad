"""Dimensional steps and star loads: SQL checks, load laws, rejection, restarts and streaming."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from healthstar import jobs
from healthstar.operators import cleaning, dimensional
from healthstar.plans import loading
from healthstar.sources import tables
from healthstar.streaming import landed_stream
from oracle import assert_same, duck

SQL_CASES = [
    (jobs.first_row_per_restaurant, dimensional.FIRST_ROW_PER_RESTAURANT_SQL),
    (jobs.distinct_locations, dimensional.DISTINCT_LOCATIONS_SQL),
    (jobs.attach_location_id, dimensional.ATTACH_LOCATION_ID_SQL),
    (jobs.restaurant_attribute_changes, dimensional.RESTAURANT_ATTRIBUTE_CHANGES_SQL),
]

FACT_VALUES = ["restaurant_id", "inspection_date", "score", "grade", "violation_description", "critical_flag"]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def _readiness(spark, tables_dir):
    return {r.landing_key: r.ready for r in jobs.batch_load_readiness(spark, tables_dir).collect()}


def _arrival_order(spark, tables_dir):
    landed = tables.landed_rows(spark, tables_dir)
    rows = landed.groupBy("landing_key").agg(F.min("landed_at").alias("t")).collect()
    return [r.landing_key for r in sorted(rows, key=lambda r: (r.t, r.landing_key))]


def _expected_dims(spark, tables_dir, keys, start_empty=False):
    """Restaurants and locations after loading ``keys`` one by one, in order, by plain Python."""
    r0, l0, _ = tables.star_tables(spark, tables_dir)
    dim_r = {} if start_empty else {r.restaurant_id: (r.name, r.category) for r in r0.collect()}
    pairs = set() if start_empty else {(r.borough, r.zipcode) for r in l0.collect()}
    firsts = {}
    for r in jobs.first_row_per_restaurant(spark, tables_dir).collect():
        firsts.setdefault(r.landing_key, {})[r.restaurant_id] = (r.name, r.category)
    clean = jobs.clean_dataset(spark, tables_dir).collect()
    for k in keys:
        dim_r.update(firsts.get(k, {}))
        pairs |= {(c.borough, c.zipcode) for c in clean if c.landing_key == k}
    return dim_r, pairs


def test_a_restaurant_carries_the_first_line_of_its_latest_batch(spark):
    lines = [("b", 2, 1, "r", "Old"), ("a", 1, 2, "r", "Second"), ("a", 1, 1, "r", "First"), ("c", 2, 7, "r", "Later"), ("c", 2, 3, "r", "New"), ("a", 1, 5, None, "None")]
    clean = spark.createDataFrame(lines, "landing_key string, landed_at int, line_no int, restaurant_id string, name string").withColumn("category", F.lit("Thai"))
    found = dimensional.first_row_per_restaurant(clean, latest_by=["landed_at", "landing_key"])
    assert {tuple(r) for r in found.collect()} == {("r", 3, "New", "Thai"), (None, 5, "None", "Thai")}
    grouped = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Aggregate(" in line]
    assert grouped and all("landing_key" not in line.split("functions=")[0] for line in grouped)


def _final(store):
    r, loc, f = store.tables()
    return (
        {x.restaurant_id: (x.name, x.category) for x in r.collect()},
        {(x.borough, x.zipcode) for x in loc.collect()},
        Counter(tuple(getattr(x, c) for c in FACT_VALUES) for x in f.collect()),
    )


def test_rebuild_counts_clean_lines_of_accepted_batches(spark, sf001):
    ready = _readiness(spark, sf001)
    n = jobs.clean_dataset(spark, sf001).where(F.col("landing_key").isin([k for k, ok in ready.items() if ok])).count()
    assert jobs.rebuild_star_from_raw(spark, sf001).count() == n


def test_upsert_is_idempotent(spark, sf001):
    ready = _readiness(spark, sf001)
    key = sorted(k for k, ok in ready.items() if ok)[-1]
    clean = cleaning.clean_lines(tables.landed_rows(spark, sf001).where(F.col("landing_key") == key))
    incoming = dimensional.first_row_per_restaurant(clean)
    once = dimensional.upsert_dimension(tables.dim_restaurant(spark, sf001), incoming, ["restaurant_id"], ["name", "category"])
    twice = dimensional.upsert_dimension(once, incoming, ["restaurant_id"], ["name", "category"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    assert once.count() == once.select("restaurant_id").distinct().count()


def test_new_locations_added_once(spark, sf001):
    clean = cleaning.clean_lines(tables.landed_rows(spark, sf001))
    dim = tables.dim_location(spark, sf001)
    once = dimensional.add_new_members(dim, clean, "location_id", ["borough", "zipcode"])
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = dimensional.add_new_members(once, clean, "location_id", ["borough", "zipcode"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    ids = [r.location_id for r in once.collect()]
    assert len(ids) == len(set(ids))


def test_inspection_ids_are_new_and_distinct(spark, sf001):
    ids = [r.inspection_id for r in jobs.assign_inspection_ids(spark, sf001).collect()]
    assert len(ids) == len(set(ids)) == jobs.clean_dataset(spark, sf001).count()
    assert min(ids) > tables.fact_inspection(spark, sf001).agg(F.max("inspection_id")).first()[0]


def test_attribute_changes_preview(spark, sf001):
    changes = jobs.restaurant_attribute_changes(spark, sf001).collect()
    for c in changes:
        assert (c.old_name, c.old_category) != (c.new_name, c.new_category)


def test_upsert_matches_sql(spark, sf001):
    assert_same(jobs.upsert_restaurant_dim(spark, sf001), duck(sf001), dimensional.UPSERT_RESTAURANT_DIM_SQL)


def test_upsert_refuses_a_batch_with_null_ids(spark, odd):
    from healthstar.plans.loading import BatchRejected
    with pytest.raises(BatchRejected):
        jobs.upsert_restaurant_dim(spark, odd)


def test_default_star_load_takes_the_latest_valid_batch(spark, sf001):
    from test_landing import key_time
    ready = _readiness(spark, sf001)
    latest = max((k for k, ok in ready.items() if ok), key=lambda k: (key_time(k), k))
    by_default = jobs.load_star_schema(spark, sf001)
    named = jobs.load_star_schema(spark, sf001, landing_key=latest)
    assert Counter(tuple(r) for r in by_default.collect()) == Counter(tuple(r) for r in named.collect())
    clean = jobs.clean_dataset(spark, sf001).where(F.col("landing_key") == latest).count()
    assert by_default.count() == clean


def test_stream_reads_a_table_of_several_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    tables.landed_rows(spark, sf001).repartition(5).write.parquet(f"{folder}/landed_rows.parquet")
    for name in ("dim_restaurant", "dim_location", "fact_inspection"):
        tables.read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    streamed, pending = jobs.stream_landed_batches(spark, folder), jobs.load_pending_batches(spark, sf001)
    assert streamed.count() == pending.count() > tables.fact_inspection(spark, sf001).count()
    assert jobs.stream_landed_batches(spark, sf001).count() == pending.count()


def test_ids_are_given_without_a_second_cleaning(spark, sf0001):
    assert not [f for f in jobs.assign_inspection_ids(spark, sf0001).inputFiles() if "landed_rows" in f]


def test_lines_are_not_shuffled_to_get_ids(spark):
    key = F.concat(F.lit("batch-"), F.col("id") % 3)
    lines = spark.range(1, 3_000_001).select(key.alias("landing_key"), F.col("id").cast("int").alias("line_no"))
    given = dimensional.assign_ids(lines, 0, "inspection_id", F.timestamp_seconds(F.lit(0)))
    assert "SortMergeJoin" not in given._jdf.queryExecution().executedPlan().toString()
