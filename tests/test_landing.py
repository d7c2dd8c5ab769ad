"""Landing zone: inventory and replays, late arrivals, CSV round trips, staging and the fact layout."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from healthstar import jobs
from healthstar.schema import FACT_COLUMNS, LANDED_SCHEMA, NA_TOKENS, RAW_COLUMNS
from healthstar.sources import landing, tables
from oracle import groups_scanned_lines


def key_time(key: str) -> dt.datetime:
    stamp = key.rsplit("_", 2)
    return dt.datetime.strptime(stamp[-2] + stamp[-1][:6], "%Y%m%d%H%M%S")


def test_inventory_matches_brute_force(spark, sf001):
    rows = tables.landed_rows(spark, sf001).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.landing_key].append(r)
    content = {k: Counter((r.line_no, *[getattr(r, c) for c in RAW_COLUMNS]) for r in v) for k, v in by_key.items()}
    want = []
    for k, v in by_key.items():
        same = [o for o in by_key if o != k and content[o] == content[k]]
        first = min(same, key=lambda o: (key_time(o), o), default=None)
        replay = first if first is not None and key_time(first) < key_time(k) else None
        distinct = len({tuple(getattr(r, c) for c in RAW_COLUMNS) for r in v})
        want.append((k, key_time(k), min(r.landed_at for r in v), len(v), distinct, replay))
    got = [tuple(r) for r in jobs.landed_batch_inventory(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_replayed_batch_names_its_original(spark):
    ts = dt.datetime(2025, 3, 1)
    vals = ("1", "a", "b", "1", "c", "2024-01-01", "1", "A", "v", "Critical")
    rows = [
        ("raw/raw_restaurant_data_20250101_000000.csv", 1, ts, *vals),
        ("raw/raw_restaurant_data_20250102_000000.csv", 1, ts, *vals),
        ("raw/raw_restaurant_data_20250103_000000.csv", 2, ts, *vals),
    ]
    inv = {r.landing_key: r.replay_of for r in landing.landed_batch_inventory(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()}
    assert inv == {
        "raw/raw_restaurant_data_20250101_000000.csv": None,
        "raw/raw_restaurant_data_20250102_000000.csv": "raw/raw_restaurant_data_20250101_000000.csv",
        "raw/raw_restaurant_data_20250103_000000.csv": None,
    }


def test_a_value_in_another_column_is_no_replay(spark):
    ts = dt.datetime(2025, 3, 1)
    start = ("1", "a", "b", "1", "c", "2024-01-01")
    keys = [f"raw/raw_restaurant_data_2025010{i}_000000.csv" for i in (1, 2, 3)]
    values = [("7", None), (None, "7"), (None, "7")]
    rows = [(k, 1, ts, *start, *v, "v", "Critical") for k, v in zip(keys, values, strict=True)]
    inv = {r.landing_key: r.replay_of for r in landing.landed_batch_inventory(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()}
    assert inv == {keys[0]: None, keys[1]: None, keys[2]: keys[1]}


def _late_brute_force(batches, max_delay):
    out = []
    for k, (kt, la) in batches.items():
        delay = (la - kt).total_seconds()
        if delay > max_delay:
            overtaken = sum(1 for o, (okt, ola) in batches.items() if o != k and okt > kt and ola < la)
            out.append((k, kt, la, int(delay), overtaken))
    return sorted(out)


def test_late_landings_match_brute_force(spark, sf001):
    rows = tables.landed_rows(spark, sf001).groupBy("landing_key").agg(F.min("landed_at").alias("la")).collect()
    batches = {r.landing_key: (key_time(r.landing_key), r.la) for r in rows}
    got = sorted(tuple(r) for r in jobs.late_landings(spark, sf001).collect())
    assert got == _late_brute_force(batches, 3600)


def test_late_landings_on_built_arrivals(spark):
    base = dt.datetime(2025, 1, 1)
    arrivals = {
        0: 5,  # on time
        60: 60 * 24 * 3,  # three days late
        120: 10,  # overtakes the late one
        180: -30,  # arrived before its own key time and overtakes too
        60 * 24 * 5: 3,  # after the late one landed: does not overtake
    }
    rows = []
    batches = {}
    for minute, delay_min in arrivals.items():
        kt = base + dt.timedelta(minutes=minute)
        key = f"raw/raw_restaurant_data_{kt:%Y%m%d_%H%M%S}.csv"
        la = kt + dt.timedelta(minutes=delay_min, microseconds=250)
        batches[key] = (kt, la)
        rows.append((key, 1, la, *["x"] * 10))
    got = sorted(tuple(r) for r in landing.late_landings(spark.createDataFrame(rows, LANDED_SCHEMA)).collect())
    assert got == _late_brute_force(batches, 3600)
    assert [r[4] for r in got] == [2]


def _nulled(v):
    return None if v in NA_TOKENS else v


def test_read_landed_batches(spark, odd):
    want = sorted(
        ((r.landing_key, r.line_no, key_time(r.landing_key), *[_nulled(getattr(r, c)) for c in RAW_COLUMNS]) for r in tables.landed_rows(spark, odd).collect()),
        key=repr,
    )
    got = sorted((tuple(r) for r in jobs.read_landed_batches(spark, odd).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_round_trip_is_exact(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want = Counter(tuple(r) for r in tables.landed_rows(spark, tables_dir).drop("landed_at").collect())
    got = Counter(tuple(r) for r in jobs.csv_landing_roundtrip(spark, tables_dir).collect())
    assert got == want


def test_csv_round_trip_keeps_awkward_text(spark):
    ts = dt.datetime(2025, 1, 1)
    # Made-up values: quotes, commas, line breaks, outer spaces, non-ASCII text, empty text and nulls.
    awkward = ['say "hi", ok', "two\nlines\r\nhere", "  padded  ", "Zoë Café", "", None, '"', ",", "\n"]
    rows = [("raw/raw_restaurant_data_20250101_000000.csv", i + 1, ts, *([v] * 10)) for i, v in enumerate(awkward)]
    rows += [("raw/raw_restaurant_data_20250102_000000.csv", 1, ts, *["plain"] * 10)]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "awkward-csv")
    landing.write_csv_batches(df, root, max_lines_per_file=3)
    got = sorted((tuple(r) for r in landing.read_csv_batches(spark, root).collect()), key=repr)
    # Landed text is never empty (an empty CSV field is null), so empty text reads back as null.
    want = [tuple(None if v == "" else v for v in r) for r in df.drop("landed_at").collect()]
    assert got == sorted(want, key=repr)


def test_staging_holds_only_the_latest_batch(spark, sf001):
    landed = tables.landed_rows(spark, sf001)
    latest = max({r.landing_key for r in landed.select("landing_key").collect()}, key=key_time)
    want = Counter((r.line_no, *[_nulled(getattr(r, c)) for c in RAW_COLUMNS]) for r in landed.where(F.col("landing_key") == latest).collect())
    got = Counter(tuple(r) for r in jobs.staging_overwrite(spark, sf001).collect())
    assert got == want


def test_fact_layout(spark, sf001, tmp_path):
    facts = tables.fact_inspection(spark, sf001)
    path = str(tmp_path / "facts")
    landing.write_facts_by_year(facts, path)
    back = spark.read.parquet(path).select(*FACT_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in facts.collect())
    stored = spark.read.parquet(path)
    pruned = stored.where(F.col("inspection_year") == 1900)
    assert "PartitionFilters: [isnotnull(inspection_year" in pruned._jdf.queryExecution().executedPlan().toString()
    summary = {r.inspection_year: r for r in landing.year_layout_summary(spark, path).collect()}
    direct = facts.groupBy(F.year("inspection_date").alias("y")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("restaurant_id").alias("r")).collect()
    assert {r.y: (r.n, r.r) for r in direct} == {y: (s.rows, s.distinct_restaurants) for y, s in summary.items()}
    assert 1900 in summary
    landing.write_facts_by_year(facts.where(F.year("inspection_date") == 2024), path)
    assert [r[0] for r in spark.read.parquet(path).select("inspection_year").distinct().collect()] == [2024]


SQL_CASES = [
    (jobs.read_landed_batches, landing.READ_LANDED_BATCHES_SQL),
    (jobs.csv_landing_roundtrip, landing.CSV_LANDING_ROUNDTRIP_SQL),
    (jobs.staging_overwrite, landing.STAGING_OVERWRITE_SQL),
    (jobs.partition_fact_layout, landing.PARTITION_FACT_LAYOUT_SQL),
    (jobs.late_landings, landing.LATE_LANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    from oracle import assert_same, duck
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_inventory_deals_lines_out_before_it_counts_different_ones(spark, sf0001):
    assert not groups_scanned_lines(jobs.landed_batch_inventory(spark, sf0001))
