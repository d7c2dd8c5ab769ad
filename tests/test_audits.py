"""History, grades, visits, recovery, set-aside lines, repeat violations and the run-by-run refresh."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from healthstar import jobs
from healthstar.plans import audits, loading
from healthstar.schema import DIM_RESTAURANT_SCHEMA, FACT_SCHEMA, LANDED_SCHEMA
from healthstar.sources import landing, tables
from healthstar.streaming import repeat_violations


def _line(key, day, rid, name="Blue Door", category="Thai", date="2024-03-05", text="Cold food", flag="Critical", line=1):
    return (key, line, dt.datetime(2025, 1, day), rid, name, "Riverbend", "10001", category, date, "7", "A", text, flag)


def test_history_keeps_values_that_return(spark):
    landed = spark.createDataFrame(
        [
            _line("a", 1, "1", "Red Door"),
            _line("b", 2, "1", "Blue Door"),
            _line("c", 3, "1", "Blue Door"),
            _line("d", 4, "1", "Red Door"),
            _line("e", 5, "1", "Lost Door"),
            _line("e", 5, None, line=2),  # the batch is refused, so it sets nothing
            _line("f", 6, "2", "New Place", None),
        ],
        LANDED_SCHEMA,
    )
    dim = spark.createDataFrame([("1", "Red Door", "Thai"), ("3", "Old Place", None)], DIM_RESTAURANT_SCHEMA)
    rows = {tuple(r) for r in audits.restaurant_history(landed, dim).collect()}
    second, fourth, sixth = (dt.datetime(2025, 1, d) for d in (2, 4, 6))
    assert rows == {
        ("1", 1, "Red Door", "Thai", None, None, second),
        ("1", 2, "Blue Door", "Thai", "b", second, fourth),
        ("1", 3, "Red Door", "Thai", "d", fourth, None),
        ("2", 1, "New Place", "Unknown", "f", sixth, None),
        ("3", 1, "Old Place", None, None, None, None),
    }


def test_latest_versions_are_the_loaded_dimension(spark, sf001):
    store = jobs._store_from_tables(spark, sf001, "star")
    loading.load_pending_batches(store, tables.landed_rows(spark, sf001))
    last = jobs.restaurant_history(spark, sf001).where(F.col("valid_to").isNull()).select("restaurant_id", "name", "category")
    assert Counter(map(tuple, last.collect())) == Counter(map(tuple, store.dim_restaurant().collect()))


def _facts(spark, rows):
    return spark.createDataFrame([(i, r, 1, d, s, g, v, c) for i, (r, d, s, g, v, c) in enumerate(rows, 1)], FACT_SCHEMA)


def test_grades_out_of_their_band(spark):
    day = dt.date(2024, 1, 1)
    cases = [(13, "A"), (14, "A"), (13, "B"), (27, "B"), (28, "B"), (28, "C"), (0, "C"), (None, "A"), (50, None), (50, "N"), (50, "A ")]
    facts = _facts(spark, [("1", day, s, g, "x", "Critical") for s, g in cases])
    found = {(r.score, r.grade, r.expected_grade) for r in audits.grade_score_consistency(facts).collect()}
    assert found == {(14, "A", "B"), (13, "B", "A"), (28, "B", "C"), (0, "C", "A")}


def test_visits(spark):
    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 1, 11), dt.date(2024, 2, 1)
    rows = [
        ("1", dt.date(1900, 1, 1), 99, "A", "x", "Critical"),
        ("1", first, 5, "A", "x", "Not Critical"),
        ("1", first, 0, "A", "x", "Critical"),
        ("1", first, None, "A", "y", None),
        ("1", second, None, "A", "No violation recorded", "Critical"),
        ("1", third, 9, "A", None, "Critical"),
        ("1 ", first, 3, "A", "x", "critical"),
    ]
    want = {
        ("1", first, 1, 2, 1, 5, None, None, None),
        ("1", second, 2, 0, 0, None, 5, None, 10),
        ("1", third, 3, 0, 0, 9, None, None, 21),
        ("1 ", first, 1, 1, 0, 3, None, None, None),
    }
    assert {tuple(r) for r in audits.restaurant_visit_trend(_facts(spark, rows)).collect()} == want
    assert {tuple(r) for r in audits.restaurant_visit_trend(_facts(spark, rows + rows)).collect()} == want


def test_cleaning_recovers_all_but_the_known_shares(spark, sf001):
    shares = {"name": 0, "category": 0.05, "zipcode": 0.05, "score": 0.08, "grade": 0.10, "inspection_date": 0.20}
    rows = {r.column_name: r for r in jobs.cleaning_recovery_check(spark, sf001).collect()}
    assert set(rows) == set(shares)
    for column, share in shares.items():
        n, lost = rows[column].exposed, rows[column].lost
        assert n > 0 and abs(lost - share * n) <= 4 * (n * share * (1 - share)) ** 0.5
    assert rows["name"].exposed == jobs.map_api_fields(spark, sf001).count()


def test_faulty_lines_are_set_aside_and_the_rest_loads(spark, sf001, odd):
    for folder in (sf001, odd):
        store = jobs._store_from_tables(spark, folder, "star")
        before = store.facts().count()
        loading.load_pending_batches(store, tables.landed_rows(spark, folder), set_faulty_aside=True)
        clean = {(r.landing_key, r.line_no): r for r in jobs.clean_dataset(spark, folder).collect()}
        faults = store.faulty_lines().collect()
        lines = {(f.landing_key, f.line_no) for f in faults}
        assert lines == {
            k for k, r in clean.items()
            if r.restaurant_id is None or len(r.name.rstrip(" ")) > 255 or len(r.category.rstrip(" ")) > 255 or len(r.restaurant_id) > 50
        }
        assert all(f.value == getattr(clean[f.landing_key, f.line_no], f.column_name) for f in faults)
        assert store.facts().count() - before + len(lines) == len(clean)
        assert store.dim_restaurant().where("restaurant_id is null").isEmpty()


def test_repeat_violations_over_restarts(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    watched = tempfile.mkdtemp(prefix="watched-", dir="/tmp")
    batches = [
        [_line("a", 1, "1"), _line("a", 1, "2"), _line("a", 1, "3", flag="critical"), _line("a", 1, None)],
        [_line("b", 2, "1", date="03/09/2024"), _line("b", 2, "2"), _line("b", 2, "3", date="2024-03-09")],
        [_line("c", 3, "1", date="2024-01-02"), _line("c", 3, "2", date="1900-01-01"), _line("c", 3, "2", date="soon")],
        [_line("a", 4, "1"), _line("a", 4, "2")],  # the first batch lands again
    ]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        repeat_violations.watch(spark.readStream.schema(LANDED_SCHEMA).parquet(folder), watched)
        seen.append({tuple(r) for r in repeat_violations.repeat_violations(spark, watched).collect()})
    march5, march9 = dt.date(2024, 3, 5), dt.date(2024, 3, 9)
    after_third = {("1", "Cold food", 3, dt.date(2024, 1, 2), march9)}
    assert seen == [set(), {("1", "Cold food", 2, march5, march9)}, after_third, after_third]


def test_overtakers_by_brute_force(spark):
    def key(t):
        return f"raw/raw_restaurant_data_{t:%Y%m%d_%H%M%S}.csv"

    start = dt.datetime(2025, 1, 1)
    # Delays in minutes, some negative and some shared, so that keys also land at one moment.
    delays = [0, 500, 3, -20, 90, 61, 60, 4000, -600, 45, 120, 75, 15, 1500, 30]
    times = [(start + dt.timedelta(minutes=30 * i), start + dt.timedelta(minutes=30 * i + d)) for i, d in enumerate(delays)]
    landed = spark.createDataFrame([(key(k), 1, at, *[None] * 10) for k, at in times], LANDED_SCHEMA)
    got = {r.landing_key: r.overtaken for r in landing.late_landings(landed).collect()}
    late = [(k, at) for k, at in times if at - k > dt.timedelta(hours=1)]
    assert got == {key(k): sum(o > k and oat < at for o, oat in times) for k, at in late}
    plan = landing.late_landings(landed)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
