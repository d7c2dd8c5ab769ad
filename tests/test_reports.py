"""Reports against their SQL statements, plus rounding, ranking and threshold edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import odd_star, write_tables
from healthstar import jobs
from healthstar.functions import round_half_up_ratio
from healthstar.plans import reports
from healthstar.schema import DIM_LOCATION_SCHEMA, DIM_RESTAURANT_SCHEMA, FACT_SCHEMA
from oracle import assert_same, duck

CASES = [
    (jobs.cleanest_per_borough, reports.CLEANEST_PER_BOROUGH_SQL),
    (jobs.critical_rate_by_cuisine, reports.CRITICAL_RATE_BY_CUISINE_SQL),
    (jobs.critical_monthly_trend, reports.CRITICAL_MONTHLY_TREND_SQL),
    (jobs.worst_cuisines, reports.WORST_CUISINES_SQL),
    (jobs.monthly_volume, reports.MONTHLY_VOLUME_SQL),
    (jobs.borough_scores, reports.BOROUGH_SCORES_SQL),
    (jobs.restaurant_inspection_summary, reports.RESTAURANT_INSPECTION_SUMMARY_SQL),
    (jobs.borough_category_scores, reports.BOROUGH_CATEGORY_SCORES_SQL),
    (jobs.critical_rate_by_borough, reports.CRITICAL_RATE_BY_BOROUGH_SQL),
    (jobs.monthly_volume_by_borough, reports.MONTHLY_VOLUME_BY_BOROUGH_SQL),
    (jobs.grade_distribution_by_borough, reports.GRADE_DISTRIBUTION_BY_BOROUGH_SQL),
]


@pytest.fixture(scope="module")
def built(spark):
    return odd_star(spark)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["built", "sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_half_up_rounding_is_exact(spark):
    pairs = [(2300, 160), (201, 200), (100, 20001), (1, 3), (2, 3), (-5, 2), (5, 2), (0, 7), (7, 0)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [14.38, 1.01, 0.0, 0.33, 0.67, -2.5, 2.5, 0.0, None]


def test_ranks_use_the_unrounded_mean_and_share_ties(spark):
    d = dt.date(2024, 1, 1)
    scores = {
        "1": [1] * 999 + [2],  # mean 1.001, shown as 1.00
        "2": [1] * 249 + [2],  # mean 1.004, also shown as 1.00, but ranked after 1
        "3": [1] * 249 + [2],  # tie with 2: same rank
        "4": [5, 5, 5],  # rank 4: cut
        "5": [0, 0],  # only two facts: not established
    }
    restaurants = [(k, f"R{k}", "Thai") for k in scores]
    facts = []
    for k, values in scores.items():
        for v in values:
            facts.append((len(facts) + 1, k, 1, d, v, "A", "x", "Critical"))
    folder = write_tables(
        spark,
        {
            "dim_restaurant": (restaurants, DIM_RESTAURANT_SCHEMA),
            "dim_location": ([(1, "Riverbend", "10001")], DIM_LOCATION_SCHEMA),
            "fact_inspection": (facts, FACT_SCHEMA),
        },
    )
    got = sorted((r.restaurant_name, r.avg_score, r.safety_rank, r.total_inspections) for r in jobs.cleanest_per_borough(spark, folder).collect())
    assert got == [("R1", 1.0, 1, 1000), ("R2", 1.0, 2, 250), ("R3", 1.0, 2, 250)]
    assert_same(jobs.cleanest_per_borough(spark, folder), duck(folder), reports.CLEANEST_PER_BOROUGH_SQL)


def test_thresholds_are_strict(spark):
    d = dt.date(2024, 1, 1)
    facts = [(i + 1, "1", 1, d, 1, "A", "x", "Critical") for i in range(100)]
    facts += [(1000 + i, "2", 1, d, 1, "A", "x", "Not Critical") for i in range(101)]
    folder = write_tables(
        spark,
        {
            "dim_restaurant": ([("1", "A", "Hundred"), ("2", "B", "HundredOne")], DIM_RESTAURANT_SCHEMA),
            "dim_location": ([(1, "Riverbend", "10001")], DIM_LOCATION_SCHEMA),
            "fact_inspection": (facts, FACT_SCHEMA),
        },
    )
    assert [r.cuisine_type for r in jobs.critical_rate_by_cuisine(spark, folder).collect()] == ["HundredOne"]
    assert sorted(r.cuisine_type for r in jobs.worst_cuisines(spark, folder).collect()) == ["Hundred", "HundredOne"]


def test_monthly_volume_by_borough_sums_to_monthly_volume(spark, sf001):
    per_borough = jobs.monthly_volume_by_borough(spark, sf001).groupBy("inspection_month").agg(F.sum("total_inspections").alias("n"))
    total = jobs.monthly_volume(spark, sf001)
    diff = per_borough.join(total, "inspection_month", "full_outer").where(~F.col("n").eqNullSafe(F.col("total_inspections")))
    assert diff.count() == 0


def test_approximate_distinct_count_within_bound(spark, sf001):
    exact = {r.borough: r for r in jobs.borough_scores(spark, sf001).collect()}
    approx = {r.borough: r for r in jobs.borough_scores_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for b, e in exact.items():
        a = approx[b]
        assert a.average_score == e.average_score
        n, m = e.unique_restaurants_inspected, a.unique_restaurants_inspected
        assert abs(m - n) <= (2 if n < 40 else 0.05 * n)


def test_publish_reports_writes_six_tables(spark, sf001):
    got = {r.report_name: r.rows for r in jobs.publish_reports(spark, sf001).collect()}
    assert len(got) == 6
    assert got["borough_scores"] == jobs.borough_scores(spark, sf001).count()


def test_grade_shares_cover_each_borough(spark, sf001):
    rows = jobs.grade_distribution_by_borough(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals.setdefault(r.borough, 0)
        totals[r.borough] += r.total_inspections
    by_borough = {r.borough: r.total_inspections for r in jobs.critical_rate_by_borough(spark, sf001).collect()}
    assert totals == by_borough
    for b in totals:
        assert abs(sum(r.share_pct for r in rows if r.borough == b) - 100) < 0.01 * len(rows)
