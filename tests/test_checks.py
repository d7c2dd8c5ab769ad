"""Constraint checks, fact repeats, denormalisation and removals against SQL, on built and given tables."""

from __future__ import annotations

import pytest

from builders import odd_star
from healthstar import jobs
from healthstar.operators import dimensional, quality
from oracle import assert_same, duck

CASES = [
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_score_nonnegative, quality.CHECK_SCORE_NONNEGATIVE_SQL),
    (jobs.check_lengths, quality.CHECK_LENGTHS_SQL),
    (jobs.star_integrity_report, quality.STAR_INTEGRITY_REPORT_SQL),
    (jobs.duplicate_facts, quality.DUPLICATE_FACTS_SQL),
    (jobs.denormalized_inspections, dimensional.DENORMALIZED_INSPECTIONS_SQL),
    (jobs.apply_removal_requests, dimensional.APPLY_REMOVAL_REQUESTS_SQL),
]


@pytest.fixture(scope="module")
def built(spark):
    return odd_star(spark)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["built", "sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_built_star_breaks_every_constraint(spark, built):
    report = {r.constraint_name: r.violations for r in jobs.star_integrity_report(spark, built).collect()}
    assert len(report) == 11
    assert all(v > 0 for v in report.values()), report


def test_trailing_spaces_never_break_a_limit(spark, built):
    lengths = {(r.table_name, r.column_name): r.over_limit for r in jobs.check_lengths(spark, built).collect()}
    assert lengths[("dim_restaurant", "name")] == 1
    assert lengths[("fact_inspection", "grade")] == 1


def test_removal_rewrites_both_tables(spark, built):
    from healthstar.sources import tables
    dim, facts, report = dimensional.cascade_delete(
        tables.dim_restaurant(spark, built), tables.fact_inspection(spark, built), tables.removal_requests(spark, built), "restaurant_id"
    )
    assert dim.where("restaurant_id in ('1', '3')").count() == 0
    assert facts.where("restaurant_id in ('1', '3')").count() == 0
    before = tables.fact_inspection(spark, built).count()
    deleted = sum(r.facts_deleted for r in report.collect())
    assert facts.count() == before - deleted
