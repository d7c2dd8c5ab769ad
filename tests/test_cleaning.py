"""Cleaning of landed lines: small built cases for every rule, and whole-table checks in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from healthstar import functions as fx
from healthstar import jobs
from healthstar.operators import cleaning
from healthstar.schema import LANDED_SCHEMA
from oracle import assert_same, duck, groups_scanned_lines

PER_LINE = [
    (jobs.dedup_rows, cleaning.DEDUP_ROWS_SQL),
    (jobs.title_case, cleaning.TITLE_CASE_SQL),
    (jobs.replace_sentinels, cleaning.REPLACE_SENTINELS_SQL),
    (jobs.normalize_zipcode, cleaning.NORMALIZE_ZIPCODE_SQL),
    (jobs.fill_nulls, cleaning.FILL_NULLS_SQL),
    (jobs.coerce_score, cleaning.COERCE_SCORE_SQL),
    (jobs.clamp_negative_scores, cleaning.CLAMP_NEGATIVE_SCORES_SQL),
    (jobs.parse_mixed_dates, cleaning.PARSE_MIXED_DATES_SQL),
    (jobs.dropped_bad_dates, cleaning.DROPPED_BAD_DATES_SQL),
    (jobs.clean_dataset, cleaning.CLEAN_DATASET_SQL),
    (jobs.duplicate_rows_report, cleaning.DUPLICATE_ROWS_REPORT_SQL),
    (jobs.ambiguous_slash_dates, cleaning.AMBIGUOUS_SLASH_DATES_SQL),
    (jobs.raw_batch_profile, cleaning.RAW_BATCH_PROFILE_SQL),
    (jobs.run_metrics, cleaning.RUN_METRICS_SQL),
    (jobs.batch_load_readiness, cleaning.BATCH_LOAD_READINESS_SQL),
]


@pytest.mark.parametrize("job,sql", PER_LINE, ids=[j.__name__ for j, _ in PER_LINE])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_rules(spark):
    values = ["mama rosa's", "1ST AVE", "coffee/tea", "ZOË", "  two  spaces ", "o'brien-smith", "", None, "café DU monde"]
    got = _one_column(spark, values, fx.title_case)
    assert got == ["Mama Rosa'S", "1St Ave", "Coffee/Tea", "Zoë", "  Two  Spaces ", "O'Brien-Smith", "", None, "Café Du Monde"]
    assert got == [None if v is None else v.title() for v in values]
    again = _one_column(spark, [g for g in got], fx.title_case)
    assert again == got


def test_title_case_text_holding_the_marker_character(spark):
    values = ["a\ue000 b", "x\ue000y's"]
    assert _one_column(spark, values, fx.title_case) == [v.title() for v in values]


def test_coerce_score_rules(spark):
    values = ["12", "12.7", "-3.9", "1e1", " 17 ", "abc", "12d", "--", "inf", None, "99999999999", "+5", ".5", "7.", "1E+2", "NaN"]
    assert _one_column(spark, values, fx.coerce_int) == [12, 12, -3, 10, 17, 0, 0, 0, 0, 0, 0, 5, 0, 7, 100, 0]
    assert _one_column(spark, values, lambda c: fx.clamp_min(fx.coerce_int(c), 0)) == [12, 12, 0, 10, 17, 0, 0, 0, 0, 0, 0, 5, 0, 7, 100, 0]


def test_zipcode_rules(spark):
    values = ["31007.0", "3100.05", "04301", None, ".0.0", "10001"]
    assert _one_column(spark, values, fx.normalize_zipcode) == ["31007", "31005", "04301", "00000", "", "10001"]


def test_mixed_date_rules(spark):
    values = [
        "04/03/2023", "25/03/2023", "09-29-2024", "2024-3-5", "2023-01-01T00:00:00.000",
        "2024-02-30T00:00:00.000", "TBD", None, "1900-01-01", "2024-02-29", "2023-02-29",
        "2023-01-01\n", "13/13/2023", "2023-01-01T24:00:00.000", "31-12-2024",
    ]
    d = dt.date
    assert _one_column(spark, values, fx.parse_mixed_dates) == [
        d(2023, 4, 3), d(2023, 3, 25), d(2024, 9, 29), d(2024, 3, 5), d(2023, 1, 1),
        None, None, None, d(1900, 1, 1), d(2024, 2, 29), None,
        None, None, None, d(2024, 12, 31),
    ]


def test_clean_dataset_on_built_batch(spark):
    ts = dt.datetime(2025, 1, 1, 12, 0, 0)

    def line(no, **kw):
        base = dict(restaurant_id="1", name="joe's", borough="riverbend", zipcode="10001.0", category="pizza",
                    inspection_date="2024-01-02", score="12.7", grade="A", violation_description="Cold food",
                    critical_flag="Critical")
        base.update(kw)
        return ("raw/raw_restaurant_data_20250101_120000.csv", no, ts, *base.values())

    rows = [
        line(1),
        line(2),  # exact copy of line 1
        line(3, name="JOE'S"),  # differs only in case: kept, comes out the same
        line(4, inspection_date="TBD"),  # dropped: no date format fits
        line(5, category="nan", score="-4", grade=None, violation_description="None", zipcode="N/A"),
        line(6, name=None, borough="NA", inspection_date="02/01/2024"),
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    out = {r.line_no: r for r in cleaning.clean_lines(df).collect()}
    assert sorted(out) == [1, 3, 5, 6]
    assert out[1].name == out[3].name == "Joe'S"
    assert out[1].zipcode == "10001" and out[1].score == 12 and out[1].inspection_date == dt.date(2024, 1, 2)
    assert out[5].category == "Unknown" and out[5].score == 0 and out[5].grade == "N/A"
    assert out[5].violation_description == "No violation recorded" and out[5].zipcode == "00000"
    assert out[6].name == "Nan" and out[6].borough == "Nan" and out[6].inspection_date == dt.date(2024, 2, 1)
    m = cleaning.run_metrics(df).collect()[0]
    assert (m.rows_read, m.duplicates_removed, m.bad_dates_dropped, m.rows_kept, m.restaurants) == (6, 1, 1, 4, 1)


def test_batches_never_merge(spark):
    ts = dt.datetime(2025, 1, 1)
    vals = ("1", "a", "b", "1", "c", "2024-01-01", "1", "A", "v", "Critical")
    rows = [("k1", 1, ts, *vals), ("k2", 1, ts, *vals), ("k1", 2, ts, *vals)]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    got = sorted((r.landing_key, r.line_no) for r in cleaning.dedup_rows(df).collect())
    assert got == [("k1", 1), ("k2", 1)]


def test_metrics_law(spark, sf001):
    m = jobs.run_metrics(spark, sf001)
    broken = m.where(F.col("rows_read") != F.col("duplicates_removed") + F.col("bad_dates_dropped") + F.col("rows_kept"))
    assert broken.count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from oracle import rows_of
    from healthstar.sources import tables
    landed = tables.landed_rows(spark, sf001)
    a = rows_of(cleaning.clean_lines(landed))
    b = rows_of(cleaning.clean_lines(landed.repartition(13, "line_no")))
    assert a == b


def test_lines_are_dealt_out_before_they_are_grouped(spark, sf0001):
    assert not groups_scanned_lines(jobs.dedup_rows(spark, sf0001))


def test_more_lines_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    lines = spark.range(1000).select(*(F.lit("a").alias(c) if c != "line_no" else F.col("id").alias(c) for c in LANDED_SCHEMA.fieldNames()))
    lines = lines.withColumn("restaurant_id", F.col("line_no").cast("string"))
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 50)
    groups = cleaning.line_groups(lines.unionByName(lines))
    assert groups.rdd.getNumPartitions() == 40
    assert [tuple(r) for r in groups.groupBy("copies").count().collect()] == [(2, 1000)]


@pytest.mark.parametrize("usual, per_task, most, tasks", [(8, 4, 1000, 200), (300, 500, 1000, 200), (8, 5, 4, 250)])
def test_lines_stream_to_their_tasks_unless_these_grow_too_large(spark, monkeypatch, usual, per_task, most, tasks):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", per_task)
    monkeypatch.setattr(cleaning, "MOST_LINES_PER_TASK", most)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    try:
        lines = spark.range(1000).select(*(F.col("id").cast("string").alias(c) for c in LANDED_SCHEMA.fieldNames()))
        assert cleaning.line_groups(lines).rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [jobs.batch_load_readiness, jobs.load_star_schema])
def test_lines_stream_to_their_tasks_where_more_are_usual(spark, sf0001, monkeypatch, job):
    asked = []
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 500)
    monkeypatch.setattr(DataFrame, "repartition", lambda df, *to, deal=DataFrame.repartition: asked.append(to[0]) or deal(df, *to))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 201)
    try:
        job(spark, sf0001)
        assert asked[0] == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dates_are_read_without_splitting_texts_by_patterns(spark):
    values = ["2024-1-31", "1/2/2024", "31/1/2024", "1-2/2024", "1/2-2024", "31-1-2024", "24-1-31", "2024/1/31", "30-2-2024"]
    read = spark.createDataFrame([(v,) for v in values], "v string").select(fx.parse_mixed_dates("v").alias("day"))
    assert "split(" not in read._jdf.queryExecution().optimizedPlan().toString()
    last, second = dt.date(2024, 1, 31), dt.date(2024, 1, 2)
    assert [r.day for r in read.collect()] == [last, second, last, None, None, last, None, None, None]
