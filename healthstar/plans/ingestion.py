"""Ingestion: fetched API runs to raw CSV batches in the landing zone.

Each run's kept records are mapped to the raw columns (absent keys take defaults), optionally
fault-injected, and landed as one headered CSV batch under
``raw/raw_restaurant_data_<yyyyMMdd_HHmmss>.csv`` of the run's landing time. A run with no
records lands nothing. An existing landing key is never overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthstar.functions import landing_key_for
from healthstar.operators.noise import DEFAULT_SEED, corrupt_dataset
from healthstar.operators.positions import number_rows
from healthstar.schema import RAW_COLUMNS
from healthstar.sources import api
from healthstar.sources.landing import landed_keys, read_csv_batches, write_csv_batches


class NothingLanded(Exception):
    """An ingestion run had no records, so no batch was landed."""


def run_landing_times(pages: DataFrame) -> DataFrame:
    """Default landing time of each run: its last request, to the second.

    Of runs that end in the same second, the one with the smallest id keeps it and the others
    take the next free seconds, so no two runs share a landing key.
    """
    runs = pages.groupBy("run_id").agg(F.unix_seconds(F.max("requested_at")).alias("_second"))
    runs = runs.withColumn("_day", F.floor(F.col("_second") / 86400))
    numbered = number_rows(runs, ["_second", "run_id"], F.col("_day"), out="_position")
    # A run's time is its position plus the greatest lead of a second over its position so far.
    led = numbered.withColumn("_lead", F.col("_second") - F.col("_position"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = led.groupBy("_day").agg(F.max("_lead").alias("_most")).select("_day", F.max("_most").over(earlier_days).alias("_before"))
    in_day = Window.partitionBy("_day").orderBy("_second", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    lead = F.greatest("_before", F.max("_lead").over(in_day))
    return led.join(days, "_day").select("run_id", F.timestamp_seconds(lead + F.col("_position")).alias("landing_time"))


def _existing_keys(spark: SparkSession, landing_root: str) -> DataFrame | None:
    try:
        return landed_keys(spark, landing_root)
    except AnalysisException:
        return None


def ingestion_runs(
    pages: DataFrame,
    target_records: int = 10500,
    landing_times: DataFrame | None = None,
    corrupt: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Lines to land per run: run_id, landing_key, line_no, ten raw columns.

    Empty text becomes null, as a CSV field cannot tell them apart.
    """
    records = api.map_api_fields(pages, target_records)
    if corrupt:
        lines = corrupt_dataset(records, seed=seed)
    else:
        lines = records.withColumnRenamed("record_no", "line_no")
    times = landing_times if landing_times is not None else run_landing_times(pages)
    keyed = lines.join(times.select("run_id", "landing_time"), "run_id")
    return keyed.select(
        "run_id",
        landing_key_for("landing_time").alias("landing_key"),
        "line_no",
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_COLUMNS],
    )


def land_runs(
    spark: SparkSession,
    pages: DataFrame,
    landing_root: str,
    target_records: int = 10500,
    landing_times: DataFrame | None = None,
    corrupt: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Land every run of ``pages`` with records; returns one row per run.

    Columns: run_id, landing_key, records, landed (false for runs without records and for
    keys that already exist, which are left untouched).
    """
    lines = ingestion_runs(pages, target_records, landing_times, corrupt, seed)
    per_run = lines.groupBy("run_id", "landing_key").agg(F.count(F.lit(1)).alias("records"))
    clash = per_run.groupBy("landing_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two runs share landing key {clash[0].landing_key}; give them distinct landing times")
    existing = _existing_keys(spark, landing_root)
    new = lines if existing is None else lines.join(existing, "landing_key", "left_anti")
    write_csv_batches(new.select("landing_key", "line_no", *RAW_COLUMNS), landing_root, mode="append")
    runs = pages.select("run_id").distinct().join(per_run, "run_id", "left")
    landed = F.col("records").isNotNull()
    if existing is not None:
        runs = runs.join(existing.withColumn("_existed", F.lit(True)), "landing_key", "left")
        landed = landed & F.col("_existed").isNull()
    return runs.select("run_id", "landing_key", F.coalesce("records", F.lit(0)).alias("records"), landed.alias("landed"))


def landed_lines(spark: SparkSession, landing_root: str, runs: DataFrame) -> DataFrame:
    """Lines read back from the landing zone for the landed runs: run_id, landing_key, line_no, ten columns.

    Only the folders of the landed keys are read.
    """
    keys = runs.where(F.col("landed")).select("run_id", "landing_key")
    back = read_csv_batches(spark, landing_root, keys)
    return back.join(keys, "landing_key").select("run_id", "landing_key", "line_no", *RAW_COLUMNS)
