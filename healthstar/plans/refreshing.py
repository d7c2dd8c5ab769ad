"""The whole pipeline into one lasting star: fetched runs are landed, loaded in turn and reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.operators import cleaning, dimensional
from healthstar.operators.positions import number_rows
from healthstar.plans.audits import versions_of
from healthstar.plans.ingestion import land_runs, landed_lines
from healthstar.plans.loading import load_pending_batches
from healthstar.plans.star_store import LOADED, StarStore
from healthstar.schema import DIM_LOCATION_SCHEMA, DIM_RESTAURANT_SCHEMA, RAW_COLUMNS
from healthstar.session import written


def _in_turn(pages: DataFrame) -> DataFrame:
    """The place of each run in the order of their first requests, as a time: run_id, landed_at."""
    runs = pages.groupBy("run_id").agg(F.min("requested_at").alias("_first"))
    numbered = number_rows(runs, ["_first", "run_id"], F.floor(F.unix_seconds("_first") / 86400), out="_place")
    return numbered.select("run_id", F.timestamp_seconds("_place").alias("landed_at"))


def refresh_star(pages: DataFrame, landing_root: str, store: StarStore, target_records: int = 10500) -> DataFrame:
    """Land every run of ``pages`` and load what the store has not handled yet, as if run by run.

    One row per run: run_id, outcome (empty, rejected or loaded), lines_landed, facts_added,
    restaurants_added, restaurants_changed, locations_added. A call after a stop lands and loads only
    what is missing; the report compares all runs with the star as the store was created.
    """
    spark = store.spark
    runs = written(spark, land_runs(spark, pages, landing_root, target_records), "landing-report")
    filled = runs.withColumn("landed", F.col("records") > 0)
    back = landed_lines(spark, landing_root, filled).join(_in_turn(pages), "run_id")
    lines = written(spark, back.select("landing_key", "line_no", "landed_at", *RAW_COLUMNS), "landed-lines")
    load_pending_batches(store, lines)

    handled = store.ledger().select("landing_key", "status", "facts_loaded")
    arrival = lines.select("landing_key", "landed_at").distinct()
    loaded = arrival.join(handled.where(F.col("status") == LOADED), "landing_key", "left_semi")
    clean = written(spark, cleaning.clean_lines(lines).join(loaded, "landing_key"), "loaded-lines")

    restaurants = spark.read.schema(DIM_RESTAURANT_SCHEMA).parquet(store.path("dim_restaurant", 0))
    firsts = dimensional.first_row_per_restaurant(clean).join(loaded, "landing_key")
    versions = versions_of(restaurants, firsts).where(F.col("landing_key").isNotNull())
    named = versions.groupBy("landing_key").agg(
        F.count_if(F.col("version") == 1).alias("restaurants_added"), F.count_if(F.col("version") > 1).alias("restaurants_changed")
    )
    pair = ["borough", "zipcode"]
    first_seen = clean.groupBy(*pair).agg(F.min(F.struct("landed_at", "landing_key")).alias("_first"))
    known = spark.read.schema(DIM_LOCATION_SCHEMA).parquet(store.path("dim_location", 0))
    unseen = first_seen.join(known, [first_seen[c].eqNullSafe(known[c]) for c in pair], "left_anti")
    placed = unseen.groupBy(F.col("_first.landing_key").alias("landing_key")).agg(F.count(F.lit(1)).alias("locations_added"))

    report = runs.join(handled, "landing_key", "left").join(named, "landing_key", "left").join(placed, "landing_key", "left")
    added = ["restaurants_added", "restaurants_changed", "locations_added"]
    return report.select(
        "run_id",
        F.when(F.col("records") == 0, "empty").otherwise(F.col("status")).alias("outcome"),
        F.col("records").alias("lines_landed"),
        F.coalesce("facts_loaded", F.lit(0)).cast("long").alias("facts_added"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in added),
    )
