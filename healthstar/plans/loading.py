"""Loading landed batches into the star schema, one batch or many, all or nothing per batch.

Loading a set of batches in landing order one at a time is the same as one set-based pass:
whether a batch is accepted depends only on the batch; after type-1 upserts a restaurant
carries the first line of the last accepted batch that names it; locations and facts are
unions. So ``load_batches`` handles any number of batches with a fixed number of Spark jobs
(no loop over batches on the driver) and commits them as one store version.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar import functions as fx
from healthstar.operators import cleaning, dimensional
from healthstar.plans.star_store import LOADED, REJECTED, StarStore
from healthstar.schema import DIM_LOCATION_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, RAW_COLUMNS
from healthstar.sources.landing import overwrite_staging

log = logging.getLogger(__name__)


class BatchRejected(Exception):
    """A batch failed validation or was empty; nothing was written to the star."""


@dataclass
class LoadResult:
    version: int
    accepted: int
    rejected: int
    facts_loaded: int


def _reason() -> F.Column:
    parts = [
        F.when(F.col("rows_kept") == 0, F.lit("no lines kept")),
        F.when(F.col("null_ids") > 0, F.concat(F.col("null_ids").cast("string"), F.lit(" lines without restaurant_id"))),
        F.when(F.col("too_long") > 0, F.concat(F.col("too_long").cast("string"), F.lit(" lines over a length limit"))),
    ]
    return F.when(~F.col("ready"), F.concat_ws("; ", *parts))


def load_batches(store: StarStore, landed: DataFrame, strict: bool = False, set_faulty_aside: bool = False) -> LoadResult:
    """Load every batch of ``landed`` (landing_key, line_no, landed_at, ten text columns).

    Batches are applied in order of landed_at, then landing_key. A batch with a kept line
    lacking restaurant_id, a text over its length limit, or no kept lines is rejected and
    writes nothing; with ``strict`` any rejection raises ``BatchRejected`` before any write.
    All writes of accepted batches happen after validation; the ledger write commits them.
    With ``set_faulty_aside`` a line lacking restaurant_id or with a text over its limit
    does not reject its batch: the batch is loaded as if that line had not been in it. Either way
    such lines are kept with their faults in the store's ``faulty_lines``.
    """
    spark = store.spark
    state = store._require()
    version = state.version + 1
    work = store.path("_work", version)

    # Materialise the cleaned lines and the per-batch metrics once: later steps read them
    # several times, and a written table also cuts the lineage back to the raw scan.
    cleaning.cleaned_line_groups(landed).write.mode("overwrite").parquet(f"{work}/groups", compression="zstd")
    groups = spark.read.parquet(f"{work}/groups")
    arrival = landed.groupBy("landing_key").agg(F.min("landed_at").alias("landed_at"))
    clean = cleaning.kept_lines(groups)
    # A load doesn't need the number of different restaurants, which would shuffle the ids of each batch.
    metrics = cleaning.metrics_of_groups(groups).drop("restaurants").join(arrival, "landing_key")
    if set_faulty_aside:
        aside = clean.where(cleaning.faulty()).groupBy("landing_key").agg(F.count(F.lit(1)).alias("_aside"))
        sound = F.col("rows_kept") - F.coalesce("_aside", F.lit(0))
        metrics = metrics.join(aside, "landing_key", "left").withColumn("rows_kept", sound).drop("_aside")
        metrics = metrics.withColumns({"null_ids": F.lit(0), "too_long": F.lit(0), "ready": F.col("rows_kept") > 0})
        clean = clean.where(~cleaning.faulty())
    metrics.write.mode("overwrite").parquet(f"{work}/metrics")
    metrics = spark.read.parquet(f"{work}/metrics")

    counts = metrics.agg(
        F.count_if(F.col("ready")).alias("accepted"),
        F.count_if(~F.col("ready")).alias("rejected"),
        F.sum(F.when(F.col("ready"), F.col("rows_kept")).otherwise(0)).alias("facts"),
    ).first()
    if strict and counts.rejected:
        why = metrics.where(~F.col("ready")).select("landing_key", _reason().alias("r")).limit(5).collect()
        raise BatchRejected(f"{counts.rejected} rejected, such as " * (counts.rejected > 5) + "; ".join(f"{r.landing_key}: {r.r}" for r in why))

    faults = cleaning.line_faults(cleaning.kept_lines(groups)).join(metrics, "landing_key", "left_semi")
    faults.write.mode("overwrite").parquet(store.path("faulty_lines", version))

    dim_version = state.dim_version
    max_inspection_id = state.max_inspection_id
    if counts.accepted:
        accepted = metrics.where(F.col("ready")).select("landing_key", "landed_at")
        ok = clean.join(accepted, "landing_key")
        incoming = dimensional.first_row_per_restaurant(ok, latest_by=["landed_at", "landing_key"])
        new_r = dimensional.upsert_dimension(store.dim_restaurant(state), incoming, ["restaurant_id"], ["name", "category"])
        new_l = dimensional.add_new_members(store.dim_location(state), ok, "location_id", ["borough", "zipcode"])
        # Dimensions first; facts then look their location up in the written snapshot, so the
        # new location ids are computed once and the facts carry exactly the stored ids.
        store.write_version(version, None, new_r, new_l)
        written_l = store.spark.read.schema(DIM_LOCATION_SCHEMA).parquet(store.path("dim_location", version))
        pairs = ["borough", "zipcode"]
        with_loc = dimensional.attach_key(ok, dimensional.one_id_per_member(written_l, "location_id", pairs), pairs, "location_id")
        facts = dimensional.assign_ids(with_loc, state.max_inspection_id, "inspection_id", F.col("landed_at")).select(*FACT_COLUMNS)
        store.write_version(version, None, facts=facts)
        written = spark.read.parquet(store.path("fact_inspection", version))
        max_inspection_id = written.agg(F.coalesce(F.max("inspection_id"), F.lit(state.max_inspection_id))).first()[0]
        dim_version = version
    else:
        # Committing this version must not show facts that a load stopped before its commit left under it.
        store.write_version(version, None, facts=spark.createDataFrame([], FACT_SCHEMA))

    now = dt.datetime.now(dt.timezone.utc)
    ledger = metrics.select(
        "landing_key",
        F.when(F.col("ready"), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        _reason().alias("reason"),
        "rows_read",
        "duplicates_removed",
        "bad_dates_dropped",
        "rows_kept",
        F.when(F.col("ready"), F.col("rows_kept")).otherwise(0).cast("long").alias("facts_loaded"),
        F.lit(dim_version).cast("long").alias("dim_version"),
        F.lit(max_inspection_id).cast("long").alias("max_inspection_id"),
        F.lit(now).alias("committed_at"),
        F.lit(None).cast("string").alias("adopted_facts"),
    )
    store.write_version(version, ledger)
    log.info("version %s: %s batches loaded, %s rejected, %s facts", version, counts.accepted, counts.rejected, counts.facts)
    return LoadResult(version, counts.accepted, counts.rejected, int(counts.facts or 0))


def loaded_lines(store: StarStore, version: int) -> DataFrame:
    """The clean lines that became the facts of load ``version``, with their batch's ``landed_at``."""
    work = store.path("_work", version)
    groups, metrics = (store.spark.read.parquet(f"{work}/{t}") for t in ("groups", "metrics"))
    accepted = metrics.where(F.col("ready")).select("landing_key", "landed_at")
    return cleaning.kept_lines(groups).where(~cleaning.faulty()).join(accepted, "landing_key")


def log_batch_metrics(batch: DataFrame) -> dict:
    """Rows read, duplicates removed, bad dates dropped and rows kept of one batch, logged."""
    m = cleaning.run_metrics(batch).first()
    out = {} if m is None else {k: m[k] for k in ("rows_read", "duplicates_removed", "bad_dates_dropped", "rows_kept")}
    log.info("batch metrics: %s", out)
    return out


def load_landed_batch(store: StarStore, landed: DataFrame, landing_key: str) -> LoadResult:
    """Stage, clean and load one landed batch, all or nothing.

    Logs its metrics, replaces the staging table with the raw batch, then loads it from
    staging. A missing or empty batch, or one failing validation, raises ``BatchRejected``
    with the star unchanged. Loading the same batch twice doubles its facts.
    """
    batch = landed.where(F.col("landing_key") == F.lit(landing_key))
    metrics = log_batch_metrics(batch)
    if not metrics or not metrics["rows_read"]:
        raise BatchRejected(f"batch {landing_key} is missing or empty")
    staging = f"{store.root}/staging"
    overwrite_staging(batch, staging)
    arrival = batch.agg(F.min("landed_at")).first()[0]
    staged = store.spark.read.parquet(staging).select(
        F.lit(landing_key).alias("landing_key"), "line_no", F.lit(arrival).alias("landed_at"), *RAW_COLUMNS
    )
    return load_batches(store, staged, strict=True)


def load_latest_batch(store: StarStore, landed: DataFrame) -> LoadResult:
    """Load the batch with the latest key time among those that pass validation. Those that fail are not recorded."""
    ready = cleaning.batch_load_readiness(landed).where(F.col("ready"))
    latest = ready.orderBy(fx.key_time("landing_key").desc(), F.desc("landing_key")).first()
    if latest is None:
        raise BatchRejected("no batch passes validation")
    return load_batches(store, landed.where(F.col("landing_key") == F.lit(latest.landing_key)), strict=True)


def load_pending_batches(store: StarStore, landed: DataFrame, set_faulty_aside: bool = False) -> LoadResult | None:
    """Load every batch of ``landed`` whose key the ledger has not recorded yet.

    Rejected batches are recorded and write nothing; they do not stop the others. After a
    stop, calling again loads exactly the keys not yet committed.
    """
    pending = landed.join(store.handled_keys(), "landing_key", "left_anti")
    if pending.isEmpty():
        return None
    return load_batches(store, pending, set_faulty_aside=set_faulty_aside)
