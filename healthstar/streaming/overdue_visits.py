"""Restaurants that went too long without an inspection, followed while batches land.

The stream keeps each restaurant's set of visit dates and the latest date in a batch's key. Neither the order of the
batches nor a batch that lands twice matters: a late batch adds the visit that was missing, and the gap it closes is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar.functions import key_time
from healthstar.operators import cleaning
from healthstar.plans.audits import NO_VISIT


def visit_dates(landed: DataFrame) -> DataFrame:
    """Per restaurant: its visit dates and the latest date in the key of a batch that names it.

    Lines without a restaurant or a date stay in, as their batch's key may be the latest.
    """
    clean = cleaning.clean_values(cleaning.null_tokens(landed), ["landing_key"])
    day = F.col("inspection_date")
    visit = F.when(F.col("restaurant_id").isNotNull() & (day != F.lit(NO_VISIT).cast("date")), day)
    return clean.groupBy("restaurant_id").agg(
        F.collect_set(visit).alias("visits"), F.max(key_time("landing_key").cast("date")).alias("key_date")
    )


def watch(stream: DataFrame, folder: str) -> None:
    """Take in everything that has landed since the last call, then return.

    ``folder`` keeps the stream's checkpoint and its results, so a later call resumes there.
    """

    def keep(touched: DataFrame, batch_id: int) -> None:
        touched.write.mode("overwrite").parquet(f"{folder}/visits/batch={batch_id}")

    writer = visit_dates(stream).writeStream.outputMode("update").foreachBatch(keep)
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def overdue(spark: SparkSession, folder: str, max_days: int = 365) -> DataFrame:
    """Visits followed by more than ``max_days`` days without another: restaurant_id, last_visit, next_visit, days_without_visit.

    Where no visit followed, days count up to the latest date in any batch's key, so a restaurant
    shows up as soon as a batch lands that is late enough.
    """
    stored = spark.read.schema("restaurant_id string, visits array<date>, key_date date, batch long").parquet(f"{folder}/visits")
    today = stored.agg(F.max("key_date").alias("today"))
    latest = stored.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(F.max_by("visits", "batch").alias("visits"))
    visits = F.array_sort("visits")
    gaps = latest.select(
        "restaurant_id",
        F.inline(F.arrays_zip(visits.alias("last_visit"), F.slice(visits, F.lit(2), F.size("visits")).alias("next_visit"))),
    )
    # ``today`` is one row.
    days = F.datediff(F.coalesce("next_visit", "today"), "last_visit")
    return gaps.join(F.broadcast(today)).withColumn("days_without_visit", days).where(F.col("days_without_visit") > max_days).drop("today")


OVERDUE_RESTAURANTS_SQL = f"""
with visits as (
  select distinct restaurant_id, inspection_date as last_visit from ({cleaning.CLEAN_DATASET_SQL})
  where restaurant_id is not null and inspection_date <> date '{NO_VISIT}'
), today as (
  select max(try_strptime(regexp_extract(landing_key, '(\\d{{8}})_\\d{{6}}', 1), '%Y%m%d'))::date as today from landed_rows
), gaps as (
  select *, lead(last_visit) over (partition by restaurant_id order by last_visit) as next_visit from visits
)
select restaurant_id, last_visit, next_visit, (coalesce(next_visit, today) - last_visit)::int as days_without_visit
from gaps, today where coalesce(next_visit, today) - last_visit > 365
"""
