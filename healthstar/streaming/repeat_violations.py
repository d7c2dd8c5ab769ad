"""Restaurants cited again for the same critical violation, kept up to date while batches land.

The stream keeps, per restaurant and violation, the set of dates it was cited on, so neither the
order of the batches nor a batch that lands twice matters. After each micro-batch the pairs it
touched are written under the micro-batch's number; a micro-batch repeated after a stop replaces
its own files. The current result is each pair's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar.operators import cleaning
from healthstar.plans.audits import NO_VISIT
from healthstar.schema import CRITICAL, MISSING_VIOLATION

PAIR = ["restaurant_id", "violation_description"]


def cited_dates(landed: DataFrame) -> DataFrame:
    """Per restaurant and critical violation, the set of dates on which landed lines cite it."""
    clean = cleaning.clean_values(cleaning.null_tokens(landed), [])
    cited = clean.where(
        F.col("restaurant_id").isNotNull()
        & (F.col("violation_description") != MISSING_VIOLATION)
        & (F.col("critical_flag") == CRITICAL)
        & (F.col("inspection_date") != F.lit(NO_VISIT).cast("date"))
    )
    return cited.groupBy(*PAIR).agg(F.collect_set("inspection_date").alias("dates"))


def watch(stream: DataFrame, folder: str) -> None:
    """Take in everything that has landed since the last call, then return.

    ``folder`` keeps the stream's checkpoint and its results, so a later call resumes there.
    """
    def keep(touched: DataFrame, batch_id: int) -> None:
        touched.write.mode("overwrite").parquet(f"{folder}/cited/batch={batch_id}")

    writer = cited_dates(stream).writeStream.outputMode("update").foreachBatch(keep)
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def repeat_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs cited on two dates or more: restaurant_id, violation_description, dates_cited, first_date, last_date."""
    schema = "restaurant_id string, violation_description string, dates array<date>, batch long"
    cited = spark.read.schema(schema).parquet(f"{folder}/cited")
    latest = cited.groupBy(*PAIR).agg(F.max_by("dates", "batch").alias("dates")).where(F.size("dates") > 1)
    return latest.select(
        *PAIR,
        F.size("dates").cast("long").alias("dates_cited"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    )
