"""Publishing the six reports as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar.plans.reports import PUBLISHED_REPORTS, six_reports


def publish_reports(spark: SparkSession, facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame, root: str) -> DataFrame:
    """Write each report as its own Parquet table under ``root`` (replacing it).

    Returns one row per report: report_name, rows (rows written, counted from the table).
    """
    reports = six_reports(facts, dim_restaurant, dim_location)
    counts = []
    for name in PUBLISHED_REPORTS:
        path = f"{root.rstrip('/')}/{name}"
        reports[name].write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
