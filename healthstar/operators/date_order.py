"""Tell from a batch's own dates whether it writes the day or the month first.

03/04/2025 is a date either way, so a fixed reading is wrong for batches written in the other order.
But a batch also holds dates that are valid, and not yet to come, in one order only. Each of its lines
votes for the orders that suit it, and the order with more votes holds for the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.functions import day_month_readings, key_time, parse_mixed_dates
from healthstar.operators.cleaning import dedup_rows


def date_orders(lines: DataFrame) -> DataFrame:
    """Per landing key and separator, whether dates are ``day_first``; equal votes leave the month first.

    ``lines`` has the columns landing_key, separator, month_date and day_date. A date votes if it is not
    after the day in the landing key. Votes are counted before the shuffle.
    """
    landed_on = F.to_date(key_time("landing_key"))
    votes = [F.count_if(F.col(c) <= landed_on).alias(c) for c in ("month_date", "day_date")]
    counted = lines.where(F.col("separator").isNotNull()).groupBy("landing_key", "separator").agg(*votes)
    return counted.select("landing_key", "separator", (F.col("day_date") > F.col("month_date")).alias("day_first"))


def recover_misread_dates(landed: DataFrame) -> DataFrame:
    """Every line that cleaning keeps, with its date read in the order its batch is written in.

    Columns: landing_key, line_no, date_text, inspection_date, corrected (the fixed reading of cleaning
    gives another date). A date that isn't valid in the batch's order is read in the other. Dates with the
    year first have one reading only.
    """
    separator, month_date, day_date = day_month_readings("date_text")
    lines = (
        dedup_rows(landed)
        .select("landing_key", "line_no", F.col("inspection_date").alias("date_text"))
        .withColumns({"fixed": parse_mixed_dates("date_text"), "separator": separator, "month_date": month_date, "day_date": day_date})
        .where(F.col("fixed").isNotNull())
    )
    read = F.when(F.col("day_first"), F.coalesce("day_date", "month_date")).otherwise(F.coalesce("month_date", "day_date"))
    date = F.when(F.col("separator").isNull(), F.col("fixed")).otherwise(read)
    return (
        lines.join(date_orders(lines), ["landing_key", "separator"], "left")
        .withColumn("inspection_date", date)
        .select("landing_key", "line_no", "date_text", "inspection_date", (F.col("inspection_date") != F.col("fixed")).alias("corrected"))
    )
