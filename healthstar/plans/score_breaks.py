"""Find the months in which a cuisine's scores moved to a lastingly different level.

A series of monthly means is cut into segments of constant level. Each segment costs the squared
distances of its months from their average, plus a fixed price, so a further cut has to explain more than
ordinary wavering. The cheapest of all segmentations is found by building up the best ones of the first
1, 2, ... months.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.functions import month_label
from healthstar.plans.audits import NO_VISIT

# The price of a segment in units of ln(months) times the variance of ordinary changes.
SEGMENT_PRICE = 3


def best_segments(means: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest segments (first month, month after the last); of equally cheap ones the fewest."""
    n = len(means)
    wavering = float(np.mean(np.diff(means) ** 2)) / 2 if n > 1 else 0.0
    price = SEGMENT_PRICE * math.log(n) * wavering
    level = means - means.mean()  # keeps the sums of squares small, and so exact enough to tell ties
    total, squares = (np.append(0, np.cumsum(x)) for x in (level, level**2))
    slack = 1e-9 * (squares[-1] + price)
    cost, pieces, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        first = np.arange(end)
        spread = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first)
        costs = cost[:end] + np.maximum(spread, 0) + price
        good = first[costs <= costs.min() + slack]
        begin[end] = good[np.argmin(pieces[good])]
        cost[end], pieces[end] = costs[begin[end]], pieces[begin[end]] + 1
    out, end = [], n
    while end:
        out.append((int(begin[end]), end))
        end = begin[end]
    return out[::-1]


def monthly_means(facts: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Mean score per category and month with scored facts; added up per restaurant before the join."""
    scored = facts.where(F.col("score").isNotNull() & (F.col("inspection_date") != F.lit(NO_VISIT).cast("date")))
    sums = [F.sum("score").alias("scores"), F.count("score").alias("facts")]
    each = scored.groupBy("restaurant_id", month_label("inspection_date").alias("month")).agg(*sums)
    joined = each.join(dim_restaurant.select("restaurant_id", "category"), "restaurant_id")
    return joined.groupBy("category", "month").agg((F.sum("scores") / F.sum("facts")).alias("mean"))


def monthly_score_breaks(facts: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """One row per category and segment of constant level, by time.

    Columns: category, segment_no, first_month, last_month, months (with facts), average_score. Months
    without facts are skipped. A task holds one number per calendar month of a category, never its facts.
    """
    series = monthly_means(facts, dim_restaurant).groupBy("category").agg(F.sort_array(F.collect_list(F.struct("month", "mean"))).alias("series"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for category, months in zip(frame["category"], frame["series"], strict=True):
                means = np.array([m["mean"] for m in months])
                for i, (a, b) in enumerate(best_segments(means), 1):
                    rows.append((category, i, months[a]["month"], months[b - 1]["month"], b - a, float(means[a:b].mean())))
            yield pd.DataFrame(rows, columns=["category", "segment_no", "first_month", "last_month", "months", "average_score"])

    schema = "category string, segment_no int, first_month string, last_month string, months int, average_score double"
    return series.mapInPandas(cut, schema)
