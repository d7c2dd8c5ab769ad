"""Running totals and row positions within groups, without sending a group to one task.

A plain ``sum().over(Window.partitionBy(g).orderBy(o))`` puts every row of a group into one
task, which fails when one group holds a large share of the data. Here rows are first split
into blocks by a coarse key that is monotone in the order (a page number divided by a
constant, the top bits of a hash, a file number). Block totals come from a partial aggregate;
a window over the block totals (one row per block) turns them into block offsets; each row's
running total is its block offset plus a running total within its block. Only a block, never
a whole group, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total_before(
    df: DataFrame,
    order_cols: list[Column | str],
    block: Column,
    group_cols: list[str] = (),
    weight: Column | None = None,
    out: str = "total_before",
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over earlier rows of the same group.

    ``block`` must never decrease along ``order_cols`` within a group. Rows with equal order
    values are ordered arbitrarily between themselves, so make the order total.
    """
    group_cols = list(group_cols)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    d = df.withColumn("_block", block).withColumn("_weight", w)
    blocks = d.groupBy(*group_cols, "_block").agg(F.sum("_weight").alias("_block_total"))
    by_block = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *group_cols, "_block", F.coalesce(F.sum("_block_total").over(by_block), F.lit(0)).alias("_block_offset")
    )
    d = d.join(offsets, [*group_cols, "_block"])
    within = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return d.withColumn(out, F.col("_block_offset") + F.coalesce(F.sum("_weight").over(within), F.lit(0))).drop(
        "_block", "_weight", "_block_offset"
    )


def hash_block(h: Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: a block key monotone in the hash."""
    return F.shiftright(h, 64 - bits)


def number_rows(
    df: DataFrame,
    order_cols: list[Column | str],
    block: Column,
    group_cols: list[str] = (),
    out: str = "position",
) -> DataFrame:
    """Add ``out``: positions 1..n of the rows of each group in the order of ``order_cols``."""
    d = running_total_before(df, order_cols, block, group_cols, out="_before")
    return d.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")
