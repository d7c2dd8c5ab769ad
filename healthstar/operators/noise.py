"""Seeded fault injection for testing cleaning jobs at scale.

Each operator dirties a table of raw records (run_id, record_no and the ten raw columns)
the way ingestion dirties fetched data. Draws are keyed hashes of (seed, salt, row key), so a
result does not depend on partitioning or on which executor computes it, and a recomputed
task after an executor loss gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.functions import hash_order, uniform, valid_date
from healthstar.operators.positions import hash_block, number_rows
from healthstar.schema import RAW_COLUMNS

DEFAULT_SEED = 20240601
KEY = ["run_id", "record_no"]

# Blank rates per column (share of values made null, i.e. an empty CSV field).
BLANK_RATES = {"category": 0.05, "zipcode": 0.05, "score": 0.08, "grade": 0.10}

# Output formats of rewritten dates with their weights.
DATE_FORMAT_WEIGHTS = [("yyyy-MM-dd", 0.6), ("dd/MM/yyyy", 0.2), ("MM-dd-yyyy", 0.2)]

_ISO_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})\z"


def inject_case_noise(
    df: DataFrame, column: str = "name", p_lower: float = 0.1, p_upper: float = 0.1, seed: int = DEFAULT_SEED, key: list[str] = KEY
) -> DataFrame:
    """Lower-case ``column`` with probability ``p_lower``, otherwise upper-case it with ``p_upper``."""
    c = F.col(column)
    u1, u2 = uniform(seed, "case-lower", *key), uniform(seed, "case-upper", *key)
    return df.withColumn(column, F.when(u1 < p_lower, F.lower(c)).when(u2 < p_upper, F.upper(c)).otherwise(c))


def inject_blanks(df: DataFrame, rates: dict[str, float] = BLANK_RATES, seed: int = DEFAULT_SEED, key: list[str] = KEY) -> DataFrame:
    """Independently per row and column, replace the value by null with the column's rate."""
    return df.withColumns(
        {c: F.when(uniform(seed, f"blank-{c}", *key) < p, F.lit(None).cast("string")).otherwise(F.col(c)) for c, p in rates.items()}
    )


def rewritable_date(column: str):
    """The date in a text's first 10 characters if they are a valid yyyy-MM-dd date, else null."""
    head = F.substring(F.col(column), 1, 10)
    parts = [F.regexp_extract(head, _ISO_PREFIX, i) for i in (1, 2, 3)]
    return F.when(head.rlike(_ISO_PREFIX), valid_date(*parts))


def inject_date_formats(
    df: DataFrame,
    column: str = "inspection_date",
    weights: list[tuple[str, float]] = DATE_FORMAT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: list[str] = KEY,
) -> DataFrame:
    """Rewrite dates whose first 10 characters are a valid yyyy-MM-dd date in weighted formats.

    Other values, null included, pass through whole.
    """
    d = rewritable_date(column)
    u = uniform(seed, "date-format", *key)
    out, edge = None, 0.0
    for i, (fmt, w) in enumerate(weights):
        edge += w
        formatted = F.date_format(d, fmt)
        if out is None:
            out = F.when(u < edge, formatted)
        elif i == len(weights) - 1:
            out = out.otherwise(formatted)
        else:
            out = out.when(u < edge, formatted)
    return df.withColumn(column, F.when(d.isNotNull(), out).otherwise(F.col(column)))


def inject_duplicates(
    df: DataFrame, copies: int = 400, seed: int = DEFAULT_SEED, group_col: str = "run_id", index_col: str = "record_no"
) -> DataFrame:
    """Add exactly ``copies`` exact copies of rows drawn uniformly with replacement per group.

    ``index_col`` must number each group's rows 1..n. Output adds ``is_copy`` and
    ``copy_no`` (null for originals). A group with no rows gets no copies. The copies are
    made by an equi-join of (group, drawn index) pairs with the rows, never by a sample.
    """
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    draws = sizes.select(group_col, "_n", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy_no"))
    draws = draws.select(
        group_col,
        "copy_no",
        (F.floor(uniform(seed, "duplicate", group_col, "copy_no") * F.col("_n")) + 1).cast(df.schema[index_col].dataType).alias(index_col),
    )
    dup = df.join(draws, [group_col, index_col]).withColumn("is_copy", F.lit(True))
    orig = df.withColumn("is_copy", F.lit(False)).withColumn("copy_no", F.lit(None).cast("int"))
    return orig.unionByName(dup)


def shuffle_rows(
    df: DataFrame, seed: int = DEFAULT_SEED, group_col: str = "run_id", key: list[str] = ("record_no",), out: str = "position"
) -> DataFrame:
    """Add ``out``: a seeded random permutation 1..n of each group's rows.

    The order is a keyed hash, numbered block by block, so a group of any size is spread over
    many tasks. ``key`` must identify a row within its group.
    """
    h = hash_order(seed, "shuffle", group_col, *key)
    d = df.withColumn("_h", h)
    return number_rows(d, ["_h", *key], hash_block(F.col("_h")), [group_col], out=out).drop("_h")


def corrupt_dataset(df: DataFrame, seed: int = DEFAULT_SEED, copies: int = 400) -> DataFrame:
    """Case noise, blanks, date formats, then duplicates and a shuffle, per run.

    Input: run_id, record_no (1..n per run) and the ten raw columns. Output: run_id,
    line_no (position after the shuffle) and the ten columns.
    """
    d = inject_case_noise(df, seed=seed)
    d = inject_blanks(d, seed=seed)
    d = inject_date_formats(d, seed=seed)
    d = inject_duplicates(d, copies=copies, seed=seed)
    d = d.withColumn("_copy", F.coalesce(F.col("copy_no"), F.lit(0)))
    d = shuffle_rows(d, seed=seed, key=["record_no", "_copy"], out="line_no")
    return d.select("run_id", "line_no", *RAW_COLUMNS)
