"""Find batches that carry many of the same inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.operators.cleaning import CLEAN_DATASET_SQL, dealt_out
from healthstar.schema import RAW_COLUMNS
from healthstar.session import written


def overlapping_batches(clean: DataFrame, min_share: float = 0.1, lines: int = 0) -> DataFrame:
    """Pairs of batches with at least ``min_share`` of the smaller one's different lines in common.

    ``clean`` holds clean lines with their ``landing_key``. Columns: first_key, second_key, common_lines, share.
    Lines that the same batches hold are counted together first, so pairs are made once for each
    such set of batches and not for every line. A set of two batches that share a million lines is one row.
    ``lines`` tells about how many lines there are, so that many of them are compared in more tasks and not in larger ones.
    """
    holders = dealt_out(clean, lines, RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.sort_array(F.collect_set("landing_key")).alias("keys"))
    sets = written(clean.sparkSession, holders.groupBy("keys").agg(F.count(F.lit(1)).alias("lines")), "batch-sets")
    sizes = sets.select(F.explode("keys").alias("key"), "lines").groupBy("key").agg(F.sum("lines").alias("size"))
    firsts = sets.where(F.size("keys") > 1).select("lines", "keys", F.posexplode("keys").alias("at", "first_key"))
    later = F.slice("keys", F.col("at") + 2, F.size("keys"))
    pairs = firsts.select("first_key", F.explode(later).alias("second_key"), "lines")
    common = pairs.groupBy("first_key", "second_key").agg(F.sum("lines").alias("common_lines"))
    for side in ("first", "second"):
        common = common.join(sizes.select(F.col("key").alias(f"{side}_key"), F.col("size").alias(f"{side}_size")), f"{side}_key")
    share = F.col("common_lines") / F.least("first_size", "second_size")
    return common.select("first_key", "second_key", "common_lines", share.alias("share")).where(F.col("share") >= min_share)


OVERLAPPING_BATCHES_SQL = f"""
with content as (select distinct on (landing_key, {", ".join(RAW_COLUMNS)}) * exclude (line_no) from ({CLEAN_DATASET_SQL})),
sizes as (select landing_key, count(*) as n from content group by landing_key),
common as (
  select a.landing_key as first_key, b.landing_key as second_key, count(*) as common_lines
  from content a join content b on a.landing_key < b.landing_key
    and {" and ".join(f"a.{c} is not distinct from b.{c}" for c in RAW_COLUMNS)}
  group by all
)
select first_key, second_key, common_lines, common_lines / least(x.n, y.n) as share
from common join sizes x on x.landing_key = first_key join sizes y on y.landing_key = second_key
where common_lines / least(x.n, y.n) >= 0.1
"""
