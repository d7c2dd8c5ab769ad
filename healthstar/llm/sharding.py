"""Deal rows to shards by a tree of weighted hash draws: regions hold racks, racks hold shards.

Every shard draws a number for a row's key, exponentially distributed with the shard's weight as
its rate, and the least draw wins. A rack's draw is the least of its shards' draws, and a region's
the least of its racks': such a least value is distributed like one draw with the summed weight.
So the row descends to the region, rack and shard with the least draw, each level is hit in
proportion to its weight, and a changed weight only moves rows into or out of its own subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthstar.operators.positions import hash_block, number_rows

SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4


def tree_of(shards: int, weight: float = 1.0) -> list[list[dict[int, float]]]:
    """Regions of racks of equally weighted shards, filled in the order of the shards' numbers."""
    racks = [
        {s: weight for s in range(first, min(first + SHARDS_PER_RACK, shards))} for first in range(0, shards, SHARDS_PER_RACK)
    ]
    return [racks[i : i + RACKS_PER_REGION] for i in range(0, len(racks), RACKS_PER_REGION)]


def _draw(key: Column, shard: int, weight: float) -> Column:
    """An exponential draw from the key and the shard's number alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.struct((-F.ln(uniform) / weight).alias("draw"), F.lit(shard).alias("shard"))


def _least(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Column, tree: list[list[dict[int, float]]]) -> Column:
    """The shard that wins the key. A null key is dealt like any other, always to one shard."""
    regions = [_least([_least([_draw(key, s, w) for s, w in rack.items()]) for rack in region]) for region in tree]
    return _least(regions)["shard"]


def assign(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``, a gapless number from 0 in the shard.

    Rows with the same key share a shard. Slots follow a hash of the key and are numbered block by
    block, so no shard's rows meet in one task. Columns of the added names are replaced.
    """
    dealt = docs.drop("shard", "grown_shard", "slot").withColumns(
        {
            "shard": shard_of(F.col(key), tree_of(shards)),
            "grown_shard": shard_of(F.col(key), tree_of(shards + 1)),
            "_order": F.xxhash64(F.lit("slot"), F.col(key)),
        }
    )
    numbered = number_rows(dealt, ["_order", key], hash_block(F.col("_order")), ["shard"], out="slot")
    return numbered.withColumn("slot", F.col("slot").cast("long") - 1).drop("_order")
