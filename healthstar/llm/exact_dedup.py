"""Find texts that are equal but for white space, and keep one row of each group.

Two passes over digests of the texts decide which rows must meet. The first pass has every
digest mark its cells of a Bloom filter and keeps the cells marked more than once. The second pass
tests each digest against these cells: one with a cell that nobody else marked is unique, and
its row goes straight to the result. Only the others are shuffled, by digest, to be compared.

The cells that are kept are broadcast as bitmaps of ``FILTER_BITS`` at most. Beyond the number of
rows that this suits, more unique rows are shuffled needlessly; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthstar.session import written

# Runs of space and the control characters tab to carriage return count as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

CELLS = 2
BITS_PER_ROW = 16
BITMAP_BITS = 1 << 15
FILTER_BITS = 1 << 28

# Groups with more than one in so many of all rows are looked up, as there are always fewer of them than this.
LARGE_GROUPS = 50_000

ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8 with each run of white space as one space; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256))


def _places(digest: Column) -> list[Column]:
    """Where a digest marks its bitmap."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BITMAP_BITS)) for i in range(CELLS)]


def repeated_cells(rows: DataFrame, bitmaps: int) -> DataFrame:
    """The cells that several rows marked, as rows (bitmap, bits); ``rows`` has a column ``digest``."""
    bitmap = F.pmod(F.xxhash64("digest"), F.lit(bitmaps)).alias("bitmap")
    marks = rows.select(bitmap, F.explode(F.array_distinct(F.array(*_places(F.col("digest"))))).alias("place"))
    twice = marks.groupBy("bitmap", "place").count().where("count > 1")
    return twice.groupBy("bitmap").agg(F.bitmap_construct_agg("place").alias("bits"))


def may_repeat(digest: Column, bits: Column) -> Column:
    """Whether all cells of a digest are set in its bitmap; never false for a digest that occurs twice."""

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (place % 8).cast("int")) == 1

    every = is_set(_places(digest)[0])
    for place in _places(digest)[1:]:
        every &= is_set(place)
    return F.coalesce(every, F.lit(False))


def mark_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Of equal texts the row with the smallest id stays (a null id counts as the largest; of rows that
    repeat an id and a text, one stays). Adds ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``; columns of these names are replaced, all others are
    kept whatever their names. The rows are written once on the way; without ``keep_text`` their texts
    are left out, there and in the result.
    """
    spark = docs.sparkSession
    given = [c for c in docs.columns if c not in ADDED and (keep_text or c != text)]
    rows = written(
        spark,
        docs.select(
            F.struct(*(docs[f"`{c}`"] for c in given)).alias("given"),
            docs[f"`{doc_id}`"].alias("id"),
            text_digest(docs[f"`{text}`"]).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    count = rows.count()
    bitmaps = min(FILTER_BITS, BITS_PER_ROW * count) // BITMAP_BITS + 1
    cells = F.broadcast(repeated_cells(rows, bitmaps))
    tested = rows.withColumn("bitmap", F.pmod(F.xxhash64("digest"), F.lit(bitmaps))).join(cells, "bitmap", "left")
    tested = tested.withColumn("open", may_repeat(F.col("digest"), F.col("bits"))).drop("bitmap", "bits")

    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    groups = tested.where("open").groupBy("digest").agg(first, F.count("*").alias("size")).where("size > 1")
    groups = written(spark, groups, "equal-texts")
    large = F.col("size") * LARGE_GROUPS > count
    looked_up = tested.join(F.broadcast(groups.where(large)), "digest", "left")
    settled = looked_up.where(~F.col("open") | F.col("size").isNotNull())
    others = looked_up.where(F.col("open") & F.col("size").isNull()).drop("first", "size")
    marked = settled.unionByName(others.join(groups.where(~large), "digest", "left"))

    alone = F.col("size").isNull()
    return marked.select(
        *(F.col("given")[c].alias(c) for c in given),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
