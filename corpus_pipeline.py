"""Turn raw documents into token ids: filter, de-duplicate, cut repeats, take out benchmark leaks, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns documents
with the same columns; the last one adds the token ids. Between two steps the documents are
written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar.llm import byte_bpe, decontamination, jobs, quality_rules, simhash_dedup, suffix_dedup
from healthstar.llm.repeats import with_row_keys
from healthstar.session import ship_package, written
from healthstar.sources.tables import read_table


# Passages of over 50 words have at least this many bytes, but for texts of very short words.
PASSAGE_BYTES = 240


def packed(docs: DataFrame) -> DataFrame:
    """The id, the text and one column with all others, so that no operator's own columns clash with them."""
    others = [docs[f"`{c}`"] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("given"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c in ("doc_id", "text") else F.col("given")[c].alias(c) for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that break no quality rule."""
    language = "given.lang" if "lang" in docs.columns else None
    return unpacked(quality_rules.judge(packed(docs), language=language).where("kept"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies; of repeated rows one."""
    ship_package(spark)
    first = simhash_dedup.near_duplicate_groups(docs).where("first").select("doc", "row")
    kept = with_row_keys(packed(docs)).join(first, ["doc", "row"], "left_semi")
    return unpacked(kept.dropDuplicates(["doc", "row"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds; those of which nothing is left go."""
    ship_package(spark)
    cut = suffix_dedup.remove_repeated_bytes(packed(docs), whole_words=True, length=PASSAGE_BYTES, keep_first=True)
    left = cut.withColumn("text", F.col("kept").cast("string")).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("given", F.col("given").withField("n_chars", F.length("text").cast("long")))
    return unpacked(left, docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that hold no benchmark item."""
    ship_package(spark)
    found = decontamination.find_leaks(packed(docs), read_table(spark, tables_dir, "benchmark"))
    return unpacked(found.where(F.size("leaks") == 0), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids in place of its text; fails if they don't decode to the same text."""
    ship_package(spark)
    encoded = byte_bpe.encode_texts(docs, jobs.vocabulary_path(), decode=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    wrong = F.raise_error(F.lit("token ids don't decode to the text they stand for"))
    return encoded.withColumn("token_ids", F.when(same, F.col("token_ids")).otherwise(wrong)).drop("text", "decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
