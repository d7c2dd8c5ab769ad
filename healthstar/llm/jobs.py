"""Ready-to-run jobs: each applies one operator to the tables of a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar.llm import (
    byte_bpe,
    centroids,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    quality_rules,
    sharding,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    token_alignment,
)
from healthstar.session import ship_package
from healthstar.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of the token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_texts(_texts(spark, tables_dir), vocabulary_path(), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in 13-word windows of earlier documents, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_texts(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in 400-byte strings found anywhere else, and a digest of the rest."""
    kept = suffix_dedup.remove_repeated_bytes(_texts(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels of three quarters of them.

    ``held_out`` marks the other quarter, on whose labels the prediction can be tested.
    """
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's text that they hold."""
    found = decontamination.find_leaks(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its measures for the quality rules and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge(docs, language="lang").drop("text", "lang")


SHARDS = 40


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    dealt = sharding.assign(sized, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near copies."""
    groups = simhash_dedup.near_duplicate_groups(_texts(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    texts = html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, equal but for white space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_repeats(docs, keep_text=False)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's cluster and distance, with a digest of the cluster's centroid."""
    ship_package(spark)
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how its tokens under a byte-level and a SentencePiece vocabulary align."""
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    return token_alignment.align_tokens(_texts(spark, tables_dir), *paths, digest=True)
