"""Text measures against plain Python, and the laws of the shard tree."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from text_rows import frame, invented_words, odd_rows

from healthstar.llm import quality_rules, sharding

PROSE = "the old house of the town is on a hill and it was built with stones that came from the river "
TEXTS = [
    PROSE + " ".join(invented_words(1, 60)) + " the and of it is to in that was for",
    "a b c a b c a b c",
    "one two three one two three four",
    "x y\nx y\n\n \nx y\r\nx y",
    "# $ % & | < > * ** no",
    " ".join(invented_words(2, 400, 6)),
    " ".join(invented_words(3, 49)),
    " ".join(invented_words(4, 50)),
    " ".join(invented_words(5, 3000)),
    "  non breaking\x1cspaces\x85stay in words",
    "same " * 200,
]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_measures_equal_plain_python(spark):
    rows = list(enumerate(TEXTS)) + odd_rows()
    judged = quality_rules.judge(frame(spark, rows))
    found = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged.collect()
    )
    assert found == Counter((i, *measures(t)) for i, t in rows)
    assert judged.where("kept and base_failed").count() == 0
    assert [r.doc_id for r in judged.where("kept").select("doc_id").collect()] == [0]


def test_stop_words_count_in_any_case_and_only_where_the_language_has_them(spark):
    rare = invented_words(6, 90)
    spanish = " ".join(["«Los", "De,", "LA", "(el", "con.", "Una", "¿Por", "y;", "Las", "en:", *rare])
    rows = [(1, spanish, "es"), (2, " ".join(rare), "fi"), (3, " ".join(rare), "en"), (4, " ".join(rare), None), (5, "too short", "fi")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language="lang")
    assert sorted(r.doc_id for r in judged.where("kept").collect()) == [1, 2]


def test_a_filter_on_the_verdict_keeps_the_measures_below_it(spark):
    plan = quality_rules.judge(frame(spark, [(0, TEXTS[0])])).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")


@pytest.fixture(scope="module")
def dealt(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    odd = spark.createDataFrame([(None, "x"), (None, "x"), (7, "x")], "doc_id long, shard string")
    return sharding.assign(docs.unionByName(odd), 12).cache()


def test_slots_are_gapless_and_keys_stay_together(dealt):
    per_shard = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot"), F.max("slot")).collect()
    assert sorted(r.shard for r in per_shard) == list(range(12))
    assert all((r.n, r[3], r[4]) == (r.d, 0, r.n - 1) for r in per_shard)
    assert dealt.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_a_further_shard_only_takes_rows_into_itself(dealt):
    moved = dealt.where("shard != grown_shard")
    assert [r.grown_shard for r in moved.select("grown_shard").distinct().collect()] == [12]
    assert 0.06 < moved.count() / dealt.count() < 0.095


def test_a_changed_weight_moves_rows_only_into_its_own_shard(spark):
    before = sharding.tree_of(12)
    after = [[dict(rack) for rack in region] for region in before]
    after[0][1][7] = 2.0
    keys = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), before).alias("old"), sharding.shard_of(F.col("id"), after).alias("new")
    )
    moved = keys.where("old != new").groupBy("new").count().collect()
    assert [r.new for r in moved] == [7]
    assert 0.13 < keys.where("new = 7").count() / 20_000 < 0.18


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [(1, "a")]).where("false")
    assert quality_rules.judge(empty).count() == 0
    assert sharding.assign(empty, 5).count() == 0
