"""The stages of the corpus pipeline on a few built documents."""

from __future__ import annotations

import base64
import os
import random

import corpus_pipeline
import numpy as np
import pytest
from builders import write_tables
from pyspark.sql import functions as F

COMMON = "the of and to in is that it was for on are with as be at by this from".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    """Made-up running text with as many short common words as real text has."""
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON) if draw.random() < 0.4 else f"word{draw.randrange(10**6)}" for _ in range(words))


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokenizers")
    lines = [f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)]
    (folder / "byte_bpe_multi_50k.tiktoken").write_text("".join(lines))
    before = os.environ.get("TOKENIZER_DIR")
    os.environ["TOKENIZER_DIR"] = str(folder)
    yield
    if before is None:
        del os.environ["TOKENIZER_DIR"]
    else:
        os.environ["TOKENIZER_DIR"] = before


def test_stages_keep_clean_documents_and_take_out_the_rest(spark, ranks):
    question = prose(99, 20)
    passage = prose(98, 80)
    texts = {
        1: prose(1),
        2: prose(2, 400) + " " + passage,
        3: prose(3, 400) + " " + passage,
        4: prose(1),
        5: "too short",
        6: prose(6) + " " + question,
        7: None,
        8: "",
    }
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()] + [(1, texts[1], "en", None, 0), (None, prose(11), None, None, None)]
    folder = write_tables(spark, {"documents": (rows, DOCUMENTS), "benchmark": ([(1, question)], "item_id long, text string")})
    found = corpus_pipeline.run(spark, folder).collect()
    decoded = {r.doc_id: bytes(np.frombuffer(r.token_ids, "<u4").astype(np.uint8)).decode() for r in found}
    assert sorted(decoded, key=str) == [1, 2, 3, None]
    assert len(found) == 4
    assert decoded[1] == texts[1]
    assert decoded[2] == texts[2]
    assert decoded[3].strip() == texts[3].removesuffix(passage).strip()


def test_passages_of_over_fifty_short_words_stay_in_one_document(spark):
    draw = random.Random(5)
    passage = "\n".join(" ".join(f"w{draw.randrange(1000)}" for _ in range(17)) for _ in range(3))
    texts = {i: (f"{prose(i)} end{i}", f"{i}begin {prose(i + 100)}") for i in range(5, 25)}
    docs = spark.createDataFrame([(i, f"{a}\n\n{passage}\n\n{b}") for i, (a, b) in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 300
    assert found == {i: f"{a}\n\n{passage}\n\n{b}" if i == 5 else f"{a}\n{b}" for i, (a, b) in texts.items()}


def test_encoding_stops_where_ids_do_not_decode_to_the_text(spark, ranks, monkeypatch):
    docs = spark.createDataFrame([(1, prose(1)), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.encode(spark, docs, "").count() == 2
    encode_texts = corpus_pipeline.byte_bpe.encode_texts

    def damaged(*given, **options):
        return encode_texts(*given, **options).withColumn("decoded", F.lit(b"another text"))

    monkeypatch.setattr(corpus_pipeline.byte_bpe, "encode_texts", damaged)
    with pytest.raises(Exception, match="don't decode"):
        corpus_pipeline.encode(spark, docs, "").collect()


def test_every_stage_but_the_last_keeps_the_columns(spark, ranks):
    folder = write_tables(spark, {"documents": ([(1, prose(1), "en", "web", len(prose(1)))], DOCUMENTS), "benchmark": ([], "item_id long, text string")})
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 as row", "'mine' as kept", "2.5 as leaks")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).collect() == docs.collect()
        assert stage(spark, docs.where("false"), folder).count() == 0
