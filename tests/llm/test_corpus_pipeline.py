"""The stages of the corpus pipeline, one after another, over made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_one_clean_copy(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(40)]
    rows = [(i, t, "en" if i % 2 else "fr", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0].upper(), "fr", "web", 1), (101, texts[1], None, None, None), (102, "same words " * 200, "en", "web", 1), (103, None, "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"] for r in docs.collect()})
    # Junk goes first. The upper-case copy is shouting to the rules, the exact one goes as a near duplicate.
    assert kept == [{*range(40), 101}, {*range(40), 101}, {*range(40)}]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result.columns and result.where("not exact").count() == 0
    assert {r["doc_id"] for r in result.select("doc_id").collect()} <= set(range(40))


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(4)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(100))

    # Made-up languages with their own letters; the last text is in neither and has no label.
    rows = [(i, text("abcdef" if i % 2 else "ghijkl"), "en" if i % 2 else "fr") for i in range(60)] + [(60, text("uvwxyz"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.language_stage(spark, docs, "").collect()} == {*range(60)}


def test_pieces_come_with_runner_ups(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "several words can be cut in many ways", "en", "web")], "doc_id long, text string, lang string, source string")
    assert len(corpus_pipeline.pieces_stage(spark, docs, "").first()["runner_ups"]) == 2


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    # Made-up texts: a and b share id 5, and b has an earlier copy; c has no id; d occurs in two equal rows.
    a, b, c, d = (" ".join(str(rng.randint(0, 10**6)) for _ in range(80)) for _ in range(4))
    rows = [(5, a), (5, b), (3, b), (9, a), (None, c), (None, c), (None, b), (7, d), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, a), (3, b), (None, c), (7, d)], key=str)
    assert corpus_pipeline.near_duplicate_stage(spark, docs.limit(0), "").collect() == []
