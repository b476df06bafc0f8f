"""Operators against plain versions of their rules, and rows at the edge. All texts and turns are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimsift.llm import jobs, language_id, piece_lattice, quality_gam, source_mixing, token_frames, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_nearest_codeword_is_found_bit_by_bit():
    rng = np.random.default_rng(1)
    names = list("abcdefg")
    code = language_id.codewords(len(names))
    bits = code.shape[1]
    model = language_id.LanguageModel(names, code, rng.normal(size=(language_id.BUCKETS, bits)), rng.normal(size=bits), rng.random(bits))
    profiles = np.stack([language_id.trigram_profile(rng.bytes(60)) for _ in range(40)])
    best, score, lead = model.predict(profiles)
    for i, profile in enumerate(profiles):
        margins = [sum(p * w for p, w in zip(profile, model.weights[:, b])) + model.bias[b] for b in range(bits)]
        costs = [sum(t * math.log1p(math.exp(-sign * m)) for sign, m, t in zip(word, margins, model.trust)) for word in code]
        odds = sorted((math.exp(-c) / sum(math.exp(-o) for o in costs) for c in costs), reverse=True)
        assert best[i] == costs.index(min(costs))
        assert (score[i], lead[i]) == pytest.approx((odds[0], odds[0] - odds[1]))


def test_repeated_rows_and_empty_tables_get_languages(spark):
    rows = [(i, "abc abd acb " * 9 if i % 2 else "xyz zyx yxz " * 9, "aa" if i % 2 else "xx") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df)
    twice = language_id.add_language(df.unionAll(df), model)
    assert twice.count() == 40 and twice.where("lang_pred != lang").count() == 0
    assert language_id.add_language(df.limit(0), model).collect() == []


def plain_rate(text: str, lexicon: toxicity.Lexicon) -> tuple[float, int]:
    folded = toxicity.fold(text)
    phrases = [" ".join(toxicity.fold(e).split()) for e in lexicon.exceptions]
    harmless = [(m.start(), m.start() + len(p)) for p in phrases for m in re.finditer(f"(?= {p} )", folded)]
    weights = []
    for at in (m.start() for m in re.finditer(" (?=[^ ])", folded)):
        found = [w for entry, w in lexicon.weights.items() if folded.startswith(entry, at + 1)]
        if found and not any(start <= at <= end for start, end in harmless):
            weights.append(max(found))
    return sum(weights) / math.log(math.e + len(text) / 6), len(weights)


def test_automaton_finds_what_a_plain_search_finds():
    rng = random.Random(2)
    lexicon = toxicity.Lexicon({"zog": 0.5, "zogar": 0.9, "bib ": 0.3, "oso": 1.0}, exceptions=("zog bib", "a zogar"))
    words = ["zog", "ZOGARS", "bib", "bibs", "0so", "a", "herzog", "z0g!", "zog-bib", "\n"]
    automaton = lexicon.automaton()
    for text in [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(300)]:
        assert toxicity.toxic_rate(text, automaton) == pytest.approx(plain_rate(text, lexicon))


def test_many_exception_phrases_take_time_in_proportion():
    automaton = toxicity.Lexicon({"zog": 1.0}, exceptions=("zog bib",)).automaton()
    start = time.process_time()
    assert toxicity.toxic_rate("zog bib " * 200_000 + "zog", automaton)[1] == 1
    assert time.process_time() - start < 20


def test_toxicity_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.add_toxicity(none, toxicity.Lexicon({"zog": 1.0})).collect() == []


def test_quality_score_is_a_sum_of_table_entries(spark):
    rng = np.random.default_rng(3)
    x = rng.random((400, 3))
    model = quality_gam.fit(x, (x[:, 0] + x[:, 1] * x[:, 2] > 0.8).astype(float), pairs=2)
    for row, score in zip(x, model.score(x)):
        at = [sum(edge <= value for edge in edges) for edges, value in zip(model.edges, row)]
        total = model.base + sum(t[i] for t, i in zip(model.tables, at)) + sum(t[at[i], at[j]] for (i, j), t in model.pairs.items())
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    untrained = quality_gam.fit(np.zeros((0, len(quality_gam.SIGNALS))), np.zeros(0))
    named = spark.createDataFrame([("some text", "old", 7)], "text string, score string, n long")
    assert quality_gam.add_quality(named, untrained).select("n", "score").first() == (7, 0.5)


def test_mix_takes_the_first_documents_in_hash_order(spark):
    rng = random.Random(4)
    df = spark.createDataFrame([(i, "w " * rng.randint(0, 40), "ab"[i % 2]) for i in range(600)], "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(df, {"source": F.col("source")}, share=0.7, epochs=2, seed=5)
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    order = F.xxhash64(F.lit(5), "doc_id", "text")
    rows = df.select("doc_id", "source", source_mixing.count_words(F.col("text")).alias("n"), F.xxhash64(F.lit(5), F.lit(0), order).alias("place")).collect()
    # Each source is worth half of the budget and holds more than that, so no epoch is whole.
    budget, expected = 0.35 * sum(r["n"] for r in rows), {}
    for source in "ab":
        taken = 0
        for r in sorted((r for r in rows if r["source"] == source), key=lambda r: r["place"] % 2**64):
            if taken >= budget:
                break
            expected[r["doc_id"]] = 1
            taken += r["n"]
    assert got == expected


def test_digests_of_formatted_conversations(spark):
    said = {1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("user", None), ("assistant", "é\U0001f600")],
            2: [("assistant", r"long \text </s> " * 50_000)], 3: [("user", "")]}
    df = spark.createDataFrame([(c, i, *turn) for c, turns in said.items() for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in jobs.formatted_conversations(spark, df).collect()}
    for conv, turns in said.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[conv][1:5] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_tokens_of_very_long_texts_and_of_no_text(spark, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as source:
        tokenizer = source.read()
    long = " ".join(random.Random(5).choices(["word", "don't", "12,5", "é", "\n\n", "Über"], k=600_000))
    df = spark.createDataFrame([(1, long), (2, "end")], "doc_id long, text string")
    files = token_frames.write_tokens(df, f"file://{tmp_path}/long", tokenizer)
    got = sorted(token_frames.read_tokens(spark, f"file://{tmp_path}/long", files).collect(), key=lambda r: r["start"])
    assert len(long) > 2_000_000
    assert np.frombuffer(got[0]["ids"], "<u4").tolist() == [*Tokenizer.from_str(tokenizer).encode(long, add_special_tokens=False).ids, 0]
    assert got[1]["start"] == got[0]["n_tokens"]
    files = token_frames.write_tokens(df.limit(0), f"file://{tmp_path}/none", tokenizer)
    assert token_frames.read_tokens(spark, f"file://{tmp_path}/none", files).collect() == []


def test_no_documents_give_no_pieces(spark, vocabularies, tmp_path):
    none = spark.createDataFrame([], DOCUMENTS)
    model = piece_lattice.load_model(os.path.join(vocabularies, "piece_bpe_32k.model"))
    assert piece_lattice.add_pieces(none, model, n=3).collect() == []
    none.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
