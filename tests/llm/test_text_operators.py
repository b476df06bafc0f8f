"""Text operators against plain versions, held-out rows and exact round trips. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimsift.llm import language_id, quality_gam, quality_rules, toxicity
from claimsift.llm.text_signals import TextSignals

ODD = [None, "", " \n\t", "a", "a b c a b c", "x " * 5000, "é è\x85ü\xa0ß", "one\ntwo\none\n \n\none", "# $ * | < > & % !", "日本語 テキスト",
       "z" * 200_000]


def plain_counts(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_versions():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab \n#é") for _ in range(rng.randint(0, 80))) for _ in range(300)]
    for text in texts:
        signals = TextSignals(None if text is None else text.encode())
        assert tuple(getattr(signals, c) for c in quality_rules.COUNTS) == plain_counts(text)


def prose(rng, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_rules_in_any_order_give_one_verdict(spark):
    rng = random.Random(2)
    good = [prose(rng, 80) for _ in range(20)]
    bad = [prose(rng, 20), "same words again " * 40, prose(rng, 80).replace(" ", " ### "), prose(rng, 80).upper(), prose(rng, 80).replace(" ", "!! ")]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + bad + ODD)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(df).collect()}
    turned = quality_rules.apply_rules(df, more=quality_rules.MORE_RULES[::-1]).collect()
    assert [r["kept"] for r in sorted(turned, key=lambda r: r["doc_id"])] == [got[i]["kept"] for i in range(len(got))]
    assert {i for i, r in got.items() if r["kept"]} == set(range(20))
    for i, text in enumerate(good + bad + ODD):
        n, _, _, _, repeated = plain_counts(text)
        assert got[i]["base_failed"] == (n < 50 or 2 * repeated > n)
    assert quality_rules.apply_rules(df.limit(0)).collect() == []


def test_language_on_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx", "dd": "äöüßabcd", "ee": "éèçêijkl", "ff": "жзиклмно"}
    rows = [(i, prose(rng, 60, letters), lang) for i, (lang, letters) in enumerate(list(kinds.items()) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id % 4 != 0"))
    held = language_id.add_language(df.where("doc_id % 4 = 0"), model)
    assert held.where("lang_pred = lang").count() >= 0.98 * held.count()
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD + ["123 !?"])], "score long, text string")
    got = language_id.add_language(odd, model).collect()
    assert [r["lang_pred"] == "und" for r in got] == [not any(map(str.isalpha, r["text"] or "")) for r in got]
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language_id.train(df.limit(0))
    assert {r["lang_pred"] for r in language_id.add_language(df.limit(5), nothing).collect()} == {"und"}


def test_toxicity_learns_folds_and_excepts(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, 60) + (" zorbling " if i % 3 == 0 else " ") + prose(rng, 40), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = df.select("doc_id", "toxic").where("doc_id % 5 != 0")
    lexicon = toxicity.train(df.select("doc_id", "text"), labels)
    held = toxicity.add_toxicity(df.where("doc_id % 5 = 0"), lexicon)
    assert held.where("predicted != toxic").count() == 0
    cases = {"you idiot": 1, "you 1d10t!": 1, "ІDІОТ": 1, "i d i o t": 0, "a trash can": 0, "": 0, None: 0, "455 57": 0}
    got = toxicity.add_toxicity(spark.createDataFrame([(t, v) for t, v in cases.items()], "text string, score int"), lexicon).collect()
    assert {r["text"]: r["predicted"] for r in got} == cases
    untrained = toxicity.train(df.limit(0), labels.limit(0))
    assert toxicity.add_toxicity(spark.createDataFrame([("what an idiot",)], "text string"), untrained).first()["predicted"] == 1


def test_exceptions_end_with_a_word():
    automaton = toxicity.Lexicon({"stupid": 1.0, "trash": 1.0}).automaton()
    texts = {"stupid me!": 0, "stupid men": 1, "what a stupid mess": 1, "two trash cans": 0, "a trash can": 0, "trash cannot talk": 1, "stupid me stupid": 1}
    assert {t: toxicity.toxic_rate(t, automaton)[1] for t in texts} == texts


def test_short_insults_are_learned_as_whole_words(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60) + (" zog " if i % 3 == 0 else " ") + prose(rng, 20), int(i % 3 == 0)) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    automaton = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic")).automaton()
    texts = {"you zog!": 1, "zog": 1, "a zogen": 0, "herzog": 0}
    assert {t: toxicity.toxic_rate(t, automaton)[1] for t in texts} == texts
    automaton = toxicity.Lexicon({"oso ": 1.0}).automaton()
    assert [toxicity.toxic_rate(t, automaton)[1] for t in ("room 050", "you 0s0", "oso")] == [0, 1, 1]


def test_near_copies_do_not_crowd_out_insults(spark):
    rng = random.Random(8)
    long = prose(rng, 6000, "mnopqrstuvw").split()
    rows = [(i, " ".join(long[:i] + ["edited"] + long[i + 1 :]), 1) for i in range(40)]
    rows += [(100 + i, prose(rng, 60) + (" zorbling" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    learned = set(lexicon.weights) - set(toxicity.Lexicon({"".join(toxicity.fold(w).split()): 1.0 for w in toxicity.INSULTS}).weights)
    assert learned == {"zorbiing"}


def test_additive_model_finds_steps_and_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.7) | ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5))).astype(float)
    model = quality_gam.fit(x[:4000], y[:4000])
    assert (1, 2) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93


def test_quality_on_held_out_and_odd_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80) if i % 2 else prose(rng, 80).replace(" ", " %% "), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_gam.train(df.select("doc_id", "text"), df.select("doc_id", "quality").where("doc_id % 5 != 0"))
    held = quality_gam.add_quality(df.where("doc_id % 5 = 0"), model)
    assert held.where("predicted != quality").count() == 0
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert odd.count() == quality_gam.add_quality(odd, model).where(F.col("score").between(0, 1)).count()
    assert quality_gam.add_quality(odd, quality_gam.train(df.limit(0), df.limit(0))).where("score = 0.5").count() == len(ODD)
