"""The counted phrase model on made-up texts: both ways to its weights, odd rows and the choice of the sentinel."""

from __future__ import annotations

import pytest

from claimsift.operators import phrase_model

EXAMPLES = [("smoke from the dash", 1), ("smoke and fire", 1), ("paint is dull", 0), ("the paint peels", 0), ("x", None), (None, 1)]
TEXTS = [(1, "smoke from the hood"), (2, "dull paint"), (3, None), (4, ""), (5, "unknown words only"), (6, "smoke " * 3000)]


def scored(spark, **options) -> dict:
    model = phrase_model.count_model(spark.createDataFrame(EXAMPLES, "text string, target_class long"))
    df = spark.createDataFrame(TEXTS, "id long, text string")
    return {r["id"]: (r["label"], r["score"]) for r in phrase_model.score_texts(df, model, ["id"], "text", **options).collect()}


def test_rows_without_known_words_get_the_prior_and_nulls_the_sentinel(spark):
    got = scored(spark, sentinel=-1)
    assert [got[i][0] for i in sorted(got)] == [1, 0, -1, 0, 0, 1]
    assert got[3] == (-1, 0.0) and got[4] == got[5] == (0, 0.5)


def test_scores_do_not_depend_on_which_features_are_sent(spark, monkeypatch):
    usual = scored(spark)
    monkeypatch.setattr(phrase_model, "MOST_SENT", 1)
    monkeypatch.setattr(phrase_model, "SHOWN", 1)
    assert scored(spark) == usual


def test_sentinel_must_not_be_a_class(spark):
    with pytest.raises(phrase_model.SentinelIsClass):
        scored(spark, sentinel=1)


def test_model_without_examples(spark):
    model = phrase_model.count_model(spark.createDataFrame([], "text string, target_class long"))
    got = phrase_model.score_texts(spark.createDataFrame(TEXTS[:2], "id long, text string"), model, ["id"], "text").collect()
    assert {(r["label"], r["score"]) for r in got} == {(99, 0.0)}


def test_models_of_all_folds_are_counted_at_once(spark, monkeypatch):
    # Class 2 is only in fold 1, and fold 2 has no usable row.
    rows = [(*e, i % 2) for i, e in enumerate(EXAMPLES)] + [("only here", 2, 1), (None, 0, 2)]
    df = spark.createDataFrame(rows, "text string, target_class long, fold int")
    alone = [phrase_model.count_model(df.where(df["fold"] != f)) for f in range(3)]
    counted, split = [], phrase_model._features
    monkeypatch.setattr(phrase_model, "_features", lambda *a: counted.append(a) or split(*a))
    together = phrase_model.count_fold_models(df, 3)
    assert len(counted) == 1
    for a, b in zip(alone, together, strict=True):
        assert (a.classes, a.biases, sorted(a.weights.collect())) == (b.classes, b.biases, sorted(b.weights.collect()))
