"""Approximate queries against exact counts, BPE encoding, and the trainer."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from claimsift.sources.tables import read_table


def test_one_shard_epoch_equals_plain_numpy_loop(spark):
    from claimsift.operators.train import LinearParams, TrainSettings, adamw_shard_pass, train_epoch
    from claimsift.operators.prepare import seeded_hash

    rng = np.random.default_rng(0)
    # Made-up id sequences and labels.
    rows = [(i, int(rng.integers(0, 3)), [0, *map(int, rng.integers(4, 30, size=int(rng.integers(0, 8)))), 2])
            for i in range(50)]
    df = spark.createDataFrame(rows, "example_id long, label long, seq array<int>")
    s = TrainSettings(num_classes=3, vocab_size=30, batch_size=8, dropout=0.2, shards=1)
    out = train_epoch(spark, df, LinearParams.zeros(30, 3), s, epoch=0)
    keys = {r["example_id"]: r["k"] for r in df.select("example_id", seeded_hash(s.seed, 0, F.col("example_id")).alias("k")).collect()}
    ordered = sorted(rows, key=lambda r: (keys[r[0]], r[0]))
    p = LinearParams.zeros(30, 3)
    ref = adamw_shard_pass(p, [([r[2] for r in ordered], [r[1] for r in ordered])], s, (s.seed, 0, 0))
    np.testing.assert_allclose(out.params.w, p.w, rtol=1e-12, atol=1e-15)
    np.testing.assert_allclose(out.params.b, p.b, rtol=1e-12, atol=1e-15)
    assert out.train_loss == pytest.approx(ref["loss_sum"] / ref["n_batches"])


def test_epoch_averages_the_shards_by_their_rows(spark):
    from claimsift.operators.prepare import seeded_hash
    from claimsift.operators.train import LinearParams, TrainSettings, adamw_shard_pass, train_epoch

    rng = np.random.default_rng(1)
    # Made-up id sequences and labels.
    rows = [(i, int(rng.integers(0, 3)), [0, *map(int, rng.integers(4, 30, size=5)), 2]) for i in range(90)]
    df = spark.createDataFrame(rows, "example_id long, label long, seq array<int>")
    s = TrainSettings(num_classes=3, vocab_size=30, batch_size=8, shards=3)
    out = train_epoch(spark, df.repartition(5), LinearParams.zeros(30, 3), s, epoch=2)
    keyed = df.select(
        "*", seeded_hash(s.seed, 2, F.col("example_id")).alias("k"),
        F.expr(f"pmod(xxhash64({s.seed}, example_id), 3)").alias("shard"),
    ).collect()
    total, parts = 0, []
    for shard in range(3):
        own = sorted((r for r in keyed if r["shard"] == shard), key=lambda r: (r["k"], r["example_id"]))
        p = LinearParams.zeros(30, 3)
        adamw_shard_pass(p, [([r["seq"] for r in own], [r["label"] for r in own])], s, (s.seed, 2, shard))
        total = total + len(own) * p.w
        parts.append(len(own))
    assert min(parts) > 0 and [r[1] for r in out.shards] == parts
    np.testing.assert_allclose(out.params.w, total / 90, rtol=1e-12, atol=1e-15)


def test_sparse_features_equal_a_plain_count():
    from claimsift.operators.train import features

    rows, ids, values = features([[1, 1, 2], [], [9, -1], [3]], 5)
    assert list(zip(rows, ids)) == [(0, 1), (0, 2), (3, 3)]
    np.testing.assert_allclose(values, [2 / 5**0.5, 1 / 5**0.5, 1.0])


def test_fit_classifier_beats_majority_and_repeats(spark, medium):
    from claimsift.plans.training import fit_classifier

    a = fit_classifier(spark, medium).persist()
    test = a.filter("split = 'test'")
    n = test.count()
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert n >= 100 and acc >= 0.75 and acc >= majority + 0.2
    assert a.agg(F.min("score"), F.max("score")).first()[0] >= 1 / 8
    b = fit_classifier(spark, medium)
    cols = ["example_id", "split", "label", "prediction", "score"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_fitted_model_saves_loads_and_scores_like_training(spark, small):
    import tempfile

    from claimsift.operators import prepare as prep
    from claimsift.operators.fitting import fit_linear
    from claimsift.operators.registry import load_model, save_model
    from claimsift.operators.train import TrainSettings
    from claimsift.plans.training import fitted_model

    labelled, vocab = read_table(spark, small, "labelled_claims"), read_table(spark, small, "vocabulary")
    prepared = prep.prepare_training_examples(labelled, vocab)
    size = int(vocab.agg(F.max("token_id")).first()[0]) + 1
    settings = TrainSettings(num_classes=prep.require_valid_classes(labelled), vocab_size=size)
    fit = fit_linear(spark, prepared.examples, settings, max_epochs=3, patience=2)
    losses = [v for k, _, v in fit.history if k == "train_loss"]
    assert losses[-1] < losses[0]
    registry = tempfile.mkdtemp(prefix="claimsift-registry-")
    uri = "models:/trained/1"
    save_model(spark, fitted_model(spark, fit.params, settings, vocab, uri), registry, "trained", 1)
    loaded = load_model(spark, registry, uri)
    assert loaded.settings.features == "l2_counts"
    expected = {r["example_id"]: (r["prediction"], r["score"]) for r in fit.test_pairs.collect()}
    examples = prep.usable_examples(labelled)
    arrow = examples.select("example_id", loaded.predict_text(spark)(F.col("text")).alias("p")).collect()
    jvm = {r["example_id"]: r["logits"] for r in loaded.logits(examples, ["example_id"], "text").collect()}
    for r in arrow:
        if r["example_id"] in expected:
            label, score = expected[r["example_id"]]
            assert r["p"]["label"] == label and r["p"]["score"] == pytest.approx(score, rel=1e-9)
            z = np.asarray(jvm[r["example_id"]])
            assert int(z.argmax()) == label
            assert 1.0 / np.exp(z - z.max()).sum() == pytest.approx(score, rel=1e-9)


def test_estimator_in_a_pipeline_fits_transforms_and_saves(spark, medium):
    import tempfile

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer

    from claimsift.operators import prepare as prep
    from claimsift.operators.estimator import HazardClassifier
    from claimsift.operators.registry import load_model

    labelled = read_table(spark, medium, "labelled_claims")
    vocab = read_table(spark, medium, "vocabulary")
    rows = prep.usable_examples(labelled).select("example_id", "text", "target_class")
    clean = SQLTransformer(statement="SELECT example_id, text, target_class FROM __THIS__")
    clf = HazardClassifier(vocabulary=vocab, maxEpochs=6, predictionCol="hazard", scoreCol="p")
    model = Pipeline(stages=[clean, clf]).fit(rows)
    fitted = model.stages[-1]
    assert [k for k, _, _ in fitted.history].count("val_loss") <= 6
    split = prep.split_train_val_test(rows).select("example_id", "split")
    scored = model.transform(rows).join(split, "example_id").filter("split = 'test'")
    acc = scored.agg(F.avg((F.col("hazard") == F.col("target_class")).cast("double"))).first()[0]
    assert acc >= 0.75
    registry = tempfile.mkdtemp(prefix="claimsift-registry-")
    summary = fitted.save(registry, "hazard_type_classifier").first()
    loaded = load_model(spark, registry, summary["model_uri"])
    again = rows.select("example_id", loaded.predict_text(spark)(F.col("text")).alias("q"))
    mine = model.transform(rows).select("example_id", "hazard", "p")
    pairs = mine.join(again, "example_id").collect()
    assert all(r["hazard"] == r["q"]["label"] and r["p"] == pytest.approx(r["q"]["score"]) for r in pairs)
