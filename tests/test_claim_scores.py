"""Whole-text scoring, calibrated scores, alert thresholds, linked folds and changed predictions on made-up rows."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimsift.functions.components import connected_components
from claimsift.operators import calibration, folds
from claimsift.plans import claim_scores
from claimsift.sources.streams import folder_stream
from claimsift.sources.tables import read_table
from claimsift.streaming import feed_streams as fs


def _mean_loss(z, t, temperature):
    s = z / temperature
    top = s.max(axis=1)
    return float(np.mean(top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(t)), t]))


def _fit(spark, z, t):
    rows = [(list(map(float, row)), int(c)) for row, c in zip(z, t)]
    return calibration.fit_temperature(spark.createDataFrame(rows, "logits array<double>, target_class long"))


def test_temperature_has_the_least_loss(spark):
    rng = np.random.default_rng(5)
    z = rng.normal(0, 3, (400, 4))
    t = np.where(rng.random(400) < 0.6, z.argmax(axis=1), rng.integers(0, 4, 400))
    found = _fit(spark, z, t)
    near = [_mean_loss(z, t, found * f) for f in (0.999, 1.0, 1.001)]
    assert near[1] < near[0] and near[1] < near[2]
    tried = np.geomspace(0.01, 100, 2000)
    best = tried[np.argmin([_mean_loss(z, t, x) for x in tried])]
    assert found == pytest.approx(best, rel=0.005)
    # Logits times a factor need that factor's temperature more.
    assert _fit(spark, z * 4, t) == pytest.approx(4 * found, rel=1e-5)


def test_temperature_without_a_minimum_inside(spark):
    z = np.array([[3.0, 0.0], [0.0, 2.0]])
    assert _fit(spark, z, [0, 1]) == pytest.approx(0.01)
    assert _fit(spark, z, [1, 0]) == pytest.approx(100)
    assert _fit(spark, z * 0, [0, 1]) == 1.0
    assert _fit(spark, z[:0], []) == 1.0


def test_calibrated_scores_move_to_one_side(spark, small):
    rows = claim_scores.calibrate_claim_scores(spark, small).collect()
    (temperature,) = {r["temperature"] for r in rows}
    side = 1 if temperature < 1 else -1
    assert rows and all(side * (r["calibrated_score"] - r["score"]) >= -1e-12 for r in rows)


def test_alert_threshold_takes_equal_scores_together(spark):
    # Class 1: nine right at 0.9, then one wrong and one right at 0.8. Class 2 is never right. Class 3 has no text.
    rows = [(1, 1, 0.9)] * 9 + [(0, 1, 0.8), (1, 1, 0.8), (0, 1, 0.7), (1, 2, 0.6)]
    df = spark.createDataFrame(rows, "target_class long, label int, score double")
    got = {r["class_id"]: tuple(r)[1:] for r in calibration.alert_thresholds(df, [1, 2, 3], 0.9).collect()}
    assert got[1] == (pytest.approx(0.8), 11, pytest.approx(10 / 11), pytest.approx(10 / 11))
    assert got[2] == (None, 0, None, None) and got[3] == (None, 0, None, None)


EXAMPLES = [
    (1, 10, "Smoke"), (2, 10, "fire"), (3, 11, " FIRE "), (4, 11, None), (5, None, ""), (6, None, " "), (7, None, "x"), (8, 12, "y"), (9, None, "fire"),
]


def test_linked_examples_share_a_group(spark):
    df = spark.createDataFrame(EXAMPLES, "example_id long, claim_id long, text string")
    got = {r["example_id"]: r["group_id"] for r in folds.linked_groups(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 5: 5, 6: 6, 7: 7, 8: 8}
    assert folds.assign_folds(folds.linked_groups(df.limit(0))).count() == 0


def test_folds_keep_groups_whole_and_sizes_close(spark):
    # One group holds a third of all rows.
    groups = spark.range(900).select(F.col("id").alias("example_id"), F.when(F.col("id") < 300, 0).otherwise(F.col("id") - F.col("id") % 3).alias("group_id"))
    rows = folds.assign_folds(groups).collect()
    assert len({(r["group_id"], r["fold"]) for r in rows}) == len({r["group_id"] for r in rows})
    sizes = Counter(r["fold"] for r in rows)
    assert sum(sizes.values()) == 900 and all(0 <= f < 5 and abs(n - 180) <= 300 for f, n in sizes.items())


def test_components_of_a_chain_and_a_crowded_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(5, 5), (None, 3), (7, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 400)}}
    assert len(found) == 341


def test_cross_validation_is_honest_and_accurate(spark, medium):
    rows = claim_scores.cross_validate_classifier(spark, medium).collect()
    labels = Counter(r["label"] for r in rows)
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert len(rows) >= 500 and accuracy >= max(0.75, max(labels.values()) / len(rows) + 0.2)
    assert len({(r["group_id"], r["fold"]) for r in rows}) == len({r["group_id"] for r in rows})
    assert all(0.125 <= r["score"] <= 1 for r in rows)


def test_changes_do_not_depend_on_batches_and_restarts(spark, odd):
    from test_streaming import _land_files, _rows

    from claimsift.plans.scoring import pinned_model

    feed, landing = read_table(spark, odd, "claim_narratives"), tempfile.mkdtemp(prefix="claimsift-feed-")
    model, out = pinned_model(spark, odd), tempfile.mkdtemp(prefix="claimsift-stream-")
    for slices in (range(0, 2), range(2, 5), range(0)):
        _land_files(spark, feed, landing, 5, slices)
        stream = folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1)
        fs._run(fs.start_prediction_changes(stream, model, f"{out}/changes", f"{out}/_checkpoint"))
    got = spark.read.schema(fs.CHANGES).parquet(f"{out}/changes")
    once = fs.stream_prediction_changes(spark, odd)
    assert _rows(got, got.columns) == _rows(once, once.columns) and got.count() > 0


class HeldState:
    """Stands for the state of one group of claims."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_follows_many_claims():
    rng, state, last, got, expected = np.random.default_rng(3), HeldState(), {}, [], []
    start = np.datetime64("2026-01-01", "us")
    for _ in range(6):
        batch = pd.DataFrame({
            "claim": rng.integers(0, 40, 60) + 2**60, "ingest_ts": start + rng.integers(0, 30, 60), "label": rng.integers(0, 3, 60), "score": 0.5,
        }).drop_duplicates(["claim", "ingest_ts"])
        for r in batch.sort_values(["claim", "ingest_ts"]).itertuples():
            before, old = last.get(r.claim, (None, r.label))
            if before is None or r.ingest_ts > before:
                if old != r.label:
                    expected.append((r.claim, r.ingest_ts, before, old, r.label, old == 0))
                last[r.claim] = r.ingest_ts, r.label
        twice = pd.concat([batch, batch]).sample(frac=1, random_state=1)
        for found in fs._changed_labels((0,), iter([twice[:50], twice[50:]]), state):
            got += found[["claim_id", "ingest_ts", "previous_ts", "old_label", "label", "escalated"]].itertuples(index=False, name=None)
    assert len(expected) > 40 and got == expected


def test_claims_without_an_id_are_followed_as_one():
    times = pd.to_datetime(["2026-01-02", None, "2026-01-01"])
    rows = pd.DataFrame({"claim": 0, "ingest_ts": times, "label": [1, 2, 0], "score": 0.5})
    (found,) = fs._changed_labels((fs.NO_CLAIM_ID,), iter([rows]), HeldState())
    assert found["claim_id"].isna().all() and found["label"].tolist() == [1, 2] and found["previous_ts"].tolist() == [times[2], times[0]]
