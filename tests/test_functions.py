"""Hand-sized cases for the column functions and small operators."""

from __future__ import annotations

import datetime as d
import math

import pytest
from pyspark.sql import functions as F

from claimsift.functions import scoring
from claimsift.functions.distributed import bounded_broadcast, global_rank
from claimsift.functions.text import is_blank, normalized_text, word_tokens
from claimsift.operators import metrics, prepare


def test_softmax_argmax_and_loss_cases(spark):
    cases = [
        ([2.0, 1.0, 0.0], 0, 0, 0.665241, 0.407606),
        ([0.0, 0.0, 0.0], 2, 0, 0.333333, 1.098612),
        ([1000.0, 1001.0, 999.0], 0, 1, 0.665241, 1.407606),
        ([-1.0, 3.0, 3.0], 1, 1, 0.495463, 0.702263),
    ]
    df = spark.createDataFrame([(z, t) for z, t, *_ in cases], "z array<double>, t long")
    out = df.select(
        scoring.argmax_class("z").alias("label"),
        scoring.top_probability("z").alias("score"),
        scoring.cross_entropy("z", "t").alias("loss"),
        F.aggregate(scoring.probabilities("z"), F.lit(0.0), lambda a, x: a + x).alias("total"),
    ).collect()
    for row, (_, _, label, score, loss) in zip(out, cases):
        assert row["label"] == label
        assert row["score"] == pytest.approx(score, abs=1e-6)
        assert row["loss"] == pytest.approx(loss, abs=1e-6)
        assert row["total"] == pytest.approx(1.0, abs=1e-12)


def test_parse_label_examples(spark):
    cases = {
        "LABEL_3": 3, " LABEL_3 ": 3, "3": 3, "LABEL_12": 12, "+4": 4,
        "NEGATIVE": None, "LABEL_": None, "LABEL_3.0": None, "label_2": None, "LABEL_x": None,
        "99999999999": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", scoring.parse_label("s").alias("v")).collect()}
    assert got == cases


def test_round_score_half_up(spark):
    df = spark.createDataFrame([(0.0625,), (0.5,), (0.1234,), (0.9996,)], "s double")
    got = [r[0] for r in df.select(scoring.round_score("s")).collect()]
    assert got == pytest.approx([0.063, 0.5, 0.123, 1.0], abs=1e-7)


def test_word_tokens_keep_unicode_spaces_and_case(spark):
    # Made-up narrative with a no-break space, a zero-width space, tabs and CR LF.
    text = "  Brake\tPEDAL soft\r\nsmoke​smell  \x0b\x0c end "
    df = spark.createDataFrame([(text,), ("",), ("   \t",), (None,)], "t string")
    rows = df.select(word_tokens("t").alias("w"), is_blank("t").alias("b"), normalized_text("t").alias("n")).collect()
    assert rows[0]["w"] == ["Brake", "PEDAL soft", "smoke​smell", "end"]
    assert rows[1]["w"] == [] and rows[2]["w"] == [] and rows[3]["w"] is None
    assert [r["b"] for r in rows] == [False, True, True, None]
    assert rows[0]["n"] == "brake pedal soft smoke​smell end"


def test_pad_and_mask_cases(spark):
    cases = [
        ([], [0, 2, 1, 1, 1, 1], [1, 1, 0, 0, 0, 0]),
        ([11, 12], [0, 11, 12, 2, 1, 1], [1, 1, 1, 1, 0, 0]),
        ([11, 12, 13, 14], [0, 11, 12, 13, 14, 2], [1, 1, 1, 1, 1, 1]),
        ([11, 12, 13, 14, 15, 16], [0, 11, 12, 13, 14, 2], [1, 1, 1, 1, 1, 1]),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ids array<int>")
    enc = prepare.pad_and_mask(F.col("ids"), max_length=6, bos=0, pad=1, eos=2)
    rows = df.select(*[v.alias(k) for k, v in enc.items()]).collect()
    for row, (ids, input_ids, mask) in zip(rows, cases):
        assert row["input_ids"] == input_ids and row["attention_mask"] == mask
        assert row["n_kept"] == sum(mask) - 2
        assert row["truncated"] == (len(ids) > 4)


@pytest.mark.parametrize("n,sizes", [(7, (3, 2, 2)), (87, (43, 22, 22)), (399, (199, 100, 100)), (1000, (500, 250, 250))])
def test_split_sizes(n, sizes):
    assert prepare.split_sizes(n) == sizes


def test_split_is_exact_disjoint_and_independent_of_partitioning(spark):
    df = spark.range(1, 88).withColumnRenamed("id", "example_id")
    a = {r["example_id"]: r["split"] for r in prepare.split_train_val_test(df).collect()}
    b = {r["example_id"]: r["split"] for r in prepare.split_train_val_test(df.repartition(7)).collect()}
    assert a == b and len(a) == 87
    counts = {s: list(a.values()).count(s) for s in ("train", "val", "test")}
    assert counts == {"train": 43, "val": 22, "test": 22}


def test_global_rank_matches_sorted_order_under_any_partitioning(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v long")
    for parts in (1, 3, 16):
        ranked = global_rank(df.repartition(parts), [F.col("v").desc(), F.col("id")])
        got = [r["id"] for r in ranked.orderBy("rank").collect()]
        assert got == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
        assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 201))


def test_global_rank_within_groups(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id long, g long")
    ranked = global_rank(df, [F.col("id")], within=["g"]).collect()
    for r in ranked:
        assert r["rank"] == r["id"] // 3 + 1


def test_bounded_broadcast_respects_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in str(bounded_broadcast(small, 10)._jdf.queryExecution().logical()).lower()
    assert bounded_broadcast(big, 10) is big


def test_epoch_loss_weighs_batches_equally(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 1.0), (1, 1.0), (1, 1.0), (2, 4.0)], "batch_id int, loss double")
    row = metrics.epoch_loss(df).first()
    assert row["loss"] == pytest.approx(2.0) and row["row_loss"] == pytest.approx(1.6)


def test_classification_report_fixture(spark):
    true = [0, 0, 0, 0, 1, 1, 1, 2]
    pred = [0, 0, 1, 1, 1, 1, 3, 1]
    df = spark.createDataFrame(list(zip(true, pred)), "label long, prediction int")
    rep = {r["class"]: r for r in metrics.classification_report(df).collect()}
    expect = {
        "0": (1.0, 0.5, 0.666667, 4), "1": (0.4, 0.666667, 0.5, 3), "2": (0.0, 0.0, 0.0, 1),
        "3": (0.0, 0.0, 0.0, 0), "macro avg": (0.35, 0.291667, 0.291667, 8),
        "weighted avg": (0.65, 0.5, 0.520833, 8),
    }
    for k, (p, r, f, s) in expect.items():
        assert (rep[k]["precision"], rep[k]["recall"], rep[k]["f1"]) == pytest.approx((p, r, f), abs=1e-6)
        assert rep[k]["support"] == s
    assert rep["accuracy"]["f1"] == pytest.approx(0.5) and rep["accuracy"]["precision"] is None
    micro = metrics.accuracy_and_micro(df).first()
    assert micro["accuracy"] == micro["micro_f1"] == micro["micro_precision"] == pytest.approx(0.5)


@pytest.mark.parametrize(
    "losses,stop,best",
    [
        ([0.9, 0.7, 0.8, 0.75, 0.1], 3, 1),
        ([0.5, 0.5, 0.5], 2, 0),
        ([0.9, 1.0, 0.8, 0.9, 0.7], None, 4),
        ([float("nan"), 0.5, 0.6, 0.7], 3, 1),
    ],
)
def test_stop_rule_fixtures(spark, losses, stop, best):
    from claimsift.operators.runs import clean_run_history, stop_epochs
    from claimsift.sources.tables import RUN_METRICS, RUN_PARAMS

    t = d.datetime(2026, 1, 1)
    rows = [("r", "val_loss", i, v, t + d.timedelta(minutes=i)) for i, v in enumerate(losses)]
    metrics_df = spark.createDataFrame(rows, RUN_METRICS)
    params = spark.createDataFrame([("r", "early_stopping_patience", "2", t)], RUN_PARAMS)
    row = stop_epochs(clean_run_history(metrics_df), params).first()
    assert row["stop_epoch"] == stop and row["best_epoch"] == best
    assert row["best_loss"] == pytest.approx(losses[best])
    assert not math.isnan(row["best_loss"])


def test_training_refuses_classes_that_are_not_zero_to_k_minus_one(spark):
    from claimsift.operators.estimator import HazardClassifier
    from claimsift.sources.tables import LABELLED_CLAIMS

    t = d.datetime(2026, 1, 1)
    # Made-up labelled rows whose classes are {1, 2, 3}: K = 3 but class 3 would be out of range.
    rows = [(i, None, f"text {i}", 1 + i % 3, "a", t) for i in range(12)]
    labelled = spark.createDataFrame(rows, LABELLED_CLAIMS)
    check = prepare.validate_training_table(labelled).first()
    assert check["classes_ok"] is False and check["num_classes"] == 3 and check["min_class"] == 1
    with pytest.raises(prepare.InvalidTrainingTable):
        prepare.require_valid_classes(labelled)
    vocab = spark.createDataFrame([("text", 4)], "token string, token_id int")
    with pytest.raises(prepare.InvalidTrainingTable):
        HazardClassifier(vocabulary=vocab).fit(labelled)
