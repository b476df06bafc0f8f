"""Laws of the model reviews and of the weekly surges, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from claimsift.operators import model_review, predictions
from claimsift.operators.model import LinearTextModel, ModelSettings
from claimsift.plans.model_review import PREVIOUS_MODEL, compare_model_release, explain_predictions
from claimsift.plans.scoring import PINNED_MODEL


def _model(spark, weights: dict[int, tuple[float, float]], max_length: int = 8) -> LinearTextModel:
    vocabulary = spark.createDataFrame([("leak", 4), ("fire", 5), ("the", 6)], "token string, token_id int")
    rows = [("m", i, c, w) for i, pair in weights.items() for c, w in enumerate(pair)]
    table = spark.createDataFrame(rows, "model_uri string, token_id int, class_id int, weight double")
    return LinearTextModel(ModelSettings("m", 2, max_length, 0, 1, 2, 3), vocabulary, table)


def _feed(spark, *texts):
    day = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(i, day, t) for i, t in enumerate(texts)], "claim_id long, ingest_ts timestamp_ntz, Narrative string")


def test_explanation_ignores_common_amounts_and_words_beyond_the_limit(spark):
    feed = _feed(spark, "the fire fire leak", "leak " * 6 + "fire", None, "", "unheard words")
    plain = {4: (1.0, 0.0), 5: (0.0, 2.0), 6: (0.0, 0.0)}
    raised = plain | {6: (5.0, 5.0)}
    found = [sorted(map(tuple, model_review.explain_predictions(feed, _model(spark, w)).collect())) for w in (plain, raised)]
    assert found[0] == found[1]
    assert [(r[0], r[2], r[3], r[4], r[5]) for r in found[0]] == [(0, 1, 1, "fire", 2.0), (1, 1, 0, "leak", 3.0)]


def test_swapping_versions_swaps_fixed_and_broken(spark, small):
    there = {r["target_class"]: r for r in compare_model_release(spark, small).collect()}
    back = {r["target_class"]: r for r in compare_model_release(spark, small, PINNED_MODEL, PREVIOUS_MODEL).collect()}
    assert there.keys() == back.keys()
    for c, r in there.items():
        assert (r["n"], r["both_right"], r["fixed"], r["broken"]) == (back[c]["n"], back[c]["both_right"], back[c]["broken"], back[c]["fixed"])
        assert r["both_right"] + r["fixed"] + r["broken"] + r["both_wrong"] == r["n"]


def test_surges_count_quiet_weeks_and_ignore_repeats(spark):
    first = dt.date(2026, 1, 5)

    def run(claim, week, label=1):
        day = first + dt.timedelta(weeks=week)
        return (claim, "web", "X1", "DE", dt.datetime(2026, 1, 5), label, 0.9, day, "models:/m/1")

    rows = [run(1, 0, label=0), run(2, 4), run(3, 8), run(4, 8), run(5, 9, label=7)]
    log = spark.createDataFrame(rows, "claim_id long, source string, model_code string, country string, ingest_ts timestamp_ntz, "
                                      "label int, score float, rec_create_date date, rec_create_by string")
    expected = [(first + dt.timedelta(weeks=8), "X1", 1, 2, 0.125, 1.875, 1), (first + dt.timedelta(weeks=9), "X1", 7, 1, 0.0, 1.0, 1)]
    for table in (log, log.unionAll(log)):
        assert sorted(map(tuple, predictions.hazard_surges_by_model_code(table).collect())) == expected
    assert predictions.hazard_surges_by_model_code(log.limit(0)).collect() == []


def test_explanation_scores_once_and_shuffles_the_feed_once(spark, small):
    plan = explain_predictions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    # One exchange of the feed, by claim version; the other one sums the model's weights.
    assert plan.count("Exchange hashpartitioning") == 2


def test_explanation_shuffles_no_texts(spark, small):
    plan = explain_predictions(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    repeats_dropped = next(line for line in plan.splitlines() if "Aggregate [claim_id" in line)
    assert "Narrative" not in repeats_dropped
