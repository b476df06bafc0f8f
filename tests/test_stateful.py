"""Reruns, merges and versioning of the jobs that write tables."""

from __future__ import annotations

import datetime as d
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimsift.operators.feed import FEED_COLUMNS, current_claims
from claimsift.plans import ingest, scoring
from claimsift.sources import sinks
from claimsift.sources.tables import CLAIM_NARRATIVES, SchemaMismatch, read_table


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, repr(v)) for v in t))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="claimsift-test-")


def test_score_recent_appends_every_run(spark, small, scratch):
    target = os.path.join(scratch, "predictions")
    first = scoring.score_recent_claims(spark, small, target).count()
    second = scoring.score_recent_claims(spark, small, target).count()
    assert second == 2 * first > 0


def test_score_recent_keeps_lookback_rows_and_sentinel(spark, scratch):
    # Made-up claims around the look-back boundary.
    rows = [
        (1, "warranty", "A", None, "DE", 1, "brake fail", d.date(2026, 6, 22), d.datetime(2026, 6, 23)),
        (2, "warranty", "A", None, "DE", 1, "brake fail", d.date(2026, 6, 23), d.datetime(2026, 6, 23)),
        (3, "warranty", "A", None, "DE", 1, None, d.date(2026, 7, 2), d.datetime(2026, 7, 2)),
        (4, "warranty", "A", None, "DE", 1, "", d.date(2026, 6, 30), d.datetime(2026, 6, 30)),
        (5, "warranty", "A", None, "DE", 1, "x", None, d.datetime(2026, 6, 30)),
    ]
    feed = spark.createDataFrame(rows, CLAIM_NARRATIVES)
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    model = scoring.pinned_model(spark, tables)
    out = {r["claim_id"]: r for r in scoring.score_recent(feed, model, "2026-06-30").collect()}
    assert sorted(out) == [2, 3, 4]
    assert (out[3]["label"], out[3]["score"]) == (99, 0.0)
    assert out[4]["label"] != 99 and out[4]["rec_create_date"] == d.date(2026, 6, 30)


def test_rescore_twice_gives_same_table_and_keeps_other_partitions(spark, small, scratch):
    target = os.path.join(scratch, "rescored")
    # A made-up row of an earlier claim date that the rescoring must leave alone.
    other = spark.createDataFrame(
        [(1, "s", "m", None, "DE", 1, "t", d.datetime(2026, 1, 1), d.date(2025, 1, 1), d.date(2026, 6, 30), 0,
          0.5, scoring.PINNED_MODEL)],
        "claim_id long, source string, model_code string, dealer_code string, country string, mileage long, "
        "Narrative string, ingest_ts timestamp_ntz, claim_date date, rec_create_date date, label int, "
        "score float, rec_create_by string",
    )
    sinks.overwrite_partitions(other, target, ["rec_create_by", "claim_date"])
    a = _rows(scoring.rescore_date_range(spark, small, target), ["claim_id", "ingest_ts", "label", "score"])
    b = _rows(scoring.rescore_date_range(spark, small, target), ["claim_id", "ingest_ts", "label", "score"])
    assert a == b and a
    assert spark.read.parquet(target).filter(F.col("claim_date") == d.date(2025, 1, 1)).count() == 1


def test_publish_refuses_existing_version_and_scores_identically(spark, small, scratch):
    from claimsift.operators.registry import load_model

    summary = scoring.publish_model_version(spark, small, scratch).first()
    assert summary["version"] == 17
    with pytest.raises(sinks.TargetExists):
        scoring.publish_model_version(spark, small, scratch)
    loaded = load_model(spark, scratch, "models:/hazard_type_classifier/17")
    feed = read_table(spark, small, "claim_narratives")
    a = scoring.score_recent(feed, scoring.pinned_model(spark, small), "2026-06-30")
    b = scoring.score_recent(feed, loaded, "2026-06-30")
    assert _rows(a, ["claim_id", "ingest_ts", "label", "score"]) == _rows(b, ["claim_id", "ingest_ts", "label", "score"])


def test_ingest_rerun_leaves_tables_unchanged(spark, odd, scratch):
    feed = read_table(spark, odd, "claim_narratives", strict=True)
    claims, quarantine = os.path.join(scratch, "claims"), os.path.join(scratch, "quarantine")
    ingest.ingest_feed(feed, claims, quarantine)
    before = (_rows(spark.read.parquet(claims), FEED_COLUMNS), spark.read.parquet(quarantine).count())
    ingest.ingest_feed(feed, claims, quarantine)
    after = (_rows(spark.read.parquet(claims), FEED_COLUMNS), spark.read.parquet(quarantine).count())
    assert before == after


def test_strict_read_fails_on_mismatch(spark, scratch):
    bad = os.path.join(scratch, "claim_narratives.parquet")
    spark.createDataFrame([(1, "x")], "claim_id long, source string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "claim_narratives", strict=True)


def test_upsert_in_any_batches_and_order_equals_batch_result(spark, odd, scratch):
    feed = read_table(spark, odd, "claim_narratives")
    expected = _rows(current_claims(feed), [*FEED_COLUMNS, "n_versions"])
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=7)
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1])):
        target = os.path.join(scratch, name)
        for i in order:
            ingest.upsert_claims(parts[i], target, buckets=8)
        ingest.upsert_claims(parts[order[0]], target, buckets=8)  # a replayed batch changes nothing
        assert _rows(ingest.read_current_claims(spark, target), [*FEED_COLUMNS, "n_versions"]) == expected


def test_incremental_scoring_is_independent_of_cutoffs_and_failed_runs(spark, small, scratch):
    feed = read_table(spark, small, "claim_narratives")
    model = scoring.pinned_model(spark, small)
    hi = feed.agg(F.max("ingest_ts")).first()[0]
    cut_sets = {"one": [hi], "many": [hi - d.timedelta(days=200), hi - d.timedelta(days=30), hi]}
    results = {}
    for name, cuts in cut_sets.items():
        scorer = ingest.IncrementalScorer(spark, model, os.path.join(scratch, name, "marks"),
                                          os.path.join(scratch, name, "out"))
        for c in cuts:
            scorer.run(feed, c)
        scorer.run(feed, hi)  # at or before the mark: nothing new
        results[name] = _rows(scorer.results(), ["claim_id", "ingest_ts", "label", "score"])
    assert results["one"] == results["many"]
    assert len(results["one"]) == feed.select("claim_id", "ingest_ts").distinct().count()


def test_incremental_failed_run_keeps_mark(spark, small, scratch):
    feed = read_table(spark, small, "claim_narratives")
    model = scoring.pinned_model(spark, small)
    scorer = ingest.IncrementalScorer(spark, model, os.path.join(scratch, "marks"), os.path.join(scratch, "out"))
    lo = feed.agg(F.min("ingest_ts")).first()[0]
    scorer.run(feed, lo)
    mark = scorer.high_water_mark()
    broken = feed.withColumn("Narrative", F.raise_error("simulated failure"))
    with pytest.raises(Exception):
        scorer.run(broken, lo + d.timedelta(days=400))
    assert scorer.high_water_mark() == mark


def _keyword_predictor_factory():
    """A made-up predictor factory: answers by keyword, with the odd answers real predictors give.

    Built inside a function so the closure is shipped to the workers by value.
    """

    def make():
        def predict(texts):
            out = []
            for t in texts:
                if "fire" in t:
                    out.append({"label": "LABEL_1", "score": 0.9})
                elif "brake" in t:
                    out.append({"label": " 2 ", "score": 0.8})
                elif "weird" in t:
                    out.append({"label": "NEGATIVE", "score": 0.7})
                elif "nokey" in t:
                    out.append({"label": "LABEL_3"})
                elif "boom" in t:
                    raise RuntimeError("predictor crashed")
                else:
                    out.append({"label": "LABEL_0", "score": 0.5})
            return out

        return predict

    return make


def test_batch_predictor_fallbacks_and_retry(spark):
    from claimsift.operators.external_predictor import batch_predictor_udf
    from claimsift.operators.model import with_prediction

    # Made-up narratives.
    texts = ["smoke and fire", "brake soft", "weird noise", "nokey here", None, "", "rattle"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, Narrative string")
    out = {r["id"]: (r["label"], r["score"]) for r in
           with_prediction(df, batch_predictor_udf(_keyword_predictor_factory(), batch_size=3, spark=spark),
                           "Narrative").collect()}
    assert out[0] == (1, pytest.approx(0.9)) and out[1] == (2, pytest.approx(0.8))
    assert out[2] == (99, 0.0) and out[3] == (99, 0.0) and out[4] == (99, 0.0)
    assert out[5] == (0, 0.5) and out[6] == (0, 0.5)


def test_batch_predictor_other_errors_fail_the_job(spark):
    from claimsift.operators.external_predictor import batch_predictor_udf

    df = spark.createDataFrame([(1, "boom")], "id long, Narrative string")
    with pytest.raises(Exception):
        df.select(batch_predictor_udf(_keyword_predictor_factory(), spark=spark)(F.col("Narrative"))).collect()


def test_score_table_between_catalog_tables_honours_column_names(spark, small):
    feed = read_table(spark, small, "claim_narratives").withColumnRenamed("Narrative", "complaint_text")
    feed.write.mode("overwrite").saveAsTable("claims_in")
    model = scoring.pinned_model(spark, small)
    first = scoring.score_table(spark, model, "claims_in", "claims_scored", text_col="complaint_text",
                                as_of="2026-06-30", label_col="hazard_class", score_col="confidence")
    n = first.count()
    assert n > 0 and {"hazard_class", "confidence", "complaint_text", "rec_create_by"} <= set(first.columns)
    scoring.score_table(spark, model, "claims_in", "claims_scored", text_col="complaint_text",
                        as_of="2026-06-30", label_col="hazard_class", score_col="confidence")
    assert spark.table("claims_scored").count() == 2 * n
    expected = scoring.score_recent(read_table(spark, small, "claim_narratives"), model, "2026-06-30")
    assert sorted(r["label"] for r in expected.collect()) == sorted(r["hazard_class"] for r in first.collect())


def test_tables_stored_as_folders_read_the_same(spark, small, scratch):
    for name in ("claim_narratives", "vocabulary", "model_weights", "model_versions"):
        read_table(spark, small, name).write.parquet(os.path.join(scratch, name))
    a = scoring.class_logits(spark, small)
    b = scoring.class_logits(spark, scratch)
    assert _rows(a, ["claim_id", "ingest_ts", "logits"]) == _rows(b, ["claim_id", "ingest_ts", "logits"])
