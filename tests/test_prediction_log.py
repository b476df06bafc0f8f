"""Predictions-log reports compared with their SQL statements in DuckDB."""

from __future__ import annotations

import pytest
from sqlcheck import assert_matches_sql

from claimsift.plans import prediction_log as jobs

CASES = [
    (jobs.latest_prediction_per_claim, jobs.LATEST_PREDICTION_PER_CLAIM_SQL, ["claim_id"]),
    (jobs.dedupe_prediction_log, jobs.DEDUPE_PREDICTION_LOG_SQL, ["claim_id", "ingest_ts", "rec_create_by"]),
    (jobs.daily_class_mix, jobs.DAILY_CLASS_MIX_SQL, ["rec_create_date", "label"]),
    (jobs.sentinel_rate_by_source, jobs.SENTINEL_RATE_BY_SOURCE_SQL, ["rec_create_date", "source"]),
    (jobs.class_mix_by_country, jobs.CLASS_MIX_BY_COUNTRY_SQL, ["country", "label"]),
    (jobs.hazard_rate_by_model_code, jobs.HAZARD_RATE_BY_MODEL_CODE_SQL, ["model_code"]),
    (jobs.top_model_codes_per_class, jobs.TOP_MODEL_CODES_PER_CLASS_SQL, ["label", "rank"]),
    (jobs.low_confidence_review_queue, jobs.LOW_CONFIDENCE_REVIEW_QUEUE_SQL, ["claim_id"]),
    (jobs.score_histogram_by_model, jobs.SCORE_HISTOGRAM_BY_MODEL_SQL, ["rec_create_by", "bin"]),
    (jobs.model_version_agreement, jobs.MODEL_VERSION_AGREEMENT_SQL, ["label_a", "label_b"]),
    (jobs.class_drift_psi, jobs.CLASS_DRIFT_PSI_SQL, ["week_start"]),
    (jobs.production_accuracy_by_month, jobs.PRODUCTION_ACCURACY_BY_MONTH_SQL, ["month"]),
    (jobs.hazard_claims_by_dealer, jobs.HAZARD_CLAIMS_BY_DEALER_SQL, ["dealer_code"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql, key=key)


def test_score_quantiles_within_rank_error(spark, medium):
    from claimsift.operators.predictions import distinct_log_rows
    from claimsift.sources.tables import read_table

    out = {r["rec_create_by"]: r for r in jobs.approx_score_quantiles(spark, medium).collect()}
    rows = distinct_log_rows(read_table(spark, medium, "prediction_log")).filter("label <> 99")
    for model, group in rows.toPandas().groupby("rec_create_by"):
        scores = sorted(group["score"].tolist())
        n = len(scores)
        assert out[model]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[model][col]
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks, f"{col} {v} is not a score of {model}"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_latest_prediction_prefers_date_then_version_then_ingest(spark):
    import datetime as d

    from claimsift.operators.predictions import latest_prediction_per_claim
    from claimsift.sources.tables import PREDICTION_LOG

    ts1, ts2 = d.datetime(2026, 1, 1, 8), d.datetime(2026, 1, 2, 8)
    # Made-up log rows: two claims, several runs and model versions.
    rows = [
        (1, "warranty", "A", "DE", ts1, 3, 0.5, d.date(2026, 1, 5), "models:/m/9"),
        (1, "warranty", "A", "DE", ts1, 4, 0.6, d.date(2026, 1, 5), "models:/m/10"),
        (1, "warranty", "A", "DE", ts2, 5, 0.7, d.date(2026, 1, 4), "models:/m/16"),
        (2, "complaint", "B", "FR", ts1, 99, 0.0, d.date(2026, 1, 5), "models:/m/16"),
        (2, "complaint", "B", "FR", ts1, 99, 0.0, d.date(2026, 1, 5), "models:/m/16"),
    ]
    out = {r["claim_id"]: r for r in latest_prediction_per_claim(spark.createDataFrame(rows, PREDICTION_LOG)).collect()}
    assert out[1]["label"] == 4 and out[1]["n_runs"] == 2
    assert out[2]["label"] == 99 and out[2]["n_runs"] == 1


def test_equal_shifts_name_the_lower_class(spark):
    from claimsift.operators.predictions import class_drift_psi

    # Made up: class 4 loses a fifth of the rows and class 2 wins it; as rounded shares the two shifts differ.
    weeks = {"2026-01-05": {0: 3, 2: 1, 4: 6}, "2026-01-12": {0: 3, 2: 3, 4: 4}, "2026-01-19": {0: 30, 2: 30, 4: 40}}
    rows = [(day, label, i) for day, mix in weeks.items() for label, n in mix.items() for i in range(n)]
    log = spark.createDataFrame(rows, "day string, label int, claim_id long").selectExpr(
        "claim_id", "label", "date(day) as rec_create_date", "timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, label) as ingest_ts",
        "'m' as rec_create_by",
    )
    found = class_drift_psi(log).orderBy("week_start").collect()
    assert [r["top_shift_class"] for r in found] == [0, 2, 2]
