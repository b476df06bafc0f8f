"""Streaming jobs over tables that are folders of files. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from claimsift.sources.tables import SCHEMAS
from claimsift.streaming import feed_streams as fs

DAY, URI = dt.date(2026, 1, 2), "models:/hazard_type_classifier/16"


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> str:
    """Tables as folders ``<name>.parquet`` with two files each where there are two rows or more."""
    root = tmp_path_factory.mktemp("tables")
    fire, repaired = [(1, "web", "M1", "D1", "DE", 10, text, DAY, _at(day)) for text, day in (("fire", 3), ("rattle", 4))]
    later = (3, "web", "M1", None, "DE", None, "rattle", dt.date(2026, 3, 1), dt.datetime(2026, 3, 2))
    rows = {
        "claim_narratives": [fire, fire, repaired, (2, "web", "M1", None, "DE", None, None, DAY, _at(3)), later],
        "prediction_log": [(c, "web", "M1", "DE", _at(3), 1, 0.9, DAY, URI) for c in (1, 4, 5, 6, 7)],
        "vocabulary": [("fire", 4), ("rattle", 5)],
        "model_weights": [(URI, 4, 1, 9.0), (URI, 5, 0, 9.0)],
        "model_versions": [(URI, "hazard_type_classifier", 16, 8, 256, 0, 1, 2, 3, _at(1), "fire")],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, SCHEMAS[name]).repartition(min(len(found), 2)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_daily_counts_of_a_folder(spark, folders):
    got = _found(fs.stream_daily_claim_counts(spark, folders), "rec_create_date", "source", "n_versions", "n_rows")
    assert got == [(DAY, "web", 3, 4), (dt.date(2026, 3, 1), "web", 1, 1)]


def test_versions_of_a_folder_pass_once(spark, folders):
    got = _found(fs.stream_dedupe_claim_feed(spark, folders), "claim_id", "ingest_ts")
    assert got == [(1, _at(3)), (1, _at(4)), (2, _at(3)), (3, dt.datetime(2026, 3, 2))]


def test_alerts_from_a_folder(spark, folders):
    assert _found(fs.stream_hazard_alerts(spark, folders), "model_code", "rec_create_date", "label", "n_claims") == [("M1", DAY, 1, 5)]


def test_changed_predictions_of_a_folder(spark, folders):
    got = _found(fs.stream_prediction_changes(spark, folders), "claim_id", "ingest_ts", "previous_ts", "old_label", "label")
    assert got == [(1, _at(4), _at(3), 1, 0)]


def test_scores_of_a_folder(spark, folders):
    got = _found(fs.stream_score_claims(spark, folders), "claim_id", "ingest_ts", "label")
    assert got == [(1, _at(3), 1), (1, _at(4), 0), (2, _at(3), 99), (3, dt.datetime(2026, 3, 2), 0)]


def test_current_claims_of_a_folder(spark, folders):
    got = _found(fs.stream_upsert_current_claims(spark, folders), "claim_id", "ingest_ts")
    assert got == [(1, _at(4)), (2, _at(3)), (3, dt.datetime(2026, 3, 2))]


def test_hazards_by_day_of_a_folder(spark, folders):
    assert _found(fs.stream_windowed_counts_watermark(spark, folders), "day", "label", "n_versions") == [(DAY, 1, 2)]
