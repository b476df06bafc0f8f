"""Streaming jobs across micro-batches, stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from claimsift.operators.feed import FEED_COLUMNS, current_claims
from claimsift.sources import sinks
from claimsift.sources.streams import folder_stream
from claimsift.sources.tables import read_table
from claimsift.streaming import feed_streams as fs


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, repr(v)) for v in t))


def _land_files(spark, feed, folder, n_files, slices):
    """Write arrival slices of the feed (in ingest_ts order) as separate Parquet files."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    pdf = feed.toPandas().sort_values(["ingest_ts", "claim_id"], kind="stable").reset_index(drop=True)
    schema = to_arrow_schema(feed.schema)
    parts = np.array_split(np.arange(len(pdf)), n_files)
    for i in slices:
        table = pa.Table.from_pandas(pdf.iloc[parts[i]], schema=schema, preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"slice{i:03d}.parquet"))


def _feed_in_files(spark, tables):
    folder = tempfile.mkdtemp(prefix="claimsift-feed-")
    return read_table(spark, tables, "claim_narratives"), folder


def test_dedupe_and_upsert_streams_survive_restart(spark, odd):
    feed, landing = _feed_in_files(spark, odd)
    out = tempfile.mkdtemp(prefix="claimsift-stream-")
    _land_files(spark, feed, landing, 4, range(0, 2))

    def run_once():
        stream = folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1)
        fs._run(fs.start_dedupe(stream, f"{out}/versions", f"{out}/ck_dedupe"))
        stream = folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1)
        fs._run(fs.start_upsert(stream, f"{out}/current", f"{out}/ck_upsert", buckets=8))

    run_once()
    _land_files(spark, feed, landing, 4, range(2, 4))
    run_once()
    run_once()  # nothing new: no duplicates, no changes
    assert _rows(spark.read.parquet(f"{out}/versions"), FEED_COLUMNS) == _rows(feed.distinct(), FEED_COLUMNS)
    assert _rows(sinks.read_merged(spark, f"{out}/current"), FEED_COLUMNS) == _rows(
        current_claims(feed), FEED_COLUMNS
    )


def test_daily_counts_stream_equals_batch_counts(spark, odd):
    feed, landing = _feed_in_files(spark, odd)
    out = tempfile.mkdtemp(prefix="claimsift-stream-")
    _land_files(spark, feed, landing, 3, range(0, 3))
    for q in fs.start_daily_counts(folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1), out):
        fs._run(q)
    got = _rows(fs.read_daily_counts(spark, out), ["rec_create_date", "source", "n_versions", "n_rows"])
    expect = feed.groupBy("rec_create_date", "source").agg(
        F.count_distinct("claim_id", "ingest_ts").alias("n_versions"), F.count(F.lit(1)).alias("n_rows")
    )
    assert got == _rows(expect, ["rec_create_date", "source", "n_versions", "n_rows"])


def test_stream_scoring_scores_each_version_once(spark, small):
    from claimsift.plans.scoring import pinned_model

    feed, landing = _feed_in_files(spark, small)
    out = tempfile.mkdtemp(prefix="claimsift-stream-")
    _land_files(spark, feed, landing, 3, range(0, 3))
    model = pinned_model(spark, small)
    for _ in range(2):
        fs._run(fs.start_scoring(folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1),
                                 model, out))
    scored = spark.read.parquet(f"{out}/predictions")
    late = spark.read.parquet(f"{out}/late")
    versions = feed.select("claim_id", "ingest_ts").distinct().count()
    assert scored.select("claim_id", "ingest_ts").distinct().count() == scored.count()
    assert scored.count() + late.count() == versions


def test_watermark_drops_versions_dated_too_far_behind(spark, odd):
    import datetime as d

    from claimsift.operators.predictions import latest_prediction_per_claim

    feed, landing = _feed_in_files(spark, odd)
    out = tempfile.mkdtemp(prefix="claimsift-stream-")
    latest = latest_prediction_per_claim(read_table(spark, odd, "prediction_log"))
    _land_files(spark, feed, landing, 3, range(0, 3))
    stream = folder_stream(spark, landing, "claim_narratives", max_files_per_trigger=1)
    fs._run(fs.start_windowed_hazard_counts(stream, latest, f"{out}/daily", f"{out}/ck", delay="7 days"))
    got = spark.read.parquet(f"{out}/daily")
    assert got.count() > 0
    # Every emitted day is closed by the final watermark, and its count never exceeds the batch count.
    hazards = latest.filter(F.col("label").between(1, 7)).select("claim_id", "label")
    batch = (
        feed.filter(F.col("rec_create_date").isNotNull()).dropDuplicates(["claim_id", "ingest_ts"])
        .join(hazards, "claim_id").groupBy(F.least("rec_create_date", F.to_date("ingest_ts")).alias("day"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    full = {(r["day"], r["label"]): r["n"] for r in batch.collect()}
    max_day = feed.agg(F.max(F.least("rec_create_date", F.to_date("ingest_ts")))).first()[0]
    for r in got.collect():
        assert r["day"] < max_day - d.timedelta(days=6)
        assert 0 < r["n_versions"] <= full[(r["day"], r["label"])]


def test_hazard_alerts_equal_batch_result_and_fire_once(spark, medium):
    log = read_table(spark, medium, "prediction_log")
    landing = tempfile.mkdtemp(prefix="claimsift-log-")
    out = tempfile.mkdtemp(prefix="claimsift-stream-")
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    pdf = log.toPandas().sort_values(["rec_create_date", "claim_id"], kind="stable").reset_index(drop=True)
    parts = np.array_split(np.arange(len(pdf)), 4)
    schema = to_arrow_schema(log.schema)

    def land(i):
        table = pa.Table.from_pandas(pdf.iloc[parts[i]], schema=schema, preserve_index=False)
        pq.write_table(table, os.path.join(landing, f"log{i:03d}.parquet"))

    def run():
        stream = folder_stream(spark, landing, "prediction_log", max_files_per_trigger=1)
        fs._run(fs.start_hazard_alerts(stream, out, threshold=2))

    land(0), land(1)
    run()
    land(2), land(3)
    run()
    run()
    key = ["model_code", "rec_create_date", "label"]
    expect = (
        log.filter(F.col("label").isin(1, 7)).groupBy(*key)
        .agg(F.count_distinct("claim_id").alias("n_claims")).filter("n_claims >= 2")
    )
    got = sinks.read_merged(spark, f"{out}/alerts").select(*key, "n_claims")
    assert _rows(got, [*key, "n_claims"]) == _rows(expect, [*key, "n_claims"])
    events = spark.read.parquet(f"{out}/alert_events")
    assert events.count() == events.select(*key).distinct().count() == expect.count()
