"""Structured Streaming jobs over the claim feed and the predictions log.

Every job checkpoints its progress and state, so a stopped query resumes where
it left off, and every sink is exactly-once: the Parquet file sink commits
through its metadata log, and ``foreachBatch`` sinks either merge by key
(replaying a batch changes nothing) or overwrite the partition of their own
batch id. Jobs take a streaming DataFrame, so any source (files, Kafka) can
feed them; the table-folder wrappers run them with ``availableNow`` triggers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimsift.operators.feed import FEED_COLUMNS, VERSION_KEY
from claimsift.operators.model import LinearTextModel, with_prediction
from claimsift.session import ship_package, work_dir
from claimsift.sources import sinks
from claimsift.sources.streams import table_stream

LOOKBACK_DAYS = 7
ALERT_THRESHOLD = 5
HAZARD_ALERT_LABELS = (1, 7)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_versions(stream: DataFrame) -> DataFrame:
    """Each (claim_id, ingest_ts) once, in whatever order files land.

    There is no watermark, so a backfill loses nothing; the state keeps every
    version key (use the RocksDB state store for large feeds).
    """
    return stream.dropDuplicates(VERSION_KEY)


def start_dedupe(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    q = dedupe_versions(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    return q.start(output)


def start_upsert(stream: DataFrame, target: str, checkpoint: str, buckets: int = 64, available_now: bool = True):
    """Merge every micro-batch into the current-claims table by claim_id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_latest(batch, target, ["claim_id"], "ingest_ts", buckets=buckets)

    q = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def _totals_sink(target: str, key: list[str]):
    """foreachBatch sink for update-mode totals: the latest batch's total wins per key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_latest(batch.withColumn("_batch", F.lit(batch_id)), target, key, "_batch", buckets=16)

    return write


def start_daily_counts(stream: DataFrame, out: str, available_now: bool = True):
    """Two update-mode aggregations: distinct versions and rows per claim date and source.

    Versions are counted after an exact streaming de-duplication with no
    watermark, so nothing is dropped as late; the state store holds every
    version key (use the RocksDB provider for large feeds).
    """
    key = ["rec_create_date", "source"]
    versions = stream.dropDuplicates(VERSION_KEY).groupBy(*key).agg(F.count(F.lit(1)).alias("n_versions"))
    rows = stream.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    queries = []
    for name, agg in (("versions", versions), ("rows", rows)):
        q = agg.writeStream.outputMode("update").foreachBatch(_totals_sink(f"{out}/{name}", key))
        q = q.option("checkpointLocation", f"{out}/_checkpoints/{name}")
        q = q.trigger(availableNow=True) if available_now else q
        queries.append(q.start())
    return queries


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    key = ["rec_create_date", "source"]
    v = sinks.read_merged(spark, f"{out}/versions").drop("_batch")
    r = sinks.read_merged(spark, f"{out}/rows").drop("_batch")
    joined = v.join(r, [v[k].eqNullSafe(r[k]) for k in key], "full_outer")
    return joined.select(
        *[F.coalesce(v[k], r[k]).alias(k) for k in key],
        F.coalesce(v["n_versions"], F.lit(0)).alias("n_versions"),
        F.coalesce(r["n_rows"], F.lit(0)).alias("n_rows"),
    )


def start_scoring(stream: DataFrame, model: LinearTextModel, out: str, lookback_days: int = LOOKBACK_DAYS,
                  available_now: bool = True):
    """Score each new claim version once; versions past their look-back go to ``late``.

    Each micro-batch writes its scored and late rows into the partition of its
    batch id, overwriting a failed attempt of the same batch.
    """
    predictor = model.predict_text(stream.sparkSession)
    uri = model.settings.model_uri

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both outputs read it
        in_window = F.col("rec_create_date") >= F.date_sub(F.to_date("ingest_ts"), lookback_days)
        on_time = batch.filter(in_window)
        late = batch.filter(~F.coalesce(in_window, F.lit(False))).withColumn(
            "late_reason", F.when(F.col("rec_create_date").isNull(), "null_date").otherwise("past_lookback")
        )
        scored = with_prediction(on_time, predictor, "Narrative").select(
            *VERSION_KEY, "model_code", "label", "score", F.lit(uri).alias("rec_create_by"),
            F.lit(batch_id).alias("batch_id"),
        )
        sinks.overwrite_partitions(scored, f"{out}/predictions", ["batch_id"])
        sinks.overwrite_partitions(late.withColumn("batch_id", F.lit(batch_id)), f"{out}/late", ["batch_id"])
        batch.unpersist()

    q = dedupe_versions(stream).writeStream.foreachBatch(score).option("checkpointLocation", f"{out}/_checkpoint")
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def start_hazard_alerts(stream: DataFrame, out: str, threshold: int = ALERT_THRESHOLD, available_now: bool = True):
    """Distinct fire and fuel-leak claims per product model, run date and label.

    Groups at or over ``threshold`` are kept current in ``alerts``; the batch
    in which a group first reaches it is recorded in ``alert_events``.
    """
    key = ["model_code", "rec_create_date", "label"]
    counts = (
        stream.filter(F.col("label").isin(*HAZARD_ALERT_LABELS))
        .dropDuplicates([*key, "claim_id"])
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_claims"))
    )

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hot = batch.filter(F.col("n_claims") >= threshold).withColumn("_batch", F.lit(batch_id))
        target, events = f"{out}/alerts", f"{out}/alert_events"
        first = hot
        if sinks.path_exists(spark, events):
            # Events of earlier batches only, so a replayed batch finds what it found the first time.
            earlier = spark.read.parquet(events).filter(F.col("batch_id") < batch_id).select(*key)
            first = hot.join(earlier, key, "left_anti").checkpoint()
        sinks.overwrite_partitions(first.withColumn("batch_id", F.lit(batch_id)), events, ["batch_id"])
        sinks.merge_latest(hot, target, key, "_batch", buckets=16)

    q = counts.writeStream.outputMode("update").foreachBatch(alert)
    q = q.option("checkpointLocation", f"{out}/_checkpoint")
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def start_windowed_hazard_counts(stream: DataFrame, latest: DataFrame, output: str, checkpoint: str,
                                 delay: str = "7 days", available_now: bool = True):
    """Daily event-time counts of hazard claims with a watermark on the claim date.

    Event time is the claim date, or the arrival date if the claim is dated
    later, so that a future date cannot push the watermark past other claims.
    Versions more than ``delay`` behind the latest event seen are too late;
    each day's counts are emitted once the watermark closes the day. Labels
    come from each claim's latest prediction (a static table joined to the
    stream).
    """
    events = (
        stream.filter(F.col("rec_create_date").isNotNull())
        .withColumn("event_ts", F.least("rec_create_date", F.to_date("ingest_ts")).cast("timestamp"))
        .withWatermark("event_ts", delay)
        .dropDuplicates([*VERSION_KEY, "event_ts"])
    )
    hazards = latest.filter(F.col("label").between(1, 7)).select("claim_id", "label")
    counts = (
        events.join(hazards, "claim_id")
        .groupBy(F.window("event_ts", "1 day").alias("w"), "label")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.approx_count_distinct("claim_id").alias("approx_claims"))
        .select(F.to_date(F.col("w.start")).alias("day"), "label", "n_versions", "approx_claims")
    )
    q = counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    return q.start(output)


CHANGES = ("claim_id long, ingest_ts timestamp_ntz, previous_ts timestamp_ntz, old_label int, label int, score float, "
           "escalated boolean")
# Claims are followed in this many groups, so that Python is called once per group and not once per claim. The state
# depends on the number: a checkpoint can only be continued with the same one.
CHANGE_GROUPS = 16_384
NO_CLAIM_ID, NO_TIME = -1, np.iinfo(np.int64).max


def _starts(claims: np.ndarray) -> np.ndarray:
    """Where a claim's first row is, in rows that are ordered by claim."""
    return np.concatenate([[True], claims[1:] != claims[:-1]])


def _changed_labels(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Versions whose label differs from the claim's version before; the state has each claim's last time and label, by claim."""
    rows = pd.concat(frames)
    missing = rows["ingest_ts"].isna().to_numpy()
    times = np.where(missing, NO_TIME, rows["ingest_ts"].to_numpy("datetime64[us]").astype(np.int64))
    claims, labels = rows["claim"].to_numpy(np.int64), rows["label"].to_numpy(np.int32)
    known, last, told = (np.frombuffer(a, t) for a, t in zip(state.get if state.exists else (b"",) * 3, ("i8", "i8", "i4")))

    order = np.lexsort((times, claims))
    c, t = claims[order], times[order]
    order = order[_starts(c) | np.concatenate([[True], t[1:] != t[:-1]])]
    place = np.searchsorted(known, claims[order])
    seen = np.isin(claims[order], known)
    new = ~seen
    new[seen] = times[order[seen]] > last[place[seen]]
    order, place, seen = order[new], place[new], seen[new]
    if not len(order):
        return
    claims, times, labels = claims[order], times[order], labels[order]

    first = _starts(claims)
    before, old = np.roll(times, 1), np.roll(labels, 1)
    before[first], old[first] = times[first], labels[first]
    before[first & seen], old[first & seen] = last[place[first & seen]], told[place[first & seen]]

    newest, rest = np.roll(first, -1), ~np.isin(known, claims)
    known = np.concatenate([known[rest], claims[newest]])
    by_claim = np.argsort(known)
    last, told = np.concatenate([last[rest], times[newest]]), np.concatenate([told[rest], labels[newest]])
    state.update(tuple(a[by_claim].tobytes() for a in (known, last, told)))

    changed = old != labels
    if changed.any():
        found, old = rows.iloc[order[changed]], old[changed]
        yield pd.DataFrame({
            "claim_id": pd.array(found["claim"], "Int64") if key[0] != NO_CLAIM_ID else pd.array([None] * len(found), "Int64"),
            "ingest_ts": found["ingest_ts"].to_numpy(), "previous_ts": before[changed].astype("datetime64[us]"), "old_label": old,
            "label": labels[changed], "score": found["score"].to_numpy(), "escalated": (old == 0) & (labels[changed] != 0),
        })


def start_prediction_changes(stream: DataFrame, model: LinearTextModel, output: str, checkpoint: str, available_now: bool = True):
    """Append a row to ``output`` for each claim version whose predicted class differs from the version before.

    The stream must bring a claim's versions in the order of their arrival
    time; within a batch they may lie in any order. One that repeats or is older
    than the newest seen is passed over. The state holds one time and one label
    per claim and never expires, as an update may come at any time.
    """
    ship_package(stream.sparkSession)
    told = stream.where(F.col("Narrative").isNotNull()).select(*VERSION_KEY, "Narrative")
    scored = with_prediction(told, model.predict_text(stream.sparkSession), "Narrative").drop("Narrative")
    group = F.when(F.col("claim_id").isNull(), NO_CLAIM_ID).otherwise(F.pmod(F.xxhash64("claim_id"), F.lit(CHANGE_GROUPS)))
    rows = scored.select(group.alias("group"), F.coalesce("claim_id", F.lit(0)).alias("claim"), "ingest_ts", "label", "score")
    changes = rows.groupBy("group").applyInPandasWithState(
        _changed_labels, CHANGES, "claims binary, last binary, labels binary", "append", GroupStateTimeout.NoTimeout
    )
    q = changes.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    return q.start(output)


# ---- jobs over a folder of tables -----------------------------------------


def stream_dedupe_claim_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Pass each claim version of the streamed feed through once."""
    out = out or work_dir(spark, "stream_dedupe")
    _run(start_dedupe(table_stream(spark, tables, "claim_narratives"), f"{out}/versions", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/versions").select(*FEED_COLUMNS)


def stream_upsert_current_claims(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Keep the current-claims table up to date from the streamed feed."""
    out = out or work_dir(spark, "stream_upsert")
    _run(start_upsert(table_stream(spark, tables, "claim_narratives"), f"{out}/current", f"{out}/_checkpoint"))
    return sinks.read_merged(spark, f"{out}/current").select(*FEED_COLUMNS)


def stream_daily_claim_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Running distinct versions and rows per claim date and source."""
    out = out or work_dir(spark, "stream_counts")
    for q in start_daily_counts(table_stream(spark, tables, "claim_narratives"), out):
        _run(q)
    return read_daily_counts(spark, out)


def stream_score_claims(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Score the streamed feed with the pinned model, each version once."""
    from claimsift.plans.scoring import pinned_model

    out = out or work_dir(spark, "stream_score")
    _run(start_scoring(table_stream(spark, tables, "claim_narratives"), pinned_model(spark, tables), out))
    path = f"{out}/predictions"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], "claim_id long, ingest_ts timestamp_ntz, model_code string, label int, "
                                         "score float, rec_create_by string")
    return spark.read.parquet(path).select(*VERSION_KEY, "model_code", "label", "score", "rec_create_by")


def stream_hazard_alerts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Product models with many fire or fuel-leak predictions on one run date."""
    out = out or work_dir(spark, "stream_alerts")
    _run(start_hazard_alerts(table_stream(spark, tables, "prediction_log"), out))
    path = f"{out}/alerts"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], "model_code string, rec_create_date date, label int, n_claims long")
    return sinks.read_merged(spark, path).select("model_code", "rec_create_date", "label", "n_claims")


def stream_windowed_counts_watermark(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Daily hazard counts over the streamed feed, dropping versions behind the watermark."""
    from claimsift.operators.predictions import latest_prediction_per_claim
    from claimsift.sources.tables import read_table

    out = out or work_dir(spark, "stream_windows")
    latest = latest_prediction_per_claim(read_table(spark, tables, "prediction_log"))
    _run(start_windowed_hazard_counts(table_stream(spark, tables, "claim_narratives"), latest,
                                      f"{out}/daily", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/daily")


def stream_prediction_changes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Tell which updates of a claim's narrative change its predicted hazard class, as the feed streams in."""
    from claimsift.plans.scoring import pinned_model

    out = out or work_dir(spark, "stream_changes")
    stream = table_stream(spark, tables, "claim_narratives")
    _run(start_prediction_changes(stream, pinned_model(spark, tables), f"{out}/changes", f"{out}/_checkpoint"))
    return spark.read.schema(CHANGES).parquet(f"{out}/changes")


STREAM_DEDUPE_CLAIM_FEED_SQL = "SELECT DISTINCT * FROM claim_narratives"

STREAM_UPSERT_CURRENT_CLAIMS_SQL = """
SELECT claim_id, source, model_code, dealer_code, country, mileage, Narrative, rec_create_date, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ingest_ts DESC) AS rn FROM claim_narratives)
WHERE rn = 1
"""

STREAM_DAILY_CLAIM_COUNTS_SQL = """
SELECT rec_create_date, source, count(DISTINCT (claim_id, ingest_ts)) AS n_versions, count(*) AS n_rows
FROM claim_narratives GROUP BY rec_create_date, source
"""

STREAM_HAZARD_ALERTS_SQL = """
SELECT model_code, rec_create_date, label, count(DISTINCT claim_id) AS n_claims
FROM prediction_log WHERE label IN (1, 7)
GROUP BY model_code, rec_create_date, label HAVING count(DISTINCT claim_id) >= 5
"""


def _stream_score_sql() -> str:
    from claimsift.plans.scoring import ARGMAX_SQL, _EXPSUM, PINNED_MODEL, logits_sql

    src = "SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL"
    return f"""
WITH {logits_sql(src, "claim_id, ingest_ts", "Narrative")},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, (1.0 / {_EXPSUM}) AS score FROM z),
v AS (SELECT DISTINCT claim_id, ingest_ts, model_code FROM claim_narratives
      WHERE rec_create_date IS NOT NULL AND rec_create_date >= CAST(ingest_ts AS DATE) - INTERVAL 7 DAY)
SELECT v.claim_id, v.ingest_ts, v.model_code, coalesce(p.label, 99) AS label,
       CAST(coalesce(floor(p.score * 1000 + 0.5) / 1000, 0.0) AS FLOAT) AS score,
       '{PINNED_MODEL}' AS rec_create_by
FROM v LEFT JOIN p ON v.claim_id = p.claim_id AND v.ingest_ts = p.ingest_ts
"""


STREAM_SCORE_CLAIMS_SQL = _stream_score_sql()


def _prediction_changes_sql() -> str:
    from claimsift.plans.scoring import ARGMAX_SQL, _CLAIMS_SRC, _EXPSUM, logits_sql

    return f"""
WITH {logits_sql(_CLAIMS_SRC, "claim_id, ingest_ts", "Narrative")},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, CAST(floor(1000 / {_EXPSUM} + 0.5) / 1000 AS FLOAT) AS score FROM z),
v AS (SELECT *, lag(ingest_ts) OVER w AS previous_ts, lag(label) OVER w AS old_label FROM p
      WINDOW w AS (PARTITION BY claim_id ORDER BY ingest_ts))
SELECT claim_id, ingest_ts, previous_ts, old_label, label, score, old_label = 0 AND label <> 0 AS escalated
FROM v WHERE old_label <> label
"""


STREAM_PREDICTION_CHANGES_SQL = _prediction_changes_sql()
