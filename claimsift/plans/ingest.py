"""Stateful batch jobs: ingest the feed, keep current claims, score incrementally.

Each job can be rerun safely. Ingest appends only versions the target does not
hold yet; the current-claims merge replaces a row only with a later version;
incremental scoring records a high-water mark after each committed run and
writes each run's rows to its own partition, so a retried run replaces its
own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsift.operators.feed import FEED_COLUMNS, VERSION_KEY, distinct_versions, flag_rejects
from claimsift.operators.model import LinearTextModel, with_prediction
from claimsift.session import work_dir
from claimsift.sources import sinks
from claimsift.sources.tables import read_table


def _append_new_versions(rows: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows whose (claim_id, ingest_ts) the target does not hold yet.

    Of a partitioned target only the partitions that ``rows`` touch are read.
    """
    spark = rows.sparkSession
    if sinks.path_exists(spark, target):
        held = spark.read.parquet(target)
        if partition_by:
            # One row per partition, here per claim date.
            held = held.join(F.broadcast(rows.select(*partition_by).distinct()), partition_by, "left_semi")
        rows = rows.join(held.select(*VERSION_KEY), VERSION_KEY, "left_anti")
    sinks.append_table(rows, target, partition_by)


def ingest_feed(feed: DataFrame, claims_target: str, quarantine_target: str) -> None:
    """Write accepted distinct rows to the claims table (partitioned by claim date)
    and rejected rows with their reason to the quarantine table."""
    flagged = flag_rejects(feed).persist()
    accepted = flagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = flagged.filter(F.col("reject_reason").isNotNull())
    _append_new_versions(accepted, claims_target, ["rec_create_date"])
    _append_new_versions(rejected, quarantine_target)
    flagged.unpersist()


def ingest_claim_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Read the feed with its declared schema (a mismatch fails), flag and write it.

    Returns every distinct feed row with its ``reject_reason`` (NULL when
    accepted), read back from the claims and quarantine tables.
    """
    out = out or work_dir(spark, "ingest")
    feed = read_table(spark, tables, "claim_narratives", strict=True)
    claims, quarantine = f"{out}/claims", f"{out}/quarantine"
    ingest_feed(feed, claims, quarantine)
    stored = spark.read.parquet(claims).select(*FEED_COLUMNS).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    if sinks.path_exists(spark, quarantine):
        stored = stored.unionByName(spark.read.parquet(quarantine).select(*FEED_COLUMNS, "reject_reason"))
    return stored


def upsert_claims(feed: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge feed rows into the current-claims table keyed by claim_id.

    The stored row is the claim's latest version; ``versions`` keeps the set
    of versions seen, so the version count stays exact when batches overlap.
    """
    rows = feed.withColumn("versions", F.array(F.col("ingest_ts")))
    sinks.merge_latest(rows, target, ["claim_id"], "ingest_ts", buckets=buckets, union_sets=("versions",))


def read_current_claims(spark: SparkSession, target: str) -> DataFrame:
    stored = sinks.read_merged(spark, target)
    return stored.select(*FEED_COLUMNS, F.size("versions").cast("long").alias("n_versions"))


def upsert_current_claims(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Merge the claim feed into the current-claims table and return the table."""
    target = target or work_dir(spark, "current_claims")
    upsert_claims(read_table(spark, tables, "claim_narratives"), target)
    return read_current_claims(spark, target)


MARKS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("cutoff", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
])


class IncrementalScorer:
    """Scores claim versions that arrived after the last committed high-water mark.

    ``state`` holds the marks table (one row per committed run); ``output``
    holds scored rows partitioned by ``run_id``. A run writes its partition
    (overwriting a failed attempt of the same run) and only then records its
    mark, so a failed run leaves the mark unchanged.
    """

    def __init__(self, spark: SparkSession, model: LinearTextModel, state: str, output: str):
        self.spark, self.model, self.state, self.output = spark, model, state, output

    def high_water_mark(self):
        if not sinks.path_exists(self.spark, self.state):
            return None, 0
        row = self.spark.read.parquet(self.state).agg(F.max("cutoff"), F.max("run_id")).first()
        return row[0], int(row[1] or 0)

    def run(self, feed: DataFrame, cutoff) -> int:
        mark, last_run = self.high_water_mark()
        if mark is not None and cutoff <= mark:
            return 0
        # As text: a Python datetime would be read in the time zone of this process.
        moment = lambda value: F.lit(str(value)).cast("timestamp_ntz")
        cond = F.col("ingest_ts") <= moment(cutoff)
        if mark is not None:
            cond = cond & (F.col("ingest_ts") > moment(mark))
        fresh = distinct_versions(feed.filter(cond))
        run_id = last_run + 1
        scored = with_prediction(fresh, self.model.predict_text(self.spark), "Narrative").select(
            *VERSION_KEY, "label", "score",
            F.lit(self.model.settings.model_uri).alias("rec_create_by"), F.lit(run_id).alias("run_id"),
        )
        sinks.overwrite_partitions(scored, self.output, ["run_id"])
        n = self.spark.read.parquet(self.output).filter(F.col("run_id") == run_id).count()
        mark_row = self.spark.createDataFrame([(run_id, cutoff, n)], MARKS_SCHEMA)
        sinks.append_table(mark_row, self.state)
        return n

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.output).select(*VERSION_KEY, "label", "score", "rec_create_by")


def incremental_score_since_checkpoint(spark: SparkSession, tables: str, out: str | None = None,
                                       runs: int = 3) -> DataFrame:
    """Score the feed in ``runs`` successive runs up to its latest arrival; return all scored rows.

    Cut-offs are spread over the feed's arrival times (approximate
    quantiles), the last one at the greatest ``ingest_ts``.
    """
    from claimsift.plans.scoring import pinned_model

    out = out or work_dir(spark, "incremental")
    feed = read_table(spark, tables, "claim_narratives")
    scorer = IncrementalScorer(spark, pinned_model(spark, tables), f"{out}/marks", f"{out}/scored")
    probs = [i / runs for i in range(1, runs)]
    stats = feed.agg(
        F.percentile_approx("ingest_ts", probs).alias("q"), F.max("ingest_ts").alias("hi")
    ).first()
    if stats["hi"] is None:
        return scorer.spark.createDataFrame([], "claim_id long, ingest_ts timestamp_ntz, label int, score float, "
                                                "rec_create_by string")
    cuts = sorted(set(stats["q"] or []))
    for cutoff in [*[c for c in cuts if c < stats["hi"]], stats["hi"]]:
        scorer.run(feed, cutoff)
    return scorer.results()


INGEST_CLAIM_FEED_SQL = """
SELECT DISTINCT claim_id, source, model_code, dealer_code, country, mileage, Narrative, rec_create_date, ingest_ts,
       CASE WHEN rec_create_date IS NULL THEN 'null_date'
            WHEN Narrative IS NULL THEN 'null_text'
            WHEN regexp_full_match(Narrative, '[ \\t\\n\\r\\f\\v]*') THEN 'blank_text' END AS reject_reason
FROM claim_narratives
"""

UPSERT_CURRENT_CLAIMS_SQL = """
SELECT claim_id, source, model_code, dealer_code, country, mileage, Narrative, rec_create_date, ingest_ts, n_versions
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ingest_ts DESC) AS rn,
             count(DISTINCT ingest_ts) OVER (PARTITION BY claim_id) AS n_versions
      FROM claim_narratives)
WHERE rn = 1
"""


def _incremental_sql() -> str:
    from claimsift.plans.scoring import ARGMAX_SQL, _EXPSUM, PINNED_MODEL, logits_sql

    src = "SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL"
    return f"""
WITH {logits_sql(src, "claim_id, ingest_ts", "Narrative")},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, (1.0 / {_EXPSUM}) AS score FROM z),
v AS (SELECT DISTINCT claim_id, ingest_ts FROM claim_narratives)
SELECT v.claim_id, v.ingest_ts, coalesce(p.label, 99) AS label,
       CAST(coalesce(floor(p.score * 1000 + 0.5) / 1000, 0.0) AS FLOAT) AS score,
       '{PINNED_MODEL}' AS rec_create_by
FROM v LEFT JOIN p ON v.claim_id = p.claim_id AND v.ingest_ts = p.ingest_ts
"""


INCREMENTAL_SCORE_SINCE_CHECKPOINT_SQL = _incremental_sql()
