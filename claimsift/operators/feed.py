"""Operators over the raw claim feed.

The feed delivers claim versions keyed by ``(claim_id, ingest_ts)``; exact
re-deliveries repeat a version, and a claim can come again later with an
extended narrative. Rows equal on the version key are identical, so every
"exact repeats once" step is a ``dropDuplicates`` on that key, which shuffles
once on it and collapses repeats map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.text import is_blank

VERSION_KEY = ["claim_id", "ingest_ts"]
FEED_COLUMNS = [
    "claim_id", "source", "model_code", "dealer_code", "country",
    "mileage", "Narrative", "rec_create_date", "ingest_ts",
]


def distinct_versions(feed: DataFrame) -> DataFrame:
    """One row per claim version; rows equal on ``(claim_id, ingest_ts)`` are copies."""
    return feed.dropDuplicates(VERSION_KEY)


def lag_days() -> F.Column:
    """Days from the claim date to the arrival date (negative when dated after arrival)."""
    return F.datediff(F.to_date("ingest_ts"), F.col("rec_create_date")).cast("int")


def current_claims(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each claim with its number of distinct versions.

    The row with the greatest ``ingest_ts`` wins; rows tied on it are copies.
    ``columns`` limits the carried columns (claim_id and ingest_ts always
    come along): Parquet pruning cannot reach inside the struct the latest
    row travels in, so callers that need a few columns should name them.
    """
    wanted = FEED_COLUMNS if columns is None else [c for c in FEED_COLUMNS if c in columns or c in VERSION_KEY]
    others = [c for c in wanted if c not in ("claim_id", "ingest_ts")]
    latest = F.max(F.struct(F.col("ingest_ts"), *[F.col(c) for c in others]))
    # A claim's versions are few, so their set is small: counting it keeps the
    # whole reduction in one hash aggregate and one shuffle.
    agg = feed.groupBy("claim_id").agg(
        latest.alias("_l"), F.size(F.collect_set("ingest_ts")).cast("long").alias("n_versions")
    )
    return agg.select(*[F.col(f"_l.{c}").alias(c) if c != "claim_id" else F.col(c) for c in wanted], "n_versions")


def unscored_claims(feed: DataFrame, log: DataFrame, start: str, end: str) -> DataFrame:
    """Claim versions dated in ``[start, end]`` that never reached the predictions log."""
    dated = distinct_versions(
        feed.filter(F.col("rec_create_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    )
    scored = log.select(*VERSION_KEY)
    return dated.join(scored, VERSION_KEY, "left_anti").select(
        *VERSION_KEY, "rec_create_date", "model_code", lag_days().alias("lag_days")
    )


def late_arrivals_never_scored(feed: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Claim versions that arrived more than ``lookback_days`` after their claim date.

    A daily run on date d scores rows that arrived by d and are dated on or
    after d minus the look-back, so a version arriving later than that is
    never picked up by any run.
    """
    dated = feed.filter(F.col("rec_create_date").isNotNull())
    late = dated.filter(lag_days() > lookback_days)
    return distinct_versions(late).select(
        *VERSION_KEY, "rec_create_date", "source", "model_code", lag_days().alias("lag_days")
    )


def claims_per_model_code_daily(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily distinct claims per product model, with a trailing distinct count.

    The trailing count fans each distinct (model, claim, date) out to the
    ``window_days`` dates whose window contains it and counts distinct claims
    there: a fixed fan-out instead of a per-row window of sets.
    """
    dated = feed.filter(F.col("rec_create_date").isNotNull())
    daily = dated.groupBy("model_code", "rec_create_date").agg(
        F.count_distinct("claim_id").alias("n_claims"), F.count(F.lit(1)).alias("n_rows")
    )
    seen = dated.select("model_code", "rec_create_date", "claim_id").distinct()
    fanned = seen.select(
        "model_code",
        "claim_id",
        F.explode(F.sequence(F.col("rec_create_date"), F.date_add("rec_create_date", window_days - 1))).alias(
            "rec_create_date"
        ),
    )
    trailing = fanned.groupBy("model_code", "rec_create_date").agg(
        F.count_distinct("claim_id").alias("trailing_7d")
    )
    return daily.join(trailing, ["model_code", "rec_create_date"], "left").select(
        "model_code", "rec_create_date", "n_claims", "n_rows", "trailing_7d"
    )


def claim_revision_history(feed: DataFrame) -> DataFrame:
    """Claims delivered in two or more versions: counts, span and narrative change."""
    agg = feed.groupBy("claim_id").agg(
        F.size(F.collect_set("ingest_ts")).cast("long").alias("n_versions"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct("ingest_ts", "Narrative")).alias("_first"),
        F.max(F.struct("ingest_ts", "Narrative")).alias("_last"),
    )
    multi = agg.filter(F.col("n_versions") >= 2)
    first_text, last_text = F.col("_first.Narrative"), F.col("_last.Narrative")
    return multi.select(
        "claim_id",
        "n_versions",
        (F.col("_rows") - F.col("n_versions")).alias("n_redeliveries"),
        F.col("_first.ingest_ts").alias("first_ingest"),
        F.col("_last.ingest_ts").alias("last_ingest"),
        F.char_length(first_text).cast("int").alias("first_len"),
        F.char_length(last_text).cast("int").alias("last_len"),
        (~first_text.eqNullSafe(last_text)).alias("text_changed"),
    )


def approx_distinct_claims_by_model_code(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct claims per product model."""
    return feed.groupBy("model_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("claim_id", rsd).cast("long").alias("approx_claims"),
    )


def flag_rejects(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with ``reject_reason`` (NULL for accepted rows)."""
    reason = (
        F.when(F.col("rec_create_date").isNull(), F.lit("null_date"))
        .when(F.col("Narrative").isNull(), F.lit("null_text"))
        .when(is_blank("Narrative"), F.lit("blank_text"))
    )
    return distinct_versions(feed).withColumn("reject_reason", reason)
