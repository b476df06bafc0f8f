"""Parsing and monitoring the answers of an external batch predictor.

A predictor answers ``struct<label string, score float>``; labels usually read
``LABEL_<k>`` but arrive bare, padded with blanks, unknown or missing. Any
unusable answer falls back to the sentinel class 99 with score 0.0, exactly as
scoring treats a NULL narrative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.scoring import SENTINEL_LABEL, SENTINEL_SCORE, parse_label, round_score


def parse_predictor_output(raw: DataFrame, output_col: str = "output") -> DataFrame:
    """Add ``label`` (int), ``score`` (rounded float) and ``fallback`` from a predictor answer."""
    out = F.col(output_col)
    parsed = parse_label(out["label"])
    usable = out.isNotNull() & out["score"].isNotNull() & parsed.isNotNull()
    return raw.withColumns(
        {
            "label": F.when(usable, parsed).otherwise(F.lit(SENTINEL_LABEL)).cast("int"),
            "score": F.when(usable, round_score(out["score"])).otherwise(F.lit(SENTINEL_SCORE).cast("float")),
            "fallback": ~usable,
        }
    )


def fallback_reason(output_col: str = "output") -> F.Column:
    """Why an answer is unusable: null_output, null_label, null_score, bad_label, else ok."""
    out = F.col(output_col)
    return (
        F.when(out.isNull(), F.lit("null_output"))
        .when(out["label"].isNull(), F.lit("null_label"))
        .when(out["score"].isNull(), F.lit("null_score"))
        .when(parse_label(out["label"]).isNull(), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )


def predictor_fallback_rate(raw: DataFrame) -> DataFrame:
    """Per model, day and reason: calls and their share of that model's day."""
    counts = raw.groupBy("model_uri", F.to_date("scored_at").alias("day"), fallback_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("n_calls")
    )
    # At most five reasons per model and day: a bounded window.
    per_day = Window.partitionBy("model_uri", "day")
    return counts.withColumn("share", F.col("n_calls") / F.sum("n_calls").over(per_day))


def latest_predictor_answer(parsed: DataFrame) -> DataFrame:
    """Per claim and model: the latest call (ties to the highest call id) and the call count."""
    best = F.max(F.struct("scored_at", "call_id", "label", "score", "fallback"))
    agg = parsed.groupBy("claim_id", "model_uri").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_calls"))
    return agg.select(
        "claim_id", "model_uri", "_b.call_id", "_b.scored_at", "_b.label", "_b.score", "_b.fallback", "n_calls"
    )
