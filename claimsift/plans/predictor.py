"""Jobs over the external predictor's raw answers (raw_predictions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import predictor as ops
from claimsift.sources.tables import read_table


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_predictor_output(read_table(spark, tables, "raw_predictions"))


def parse_predictor_output(spark: SparkSession, tables: str) -> DataFrame:
    """Integer class and rounded score per call, with the (99, 0.0) fallback."""
    return _parsed(spark, tables).select("call_id", "claim_id", "model_uri", "label", "score", "fallback")


def predictor_fallback_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of unusable answers per model and reason."""
    return ops.predictor_fallback_rate(read_table(spark, tables, "raw_predictions"))


def latest_predictor_answer(spark: SparkSession, tables: str) -> DataFrame:
    """Each claim's most recent parsed answer per model."""
    return ops.latest_predictor_answer(_parsed(spark, tables))


# Parsed answers; scores are rounded half up on the score's decimal form.
_PARSED = """
parsed AS (
  SELECT call_id, claim_id, model_uri, scored_at,
         regexp_replace(replace(output.label, 'LABEL_', ''), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS s,
         output IS NOT NULL AND output.score IS NOT NULL
           AND regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS INTEGER) IS NOT NULL AS ok,
         output.score AS raw_score
  FROM raw_predictions),
answers AS (
  SELECT call_id, claim_id, model_uri, scored_at,
         CASE WHEN ok THEN TRY_CAST(s AS INTEGER) ELSE 99 END AS label,
         CAST(CASE WHEN ok THEN round(CAST(CAST(raw_score AS VARCHAR) AS DECIMAL(18, 9)), 3) ELSE 0.0 END AS FLOAT)
           AS score,
         NOT coalesce(ok, false) AS fallback
  FROM parsed)
"""

PARSE_PREDICTOR_OUTPUT_SQL = f"WITH {_PARSED} SELECT call_id, claim_id, model_uri, label, score, fallback FROM answers"

PREDICTOR_FALLBACK_RATE_SQL = """
WITH r AS (
  SELECT model_uri, CAST(scored_at AS DATE) AS day,
         CASE WHEN output IS NULL THEN 'null_output'
              WHEN output.label IS NULL THEN 'null_label'
              WHEN output.score IS NULL THEN 'null_score'
              WHEN NOT regexp_full_match(
                     regexp_replace(replace(output.label, 'LABEL_', ''),
                                    '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[+-]?[0-9]+')
                   OR TRY_CAST(regexp_replace(replace(output.label, 'LABEL_', ''),
                                    '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS INTEGER) IS NULL
                THEN 'bad_label'
              ELSE 'ok' END AS reason
  FROM raw_predictions)
SELECT model_uri, day, reason, count(*) AS n_calls,
       count(*) / sum(count(*)) OVER (PARTITION BY model_uri, day) AS share
FROM r GROUP BY model_uri, day, reason
"""

LATEST_PREDICTOR_ANSWER_SQL = f"""
WITH {_PARSED},
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id, model_uri ORDER BY scored_at DESC, call_id DESC) AS rn,
             count(*) OVER (PARTITION BY claim_id, model_uri) AS n_calls
      FROM answers)
SELECT claim_id, model_uri, call_id, scored_at, label, score, fallback, n_calls FROM r WHERE rn = 1
"""
