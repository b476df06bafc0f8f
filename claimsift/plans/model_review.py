"""Jobs that explain a model version and compare it with another one, and the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import model_review as ops
from claimsift.plans.scoring import ARGMAX_SQL, PINNED_MODEL, logits_sql, pinned_model
from claimsift.sources.tables import read_table

PREVIOUS_MODEL = "models:/hazard_type_classifier/15"


def compare_model_release(
    spark: SparkSession, tables: str, old: str = PREVIOUS_MODEL, new: str = PINNED_MODEL
) -> DataFrame:
    """Labelled examples that a new model version fixes and breaks, per hazard class."""
    labelled = read_table(spark, tables, "labelled_claims")
    return ops.compare_models(labelled, pinned_model(spark, tables, old), pinned_model(spark, tables, new))


def explain_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The five words that speak most for each claim version's predicted hazard class."""
    return ops.explain_predictions(read_table(spark, tables, "claim_narratives"), pinned_model(spark, tables))


def model_drift_by_token(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly frequency of the pinned model's most predictive tokens in scored narratives."""
    log, feed = (read_table(spark, tables, name) for name in ("prediction_log", "claim_narratives"))
    return ops.drift_by_token(log, feed, pinned_model(spark, tables))


_TEXTS = "SELECT DISTINCT text FROM labelled_claims WHERE text IS NOT NULL AND target_class IS NOT NULL"

COMPARE_MODEL_RELEASE_SQL = f"""
WITH a AS (WITH {logits_sql(_TEXTS, "text", "text", PREVIOUS_MODEL)} SELECT text, {ARGMAX_SQL} AS label FROM z),
b AS (WITH {logits_sql(_TEXTS, "text", "text", PINNED_MODEL)} SELECT text, {ARGMAX_SQL} AS label FROM z),
e AS (SELECT DISTINCT example_id, text, target_class FROM labelled_claims WHERE text IS NOT NULL AND target_class IS NOT NULL),
r AS (SELECT target_class, a.label = target_class AS was, b.label = target_class AS now
      FROM e JOIN a ON a.text = e.text JOIN b ON b.text = e.text)
SELECT target_class, count(*) AS n, count(*) FILTER (WHERE was AND now) AS both_right,
       count(*) FILTER (WHERE NOT was AND now) AS fixed, count(*) FILTER (WHERE was AND NOT now) AS broken,
       count(*) FILTER (WHERE NOT was AND NOT now) AS both_wrong,
       count(*) FILTER (WHERE was) / count(*) AS old_recall, count(*) FILTER (WHERE now) / count(*) AS new_recall
FROM r GROUP BY target_class
"""

# Strength of every ordinary vocabulary token for each of the eight classes.
_STRENGTHS = f"""
w AS (SELECT token_id, class_id, weight FROM model_weights WHERE model_uri = '{PINNED_MODEL}'),
mean AS (SELECT token_id, sum(weight) / 8 AS m FROM w GROUP BY token_id),
strengths AS (
  SELECT v.token, v.token_id, c.c::INTEGER AS class_id, coalesce(w.weight, 0) - mean.m AS strength
  FROM vocabulary v JOIN mean ON mean.token_id = v.token_id CROSS JOIN range(0, 8) c(c)
  LEFT JOIN w ON w.token_id = v.token_id AND w.class_id = c.c
  WHERE v.token_id > 3)
"""

_CLAIMS = "SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL"

EXPLAIN_PREDICTIONS_SQL = f"""
WITH {logits_sql(_CLAIMS, "claim_id, ingest_ts", "Narrative")}, {_STRENGTHS},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label FROM z),
n AS (SELECT claim_id, ingest_ts, id, count(*) AS n FROM seq GROUP BY ALL),
c AS (SELECT n.claim_id, n.ingest_ts, p.label, s.token, n.n * s.strength AS contribution
      FROM n JOIN p ON p.claim_id = n.claim_id AND p.ingest_ts = n.ingest_ts
      JOIN strengths s ON s.token_id = n.id AND s.class_id = p.label),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id, ingest_ts ORDER BY contribution DESC, token)::INTEGER AS rank
      FROM c WHERE contribution > 0)
SELECT claim_id, ingest_ts, rank, label, token, contribution FROM r WHERE rank <= 5
"""

MODEL_DRIFT_BY_TOKEN_SQL = f"""
WITH {_STRENGTHS},
top AS (SELECT * FROM strengths WHERE strength > 0
        QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY strength DESC, token) <= 20),
texts AS (SELECT claim_id, ingest_ts, regexp_split_to_array(Narrative, '[ \\t\\n\\r\\f\\v]+') AS toks FROM ({_CLAIMS})),
rows AS (SELECT date_trunc('week', l.rec_create_date)::DATE AS week_start, t.toks
         FROM (SELECT DISTINCT * FROM prediction_log WHERE label <> 99) l
         JOIN texts t ON t.claim_id = l.claim_id AND t.ingest_ts = l.ingest_ts),
weeks AS (SELECT week_start, count(*) AS n_week FROM rows GROUP BY week_start),
hits AS (SELECT week_start, token, count(*) AS n
         FROM (SELECT week_start, unnest(list_distinct(toks)) AS token FROM rows) GROUP BY ALL),
g AS (SELECT w.week_start, t.class_id, t.token, t.strength, coalesce(h.n, 0) AS n_rows, coalesce(h.n, 0) / n_week AS share
      FROM weeks w CROSS JOIN top t LEFT JOIN hits h ON h.week_start = w.week_start AND h.token = t.token)
SELECT *, share - first_value(share) OVER (PARTITION BY class_id, token ORDER BY week_start) AS shift FROM g
"""
