"""Other ways to score the claim feed: by counted phrases, in full length, with calibrated scores, and thresholds for alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.scoring import argmax_class, round_score, top_probability
from claimsift.operators import calibration, phrase_model
from claimsift.operators.feed import distinct_versions
from claimsift.operators.folds import assign_folds, linked_groups
from claimsift.operators.prepare import distinct_examples, usable_examples
from claimsift.operators.windows import score_windows
from claimsift.plans.scoring import _CLAIMS_SRC, _EXAMPLE_PREDICTIONS, _EXPSUM, ARGMAX_SQL, PINNED_MODEL, claim_logits, example_predictions, logits_sql, pinned_model
from claimsift.sources.tables import read_table

FOLDS = 5
ALERT_PRECISION = 0.9


def score_with_phrase_model(spark: SparkSession, tables: str) -> DataFrame:
    """Count a model of words and word pairs from all labelled texts and score every claim version with it."""
    model = phrase_model.count_model(distinct_examples(read_table(spark, tables, "labelled_claims")))
    feed = distinct_versions(read_table(spark, tables, "claim_narratives").select("claim_id", "ingest_ts", "Narrative"))
    return phrase_model.score_texts(feed, model, ["claim_id", "ingest_ts"], "Narrative", sentinel=-1)


def score_whole_narratives(spark: SparkSession, tables: str) -> DataFrame:
    """Score every claim version in full, to find hazards told after the words that daily scoring reads."""
    feed = distinct_versions(read_table(spark, tables, "claim_narratives").select("claim_id", "ingest_ts", "Narrative"))
    return score_windows(feed, pinned_model(spark, tables), ["claim_id", "ingest_ts"], "Narrative")


def calibrate_claim_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a temperature on the labelled texts and give every claim version a score that matches the hit rate."""
    model = pinned_model(spark, tables)
    examples = usable_examples(read_table(spark, tables, "labelled_claims"))
    temperature = calibration.fit_temperature(model.logits(examples, ["example_id", "target_class"], "text"))
    logits = claim_logits(read_table(spark, tables, "claim_narratives"), model)
    return logits.select(
        "claim_id", "ingest_ts", argmax_class("logits").alias("label"), top_probability("logits").alias("score"),
        top_probability(F.transform("logits", lambda z: z / temperature)).alias("calibrated_score"),
        F.lit(temperature).alias("temperature"),
    )


def alert_thresholds_by_class(spark: SparkSession, tables: str, precision: float = ALERT_PRECISION) -> DataFrame:
    """For each hazard, the lowest logged score at which alerts are right often enough, and how many hazards they catch."""
    model = pinned_model(spark, tables)
    predictions = example_predictions(read_table(spark, tables, "labelled_claims"), model)
    rounded = predictions.select("target_class", F.col("predicted").alias("label"), round_score("score").alias("score"))
    return calibration.alert_thresholds(rounded, list(range(1, model.num_classes)), precision)


def cross_validate_classifier(spark: SparkSession, tables: str, folds: int = FOLDS) -> DataFrame:
    """Predict every labelled example with a counted model that saw neither it nor an example linked to it.

    Gives an honest accuracy, and examples whose label no other text supports.
    """
    examples = usable_examples(read_table(spark, tables, "labelled_claims")).select("example_id", "claim_id", "text", "target_class")
    placed = examples.join(assign_folds(linked_groups(examples), folds), "example_id").checkpoint()
    models = phrase_model.count_fold_models(placed, folds)
    parts = [phrase_model.predict_texts(placed.where(F.col("fold") == f), model, ["example_id"], "text") for f, model in enumerate(models)]
    found = reduce(DataFrame.unionAll, parts)
    return placed.join(found, "example_id").select(
        "example_id", "group_id", "fold", F.col("target_class").alias("label"), F.col("label").alias("prediction"), F.col("probability").alias("score")
    )


# ---- the same results as SQL --------------------------------------------


def _words(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '[ \\t\\n\\r\\f\\v]+'), lambda w: w <> '')"


# Words of a list column ``ws`` and their pairs.
_PHRASES = "unnest(list_concat(ws, [ws[i] || ' ' || ws[i + 1] for i in range(1, len(ws))]))"

SCORE_WITH_PHRASE_MODEL_SQL = f"""
WITH e AS (SELECT DISTINCT example_id, target_class AS c, {_words('text')} AS ws FROM labelled_claims WHERE text IS NOT NULL AND target_class IS NOT NULL),
b AS (SELECT c, floor(ln(count(*) / (SELECT count(*) FROM e)) * 1024 + 0.5) / 1024 AS bias FROM e GROUP BY c),
o AS (SELECT c, {_PHRASES} AS f FROM e),
n AS (SELECT f, c, count(*) AS n FROM o GROUP BY ALL),
t AS (SELECT c, (SELECT coalesce(sum(n), 0) FROM n WHERE n.c = b.c) + 0.1 * (SELECT count(DISTINCT f) FROM n) AS total FROM b),
w AS (SELECT g.f, t.c, floor(ln((coalesce(n.n, 0) + 0.1) / t.total) * 1024 + 0.5) / 1024 AS weight
      FROM (SELECT DISTINCT f FROM n) g CROSS JOIN t LEFT JOIN n ON n.f = g.f AND n.c = t.c),
v AS (SELECT DISTINCT claim_id, ingest_ts, Narrative, {_words('Narrative')} AS ws FROM claim_narratives),
s AS (SELECT claim_id, ingest_ts, c, sum(weight) AS z FROM (SELECT claim_id, ingest_ts, {_PHRASES} AS f FROM v)
      JOIN w USING (f) GROUP BY ALL),
z AS (SELECT v.claim_id, v.ingest_ts, b.c, b.bias + coalesce(s.z, 0) AS z
      FROM v CROSS JOIN b LEFT JOIN s ON s.claim_id = v.claim_id AND s.ingest_ts = v.ingest_ts AND s.c = b.c WHERE v.Narrative IS NOT NULL),
m AS (SELECT *, max(z) OVER (PARTITION BY claim_id, ingest_ts) AS top FROM z)
SELECT claim_id, ingest_ts, CAST(min(c) FILTER (z = top) AS INTEGER) AS label, CAST(round(1 / sum(exp(z - top)), 3) AS FLOAT) AS score
FROM m GROUP BY claim_id, ingest_ts
UNION ALL SELECT claim_id, ingest_ts, -1, 0.0 FROM v WHERE Narrative IS NULL
"""

_WINDOWS = f"""
SELECT claim_id, ingest_ts, w, array_to_string(ws[(w - 1) * size + 1 : w * size], ' ') AS text
FROM (SELECT *, unnest(range(1, greatest(ceil(len(ws) / size), 1)::BIGINT + 1)) AS w
      FROM (SELECT claim_id, ingest_ts, {_words('Narrative')} AS ws, (SELECT max_length - 2 FROM model_versions WHERE model_uri = '{PINNED_MODEL}') AS size
            FROM ({_CLAIMS_SRC})))
"""

SCORE_WHOLE_NARRATIVES_SQL = f"""
WITH {logits_sql(_WINDOWS, "claim_id, ingest_ts, w", "text")},
p AS (SELECT claim_id, ingest_ts, w, {ARGMAX_SQL} AS label, CAST(floor(1000 / {_EXPSUM} + 0.5) / 1000 AS FLOAT) AS score FROM z),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id, ingest_ts ORDER BY label = 0, score DESC, w) AS place,
             count(*) OVER (PARTITION BY claim_id, ingest_ts) AS n, first_value(label) OVER (PARTITION BY claim_id, ingest_ts ORDER BY w) AS first_label FROM p)
SELECT claim_id, ingest_ts, n::INTEGER AS n_windows, first_label, label, score, w::INTEGER AS "window", first_label = 0 AND label <> 0 AS missed_hazard
FROM r WHERE place = 1
UNION ALL SELECT DISTINCT claim_id, ingest_ts, 0, 99, 99, 0.0, NULL, false FROM claim_narratives WHERE Narrative IS NULL
"""

ALERT_THRESHOLDS_BY_CLASS_SQL = f"""{_EXAMPLE_PREDICTIONS},
s AS (SELECT target_class AS t, predicted AS c, CAST(floor(score * 1000 + 0.5) / 1000 AS FLOAT) AS score FROM pred),
a AS (SELECT DISTINCT c, score, count(*) OVER d AS n, count(*) FILTER (t = c) OVER d AS hits FROM s
      WINDOW d AS (PARTITION BY c ORDER BY score DESC RANGE UNBOUNDED PRECEDING)),
b AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY score) AS place FROM a WHERE 10 * hits >= 9 * n)
SELECT k.c::INTEGER AS class_id, b.score AS threshold, coalesce(b.n, 0) AS n_alerts, b.hits / b.n AS precision,
       coalesce(b.hits, 0) / nullif((SELECT count(*) FROM s WHERE t = k.c), 0) AS recall
FROM range(1, 8) k(c) LEFT JOIN b ON b.c = k.c AND b.place = 1
"""
