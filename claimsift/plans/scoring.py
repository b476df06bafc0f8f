"""Scoring jobs with the pinned model: logits, probabilities, evaluation and output tables.

Keyed analyses (one row per claim version or example) use the model's JVM
path, which rides the shuffle of the de-duplication step. Jobs that score
rows as they are (``score_recent_claims``) use the Arrow predictor so that the
plan is one narrow stage from the pruned, filtered scan to the append.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.scoring import argmax_class, cross_entropy, probabilities, top_probability
from claimsift.operators import metrics
from claimsift.operators.feed import FEED_COLUMNS, distinct_versions
from claimsift.operators.model import LinearTextModel, with_prediction
from claimsift.operators.prepare import usable_examples
from claimsift.session import work_dir
from claimsift.sources import sinks
from claimsift.sources.tables import read_table, table_path

PINNED_MODEL = "models:/hazard_type_classifier/16"
RUN_DATE = "2026-06-30"
LOOKBACK_DAYS = 7
EVAL_BATCH = 16


def pinned_model(spark: SparkSession, tables: str, uri: str = PINNED_MODEL) -> LinearTextModel:
    """The model version ``uri`` from the model tables in ``tables``."""
    return LinearTextModel.from_tables(
        read_table(spark, tables, "model_versions"),
        read_table(spark, tables, "vocabulary"),
        read_table(spark, tables, "model_weights"),
        uri,
    )


# ---- operators on DataFrames ---------------------------------------------


def claim_logits(feed: DataFrame, model: LinearTextModel) -> DataFrame:
    """Logits and sequence length of every distinct claim version with a narrative."""
    versions = distinct_versions(feed.filter(F.col("Narrative").isNotNull()))
    return model.logits(versions, ["claim_id", "ingest_ts"], "Narrative")


def claim_probabilities(logits: DataFrame) -> DataFrame:
    return logits.select(
        "claim_id", "ingest_ts",
        probabilities("logits").alias("probs"),
        argmax_class("logits").alias("label"),
        top_probability("logits").alias("score"),
    )


def example_predictions(labelled: DataFrame, model: LinearTextModel) -> DataFrame:
    """Usable labelled examples with logits, prediction, unrounded score and loss."""
    examples = usable_examples(labelled)
    # The class travels in the key, so the table is read and de-duplicated once.
    return model.logits(examples, ["example_id", "target_class"], "text").select(
        "example_id",
        "target_class",
        argmax_class("logits").alias("predicted"),
        top_probability("logits").alias("score"),
        cross_entropy("logits", "target_class").alias("loss"),
    )


def score_recent(
    feed: DataFrame, model: LinearTextModel, as_of: str, lookback_days: int = LOOKBACK_DAYS,
    date_col: str = "rec_create_date", text_col: str = "Narrative",
) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``lookback_days``, scored and stamped.

    The date predicate compares the bare column with a literal, so it reaches
    the Parquet scan (and partition pruning) unchanged. Every kept row is
    scored, repeats included, and ``rec_create_date`` becomes the run date. The
    plan has no shuffle at any size.
    """
    cutoff = (dt.date.fromisoformat(as_of) - dt.timedelta(days=lookback_days)).isoformat()
    recent = feed.filter(F.col(date_col) >= F.lit(cutoff).cast("date"))
    predictor = model.predict_text(feed.sparkSession)
    scored = with_prediction(recent, predictor, text_col)
    return scored.withColumns(
        {"rec_create_date": F.lit(as_of).cast("date"), "rec_create_by": F.lit(model.settings.model_uri)}
    )


def rescore_range(
    feed: DataFrame, model: LinearTextModel, start: str, end: str, run_date: str
) -> DataFrame:
    """Every distinct claim version dated in ``[start, end]``, scored with ``model``."""
    dated = feed.filter(F.col("rec_create_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    versions = distinct_versions(dated)
    predictor = model.predict_text(feed.sparkSession)
    scored = with_prediction(versions, predictor, "Narrative")
    return scored.select(
        *[c for c in FEED_COLUMNS if c != "rec_create_date"],
        F.col("rec_create_date").alias("claim_date"),
        F.lit(run_date).cast("date").alias("rec_create_date"),
        "label",
        "score",
        F.lit(model.settings.model_uri).alias("rec_create_by"),
    )


def score_table(
    spark: SparkSession,
    model: LinearTextModel,
    source: str,
    target: str,
    text_col: str = "Narrative",
    date_col: str = "rec_create_date",
    lookback_days: int = LOOKBACK_DAYS,
    as_of: str | None = None,
    label_col: str = "label",
    score_col: str = "score",
) -> DataFrame:
    """Score the recent rows of a table and append them to another table.

    ``source`` and ``target`` are catalog table names or storage paths. Rows
    dated on or after ``as_of`` (default: today, UTC) minus ``lookback_days``
    are kept; every input column passes through, the prediction lands in
    ``label_col`` and ``score_col``, ``rec_create_date`` is stamped with
    ``as_of`` and ``rec_create_by`` with the model URI. One ``as_of`` serves
    both the cut-off and the stamp. Returns the rows appended by this run.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date().isoformat()
    rows = sinks.read_target(spark, source)
    out = score_recent(rows, model, as_of, lookback_days, date_col, text_col)
    if label_col != "label" or score_col != "score":
        out = out.withColumnsRenamed({"label": label_col, "score": score_col})
    out = out.persist()
    sinks.append_table(out, target)
    return out


def replay_scoring(feed: DataFrame, model: LinearTextModel, start: str, end: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The log rows that daily runs with ``model`` from ``start`` to ``end`` would have appended.

    A feed row takes part in every run from its arrival until its claim date
    leaves the look-back. It is scored once and then repeated for these runs.
    """
    oldest = (dt.date.fromisoformat(start) - dt.timedelta(days=lookback_days)).isoformat()
    rows = feed.where(F.col("rec_create_date") >= F.lit(oldest).cast("date")).select(
        "claim_id", "source", "model_code", "country", "ingest_ts", "Narrative",
        F.greatest(F.to_date("ingest_ts"), F.lit(start).cast("date")).alias("first_run"),
        F.least(F.date_add("rec_create_date", lookback_days), F.lit(end).cast("date")).alias("last_run"),
    ).where("first_run <= last_run")
    scored = with_prediction(rows, model.predict_text(feed.sparkSession), "Narrative")
    return scored.select(
        "claim_id", "source", "model_code", "country", "ingest_ts", "label", "score",
        F.explode(F.sequence("first_run", "last_run")).alias("rec_create_date"),
        F.lit(model.settings.model_uri).alias("rec_create_by"),
    )


# ---- jobs over a folder of tables ----------------------------------------


def class_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Raw per-class scores of the pinned model for each claim version."""
    return claim_logits(read_table(spark, tables, "claim_narratives"), pinned_model(spark, tables))


def class_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Softmax probabilities, predicted class and its probability for each claim version."""
    return claim_probabilities(class_logits(spark, tables))


def cross_entropy_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Per-example loss and prediction of the pinned model on the labelled table."""
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    return preds.select("example_id", "target_class", "predicted", "loss")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled examples counted by true and predicted class."""
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    return metrics.confusion_counts(preds, "target_class", "predicted").select(
        F.col("target_class").alias("true_class"), "predicted", "n"
    )


def evaluate_fixed_model(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, micro metrics and batch/row losses of the pinned model on the labelled table."""
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    preds = preds.persist()
    head = metrics.accuracy_and_micro(preds, "target_class", "predicted")
    losses = metrics.epoch_loss(metrics.batches_in_order(preds, "example_id", EVAL_BATCH))
    stacked = head.unionByName(losses, allowMissingColumns=True)
    cols = ["n", "accuracy", "micro_precision", "micro_recall", "micro_f1", "loss", "row_loss"]
    # Two single-row results folded into one row.
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def classification_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per-class and summary precision, recall, F1 and support of the pinned model, written as the new table ``out``."""
    out = out or work_dir(spark, "classification_report")
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    sinks.write_once(metrics.classification_report(preds, "target_class", "predicted"), out)
    return sinks.read_target(spark, out)


def calibration_by_score_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Confidence against hit rate in ten score bins, with the expected calibration error."""
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    return metrics.calibration_bins(preds, "target_class", "predicted", "score")


def label_noise_audit(spark: SparkSession, tables: str, min_score: float = 0.9) -> DataFrame:
    """Labelled examples whose class disagrees with a confident prediction of the pinned model.

    Candidates for relabelling before training: the model gives another class
    a probability of at least ``min_score``.
    """
    preds = example_predictions(read_table(spark, tables, "labelled_claims"), pinned_model(spark, tables))
    return preds.filter((F.col("predicted") != F.col("target_class")) & (F.col("score") >= min_score)).select(
        "example_id", "target_class", "predicted", "score"
    )


def score_recent_claims(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Score the last seven days of claims and append them to the predictions table.

    ``target`` is the predictions table; by default a new folder under the
    shared checkpoint folder, so the returned rows are this run's append.
    """
    target = target or work_dir(spark, "predictions")
    out = score_recent(read_table(spark, tables, "claim_narratives"), pinned_model(spark, tables), RUN_DATE)
    sinks.append_table(out.select(*FEED_COLUMNS, "label", "score", "rec_create_by"), target)
    return sinks.read_target(spark, target)


def rescore_date_range(spark: SparkSession, tables: str, target: str | None = None,
                       start: str = "2026-01-01", end: str = "2026-03-31", run_date: str = RUN_DATE) -> DataFrame:
    """Re-score a claim-date range, replacing the model's earlier output for those dates.

    The target is partitioned by model and claim date. A date of the range that
    has no claims any more is emptied.
    """
    target = target or work_dir(spark, "rescored")
    out = rescore_range(read_table(spark, tables, "claim_narratives"), pinned_model(spark, tables), start, end,
                        run_date)
    partition = ["rec_create_by", "claim_date"]
    in_range = (F.col("rec_create_by") == PINNED_MODEL) & F.col("claim_date").between(
        F.lit(start).cast("date"), F.lit(end).cast("date")
    )
    if sinks.path_exists(spark, target):
        stored = spark.read.parquet(target).filter(in_range).select(*partition).distinct()
        # One row per day of the range at most.
        emptied = stored.join(out.select(*partition).distinct(), partition, "left_anti").collect()
        sinks.empty_partitions(spark, target, [{name: str(row[name]) for name in partition} for row in emptied])
    sinks.overwrite_partitions(out, target, partition)
    return spark.read.parquet(target).filter(in_range).select(*out.columns)


def publish_model_version(spark: SparkSession, tables: str, registry: str | None = None) -> DataFrame:
    """Save the pinned model as version 17 and return the saved version's summary row."""
    from claimsift.operators.registry import save_model

    registry = registry or work_dir(spark, "registry")
    model = pinned_model(spark, tables)
    return save_model(spark, model, registry, "hazard_type_classifier", 17)


def score_any_table(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Two daily scoring runs over the labelled texts, appended to one predictions table."""
    target = target or work_dir(spark, "scored_table")
    model = pinned_model(spark, tables, "models:/hazard_type_classifier/15")
    source = table_path(tables, "labelled_claims", spark)
    for as_of in ("2026-06-29", RUN_DATE):
        score_table(spark, model, source, target, text_col="text", date_col="labelled_at", as_of=as_of).unpersist()
    return sinks.read_target(spark, target)


# First and last run date of each model version in the rebuilt year.
MODEL_PERIODS = {
    "models:/hazard_type_classifier/14": ("2025-07-01", "2025-10-28"),
    "models:/hazard_type_classifier/15": ("2025-10-29", "2026-02-25"),
    "models:/hazard_type_classifier/16": ("2026-02-26", "2026-06-30"),
}


def rebuild_prediction_log(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Rebuild a year of the predictions log by replaying each day's run with that day's model version."""
    target = target or work_dir(spark, "rebuilt_log")
    feed = read_table(spark, tables, "claim_narratives")
    runs = [replay_scoring(feed, pinned_model(spark, tables, uri), *period) for uri, period in MODEL_PERIODS.items()]
    sinks.write_once(reduce(DataFrame.unionAll, runs), target)
    return sinks.read_target(spark, target)


# ---- the same results in SQL ----------------------------------------------


def logits_sql(source: str, key: str, text: str, uri: str = PINNED_MODEL) -> str:
    """CTEs ``seq`` and ``z`` computing logits over ``src`` for the model ``uri``."""
    return f"""
src AS ({source}),
m AS (SELECT * FROM model_versions WHERE model_uri = '{uri}'),
tok AS (SELECT {key}, list_filter(regexp_split_to_array({text}, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '') AS toks FROM src),
pos AS (SELECT {key}, toks[i] AS token, i FROM (SELECT *, generate_subscripts(toks, 1) AS i FROM tok)),
seq AS (
  SELECT {key}, coalesce(v.token_id, (SELECT unk_id FROM m)) AS id FROM pos LEFT JOIN vocabulary v ON v.token = pos.token
  WHERE i <= (SELECT max_length FROM m) - 2
  UNION ALL SELECT {key}, (SELECT bos_id FROM m) FROM src
  UNION ALL SELECT {key}, (SELECT eos_id FROM m) FROM src),
npos AS (SELECT {key}, count(*)::INTEGER AS n_positions FROM seq GROUP BY ALL),
zc AS (SELECT s.*, w.class_id, w.weight FROM seq s JOIN model_weights w ON w.token_id = s.id AND w.model_uri = '{uri}'),
zs AS (SELECT {key}, class_id, sum(weight) AS z FROM zc GROUP BY ALL),
grid AS (SELECT src.*, c FROM src, range(0, 8) r(c)),
z AS (
  SELECT {', '.join('g.' + k.strip() for k in key.split(','))},
         list(coalesce(zs.z, 0.0)::DOUBLE ORDER BY g.c) AS logits
  FROM grid g LEFT JOIN zs ON {' AND '.join(f'zs.{k.strip()} = g.{k.strip()}' for k in key.split(','))}
       AND zs.class_id = g.c
  GROUP BY ALL)
"""


_CLAIMS_SRC = "SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL"
_EXAMPLES_SRC = """SELECT DISTINCT example_id, text, target_class FROM labelled_claims
                   WHERE text IS NOT NULL AND target_class IS NOT NULL"""
_CLAIM_LOGITS = logits_sql(_CLAIMS_SRC, "claim_id, ingest_ts", "Narrative")
_EXAMPLE_LOGITS = logits_sql(_EXAMPLES_SRC, "example_id", "text")

ARGMAX_SQL = "(list_position(logits, list_max(logits)) - 1)::INTEGER"
_EXPSUM = "list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))"

CLASS_LOGITS_SQL = f"""
WITH {_CLAIM_LOGITS}
SELECT z.claim_id, z.ingest_ts, z.logits, npos.n_positions
FROM z JOIN npos ON z.claim_id = npos.claim_id AND z.ingest_ts = npos.ingest_ts
"""

CLASS_PROBABILITIES_SQL = f"""
WITH {_CLAIM_LOGITS}
SELECT claim_id, ingest_ts,
       list_transform(logits, lambda x: exp(x - list_max(logits)) / {_EXPSUM}) AS probs,
       {ARGMAX_SQL} AS label, 1.0 / {_EXPSUM} AS score
FROM z
"""

_EXAMPLE_PREDICTIONS = f"""
WITH {_EXAMPLE_LOGITS},
pred AS (
  SELECT z.example_id, src.target_class, {ARGMAX_SQL} AS predicted, 1.0 / {_EXPSUM} AS score,
         list_max(logits) + ln({_EXPSUM}) - logits[src.target_class + 1] AS loss
  FROM z JOIN src ON z.example_id = src.example_id)
"""

CROSS_ENTROPY_LOSS_SQL = f"{_EXAMPLE_PREDICTIONS} SELECT example_id, target_class, predicted, loss FROM pred"

CONFUSION_MATRIX_SQL = f"""{_EXAMPLE_PREDICTIONS}
SELECT target_class AS true_class, predicted, count(*) AS n FROM pred GROUP BY ALL"""

EVALUATE_FIXED_MODEL_SQL = f"""{_EXAMPLE_PREDICTIONS},
b AS (SELECT (row_number() OVER (ORDER BY example_id) - 1) // 16 AS batch, loss,
             (predicted = target_class)::INTEGER AS hit FROM pred),
pb AS (SELECT batch, avg(loss) AS bl FROM b GROUP BY batch)
SELECT count(*) AS n, avg(hit) AS accuracy, avg(hit) AS micro_precision, avg(hit) AS micro_recall,
       avg(hit) AS micro_f1, (SELECT avg(bl) FROM pb) AS loss, avg(loss) AS row_loss
FROM b
"""

CLASSIFICATION_REPORT_SQL = f"""{_EXAMPLE_PREDICTIONS},
cls AS (SELECT target_class AS c FROM pred UNION SELECT predicted FROM pred),
per AS (
  SELECT c,
         (SELECT count(*) FROM pred WHERE target_class = c) AS support,
         (SELECT count(*) FROM pred WHERE predicted = c) AS npred,
         (SELECT count(*) FROM pred WHERE predicted = c AND target_class = c) AS tp
  FROM cls),
mt AS (SELECT c, support, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
             CASE WHEN support + npred = 0 THEN 0.0 ELSE 2 * tp / (support + npred) END AS f1, tp FROM per),
n AS (SELECT count(*) AS n FROM pred)
SELECT CAST(c AS VARCHAR) AS class, precision, recall, f1, support FROM mt
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT sum(tp) FROM mt) / (SELECT n FROM n), (SELECT n FROM n)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM mt
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM n), sum(recall * support) / (SELECT n FROM n),
                 sum(f1 * support) / (SELECT n FROM n), (SELECT n FROM n) FROM mt
"""

CALIBRATION_BY_SCORE_BIN_SQL = f"""{_EXAMPLE_PREDICTIONS},
b AS (SELECT least(floor(score * 10), 9)::INTEGER AS bin, score, (predicted = target_class)::DOUBLE AS hit FROM pred),
g AS (SELECT bin, count(*) AS n, avg(score) AS mean_score, avg(hit) AS accuracy,
             abs(avg(hit) - avg(score)) AS gap FROM b GROUP BY bin)
SELECT bin, n, mean_score, accuracy, gap, sum(n * gap) OVER () / sum(n) OVER () AS ece FROM g
"""

SCORE_RECENT_CLAIMS_SQL = f"""
WITH {logits_sql("SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL", "claim_id, ingest_ts", "Narrative")},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, (1.0 / {_EXPSUM}) AS score FROM z)
SELECT c.claim_id, c.source, c.model_code, c.dealer_code, c.country, c.mileage, c.Narrative,
       DATE '{RUN_DATE}' AS rec_create_date, c.ingest_ts,
       coalesce(p.label, 99) AS label,
       CAST(coalesce(floor(p.score * 1000 + 0.5) / 1000, 0.0) AS FLOAT) AS score,
       '{PINNED_MODEL}' AS rec_create_by
FROM claim_narratives c LEFT JOIN p ON c.claim_id = p.claim_id AND c.ingest_ts = p.ingest_ts
WHERE c.rec_create_date >= DATE '{RUN_DATE}' - INTERVAL 7 DAY
"""

RESCORE_DATE_RANGE_SQL = f"""
WITH {logits_sql("SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL AND rec_create_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'", "claim_id, ingest_ts", "Narrative")},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, (1.0 / {_EXPSUM}) AS score FROM z),
c AS (SELECT DISTINCT * FROM claim_narratives WHERE rec_create_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
SELECT c.claim_id, c.source, c.model_code, c.dealer_code, c.country, c.mileage, c.Narrative, c.ingest_ts,
       c.rec_create_date AS claim_date, DATE '{RUN_DATE}' AS rec_create_date,
       coalesce(p.label, 99) AS label,
       CAST(coalesce(floor(p.score * 1000 + 0.5) / 1000, 0.0) AS FLOAT) AS score,
       '{PINNED_MODEL}' AS rec_create_by
FROM c LEFT JOIN p ON c.claim_id = p.claim_id AND c.ingest_ts = p.ingest_ts
"""

PUBLISH_MODEL_VERSION_SQL = f"""
SELECT 'models:/hazard_type_classifier/17' AS model_uri, 17 AS version, num_classes, max_length, bos_id, pad_id,
       eos_id, unk_id,
       (SELECT count(*) FROM model_weights WHERE model_uri = '{PINNED_MODEL}') AS n_weights,
       (SELECT count(*) FROM vocabulary) AS n_tokens
FROM model_versions WHERE model_uri = '{PINNED_MODEL}'
"""

LABEL_NOISE_AUDIT_SQL = f"""{_EXAMPLE_PREDICTIONS}
SELECT example_id, target_class, predicted, score FROM pred WHERE predicted <> target_class AND score >= 0.9
"""

_SCORE = "CAST(coalesce(floor(p.score * 1000 + 0.5) / 1000, 0.0) AS FLOAT)"

SCORE_ANY_TABLE_SQL = f"""
WITH {logits_sql("SELECT DISTINCT text FROM labelled_claims WHERE text IS NOT NULL", "text", "text", "models:/hazard_type_classifier/15")},
p AS (SELECT text, {ARGMAX_SQL} AS label, 1.0 / {_EXPSUM} AS score FROM z)
SELECT l.*, coalesce(p.label, 99) AS label, {_SCORE} AS score, d.d AS rec_create_date,
       'models:/hazard_type_classifier/15' AS rec_create_by
FROM (VALUES (DATE '2026-06-29'), (DATE '2026-06-30')) d(d)
JOIN labelled_claims l ON l.labelled_at >= d.d - INTERVAL 7 DAY
LEFT JOIN p ON p.text = l.text
"""

REBUILD_PREDICTION_LOG_SQL = " UNION ALL ".join(f"""(
WITH {logits_sql(_CLAIMS_SRC, "claim_id, ingest_ts", "Narrative", uri)},
p AS (SELECT claim_id, ingest_ts, {ARGMAX_SQL} AS label, 1.0 / {_EXPSUM} AS score FROM z),
d AS (SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS d)
SELECT c.claim_id, c.source, c.model_code, c.country, c.ingest_ts, coalesce(p.label, 99) AS label, {_SCORE} AS score,
       d.d AS rec_create_date, '{uri}' AS rec_create_by
FROM claim_narratives c JOIN d ON c.ingest_ts::DATE <= d.d AND c.rec_create_date >= d.d - INTERVAL 7 DAY
LEFT JOIN p ON p.claim_id = c.claim_id AND p.ingest_ts = c.ingest_ts)""" for uri, (first, last) in MODEL_PERIODS.items())
