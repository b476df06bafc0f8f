"""Single workflow steps as jobs over a folder of tables.

Each job runs one step of the preparation, scoring or logging workflow on the
real tables, so the step can be checked and timed on its own: the typed scan,
the text-and-label selection, the look-back filter, the class count, the
Arrow predictor, appending predictions, saving and loading a model version,
evaluating per split, and writing a run's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators import prepare as prep
from claimsift.operators.feed import VERSION_KEY, distinct_versions
from claimsift.plans import scoring
from claimsift.session import work_dir
from claimsift.sources import sinks
from claimsift.sources.tables import read_table

LOOKBACK_DAYS = 7


def scan_table(spark: SparkSession, tables: str) -> DataFrame:
    """The claim feed read with its declared schema (a drifted file fails the read)."""
    return read_table(spark, tables, "claim_narratives", strict=True)


def select_text_label(spark: SparkSession, tables: str) -> DataFrame:
    """The training columns of usable labelled examples: id, text and class."""
    return prep.usable_examples(read_table(spark, tables, "labelled_claims")).select(
        "example_id", "text", "target_class"
    )


def filter_lookback(spark: SparkSession, tables: str) -> DataFrame:
    """Claim rows dated on or after the run date minus seven days (NULL dates dropped)."""
    cutoff = (dt.date.fromisoformat(scoring.RUN_DATE) - dt.timedelta(days=LOOKBACK_DAYS)).isoformat()
    return read_table(spark, tables, "claim_narratives").filter(F.col("rec_create_date") >= F.lit(cutoff).cast("date"))


def count_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct classes of the usable labelled examples, with their minimum and maximum."""
    return prep.usable_examples(read_table(spark, tables, "labelled_claims")).agg(
        F.count_distinct("target_class").alias("num_classes"),
        F.min("target_class").alias("min_class"),
        F.max("target_class").alias("max_class"),
    )


def predict_text(spark: SparkSession, tables: str) -> DataFrame:
    """The Arrow predictor on every distinct claim version: class and unrounded probability."""
    model = scoring.pinned_model(spark, tables)
    versions = distinct_versions(read_table(spark, tables, "claim_narratives"))
    pred = model.predict_text(spark)(F.col("Narrative"))
    return versions.select(*VERSION_KEY, pred["label"].alias("label"), pred["score"].alias("score"))


def append_predictions(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Run the seven-day scoring twice into one predictions table: appends never deduplicate."""
    target = target or work_dir(spark, "appended_predictions")
    scoring.score_recent_claims(spark, tables, target)
    return scoring.score_recent_claims(spark, tables, target)


def save_load_model(spark: SparkSession, tables: str, registry: str | None = None) -> DataFrame:
    """Save the pinned model as version 17, load that version back and return its weights."""
    from claimsift.operators.registry import load_model

    registry = registry or work_dir(spark, "registry")
    scoring.publish_model_version(spark, tables, registry)
    loaded = load_model(spark, registry, "models:/hazard_type_classifier/17")
    return loaded.weights.select(
        F.lit(loaded.settings.model_uri).alias("model_uri"), "token_id", "class_id", "weight"
    )


def evaluate_split(spark: SparkSession, tables: str) -> DataFrame:
    """The pinned model on each split of the labelled table: rows, accuracy, losses.

    Batches of 16 follow example id order within each split (one ranking for
    all splits); ``loss`` is the mean of batch means, ``row_loss`` the mean per row.
    """
    from claimsift.functions.distributed import global_rank

    labelled = read_table(spark, tables, "labelled_claims")
    split = prep.split_train_val_test(prep.usable_examples(labelled)).select("example_id", "split")
    preds = scoring.example_predictions(labelled, scoring.pinned_model(spark, tables)).join(split, "example_id")
    ranked = global_rank(preds, [F.col("example_id")], name="_r", within=["split"])
    batched = ranked.withColumn("batch_id", F.floor((F.col("_r") - 1) / scoring.EVAL_BATCH))
    per_batch = batched.groupBy("split", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("predicted") == F.col("target_class")).alias("_hit"),
        F.sum("loss").alias("_loss"),
    )
    return per_batch.groupBy("split").agg(
        F.sum("_n").alias("n"),
        (F.sum("_hit") / F.sum("_n")).alias("accuracy"),
        F.avg(F.col("_loss") / F.col("_n")).alias("loss"),
        (F.sum("_loss") / F.sum("_n")).alias("row_loss"),
    )


def write_run_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Log an evaluation of the pinned model as a run: settings and per-split metric rows.

    Metrics go to ``run_metrics`` in long form (run_name, key, step, value,
    logged_at) and settings to ``run_params``; the metric rows are returned.
    """
    out = out or work_dir(spark, "run_history")
    run_name = f"evaluate_{scoring.PINNED_MODEL.rsplit('/', 2)[-2]}_{scoring.PINNED_MODEL.rsplit('/', 1)[-1]}"
    per_split = evaluate_split(spark, tables)
    long = per_split.select(
        F.lit(run_name).alias("run_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.concat(F.col("split"), F.lit(f"_{m}")).alias("key"), F.col(src).alias("value"))
                    for m, src in (("accuracy", "accuracy"), ("precision", "accuracy"), ("recall", "accuracy"),
                                   ("f1_score", "accuracy"), ("loss", "loss"))
                ]
            )
        ).alias("m"),
    ).select("run_name", "m.key", F.lit(0).alias("step"), "m.value")
    long = long.filter(~F.col("key").startswith("test_") | ~F.col("key").endswith("_loss"))
    sinks.append_table(long.withColumn("logged_at", F.localtimestamp()), f"{out}/run_metrics")
    params = spark.createDataFrame(
        [(run_name, "model_uri", scoring.PINNED_MODEL), (run_name, "batch_size", str(scoring.EVAL_BATCH))],
        "run_name string, key string, value string",
    ).withColumn("logged_at", F.localtimestamp())
    sinks.append_table(params, f"{out}/run_params")
    return spark.read.parquet(f"{out}/run_metrics").select("run_name", "key", "step", "value")


SCAN_TABLE_SQL = "SELECT * FROM claim_narratives"

SELECT_TEXT_LABEL_SQL = """
SELECT DISTINCT example_id, text, target_class FROM labelled_claims
WHERE text IS NOT NULL AND target_class IS NOT NULL
"""

FILTER_LOOKBACK_SQL = f"""
SELECT * FROM claim_narratives WHERE rec_create_date >= DATE '{scoring.RUN_DATE}' - INTERVAL 7 DAY
"""

COUNT_CLASSES_SQL = """
SELECT count(DISTINCT target_class) AS num_classes, min(target_class) AS min_class, max(target_class) AS max_class
FROM labelled_claims WHERE text IS NOT NULL AND target_class IS NOT NULL
"""

APPEND_PREDICTIONS_SQL = f"""
WITH once AS ({scoring.SCORE_RECENT_CLAIMS_SQL})
SELECT * FROM once UNION ALL SELECT * FROM once
"""

SAVE_LOAD_MODEL_SQL = f"""
SELECT 'models:/hazard_type_classifier/17' AS model_uri, token_id, class_id, weight
FROM model_weights WHERE model_uri = '{scoring.PINNED_MODEL}'
"""

_PREDICT = scoring.logits_sql(
    "SELECT DISTINCT claim_id, ingest_ts, Narrative FROM claim_narratives WHERE Narrative IS NOT NULL",
    "claim_id, ingest_ts", "Narrative",
)

PREDICT_TEXT_SQL = f"""
WITH {_PREDICT},
p AS (SELECT claim_id, ingest_ts, {scoring.ARGMAX_SQL} AS label, 1.0 / {scoring._EXPSUM} AS score FROM z),
v AS (SELECT DISTINCT claim_id, ingest_ts FROM claim_narratives)
SELECT v.claim_id, v.ingest_ts, coalesce(p.label, 99) AS label, coalesce(p.score, 0.0) AS score
FROM v LEFT JOIN p ON v.claim_id = p.claim_id AND v.ingest_ts = p.ingest_ts
"""


def _evaluate_split_sql() -> str:
    from claimsift.plans.labelled import _SPLIT

    return f"""{scoring._EXAMPLE_PREDICTIONS}, {_SPLIT},
b AS (SELECT s.split, p.*, (row_number() OVER (PARTITION BY s.split ORDER BY p.example_id) - 1) // 16 AS batch
      FROM pred p JOIN split s USING (example_id)),
pb AS (SELECT split, batch, count(*) AS n, count(*) FILTER (WHERE predicted = target_class) AS hit,
              sum(loss) AS l FROM b GROUP BY split, batch)
SELECT split, sum(n)::BIGINT AS n, sum(hit) / sum(n) AS accuracy, avg(l / n) AS loss, sum(l) / sum(n) AS row_loss
FROM pb GROUP BY split
"""


EVALUATE_SPLIT_SQL = _evaluate_split_sql()
