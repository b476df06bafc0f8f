"""Training-run history: clean the metric log, recompute the stop rule, summarise runs.

Runs log settings as (run, key, value) rows and metrics as (run, key, step,
value) rows; retries repeat rows and corrections re-log a value later. Every
report starts from ``clean_run_history`` (latest value per run, key and
step). Per-run windows are bounded by the number of epochs a run logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.distributed import global_rank

DEFAULT_PATIENCE = 2


def clean_run_history(metrics: DataFrame) -> DataFrame:
    """One row per (run, key, step): the latest logged value and how many rows were logged."""
    agg = metrics.groupBy("run_name", "key", "step").agg(
        F.max(F.struct("logged_at", "value")).alias("_l"), F.count(F.lit(1)).alias("n_logged")
    )
    return agg.select("run_name", "key", "step", F.col("_l.value").alias("value"),
                      F.col("_l.logged_at").alias("logged_at"), "n_logged")


def distinct_params(params: DataFrame) -> DataFrame:
    """One value per run and key (repeated rows are copies)."""
    return params.dropDuplicates(["run_name", "key"])


def int_param(params: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """(run_name, value as INT) for one setting; values that are not integers become NULL."""
    v = F.col("value")
    parsed = F.when(F.regexp_like(F.trim(v), F.lit("^[+-]?[0-9]+$")), F.trim(v).try_cast("int"))
    return distinct_params(params).filter(F.col("key") == key).select("run_name", parsed.alias(alias or key))


def stop_epochs(clean: DataFrame, params: DataFrame, key: str = "val_loss") -> DataFrame:
    """Per run: patience, epochs with ``key``, the stop epoch and the best epoch and loss.

    A step improves when its loss is not NaN and below every earlier non-NaN
    loss; the run stops at the first step at least ``patience`` steps after
    the last improving step (or after -1 when none improved yet).
    """
    patience = int_param(params, "early_stopping_patience", "patience")
    losses = clean.filter(F.col("key") == key).select("run_name", "step", "value")
    losses = losses.join(patience, "run_name", "left").withColumn(
        "patience", F.coalesce("patience", F.lit(DEFAULT_PATIENCE))
    )
    by_step = Window.partitionBy("run_name").orderBy("step")
    earlier = by_step.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_step.rowsBetween(Window.unboundedPreceding, 0)
    valid = F.when(~F.isnan("value"), F.col("value"))
    marked = losses.withColumn("_prev_best", F.min(valid).over(earlier)).withColumn(
        "_improves",
        (~F.isnan("value")) & (F.col("_prev_best").isNull() | (F.col("value") < F.col("_prev_best"))),
    )
    marked = marked.withColumn("_last_imp", F.max(F.when(F.col("_improves"), F.col("step"))).over(upto))
    marked = marked.withColumn(
        "_stops", (F.col("step") - F.coalesce(F.col("_last_imp"), F.lit(-1))) >= F.col("patience")
    )
    per_run = marked.groupBy("run_name").agg(
        F.first("patience").alias("patience"),
        F.count(F.lit(1)).alias("n_epochs"),
        F.min(F.when(F.col("_stops"), F.col("step"))).alias("stop_epoch"),
        F.collect_list(F.struct("step", "value", "_improves")).alias("_h"),
    )
    # Per-run history, bounded by the run's epochs.
    improving = F.filter(
        "_h", lambda h: h["_improves"] & (F.col("stop_epoch").isNull() | (h["step"] <= F.col("stop_epoch")))
    )
    best = F.array_max(F.transform(improving, lambda h: F.struct(h["step"].alias("s"), h["value"].alias("v"))))
    return per_run.select(
        "run_name",
        F.col("patience").cast("int").alias("patience"),
        "n_epochs",
        F.col("stop_epoch").cast("int").alias("stop_epoch"),
        best["s"].cast("int").alias("best_epoch"),
        best["v"].alias("best_loss"),
    )


def best_val_loss(clean: DataFrame) -> DataFrame:
    """Per run with val_loss rows: the smallest non-NaN val_loss and its step (lowest on ties)."""
    vals = clean.filter((F.col("key") == "val_loss") & ~F.isnan("value"))
    return vals.groupBy("run_name").agg(F.min(F.struct("value", "step")).alias("_b")).select(
        "run_name", F.col("_b.value").alias("best_val_loss"), F.col("_b.step").cast("int").alias("best_epoch")
    )


def metric_value(clean: DataFrame, key: str, alias: str) -> DataFrame:
    """(run_name, value) of a metric logged once per run (the latest step if more)."""
    rows = clean.filter(F.col("key") == key)
    return rows.groupBy("run_name").agg(F.max(F.struct("step", "value")).alias("_m")).select(
        "run_name", F.col("_m.value").alias(alias)
    )


def _int_value(value: F.Column) -> F.Column:
    trimmed = F.trim(value)
    return F.when(F.regexp_like(trimmed, F.lit("^[+-]?[0-9]+$")), trimmed.try_cast("int"))


def params_wide(params: DataFrame) -> DataFrame:
    """One row per run with every setting this library reads, in one conditional aggregation."""
    p = params.select("run_name", "key", "value", "logged_at")

    def pick(key: str) -> F.Column:
        return F.max(F.when(F.col("key") == key, F.col("value")))

    return p.groupBy("run_name").agg(
        *[pick(k).alias(k) for k in ("batch_size", "num_epochs", "early_stopping_patience", "optimizer",
                                     "tokenizer_type", "loss_fn", "termination_reason")],
        F.min("logged_at").alias("started_at"),
    )


def run_summary(clean: DataFrame, params: DataFrame) -> DataFrame:
    """One line per run: epochs, best val loss, test metrics, termination and status.

    Metrics are reduced per run in one conditional aggregation and joined
    once to the settings (full outer, so runs found in either table count).
    """
    key, value, step = F.col("key"), F.col("value"), F.col("step")
    per_run = clean.groupBy("run_name").agg(
        F.size(F.collect_set(F.when(key == "train_loss", step))).cast("long").alias("n_epochs"),
        F.min(F.when((key == "val_loss") & ~F.isnan(value), F.struct(value.alias("v"), step.alias("s")))).alias("_b"),
        F.max(F.when(key == "test_accuracy", F.struct(step.alias("s"), value.alias("v")))).alias("_ta"),
        F.max(F.when(key == "test_f1_score", F.struct(step.alias("s"), value.alias("v")))).alias("_tf"),
    )
    settings = params_wide(params).select("run_name", "termination_reason")
    out = per_run.join(settings, "run_name", "full_outer")
    has_test = F.col("_ta").isNotNull() | F.col("_tf").isNotNull()
    status = (
        F.when(F.col("termination_reason").isNotNull(), F.lit("stopped_early"))
        .when(has_test, F.lit("completed"))
        .otherwise(F.lit("crashed"))
    )
    return out.select(
        "run_name",
        F.coalesce("n_epochs", F.lit(0)).cast("long").alias("n_epochs"),
        F.col("_b.v").alias("best_val_loss"),
        F.col("_b.s").cast("int").alias("best_epoch"),
        F.col("_ta.v").alias("test_accuracy"),
        F.col("_tf.v").alias("test_f1"),
        "termination_reason",
        status.alias("status"),
    )


def run_params_wide(params: DataFrame) -> DataFrame:
    """Each run's settings as typed columns, with the learning rate parsed from the optimizer text."""
    wide = params_wide(params)
    lr = F.regexp_extract("optimizer", r"lr:\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)", 1)
    return wide.select(
        "run_name",
        _int_value(F.col("batch_size")).alias("batch_size"),
        _int_value(F.col("num_epochs")).alias("num_epochs"),
        _int_value(F.col("early_stopping_patience")).alias("early_stopping_patience"),
        F.when(lr != "", lr.try_cast("double")).alias("learning_rate"),
        "tokenizer_type",
        "loss_fn",
        "started_at",
    )


def run_leaderboard(clean: DataFrame) -> DataFrame:
    """Tested runs ranked by test F1, then best val loss (NULL last), then name."""
    f1 = metric_value(clean, "test_f1_score", "test_f1")
    board = (
        f1.join(metric_value(clean, "test_accuracy", "test_accuracy"), "run_name", "left")
        .join(best_val_loss(clean).drop("best_epoch"), "run_name", "left")
    )
    ranked = global_rank(
        board,
        [F.col("test_f1").desc(), F.col("best_val_loss").asc_nulls_last(), F.col("run_name").asc()],
    )
    return ranked.select("run_name", "test_f1", "test_accuracy", "best_val_loss", F.col("rank").cast("int"))


def metric_curves_wide(clean: DataFrame) -> DataFrame:
    """Per run and step: train and val curves side by side, gap and val loss change."""
    keys = {
        "train_loss": "train_loss", "val_loss": "val_loss", "train_accuracy": "train_accuracy",
        "val_accuracy": "val_accuracy", "val_f1_score": "val_f1",
    }
    rows = clean.filter(F.col("key").startswith("train_") | F.col("key").startswith("val_"))
    wide = rows.groupBy("run_name", "step").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(v) for k, v in keys.items()]
    )
    prev = F.lag("val_loss").over(Window.partitionBy("run_name").orderBy("step"))
    return wide.select(
        "run_name", "step", *keys.values(),
        (F.col("val_loss") - F.col("train_loss")).alias("gap"),
        (F.col("val_loss") - prev).alias("val_loss_delta"),
    )


def runs_with_nan_loss(metrics: DataFrame) -> DataFrame:
    """Runs with a NaN train or val loss: the first step, the keys and the row count."""
    nan = metrics.filter(F.col("key").isin("train_loss", "val_loss") & F.isnan("value"))
    return nan.groupBy("run_name").agg(
        F.min("step").cast("int").alias("first_nan_step"),
        F.array_sort(F.collect_set("key")).alias("nan_keys"),
        F.count(F.lit(1)).alias("n_nan_rows"),
    )


def stop_rule_audit(clean: DataFrame, params: DataFrame) -> DataFrame:
    """Does each run's logged termination agree with the recomputed stop rule?"""
    stops = stop_epochs(clean, params)
    last = clean.filter(F.col("key") == "val_loss").groupBy("run_name").agg(
        F.max("step").cast("int").alias("last_step")
    )
    logged = distinct_params(params).filter(
        (F.col("key") == "termination_reason") & (F.col("value") == "no_improvement")
    ).select("run_name", F.lit(True).alias("_logged"))
    out = stops.join(last, "run_name").join(logged, "run_name", "left")
    logged_stop = F.coalesce("_logged", F.lit(False))
    rule_stop = F.col("stop_epoch").isNotNull()
    agrees = (logged_stop == rule_stop) & (~(logged_stop & rule_stop) | (F.col("stop_epoch") == F.col("last_step")))
    return out.select(
        "run_name", logged_stop.alias("logged_stop"), rule_stop.alias("rule_stop"), "stop_epoch", "last_step",
        agrees.alias("agrees"),
    )


def micro_metrics_consistency(clean: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Logged epochs whose micro precision, recall or F1 differ from accuracy."""
    split = F.regexp_extract("key", r"^(train|val|test)_", 1)
    metric = F.regexp_extract("key", r"^(?:train|val|test)_(accuracy|precision|recall|f1_score)$", 1)
    rows = clean.select("run_name", "step", split.alias("split"), metric.alias("metric"), "value").filter(
        (F.col("split") != "") & (F.col("metric") != "")
    )
    wide = rows.groupBy("run_name", "split", "step").agg(
        F.max(F.when(F.col("metric") == "accuracy", F.col("value"))).alias("accuracy"),
        F.array_compact(
            F.collect_list(F.when(F.col("metric") != "accuracy", F.col("value")))
        ).alias("_others"),
    )
    diffs = F.transform("_others", lambda v: F.abs(v - F.col("accuracy")))
    out = wide.filter(F.col("accuracy").isNotNull()).select(
        "run_name", "split", "step", "accuracy", F.array_max(diffs).alias("max_abs_diff")
    )
    return out.filter(F.col("max_abs_diff") > tolerance)


def settings_effect_summary(wide_params: DataFrame, summary: DataFrame) -> DataFrame:
    """Best val loss reached under each batch size and learning rate."""
    runs = wide_params.select("run_name", "batch_size", "learning_rate").join(
        summary.select("run_name", "best_val_loss"), "run_name", "left"
    )
    return runs.groupBy("batch_size", "learning_rate").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("best_val_loss").alias("n_with_loss"),
        F.avg("best_val_loss").alias("mean_best_val_loss"),
        F.min("best_val_loss").alias("min_best_val_loss"),
    )
