"""Jobs over the training-run history tables (run_params, run_metrics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import runs as ops
from claimsift.sources.tables import read_table


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_run_history(read_table(spark, tables, "run_metrics"))


def _params(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_params")


def clean_run_history(spark: SparkSession, tables: str) -> DataFrame:
    """One value per run, metric and epoch; later re-logs win."""
    return _clean(spark, tables)


def early_stopping_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Where the patience rule stops each run, and its best epoch."""
    return ops.stop_epochs(_clean(spark, tables), _params(spark, tables))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One line per training run."""
    return ops.run_summary(_clean(spark, tables), _params(spark, tables))


def run_params_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's settings as typed columns."""
    return ops.run_params_wide(_params(spark, tables))


def run_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Tested runs ranked by test F1."""
    return ops.run_leaderboard(_clean(spark, tables))


def metric_curves_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Train and validation curves side by side per run and epoch."""
    return ops.metric_curves_wide(_clean(spark, tables))


def runs_with_nan_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Runs that logged a NaN loss and where it first appeared."""
    return ops.runs_with_nan_loss(read_table(spark, tables, "run_metrics"))


def stop_rule_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Logged termination against the recomputed stop rule."""
    return ops.stop_rule_audit(_clean(spark, tables), _params(spark, tables))


def micro_metrics_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Logged epochs whose micro metrics differ from accuracy."""
    return ops.micro_metrics_consistency(_clean(spark, tables))


def settings_effect_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Best validation loss per batch size and learning rate."""
    params = _params(spark, tables)
    return ops.settings_effect_summary(ops.run_params_wide(params), ops.run_summary(_clean(spark, tables), params))


CLEAN_RUN_HISTORY_SQL = """
SELECT run_name, key, step, value, logged_at, n_logged FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name, key, step ORDER BY logged_at DESC) AS rn,
         count(*) OVER (PARTITION BY run_name, key, step) AS n_logged
  FROM run_metrics) WHERE rn = 1
"""

_CLEAN = f"clean AS ({CLEAN_RUN_HISTORY_SQL})"

# NaN is tested through the value's text form below: DuckDB can fold isnan()
# to false from Parquet min/max statistics, which do not record NaN.
_PARAMS = "params AS (SELECT DISTINCT run_name, key, value FROM run_params)"
_INT = "CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END"

EARLY_STOPPING_EPOCH_SQL = f"""
WITH {_CLEAN}, {_PARAMS},
pat AS (SELECT run_name, {_INT} AS patience FROM params WHERE key = 'early_stopping_patience'),
l AS (SELECT c.run_name, c.step, c.value, coalesce(p.patience, 2) AS patience
      FROM clean c LEFT JOIN pat p USING (run_name) WHERE c.key = 'val_loss'),
m AS (SELECT *, min(CASE WHEN NOT (lower(CAST(value AS VARCHAR)) = 'nan') THEN value END) OVER (
                  PARTITION BY run_name ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM l),
i AS (SELECT *, NOT (lower(CAST(value AS VARCHAR)) = 'nan') AND (prev_best IS NULL OR value < prev_best) AS improves FROM m),
j AS (SELECT *, max(CASE WHEN improves THEN step END) OVER (
                  PARTITION BY run_name ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
      FROM i),
s AS (SELECT run_name, any_value(patience) AS patience, count(*) AS n_epochs,
             min(CASE WHEN step - coalesce(last_imp, -1) >= patience THEN step END) AS stop_epoch
      FROM j GROUP BY run_name),
b AS (SELECT s.run_name, max(j.step) AS best_epoch FROM s JOIN j USING (run_name)
      WHERE j.improves AND (s.stop_epoch IS NULL OR j.step <= s.stop_epoch) GROUP BY s.run_name)
SELECT s.run_name, s.patience::INTEGER AS patience, s.n_epochs, s.stop_epoch::INTEGER AS stop_epoch,
       b.best_epoch::INTEGER AS best_epoch, l.value AS best_loss
FROM s LEFT JOIN b USING (run_name) LEFT JOIN l ON l.run_name = s.run_name AND l.step = b.best_epoch
"""

_TEST = """tst AS (SELECT run_name,
                  arg_max(value, step) FILTER (WHERE key = 'test_accuracy') AS test_accuracy,
                  arg_max(value, step) FILTER (WHERE key = 'test_f1_score') AS test_f1
           FROM clean WHERE key IN ('test_accuracy', 'test_f1_score') GROUP BY run_name)"""

RUN_SUMMARY_SQL = f"""
WITH {_CLEAN}, {_PARAMS}, {_TEST},
best AS (SELECT run_name, min(value) AS best_val_loss,
                min(step) FILTER (WHERE value = mv) AS best_epoch
         FROM (SELECT run_name, step, value, min(value) OVER (PARTITION BY run_name) AS mv
               FROM clean WHERE key = 'val_loss' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan')) GROUP BY run_name),
names AS (SELECT run_name FROM clean UNION SELECT run_name FROM run_params),
ep AS (SELECT run_name, count(DISTINCT step) AS n_epochs FROM clean WHERE key = 'train_loss' GROUP BY run_name),
tr AS (SELECT run_name, value AS termination_reason FROM params WHERE key = 'termination_reason')
SELECT n.run_name, coalesce(ep.n_epochs, 0) AS n_epochs, best.best_val_loss, best.best_epoch::INTEGER AS best_epoch,
       tst.test_accuracy, tst.test_f1, tr.termination_reason,
       CASE WHEN tr.termination_reason IS NOT NULL THEN 'stopped_early'
            WHEN tst.test_accuracy IS NOT NULL OR tst.test_f1 IS NOT NULL THEN 'completed' ELSE 'crashed' END AS status
FROM names n LEFT JOIN ep USING (run_name) LEFT JOIN best USING (run_name) LEFT JOIN tst USING (run_name)
     LEFT JOIN tr USING (run_name)
"""

RUN_PARAMS_WIDE_SQL = f"""
WITH {_PARAMS},
w AS (SELECT run_name,
             max({_INT}) FILTER (WHERE key = 'batch_size') AS batch_size,
             max({_INT}) FILTER (WHERE key = 'num_epochs') AS num_epochs,
             max({_INT}) FILTER (WHERE key = 'early_stopping_patience') AS early_stopping_patience,
             max(TRY_CAST(NULLIF(regexp_extract(value, 'lr:\\s*([-+]?[0-9]*\\.?[0-9]+(?:[eE][-+]?[0-9]+)?)', 1), '')
                 AS DOUBLE)) FILTER (WHERE key = 'optimizer') AS learning_rate,
             max(value) FILTER (WHERE key = 'tokenizer_type') AS tokenizer_type,
             max(value) FILTER (WHERE key = 'loss_fn') AS loss_fn
      FROM params GROUP BY run_name),
s AS (SELECT run_name, min(logged_at) AS started_at FROM run_params GROUP BY run_name)
SELECT w.*, s.started_at FROM w JOIN s USING (run_name)
"""

RUN_LEADERBOARD_SQL = f"""
WITH {_CLEAN}, {_TEST},
best AS (SELECT run_name, min(value) AS best_val_loss FROM clean
         WHERE key = 'val_loss' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan') GROUP BY run_name)
SELECT run_name, test_f1, test_accuracy, best_val_loss,
       CAST(row_number() OVER (ORDER BY test_f1 DESC, best_val_loss ASC NULLS LAST, run_name) AS INTEGER) AS rank
FROM tst LEFT JOIN best USING (run_name) WHERE test_f1 IS NOT NULL
"""

METRIC_CURVES_WIDE_SQL = f"""
WITH {_CLEAN},
w AS (SELECT run_name, step,
             max(value) FILTER (WHERE key = 'train_loss') AS train_loss,
             max(value) FILTER (WHERE key = 'val_loss') AS val_loss,
             max(value) FILTER (WHERE key = 'train_accuracy') AS train_accuracy,
             max(value) FILTER (WHERE key = 'val_accuracy') AS val_accuracy,
             max(value) FILTER (WHERE key = 'val_f1_score') AS val_f1
      FROM clean WHERE key LIKE 'train\\_%' ESCAPE '\\' OR key LIKE 'val\\_%' ESCAPE '\\'
      GROUP BY run_name, step)
SELECT *, val_loss - train_loss AS gap,
       val_loss - lag(val_loss) OVER (PARTITION BY run_name ORDER BY step) AS val_loss_delta
FROM w
"""

RUNS_WITH_NAN_LOSS_SQL = """
WITH m AS (SELECT run_name, key, step, (lower(CAST(value AS VARCHAR)) = 'nan') AS is_nan FROM run_metrics
           WHERE key IN ('train_loss', 'val_loss'))
SELECT run_name, min(CASE WHEN is_nan THEN step END)::INTEGER AS first_nan_step,
       list_sort(list_distinct(list(CASE WHEN is_nan THEN key END))) AS nan_keys,
       sum(CASE WHEN is_nan THEN 1 ELSE 0 END)::BIGINT AS n_nan_rows
FROM m GROUP BY run_name HAVING sum(CASE WHEN is_nan THEN 1 ELSE 0 END) > 0
"""

STOP_RULE_AUDIT_SQL = f"""
WITH stops AS ({EARLY_STOPPING_EPOCH_SQL}),
{_CLEAN},
last AS (SELECT run_name, max(step)::INTEGER AS last_step FROM clean WHERE key = 'val_loss' GROUP BY run_name),
lg AS (SELECT DISTINCT run_name, true AS logged FROM run_params
       WHERE key = 'termination_reason' AND value = 'no_improvement')
SELECT s.run_name, coalesce(lg.logged, false) AS logged_stop, s.stop_epoch IS NOT NULL AS rule_stop, s.stop_epoch,
       last.last_step,
       (coalesce(lg.logged, false) = (s.stop_epoch IS NOT NULL))
       AND (NOT (coalesce(lg.logged, false) AND s.stop_epoch IS NOT NULL) OR s.stop_epoch = last.last_step) AS agrees
FROM stops s JOIN last USING (run_name) LEFT JOIN lg USING (run_name)
"""

MICRO_METRICS_CONSISTENCY_SQL = f"""
WITH {_CLEAN},
r AS (SELECT run_name, step, regexp_extract(key, '^(train|val|test)_', 1) AS split,
             regexp_extract(key, '^(?:train|val|test)_(accuracy|precision|recall|f1_score)$', 1) AS metric, value
      FROM clean),
w AS (SELECT run_name, split, step, max(value) FILTER (WHERE metric = 'accuracy') AS accuracy,
             list(value) FILTER (WHERE metric <> 'accuracy') AS others
      FROM r WHERE split <> '' AND metric <> '' GROUP BY ALL)
SELECT run_name, split, step, accuracy, list_max(list_transform(others, lambda v: abs(v - accuracy))) AS max_abs_diff
FROM w
WHERE accuracy IS NOT NULL AND list_max(list_transform(others, lambda v: abs(v - accuracy))) > 1e-9
"""

SETTINGS_EFFECT_SUMMARY_SQL = f"""
WITH wide AS ({RUN_PARAMS_WIDE_SQL}), summ AS ({RUN_SUMMARY_SQL})
SELECT w.batch_size, w.learning_rate, count(*) AS n_runs, count(s.best_val_loss) AS n_with_loss,
       avg(s.best_val_loss) AS mean_best_val_loss, min(s.best_val_loss) AS min_best_val_loss
FROM wide w LEFT JOIN summ s USING (run_name)
GROUP BY w.batch_size, w.learning_rate
"""
