"""Training jobs: one distributed epoch, a reusable fit-and-predict, and the whole logged run."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsift.operators import metrics
from claimsift.operators import prepare as prep
from claimsift.operators.fitting import FitResult, fit_linear, fit_logistic
from claimsift.operators.model import LinearTextModel, ModelSettings
from claimsift.operators.registry import load_model, model_uri, next_version, save_model
from claimsift.operators.train import LinearParams, TrainSettings, unmasked_sequence
from claimsift.operators.train import train_epoch as run_epoch
from claimsift.session import ship_package, work_dir
from claimsift.sources import sinks
from claimsift.sources.tables import read_table

MODEL_NAME = "hazard_type_classifier"
MAX_EPOCHS = 20
PATIENCE = 2
# Models that are fitted at the same time. One alone has too few shards to keep a cluster busy.
FITS_AT_ONCE = 5

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("value", T.DoubleType()),
])
RUN_PARAMS_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _vocab_size(vocabulary: DataFrame) -> int:
    return int(vocabulary.agg(F.max("token_id")).first()[0]) + 1


def train_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """One distributed epoch from zero weights over the train split: one row per shard.

    Each row reports the shard's rows, mini-batches, mean batch loss and the
    accuracy of its (dropout-on) training predictions.
    """
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    k = prep.require_valid_classes(labelled)
    prepared = prep.prepare_training_examples(labelled, vocab)
    settings = TrainSettings(num_classes=k, vocab_size=_vocab_size(vocab)).for_rows(prepared.sizes.get("train", 0))
    train = prepared.examples.filter(F.col("split") == "train").select(
        "example_id", F.col("labels").alias("label"), unmasked_sequence().alias("seq")
    )
    result = run_epoch(spark, train, LinearParams.zeros(settings.vocab_size, k), settings, 0)
    prepared.examples.unpersist()
    return spark.createDataFrame(
        [(0, *shard) for shard in result.shards],
        "epoch int, shard int, n_rows long, n_batches long, train_loss double, train_accuracy double",
    )


def fit_classifier(spark: SparkSession, tables: str, family: str = "linear") -> DataFrame:
    """Fit a classifier on the train split and predict the val and test rows.

    ``family`` picks the model: ``linear`` (the distributed mini-batch AdamW
    trainer with early stopping on val loss) or ``logistic`` (MLlib
    multinomial logistic regression on word counts). Both return example_id,
    split, label, prediction and the probability of the prediction.
    """
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    k = prep.require_valid_classes(labelled)
    if family == "logistic":
        split = prep.split_train_val_test(prep.usable_examples(labelled))
        return fit_logistic(split.withColumnRenamed("target_class", "label"), "text", "label")
    if family != "linear":
        raise ValueError(f"unknown model family {family!r}")
    prepared = prep.prepare_training_examples(labelled, vocab)
    settings = TrainSettings(num_classes=k, vocab_size=_vocab_size(vocab))
    fit = fit_linear(spark, prepared.examples, settings, MAX_EPOCHS, PATIENCE)
    return fit.predictions.select("example_id", "split", "label", "prediction", "score")


def _as_examples(labelled: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    return labelled.select(
        F.col(id_col).alias("example_id"), F.col(text_col).alias("text"), F.col(label_col).cast("long").alias("target_class")
    )


def new_run_name(name: str) -> str:
    return f"{name}:{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d-%H%M%S')}"


def _fit_and_log(
    spark: SparkSession, prepared: prep.PreparedExamples, settings: TrainSettings, run_name: str, out: str,
    max_epochs: int, patience: int, **options,
) -> FitResult:
    """Train and test on prepared examples; append the run's settings, metrics and test report under ``out``.

    ``options`` are those of ``fit_linear``. A run that is not finished yet logs nothing.
    """
    fit = fit_linear(spark, prepared.examples, settings, max_epochs, patience, **options)
    if fit.tested_epoch is not None:
        _log_run(spark, fit, prepared, settings, run_name, out, max_epochs, patience)
    return fit


def _log_run(
    spark: SparkSession, fit: FitResult, prepared: prep.PreparedExamples, settings: TrainSettings, run_name: str, out: str,
    max_epochs: int, patience: int,
) -> None:
    """Append the settings, metrics and test report of a finished run under ``out``."""
    params = [
        ("tokenizer_type", "ascii_whitespace_words"), ("tokenizer_vocab_size", str(settings.vocab_size)),
        ("batch_size", str(settings.batch_size)),
        ("optimizer", f"AdamW (\n  lr: {settings.learning_rate}\n  weight_decay: {settings.weight_decay}\n)"),
        ("loss_fn", "CrossEntropyLoss"), ("scheduler", "constant"), ("num_epochs", str(max_epochs)),
        ("early_stopping_patience", str(patience)), ("n_quarantined", str(prepared.n_quarantined)),
        *[(f"{s}_size", str(prepared.sizes.get(s, 0))) for s in ("train", "val", "test")],
    ]
    if fit.stopped_early:
        params.append(("termination_reason", "no_improvement"))
    sinks.append_table(spark.createDataFrame([(run_name, k_, v) for k_, v in params], RUN_PARAMS_SCHEMA)
                       .withColumn("logged_at", F.localtimestamp()), f"{out}/run_params")
    report = metrics.classification_report(fit.test_pairs, "label", "prediction")
    sinks.append_table(report.withColumn("run_name", F.lit(run_name)), f"{out}/test_report")
    # Metrics belong to the attempt that trained the epoch, those of the test to the last one.
    attempts = [max(fit.attempts) if key.startswith("test_") else fit.attempts[step] for key, step, _ in fit.history]
    history = spark.createDataFrame(
        [(run_name, *row, attempt) for row, attempt in zip(fit.history, attempts)],
        T.StructType([*RUN_METRICS_SCHEMA.fields, T.StructField("attempt", T.IntegerType())]),
    )
    sinks.append_table(history.withColumn("logged_at", F.localtimestamp()), f"{out}/run_metrics")
    fit.test_pairs.unpersist()


def _save_fitted(
    spark: SparkSession, fit: FitResult, settings: TrainSettings, rows: DataFrame, vocabulary: DataFrame, out: str, name: str
) -> None:
    """Save the fitted model as the next version of ``name``, with a text that it accepts for whoever tries it out."""
    registry = f"{out}/models"
    version = next_version(spark, registry, name)
    model = fitted_model(spark, fit.params, settings, vocabulary, model_uri(name, version))
    example = prep.usable_examples(rows).agg(F.min_by("text", "example_id")).first()[0]
    save_model(spark, model, registry, name, version, input_example=example)


def train_classifier(
    spark: SparkSession, labelled: DataFrame, vocabulary: DataFrame, out: str, text_col: str = "text",
    label_col: str = "target_class", id_col: str = "example_id", name: str = MODEL_NAME, max_epochs: int = MAX_EPOCHS,
    patience: int = PATIENCE, run_name: str | None = None, weights: str = "last", epochs_now: int | None = None, **settings,
) -> DataFrame:
    """A whole training run on any labelled table: validate, prepare, train with early stopping, test, log and save.

    ``settings`` are fields of ``TrainSettings``, such as ``batch_size`` or
    ``learning_rate``. Writes under ``out``: ``run_params``, ``run_metrics``,
    ``test_report``, ``quarantine`` and the fitted model as the next version of
    ``name`` in the registry ``models``, loadable for scoring with
    ``registry.load_model``. Returns the run's metric rows.

    A run that is given a ``run_name`` stores each finished epoch. If it is cut
    off, or ends because of ``epochs_now``, the same call goes on from there;
    until it is finished there are no metric rows. ``weights`` chooses between
    those of the ``last`` and the ``best`` epoch.
    """
    rows = _as_examples(labelled, id_col, text_col, label_col)
    k = prep.require_valid_classes(rows)
    prepared = prep.prepare_training_examples(rows, vocabulary)
    settings = TrainSettings(num_classes=k, vocab_size=_vocab_size(vocabulary), **settings)
    state = f"{out}/epochs/{run_name.replace(':', '_')}" if run_name else None
    run_name = run_name or new_run_name(name)
    fit = _fit_and_log(spark, prepared, settings, run_name, out, max_epochs, patience, weights=weights, state=state, epochs_now=epochs_now)
    prepared.examples.unpersist()
    columns = T.StructType([*RUN_METRICS_SCHEMA.fields, T.StructField("attempt", T.IntegerType())])
    if fit.tested_epoch is None:
        return spark.createDataFrame([], columns)
    sinks.append_table(prepared.quarantine, f"{out}/quarantine")
    _save_fitted(spark, fit, settings, rows, vocabulary, out, name)
    return spark.read.parquet(f"{out}/run_metrics").filter(F.col("run_name") == run_name).select(columns.names)


def sweep_settings(
    spark: SparkSession, labelled: DataFrame, vocabulary: DataFrame, out: str, batch_sizes: tuple[int, ...],
    learning_rates: tuple[float, ...], name: str = MODEL_NAME, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE,
) -> DataFrame:
    """One whole run per batch size and learning rate over the same split; only the best model is saved.

    The best run has the lowest validation loss; ties go to the smaller batch,
    then to the smaller rate. The driver holds the settings and the best
    weights so far. Logs and model go where ``train_classifier`` puts them.
    """
    rows = _as_examples(labelled, "example_id", "text", "target_class")
    k = prep.require_valid_classes(rows)
    prepared = prep.prepare_training_examples(rows, vocabulary)
    sinks.append_table(prepared.quarantine, f"{out}/quarantine")
    vocab_size, prefix, runs, best = _vocab_size(vocabulary), new_run_name(name), [], None
    for batch_size, rate in product(sorted(batch_sizes), sorted(learning_rates)):
        settings = TrainSettings(num_classes=k, vocab_size=vocab_size, batch_size=batch_size, learning_rate=rate)
        run_name = f"{prefix}:batch={batch_size}:rate={rate}"
        fit = _fit_and_log(spark, prepared, settings, run_name, out, max_epochs, patience)
        losses = [v for key, _, v in fit.history if key == "val_loss" and not math.isnan(v)]
        f1 = next(v for key, _, v in fit.history if key == "test_f1_score")
        loss = min(losses, default=None)
        runs.append((run_name, batch_size, rate, fit.last_epoch + 1, loss, f1))
        if best is None or (loss is not None and (best[0] is None or loss < best[0])):
            best = loss, run_name, fit, settings
    _, chosen, fit, settings = best
    _save_fitted(spark, fit, settings, rows, vocabulary, out, name)
    prepared.examples.unpersist()
    return spark.createDataFrame(
        [(*run, run[0] == chosen) for run in runs],
        "run_name string, batch_size int, learning_rate double, n_epochs int, best_val_loss double, test_f1 double, selected boolean",
    )


def train_hazard_classifier(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``train_classifier`` on the labelled claims; ``out`` defaults to a new folder under the shared checkpoint folder."""
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    return train_classifier(spark, labelled, vocab, out or work_dir(spark, "training")).drop("attempt")


def resume_training_run(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """A training run in two attempts: the first has time for two epochs, the second goes on and keeps the best epoch's weights."""
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    run = {"out": out or work_dir(spark, "resumed_training"), "run_name": new_run_name(MODEL_NAME), "weights": "best"}
    train_classifier(spark, labelled, vocab, epochs_now=2, **run)
    return train_classifier(spark, labelled, vocab, **run)


def retrain_on_dates(
    spark: SparkSession, labelled: DataFrame, vocabulary: DataFrame, dates: list[dt.date], num_classes: int, out: str,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Retrain on each date with the labels given before it; use the new model only if it is better than the one in use.

    Examples keep their split from run to run, so no model is tested on what it
    or an earlier one was trained on. Both models are compared on the same test
    examples. Only better models become versions. Without test examples there
    is no accuracy, and only the first model is taken.

    No fit depends on another one, so several run at the same time. Runs are
    logged, compared and saved in the order of their dates.
    """
    registry, used, done = f"{out}/models", None, []
    base = new_run_name(name)
    settings = TrainSettings(num_classes=num_classes, vocab_size=_vocab_size(vocabulary))
    growing = prep.prepare_growing_examples(labelled, vocabulary, dates)
    ship_package(spark)

    @inheritable_thread_target(spark)
    def fitted(prepared: prep.PreparedExamples) -> FitResult:
        return fit_linear(spark, prepared.examples, settings, MAX_EPOCHS, PATIENCE)

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        for date, prepared, test, fit in zip(dates, growing.runs, growing.tests, pool.map(fitted, growing.runs)):
            _log_run(spark, fit, prepared, settings, f"{base}:{date}", out, MAX_EPOCHS, PATIENCE)
            models = [fitted_model(spark, fit.params, settings, vocabulary, model_uri(name, 0))]
            models += [load_model(spark, registry, used)] if used else []
            new, current = [*_shares_right(spark, test, models), None][:2]
            promoted = used is None or (new is not None and current is not None and new > current)
            if promoted:
                version = next_version(spark, registry, name)
                used = model_uri(name, version)
                save_model(spark, fitted_model(spark, fit.params, settings, vocabulary, used), registry, name, version)
            sizes = [prepared.sizes.get(s, 0) for s in ("train", "val", "test")]
            done.append((date, sum(sizes), *sizes, new, current, promoted, version))
    growing.unpersist()
    return spark.createDataFrame(
        done, "run_date date, n_examples long, n_train long, n_val long, n_test long, new_accuracy double, "
        "current_accuracy double, promoted boolean, version int",
    )


def _shares_right(spark: SparkSession, examples: DataFrame, models: list[LinearTextModel]) -> list[float | None]:
    """For each model the share of texts whose class it predicts, all in one pass; None without texts."""
    rights = [(m.predict_text(spark)(F.col("text"))["label"] == F.col("target_class")).cast("int") for m in models]
    return list(examples.agg(*[F.avg(right) for right in rights]).first())


def retrain_as_labels_grow(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Retrain the hazard classifier every quarter of a year on all labels so far."""
    quarters = [dt.date(2025, 7, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1), dt.date(2026, 4, 1), dt.date(2026, 7, 1)]
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    return retrain_on_dates(spark, labelled, vocab, quarters, 8, out or work_dir(spark, "quarterly_training"))


def train_hazard_triage(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Train a two-class model that tells safety hazards from harmless defects (class 0 of the labelled claims)."""
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    triage = labelled.select(
        "example_id", F.col("text").alias("narrative"), (F.col("target_class") != 0).cast("int").alias("is_hazard")
    )
    return train_classifier(
        spark, triage, vocab, out or work_dir(spark, "triage"), text_col="narrative", label_col="is_hazard",
        name="hazard_triage", patience=3, batch_size=8,
    ).drop("attempt")


def sweep_training_settings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Which batch size and learning rate suit the hazard classifier? The best run's model becomes a new version."""
    labelled, vocab = read_table(spark, tables, "labelled_claims"), read_table(spark, tables, "vocabulary")
    return sweep_settings(spark, labelled, vocab, out or work_dir(spark, "sweep"), (8, 16, 32), (0.2, 0.4))


def retrain_and_score_recent_claims(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Train and register a new model version, load it by URI and score the last seven days.

    The whole workflow in one job: the training run of
    ``train_hazard_classifier`` writes its version to ``<out>/models``, the
    version is loaded back through the registry, and the recent claims are
    scored with it and appended to ``<out>/predictions``.
    """
    from claimsift.plans.scoring import RUN_DATE, score_recent
    from claimsift.operators.feed import FEED_COLUMNS

    out = out or work_dir(spark, "retrain_and_score")
    train_hazard_classifier(spark, tables, out)
    registry = f"{out}/models"
    uri = model_uri(MODEL_NAME, next_version(spark, registry, MODEL_NAME) - 1)
    model = load_model(spark, registry, uri)
    scored = score_recent(read_table(spark, tables, "claim_narratives"), model, RUN_DATE)
    sinks.append_table(scored.select(*FEED_COLUMNS, "label", "score", "rec_create_by"), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def fitted_model(spark: SparkSession, params: LinearParams, settings: TrainSettings, vocabulary: DataFrame,
                 uri: str) -> LinearTextModel:
    """The fitted weights as a scoring model in the ``l2_counts`` feature mode."""
    w = params.w
    ids, classes = w.nonzero()
    weights = spark.createDataFrame(
        [(uri, int(i), int(c), float(w[i, c])) for i, c in zip(ids, classes)],
        "model_uri string, token_id int, class_id int, weight double",
    )
    model_settings = ModelSettings(
        uri, settings.num_classes, prep.MAX_LENGTH, prep.BOS_ID, prep.PAD_ID, prep.EOS_ID, prep.UNK_ID,
        features="l2_counts", bias=tuple(float(b) for b in params.b),
    )
    return LinearTextModel(model_settings, vocabulary, weights)
