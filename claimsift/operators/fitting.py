"""Fitting a classifier on prepared examples: the epoch loop, early stopping and evaluation.

``fit_linear`` drives the distributed epochs of ``operators.train`` with the
patience rule on validation loss; ``fit_logistic`` is the same interface on
MLlib's multinomial logistic regression. Both take examples with a ``split``
column and return predictions for the val and test rows, so callers can swap
model families.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.distributed import global_rank
from claimsift.functions.scoring import cross_entropy
from claimsift.functions.text import ASCII_WS_RUN
from claimsift.operators import metrics
from claimsift.operators.prepare import seeded_hash
from claimsift.operators.train import (
    LinearParams, TrainSettings, deal_rows, linear_scorer, train_dealt, unmasked_sequence,
)
from claimsift.sources.sinks import new_files, numbered_folders, publish, published, write_once


def improves(loss: float, best: float | None) -> bool:
    """A loss improves when it is a number strictly below the best so far."""
    return not math.isnan(loss) and (best is None or loss < best)


@dataclass
class FitResult:
    """Weights, logged history (key, step, value) and how far the run came.

    ``attempts`` tells which attempt trained each epoch, ``tested_epoch`` whose
    weights were tested; without a tested epoch the run is not finished.
    """

    params: LinearParams
    history: list[tuple[str, int, float]] = field(default_factory=list)
    last_epoch: int = -1
    stopped_early: bool = False
    best_epoch: int | None = None
    attempts: list[int] = field(default_factory=list)
    tested_epoch: int | None = None
    test_pairs: DataFrame | None = None
    predictions: DataFrame | None = None


def _split_rows(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split).select(
        "example_id", F.col("labels").alias("label"), unmasked_sequence().alias("seq")
    )


def evaluate_linear(spark: SparkSession, rows: DataFrame, params: LinearParams, vocab_size: int) -> DataFrame:
    """Rows with ``prediction``, ``score`` and per-row cross-entropy ``loss``."""
    scorer = linear_scorer(spark, params, vocab_size)
    scored = rows.withColumn("_p", scorer(F.col("seq")))
    return scored.select(
        "*",
        F.col("_p.prediction").alias("prediction"),
        F.col("_p.score").alias("score"),
        cross_entropy(F.col("_p.logits"), F.col("label")).alias("loss"),
    ).drop("_p")


def validation_metrics(scored: DataFrame) -> tuple[float, float]:
    """(accuracy, mean of batch-mean losses) of scored rows with ``batch_id``, in one job."""
    per_batch = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("_hit"),
        F.avg("loss").alias("_bl"),
    )
    row = per_batch.agg((F.sum("_hit") / F.sum("_n")).alias("acc"), F.avg("_bl").alias("loss")).first()
    loss = float("nan") if row["loss"] is None else float(row["loss"])
    return float(row["acc"] or 0.0), loss


def _micro(prefix: str, acc: float) -> list[tuple[str, float]]:
    return [(f"{prefix}_accuracy", acc), (f"{prefix}_precision", acc), (f"{prefix}_recall", acc),
            (f"{prefix}_f1_score", acc)]


HISTORY = "key string, step int, value double, attempt int"
# Bytes of parameters in one stored row.
STORED = 1 << 26


def _store_epoch(spark: SparkSession, state: str, result: FitResult) -> None:
    """Store all that a later attempt needs to go on after the last epoch."""
    root = f"{state}/{result.last_epoch}"
    if published(spark, root):
        return
    files, flat = new_files(root), result.params.flat().tobytes()
    rows = [(i, flat[at:at + STORED]) for i, at in enumerate(range(0, len(flat), STORED))]
    write_once(spark.createDataFrame(rows, "part int, params binary"), f"{files}/params")
    history = [(key, step, value, result.attempts[step]) for key, step, value in result.history]
    write_once(spark.createDataFrame(history, HISTORY), f"{files}/history")
    publish(spark, root, files)


def _stored_params(spark: SparkSession, state: str, epoch: int, settings: TrainSettings) -> LinearParams:
    rows = spark.read.parquet(f"{published(spark, f'{state}/{epoch}')}/params").orderBy("part").collect()
    return LinearParams.from_flat(np.frombuffer(b"".join(r["params"] for r in rows)), settings.vocab_size, settings.num_classes)


def _resumed(spark: SparkSession, state: str | None, settings: TrainSettings) -> FitResult:
    """The run as its last stored epoch left it, or a new one."""
    epochs = numbered_folders(spark, state) if state else []
    if not epochs:
        return FitResult(LinearParams.zeros(settings.vocab_size, settings.num_classes))
    result = FitResult(_stored_params(spark, state, epochs[-1], settings), last_epoch=epochs[-1])
    rows = spark.read.parquet(f"{published(spark, f'{state}/{epochs[-1]}')}/history").orderBy("step").collect()
    result.history = [(r["key"], r["step"], r["value"]) for r in rows]
    result.attempts = [a for _, a in sorted({r["step"]: r["attempt"] for r in rows}.items())]
    return result


def _judge(result: FitResult, patience: int) -> None:
    """Find the best epoch so far, and whether too many have passed since."""
    best = None
    for epoch, loss in sorted((step, value) for key, step, value in result.history if key == "val_loss"):
        if improves(loss, best):
            best, result.best_epoch = loss, epoch
    since = -1 if result.best_epoch is None else result.best_epoch
    result.stopped_early = result.last_epoch >= 0 and result.last_epoch - since >= patience


def fit_linear(
    spark: SparkSession, examples: DataFrame, settings: TrainSettings, max_epochs: int = 20, patience: int = 2,
    weights: str = "last", state: str | None = None, epochs_now: int | None = None,
) -> FitResult:
    """Train with early stopping on validation loss; test once with the weights of the last or the best epoch.

    ``examples`` has example_id, split, labels, input_ids and attention_mask.
    History rows are (key, step, value) as a training run logs them.

    With a folder ``state``, every finished epoch is stored there, and a run
    that was cut off goes on after its last one when it is called again with
    the same examples and settings; it gives the model that it would have given
    without the break. ``epochs_now`` bounds the epochs of this call, for
    clusters that are lent for a limited time. ``weights`` is ``last`` or
    ``best``: the epoch of the lowest validation loss, the first of equal ones.
    """
    if max_epochs < 1 or patience < 1:
        raise ValueError("max_epochs and patience must be at least 1")
    if weights not in ("last", "best"):
        raise ValueError(f"weights must be 'last' or 'best', not {weights!r}")
    train = _split_rows(examples, "train")
    settings = settings.for_rows(train.count())
    train = deal_rows(train, settings).persist()
    val = _split_rows(examples, "val")
    # Validation batches keep one fixed order in every epoch.
    val = global_rank(val.withColumn("_h", seeded_hash(settings.seed, F.col("example_id"))),
                      [F.col("_h"), F.col("example_id")], name="_r")
    val = val.withColumn("batch_id", F.floor((F.col("_r") - 1) / settings.batch_size)).drop("_h", "_r").persist()
    result = _resumed(spark, state, settings)
    _judge(result, patience)
    attempt, chosen = max(result.attempts, default=0) + 1, None
    stop = max_epochs if epochs_now is None else min(max_epochs, result.last_epoch + 1 + epochs_now)
    while not result.stopped_early and result.last_epoch + 1 < stop:
        epoch = result.last_epoch + 1
        ep = train_dealt(spark, train, result.params, settings, epoch)
        conf = ep.train_confusion
        train_acc = float(np.trace(conf)) / max(int(conf.sum()), 1)
        val_acc, val_loss = validation_metrics(evaluate_linear(spark, val, ep.params, settings.vocab_size))
        for key, value in [*_micro("train", train_acc), ("train_loss", ep.train_loss),
                           *_micro("val", val_acc), ("val_loss", val_loss)]:
            result.history.append((key, epoch, value))
        result.params, result.last_epoch = ep.params, epoch
        result.attempts.append(attempt)
        _judge(result, patience)
        if result.best_epoch == epoch:
            chosen = ep.params
        if state:
            _store_epoch(spark, state, result)
    if result.stopped_early or result.last_epoch + 1 == max_epochs:
        _test(spark, examples, val, settings, result, weights, chosen, state)
    for used in (train, val):
        used.unpersist()
    return result


def _test(
    spark: SparkSession, examples: DataFrame, val: DataFrame, settings: TrainSettings, result: FitResult, weights: str,
    best: LinearParams | None, state: str | None,
) -> None:
    """Test the chosen weights and predict val and test with them."""
    result.tested_epoch = result.last_epoch
    if weights == "best" and result.best_epoch is not None:
        result.tested_epoch = result.best_epoch
        result.params = best or _stored_params(spark, state, result.best_epoch, settings)
    test = _split_rows(examples, "test")
    tested = evaluate_linear(spark, test, result.params, settings.vocab_size).persist()
    test_acc = metrics.accuracy_and_micro(tested, "label", "prediction").first()["accuracy"]
    test_acc = float("nan") if test_acc is None else float(test_acc)
    result.history += [(k, result.tested_epoch, v) for k, v in _micro("test", test_acc)]
    result.test_pairs = tested
    val_scored = evaluate_linear(spark, val.drop("batch_id"), result.params, settings.vocab_size)
    result.predictions = val_scored.withColumn("split", F.lit("val")).unionByName(
        tested.withColumn("split", F.lit("test"))
    )


def fit_logistic(
    examples: DataFrame, text_col: str = "text", label_col: str = "label", max_iter: int = 200,
    reg_param: float = 0.001,
) -> DataFrame:
    """Fit MLlib multinomial logistic regression on the train split; predict val and test.

    Lower-cased word tokens are counted with a vocabulary learned on train
    only, L2-normalised, and fed to L-BFGS without feature standardization
    (which would inflate rare words). Returns example_id, split, label,
    prediction and the probability of the prediction.
    """
    train = examples.filter(F.col("split") == "train").withColumn("_y", F.col(label_col).cast("double"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=ASCII_WS_RUN, gaps=True, toLowercase=True,
                       minTokenLength=1),
        CountVectorizer(inputCol="_tok", outputCol="_tf"),
        Normalizer(inputCol="_tf", outputCol="_x", p=2.0),
        LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial", maxIter=max_iter,
                           regParam=reg_param, standardization=False, probabilityCol="_prob", predictionCol="_pred",
                           rawPredictionCol="_raw"),
    ])
    model = pipeline.fit(train)
    held = examples.filter(F.col("split").isin("val", "test"))
    out = model.transform(held)
    pred = F.col("_pred").cast("int")
    return out.select(
        "example_id", "split", F.col(label_col).alias("label"), pred.alias("prediction"),
        F.get(vector_to_array("_prob"), pred).alias("score"),
    )

