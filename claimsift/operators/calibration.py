"""Scores that can be taken at their word: one temperature for a model's logits, and thresholds for alerts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.distributed import bounded_broadcast

LOWEST, HIGHEST = 0.01, 100.0
# Temperatures tried in one pass over the examples, and passes: the last interval is 2e-7 wide, relative to its ends.
TRIED, PASSES = 33, 5
_ROWS = 4096


def _slopes(examples: DataFrame, inverse: np.ndarray) -> np.ndarray:
    """Slope of the summed loss at each inverse temperature; each task returns one row per temperature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(inverse))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                z = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                z = z - z.max(axis=1, keepdims=True)
                own = z[np.arange(len(z)), part.column(1).to_numpy()]
                for i, b in enumerate(inverse):
                    e = np.exp(z * b)
                    total[i] += ((e * z).sum(axis=1) / e.sum(axis=1) - own).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(inverse)), pa.int32()), pa.array(total)], ["i", "slope"])

    rows = examples.mapInArrow(run, "i int, slope double").groupBy("i").agg(F.sum("slope").alias("slope")).collect()
    slopes = np.zeros(len(inverse))
    for r in rows:
        slopes[r["i"]] = r["slope"]
    return slopes


def fit_temperature(examples: DataFrame, logits: str = "logits", target: str = "target_class") -> float:
    """The temperature from 0.01 to 100 at which logits / temperature have the least mean cross-entropy.

    The loss has one minimum in the inverse temperature. Each pass compares the
    slope at many of them and keeps the interval where it changes its sign.
    Without examples, or if no temperature makes a difference, the result is 1.
    Every target must be a class of the logits.
    """
    # Stored, as every pass reads them.
    stored = examples.select(F.col(logits).alias("z"), F.col(target).cast("int").alias("t")).where("z is not null and t is not null").checkpoint()
    low, high = 1 / HIGHEST, 1 / LOWEST
    for _ in range(PASSES):
        tried = np.geomspace(low, high, TRIED)
        slopes = _slopes(stored, tried)
        if not slopes.any():
            return 1.0
        if slopes[0] >= 0:
            return float(1 / tried[0])
        if slopes[-1] <= 0:
            return float(1 / tried[-1])
        above = int(np.argmax(slopes > 0))
        low, high = tried[above - 1], tried[above]
        fall, rise = -slopes[above - 1], slopes[above]
    return float((fall + rise) / (low * rise + high * fall))


def alert_thresholds(
    predictions: DataFrame, classes: list[int], precision: float = 0.9, target: str = "target_class", label: str = "label", score: str = "score"
) -> DataFrame:
    """For each class, the lowest score from which on at least a share ``precision`` of its predictions is right.

    Texts with equal scores alert together. One row per class: ``threshold``,
    ``n_alerts`` at it, their ``precision`` and ``recall``, the share of the
    class's texts that they find (null if it has none). Scores should be rounded,
    as only their distinct values are compared.
    """
    cells = predictions.groupBy(F.col(label).alias("label"), F.col(target).alias("target"), F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = cells.groupBy(F.col("target").cast("int").alias("class_id")).agg(F.sum("n").alias("n_texts"))
    steps = cells.groupBy(F.col("label").cast("int").alias("class_id"), "score").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("target") == F.col("label"), F.col("n")).otherwise(0)).alias("right")
    )
    # A class has at most 1,001 scores of three decimals.
    down = Window.partitionBy("class_id").orderBy(F.desc("score"))
    reached = steps.select("class_id", "score", F.sum("n").over(down).alias("n_alerts"), F.sum("right").over(down).alias("n_right"))
    best = reached.where(F.col("n_right") / F.col("n_alerts") >= precision).groupBy("class_id").agg(F.min_by(F.struct("score", "n_alerts", "n_right"), "score").alias("b"))
    asked = predictions.sparkSession.createDataFrame([(c,) for c in classes], "class_id int")
    found = asked.join(bounded_broadcast(best), "class_id", "left").join(bounded_broadcast(totals), "class_id", "left")
    return found.select(
        "class_id", F.col("b.score").cast("float").alias("threshold"), F.coalesce("b.n_alerts", F.lit(0)).cast("long").alias("n_alerts"),
        (F.col("b.n_right") / F.col("b.n_alerts")).alias("precision"),
        F.when(F.col("n_texts") > 0, F.coalesce("b.n_right", F.lit(0)) / F.col("n_texts")).alias("recall"),
    )
