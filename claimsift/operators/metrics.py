"""Evaluation metrics as aggregations over (label, prediction, loss) rows.

Predictions are reduced to at most K x K confusion cells before any metric is
computed, so the metric tables are bounded by the class count whatever the
data size; only those cells (or single rows) are ever combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.distributed import global_rank


def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (true class, predicted class) that occur."""
    return pairs.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy_and_micro(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy and micro precision, recall and F1 from summed TP, FP and FN.

    With one label per row every miss is one false positive and one false
    negative, so all three micro figures equal accuracy.
    """
    cells = confusion_counts(pairs, label, prediction)
    tot = cells.agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0)).alias("tp"),
    )
    tp, n = F.col("tp"), F.col("n")
    fp = fn = n - tp
    precision = F.coalesce(F.try_divide(tp, (tp + fp).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, (tp + fn).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return tot.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.try_divide(tp, n.cast("double")), F.lit(0.0)).alias("accuracy"),
        precision.alias("micro_precision"),
        recall.alias("micro_recall"),
        f1.alias("micro_f1"),
    )


def epoch_loss(rows: DataFrame, batch_col: str = "batch_id", loss_col: str = "loss") -> DataFrame:
    """One row: ``loss`` = mean of per-batch mean losses, ``row_loss`` = mean per row."""
    per_batch = rows.groupBy(batch_col).agg(
        F.avg(loss_col).alias("_bl"), F.sum(loss_col).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    return per_batch.agg(
        F.avg("_bl").alias("loss"), (F.sum("_s") / F.sum("_c")).alias("row_loss")
    )


def batches_in_order(rows: DataFrame, order_col: str, batch_size: int) -> DataFrame:
    """Add ``batch_id``: consecutive groups of ``batch_size`` rows in ``order_col`` order."""
    ranked = global_rank(rows, [F.col(order_col)], name="_r")
    return ranked.withColumn("batch_id", F.floor((F.col("_r") - 1) / batch_size).cast("long")).drop("_r")


def classification_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows.

    Classes are the union of true and predicted values; a zero denominator
    gives 0. Values are unrounded.
    """
    cells = confusion_counts(pairs, label, prediction).select(
        F.col(label).cast("long").alias("t"), F.col(prediction).cast("long").alias("p"), "n"
    )
    support = cells.groupBy(F.col("t").alias("c")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    tp = cells.filter(F.col("t") == F.col("p")).select(F.col("t").alias("c"), F.col("n").alias("tp"))
    per_class = (
        support.join(predicted, "c", "full_outer")
        .join(tp, "c", "left")
        .select(
            "c",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
        )
    )
    zero = F.lit(0.0)
    per_class = per_class.select(
        "c",
        "support",
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted").cast("double")), zero).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support").cast("double")), zero).alias("recall"),
        F.coalesce(
            F.try_divide(2 * F.col("tp"), (F.col("support") + F.col("predicted")).cast("double")), zero
        ).alias("f1"),
        "tp",
    )
    # One row per class: a bounded window for the totals.
    everything = Window.partitionBy()
    with_tot = per_class.withColumn("_n", F.sum("support").over(everything))
    rows = with_tot.select(
        F.col("c").cast("string").alias("class"), "precision", "recall", "f1", F.col("support").cast("long")
    )
    summary = with_tot.agg(
        F.first("_n").alias("_n"),
        (F.sum("tp") / F.first("_n")).alias("_acc"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.first("_n")).alias("_wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.first("_n")).alias("_wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.first("_n")).alias("_wf"),
    )

    def row(name, p, r, f):
        return F.struct(
            F.lit(name).alias("class"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.alias("f1"), F.col("_n").cast("long").alias("support"),
        )

    none = F.lit(None)
    stacked = summary.select(
        F.explode(
            F.array(
                row("accuracy", none, none, F.col("_acc")),
                row("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf")),
                row("weighted avg", F.col("_wp"), F.col("_wr"), F.col("_wf")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.unionByName(stacked)


def calibration_bins(scored: DataFrame, label: str, prediction: str, score: str, bins: int = 10) -> DataFrame:
    """Per score bin: rows, mean score, hit rate, their gap and the expected calibration error."""
    binned = scored.select(
        F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        F.col(score).alias("_s"),
        (F.col(label) == F.col(prediction)).cast("double").alias("_hit"),
    )
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_s").alias("mean_score"), F.avg("_hit").alias("accuracy")
    )
    gap = agg.withColumn("gap", F.abs(F.col("accuracy") - F.col("mean_score")))
    # At most ``bins`` rows: a bounded window.
    everything = Window.partitionBy()
    return gap.withColumn(
        "ece", F.sum(F.col("n") * F.col("gap")).over(everything) / F.sum("n").over(everything)
    )
