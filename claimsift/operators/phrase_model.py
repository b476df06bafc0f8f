"""A classifier of words and word pairs, counted rather than trained, of any size.

The model has one row per feature, a word or a pair of neighbouring words, with
a weight for each class: the smoothed logarithm of how often the class's texts
use it. Pairs make such a table grow with the texts, so it is never held in one
place. Features that are frequent in the texts to score are sent to every
executor, a bounded number of them; all others meet their weights in a shuffle,
where no key is crowded any more.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.scoring import SENTINEL_LABEL, SENTINEL_SCORE, round_score
from claimsift.functions.text import word_tokens
from claimsift.session import ensure_checkpoint_dir

SMOOTHING, STEPS = 0.1, 1024
# Features that are sent to every executor, and the share of texts that shows which ones are frequent.
MOST_SENT, SHOWN = 10_000, 16


class SentinelIsClass(ValueError):
    """The label for texts that cannot be scored is a class of the model."""


@dataclass
class PhraseModel:
    """Classes in ascending order with their biases, and the table of features (feature, weights)."""

    classes: list[int]
    biases: list[float]
    weights: DataFrame


def _features(df: DataFrame, text: str) -> DataFrame:
    """One row per occurrence: the words of each text and its pairs of neighbouring words."""
    words = F.col("__words")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    rest = [c for c in df.columns if c != text]
    split = df.select(*rest, word_tokens(text).alias("__words")).where(F.size("__words") > 0)
    return split.select(*rest, F.explode(F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))).alias("feature"))


def _rounded(value: Column) -> Column:
    return F.floor(value * STEPS + 0.5) / STEPS


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def count_model(examples: DataFrame, text: str = "text", label: str = "target_class") -> PhraseModel:
    """Count a model from labelled texts; rows without a text or a class are left out."""
    return _count(examples, F.lit(0), [[0]], text, label)[0]


def count_fold_models(examples: DataFrame, folds: int, fold: str = "fold", text: str = "text", label: str = "target_class") -> list[PhraseModel]:
    """For each fold from 0 on, the model of all examples outside of it; the texts are counted once for all models."""
    return _count(examples, F.col(fold), [[f for f in range(folds) if f != left_out] for left_out in range(folds)], text, label)


def _count(examples: DataFrame, part: Column, uses: list[list[int]], text: str, label: str) -> list[PhraseModel]:
    """A model for each of ``uses``, which lists the parts of the examples that the model is counted from."""
    ensure_checkpoint_dir(examples.sparkSession)
    usable = examples.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), part.alias("part")
    )
    sizes = {(r["part"], r["label"]): r["count"] for r in usable.groupBy("part", "label").count().collect()}  # one row per part and class
    if not sizes:
        empty = usable.select("text", F.array().cast("array<double>")).toDF("feature", "weights").limit(0)
        return [PhraseModel([], [], empty) for _ in uses]
    cells = [F.count_if((F.col("part") == p) & (F.col("label") == c)).alias(f"n{p}_{c}") for p, c in sorted(sizes)]
    counts = _features(usable, "text").groupBy("feature").agg(*cells).checkpoint()
    return [_model(counts, {cell: n for cell, n in sizes.items() if cell[0] in use}) for use in uses]


def _model(counts: DataFrame, sizes: dict[tuple[int, int], int]) -> PhraseModel:
    """The model of the parts in ``sizes``, which has the number of texts for each part and class."""
    classes = sorted({c for _, c in sizes})
    if not classes:
        return PhraseModel([], [], counts.select("feature", F.array().cast("array<double>").alias("weights")).limit(0))
    own = counts.select("feature", *[_total([F.col(f"n{p}_{k}") for p, k in sorted(sizes) if k == c]).alias(f"n{c}") for c in classes])
    own = own.where(_total([F.col(f"n{c}") for c in classes]) > 0)
    totals = own.agg(F.count(F.lit(1)).alias("all"), *[F.sum(f"n{c}").alias(f"n{c}") for c in classes]).first()
    weights = [
        _rounded(F.log((F.col(f"n{c}") + SMOOTHING) / ((totals[f"n{c}"] or 0) + SMOOTHING * totals["all"]))) for c in classes
    ]
    texts = [sum(n for (_, k), n in sizes.items() if k == c) for c in classes]
    share = counts.sparkSession.range(1).select(*[_rounded(F.log(F.lit(n / sum(texts)))) for n in texts]).first()
    return PhraseModel(classes, list(share), own.select("feature", F.array(*weights).alias("weights")))


def score_texts(df: DataFrame, model: PhraseModel, key: list[str], text: str, sentinel: int = SENTINEL_LABEL) -> DataFrame:
    """Key, ``label`` and rounded ``score`` for every row of ``df``; see ``predict_texts``."""
    found = predict_texts(df, model, key, text, sentinel)
    return found.select(*key, "label", round_score("probability").alias("score"))


def predict_texts(df: DataFrame, model: PhraseModel, key: list[str], text: str, sentinel: int = SENTINEL_LABEL) -> DataFrame:
    """Key, ``label`` and its ``probability`` for every row of ``df``, which must be unique on ``key``.

    Features that the model does not know count nothing, so an empty text gets
    the most frequent class. Texts are scored whole. A null text, or any text if
    the model has no classes, gets ``sentinel`` with score 0.
    """
    if sentinel in model.classes:
        raise SentinelIsClass(f"{sentinel} is a class of the model; choose another label for texts that cannot be scored")
    if not model.classes:
        return df.select(*key, F.lit(sentinel).cast("int").alias("label"), F.lit(SENTINEL_SCORE).alias("probability"))
    found = _features(df.select(*key, text), text)
    shown = _features(df.where(F.pmod(F.xxhash64(*key), F.lit(SHOWN)) == 0).select(text), text)
    frequent = shown.groupBy("feature").count().orderBy(F.desc("count"), "feature").limit(MOST_SENT).select("feature").checkpoint()
    # The short list goes to the weights, which stay where they are.
    known = model.weights.join(F.broadcast(frequent), "feature")
    # A frequent feature that the model does not know stays in the list, without weights.
    sent = F.broadcast(frequent.join(known, "feature", "left").withColumn("sent", F.lit(True)).checkpoint())
    met = found.join(sent, "feature", "left")
    rare = met.where("sent is null").select(*key, "feature").join(model.weights, "feature")
    weights = [F.col("weights")[i].alias(f"w{i}") for i in range(len(model.classes))]
    every = df.select(*key, *[F.when(F.col(text).isNotNull(), F.lit(0.0)).alias(f"w{i}") for i in range(len(weights))])
    rows = every.unionAll(met.where("weights is not null").select(*key, *weights)).unionAll(rare.select(*key, *weights))
    sums = rows.groupBy(*key).agg(*[(F.sum(f"w{i}") + bias).alias(f"z{i}") for i, bias in enumerate(model.biases)])
    logits = [F.col(f"z{i}") for i in range(len(weights))]
    top = F.greatest(*logits) if len(logits) > 1 else logits[0]
    label = F.coalesce(*[F.when(z == top, c) for z, c in zip(logits, model.classes)], F.lit(sentinel)).cast("int")
    probability = 1.0 / _total([F.exp(z - top) for z in logits])
    return sums.select(*key, label.alias("label"), F.coalesce(probability, F.lit(SENTINEL_SCORE)).alias("probability"))
