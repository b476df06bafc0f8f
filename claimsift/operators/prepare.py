"""Dataset preparation: validate, split, tokenize, pad and batch labelled examples.

Everything stays a lazy DataFrame plan; only counts reach the driver. The
split and the batches are seeded hashes of the example id ranked in a total
order, so membership is identical under any partitioning and the split sizes
are exact (``global_rank`` numbers rows without a single-task sort).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsift.functions.distributed import BROADCAST_MAX_ROWS, bounded_broadcast, global_rank
from claimsift.functions.text import is_blank, word_tokens

SEED = 42
HOLDOUT_FRACTION = 0.5
BATCH_SIZE = 16
MAX_LENGTH = 256
BOS_ID, PAD_ID, EOS_ID, UNK_ID = 0, 1, 2, 3
# Examples that are kept in one partition while models are fitted.
PART_ROWS = 50_000


class InvalidTrainingTable(ValueError):
    """The labelled table cannot be trained on (classes are not 0..K-1)."""


def distinct_examples(labelled: DataFrame) -> DataFrame:
    """One row per example id; rows equal in ``example_id`` are copies."""
    return labelled.dropDuplicates(["example_id"])


def _usable() -> Column:
    return F.col("text").isNotNull() & F.col("target_class").isNotNull()


def usable_examples(labelled: DataFrame) -> DataFrame:
    """Distinct examples with a text and a class (blank text stays)."""
    return distinct_examples(labelled).filter(_usable())


def quarantined_examples(labelled: DataFrame) -> DataFrame:
    """Distinct examples that training cannot use, with the reason."""
    reason = F.when(F.col("text").isNull(), F.lit("null_text")).when(
        F.col("target_class").isNull(), F.lit("null_class")
    )
    return distinct_examples(labelled).withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def _class_range() -> list[Column]:
    """Number, minimum and maximum of the classes; copies of a row change none of them."""
    classes = F.col("target_class")
    return [F.count_distinct(classes).alias("num_classes"), F.min(classes).alias("min_class"), F.max(classes).alias("max_class")]


def _classes_ok() -> Column:
    """Whether a class range is exactly 0..K-1 with K >= 2."""
    ok = (F.col("min_class") == 0) & (F.col("max_class") == F.col("num_classes") - 1) & (F.col("num_classes") >= 2)
    return F.coalesce(ok, F.lit(False))


def validate_training_table(labelled: DataFrame) -> DataFrame:
    """One row of data-quality counts and whether the classes form 0..K-1."""
    distinct = labelled.distinct()
    summary = distinct.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(is_blank("text")).alias("blank_text"),
        F.count_if(F.col("target_class").isNull()).alias("null_class"),
        *_class_range(),
    )
    total = labelled.agg(F.count(F.lit(1)).alias("n_rows"))
    conflicts = (
        distinct.filter(F.col("text").isNotNull() & F.col("target_class").isNotNull())
        .groupBy("text")
        .agg(F.count_distinct("target_class").alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("conflicting_texts"))
    )
    # Three single-row aggregates stacked and folded into one row.
    stacked = total.unionByName(summary, allowMissingColumns=True).unionByName(conflicts, allowMissingColumns=True)
    names = ["n_rows", "n_distinct", "null_text", "blank_text", "null_class", "num_classes", "min_class",
             "max_class", "conflicting_texts"]
    row = stacked.agg(*[F.max(c).alias(c) for c in names])
    return row.select(*names[:-1], _classes_ok().alias("classes_ok"), "conflicting_texts")


def require_valid_classes(labelled: DataFrame) -> int:
    """Fail unless the table has exactly the classes 0..K-1 with K >= 2, as its validation demands; return K."""
    row = labelled.agg(*_class_range()).withColumn("classes_ok", _classes_ok()).first()
    k = row["num_classes"]
    if not row["classes_ok"]:
        raise InvalidTrainingTable(
            f"classes must be 0..K-1 with K >= 2; found K={k}, min={row['min_class']}, max={row['max_class']}"
        )
    return k


def class_distribution(labelled: DataFrame, classes: DataFrame) -> DataFrame:
    """Examples per class with name, share and rank (1 = most frequent)."""
    counts = (
        distinct_examples(labelled)
        .filter(F.col("target_class").isNotNull())
        .groupBy("target_class")
        .agg(F.count(F.lit(1)).alias("n_examples"))
    )
    # One row per class: bounded windows.
    everything = Window.partitionBy()
    ranked = counts.withColumn("share", F.col("n_examples") / F.sum("n_examples").over(everything)).withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("n_examples").desc(), F.col("target_class").asc())).cast("int"),
    )
    names = bounded_broadcast(classes.select(F.col("class_id").cast("long").alias("target_class"), "class_name"))
    return ranked.join(names, "target_class", "left").select(
        "target_class", "class_name", "n_examples", "share", "rank"
    )


def label_conflicts(labelled: DataFrame) -> DataFrame:
    """Texts labelled with two or more classes, with the majority class."""
    per_class = (
        usable_examples(labelled)
        .groupBy("text", "target_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_text = per_class.groupBy("text").agg(
        F.sum("n").alias("n_examples"),
        F.array_sort(F.collect_list("target_class")).alias("classes"),
        F.max(F.struct(F.col("n"), (-F.col("target_class")).alias("neg"))).alias("_m"),
    )
    return per_text.filter(F.size("classes") >= 2).select(
        "text", "n_examples", "classes", (-F.col("_m.neg")).alias("majority_class")
    )


def split_sizes(n: int, holdout_fraction: float = HOLDOUT_FRACTION) -> tuple[int, int, int]:
    """Exact (train, val, test) sizes: the held-out part is halved, test taking the odd row."""
    held = math.ceil(holdout_fraction * n)
    test = math.ceil(held / 2)
    return n - held, held - test, test


def seeded_hash(seed: int, *parts) -> F.Column:
    """md5 of ``seed:part:...`` - a reproducible pseudo-random order key."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), p.cast("string") if isinstance(p, F.Column) else F.lit(str(p))]
    return F.md5(F.concat(*pieces))


def split_train_val_test(
    examples: DataFrame, seed: int = SEED, holdout_fraction: float = HOLDOUT_FRACTION, id_col: str = "example_id"
) -> DataFrame:
    """Add ``split``: exact train/val/test sizes by rank of a seeded hash of the id.

    Ids must be unique. Only they are sorted; texts stay where the
    de-duplication put them and meet their split there.
    """
    ranked = global_rank(
        examples.select(id_col, seeded_hash(seed, F.col(id_col)).alias("_h")), [F.col("_h"), F.col(id_col)], name="_r"
    )
    n = ranked.agg(F.max("_r")).first()[0] or 0
    train_n, val_n, _ = split_sizes(n, holdout_fraction)
    split = (
        F.when(F.col("_r") <= train_n, F.lit("train"))
        .when(F.col("_r") <= train_n + val_n, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return examples.join(ranked.select(id_col, split.alias("split")), id_col).select(*examples.columns, "split")


def lasting_split(
    examples: DataFrame, seed: int = SEED, holdout_fraction: float = HOLDOUT_FRACTION, id_col: str = "example_id"
) -> DataFrame:
    """Add ``split`` by nothing but a seeded hash of the id.

    An example stays in its split when others are added, so a test example
    never gets into a later training. The sizes are only about exact.
    """
    place = F.conv(F.substring(seeded_hash(seed, F.col(id_col)), 1, 8), 16, 10).cast("double") / (1 << 32)
    split = (
        F.when(place < 1 - holdout_fraction, F.lit("train"))
        .when(place < 1 - holdout_fraction / 2, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return examples.withColumn("split", split)


def assign_batches(
    split_examples: DataFrame, epochs: list[int], batch_size: int = BATCH_SIZE, seed: int = SEED,
    id_col: str = "example_id",
) -> DataFrame:
    """One row per example and epoch with its ``batch_id`` in its split.

    Train rows are reordered every epoch by a hash of (seed, epoch, id); val
    and test keep one fixed order, so their batches repeat in every epoch.
    """
    per_epoch = split_examples.select(id_col, "split").withColumn(
        "epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs]))
    )
    key = F.when(F.col("split") == "train", seeded_hash(seed, F.col("epoch"), F.col(id_col))).otherwise(
        seeded_hash(seed, F.col(id_col))
    )
    ranked = global_rank(
        per_epoch.withColumn("_h", key), [F.col("_h"), F.col(id_col)], name="_r", within=["split", "epoch"]
    )
    return ranked.select(
        id_col,
        F.col("epoch").cast("int").alias("epoch"),
        "split",
        F.floor((F.col("_r") - 1) / batch_size).cast("int").alias("batch_id"),
    )


def token_ids(
    df: DataFrame, key: list[str], text_col: str, vocabulary: DataFrame, unk_id: int = UNK_ID
) -> DataFrame:
    """Key plus ``token_ids``: vocabulary ids of the word tokens in text order.

    ``df`` must be unique on ``key``. The vocabulary (a fixed-size model table)
    travels to the executors, which look up the tokens of many texts at once
    and move no text. A vocabulary that is too large for that, or that has
    several ids for one token, is joined.
    """
    vocab = vocabulary.select("token", "token_id")
    known = vocab.limit(BROADCAST_MAX_ROWS + 1).toArrow()
    if known.num_rows > BROADCAST_MAX_ROWS or pc.count_distinct(known["token"]).as_py() < known.num_rows:
        return _joined_token_ids(df, key, text_col, vocab, unk_id)
    shipped = df.sparkSession.sparkContext.broadcast(known.combine_chunks())

    @F.arrow_udf(T.ArrayType(vocab.schema["token_id"].dataType))
    def look_up(texts: pa.Array) -> pa.Array:
        table, words = shipped.value, pc.ascii_trim_whitespace(texts)
        # Blank texts would give one empty token.
        tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(words, ""), None, words))
        places = pc.index_in(tokens.values, value_set=table["token"])
        ids = pc.fill_null(table["token_id"].combine_chunks().take(places), unk_id)
        return pa.ListArray.from_arrays(tokens.offsets, ids)

    return df.select(*key, look_up(F.col(text_col)).alias("token_ids"))


def _joined_token_ids(df: DataFrame, key: list[str], text_col: str, vocab: DataFrame, unk_id: int) -> DataFrame:
    """``token_ids`` by a join of the exploded tokens, gathered back per key.

    When ``df`` is already hash-partitioned on ``key`` (as after
    ``dropDuplicates(key)``), the gather needs no second shuffle.
    """
    toks = df.select(*key, F.posexplode_outer(word_tokens(text_col)).alias("pos", "token"))
    ids = toks.join(bounded_broadcast(vocab), "token", "left").select(
        *key, "pos", F.coalesce("token_id", F.lit(unk_id)).alias("id")
    )
    gathered = ids.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "id")))).alias("_p")
    )
    return gathered.select(*key, F.transform("_p", lambda s: s["id"]).alias("token_ids"))


def pad_and_mask(
    ids: F.Column, max_length: int = MAX_LENGTH, bos: int = BOS_ID, pad: int = PAD_ID, eos: int = EOS_ID
) -> dict[str, F.Column]:
    """Fixed-length ``input_ids`` and ``attention_mask`` from an id array.

    The sequence is the start id, the first ``max_length - 2`` ids and the end
    id, padded with the pad id; the mask is 1 over the sequence and 0 after.
    """
    c = F.concat(F.array(F.lit(bos)), F.slice(ids, 1, max_length - 2), F.array(F.lit(eos)))
    fill = F.lit(max_length) - F.size(c)
    return {
        "input_ids": F.concat(c, F.array_repeat(F.lit(pad), fill)),
        "attention_mask": F.concat(F.array_repeat(F.lit(1), F.size(c)), F.array_repeat(F.lit(0), fill)),
        "n_kept": (F.size(c) - 2).cast("int"),
        "truncated": F.size(ids) > max_length - 2,
    }


@dataclass
class PreparedExamples:
    """Encoded examples plus what preparation set aside and how big each split is."""

    examples: DataFrame
    quarantine: DataFrame
    n_quarantined: int
    sizes: dict[str, int]


def _encoded(ids: DataFrame, max_length: int) -> DataFrame:
    enc = pad_and_mask(F.col("token_ids"), max_length)
    return ids.select(
        "example_id", "split", F.col("target_class").alias("labels"), enc["input_ids"].alias("input_ids"),
        enc["attention_mask"].alias("attention_mask"),
    )


def prepare_training_examples(
    labelled: DataFrame,
    vocabulary: DataFrame,
    seed: int = SEED,
    holdout_fraction: float = HOLDOUT_FRACTION,
    max_length: int = MAX_LENGTH,
    persist: bool = True,
    splitter: Callable[..., DataFrame] = split_train_val_test,
) -> PreparedExamples:
    """Drop unusable rows, split, tokenize, truncate, pad and mask.

    ``splitter`` is ``split_train_val_test`` for exact sizes or
    ``lasting_split`` where a table grows and is trained on again.

    The encoded examples are persisted so that every training epoch reuses
    them; the caller releases them with ``unpersist`` after fitting.
    """
    # Split, examples and quarantine below all start from the distinct examples.
    distinct = distinct_examples(labelled).persist()
    quarantine = quarantined_examples(labelled)
    usable = usable_examples(labelled)
    split = splitter(usable, seed, holdout_fraction)
    examples = _encoded(token_ids(split, ["example_id", "split", "target_class"], "text", vocabulary), max_length)
    if persist:
        examples = examples.persist()
    sizes = {r["split"]: r["count"] for r in examples.groupBy("split").count().collect()}
    n_quarantined = quarantine.count()
    distinct.unpersist()
    return PreparedExamples(examples, quarantine, n_quarantined, sizes)


@dataclass
class GrowingExamples:
    """What a growing table offers to a training on each of several dates.

    ``runs`` has the prepared examples and ``tests`` the test texts with their
    class, both in the order of the dates.
    """

    runs: list[PreparedExamples]
    tests: list[DataFrame]
    kept: list[DataFrame]

    def unpersist(self) -> None:
        for df in self.kept:
            df.unpersist()


def prepare_growing_examples(
    labelled: DataFrame,
    vocabulary: DataFrame,
    dates: Sequence[dt.date],
    seed: int = SEED,
    holdout_fraction: float = HOLDOUT_FRACTION,
    max_length: int = MAX_LENGTH,
) -> GrowingExamples:
    """``prepare_training_examples`` with a ``lasting_split`` for each date, over the rows labelled before it.

    Every example is split and tokenized once, however many dates use it. Only
    its ids are kept; they are padded when they are read. The caller releases
    the examples with ``unpersist``.
    """
    def before(date: dt.date) -> Column:
        return F.col("labelled_at") < F.lit(date).cast("timestamp_ntz")

    # An example is known from its first row on.
    rows = labelled.where(before(max(dates, default=dt.date.min))).groupBy("example_id").agg(
        F.min_by(F.struct("text", "target_class"), "labelled_at").alias("_first"), F.min("labelled_at").alias("labelled_at")
    )
    rows = lasting_split(rows.select("example_id", "_first.*", "labelled_at"), seed, holdout_fraction).persist()
    counts = rows.groupBy("split").agg(
        F.array(*[F.count_if(_usable() & before(d)) for d in dates]).alias("usable"),
        F.array(*[F.count_if(~_usable() & before(d)) for d in dates]).alias("others"),
    ).collect()
    # Many small reads follow; a task for every shuffle partition would take longer than its rows.
    n = sum(max(r["usable"], default=0) for r in counts)
    parts = max(2 * labelled.sparkSession.sparkContext.defaultParallelism, math.ceil(n / PART_ROWS))
    usable = rows.where(_usable()).coalesce(parts)
    ids = token_ids(usable, ["example_id", "split", "target_class", "labelled_at"], "text", vocabulary)
    ids = ids.withColumn("token_ids", F.slice("token_ids", 1, max_length - 2)).persist()
    runs = [
        PreparedExamples(
            _encoded(ids.where(before(date)), max_length), quarantined_examples(labelled.where(before(date))),
            sum(r["others"][i] for r in counts), {r["split"]: r["usable"][i] for r in counts},
        )
        for i, date in enumerate(dates)
    ]
    tests = [usable.where((F.col("split") == "test") & before(date)).select("text", "target_class") for date in dates]
    return GrowingExamples(runs, tests, [rows, ids])
