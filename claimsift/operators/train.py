"""Distributed training of the linear hazard-type classifier.

Features are L2-normalised counts of an example's unmasked token ids; the
model is a (ids x classes) weight matrix and a class bias, starting at zero.

One epoch is iterative parameter mixing (McDonald, Hall and Mann, 2010):

1. The current weights and AdamW moments are broadcast.
2. Train rows are dealt to ``shards`` tasks by a hash of the example id. The
   number depends on the settings and the number of rows, never on the cluster, so
   the same rows and settings give the same model anywhere. Every task runs shuffled
   mini-batch AdamW with decoupled weight decay and seeded feature dropout. It
   reads its sorted rows as a stream, so its memory does not grow with them.
   A batch touches only the ids that occur in it. What the others would have
   done meanwhile, decaying and still moving on their momentum, is caught up
   when they next occur and at the end of the pass.
3. Every shard returns its parameters in blocks. Executors average each block,
   weighted by shard rows and in shard order, so the driver receives one model,
   however many shards there are, and never a row.

Validation and test use the averaged weights without dropout, scored by an
Arrow UDF over the split's rows, with metrics aggregated in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators.prepare import SEED, seeded_hash
from claimsift.session import ship_package


# Rows that one shard trains on before further shards are added.
SHARD_ROWS = 50_000


@dataclass
class TrainSettings:
    """Optimizer and schedule settings of a training run."""

    num_classes: int
    vocab_size: int
    batch_size: int = 16
    # Averaging over the shards shortens every step, so more shards want a higher rate.
    learning_rate: float = 0.4
    weight_decay: float = 0.01
    dropout: float = 0.2
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    seed: int = SEED
    shards: int = 4

    def for_rows(self, n: int) -> TrainSettings:
        """These settings with enough shards for ``n`` train rows, so that an epoch does not take longer on a larger table."""
        return replace(self, shards=max(self.shards, math.ceil(n / SHARD_ROWS)))


@dataclass
class LinearParams:
    """Weights, bias, AdamW moments and the optimizer step count."""

    w: np.ndarray
    b: np.ndarray
    mw: np.ndarray
    mb: np.ndarray
    vw: np.ndarray
    vb: np.ndarray
    step: float = 0.0

    @classmethod
    def zeros(cls, vocab_size: int, num_classes: int) -> LinearParams:
        mat, vec = (vocab_size, num_classes), (num_classes,)
        return cls(*[np.zeros(shape, dtype=np.float64) for shape in (mat, vec, mat, vec, mat, vec)])

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w.ravel(), self.b, self.mw.ravel(), self.mb, self.vw.ravel(), self.vb,
                               [self.step]])

    @classmethod
    def from_flat(cls, a: np.ndarray, vocab_size: int, num_classes: int) -> LinearParams:
        n = vocab_size * num_classes
        k = num_classes
        parts, pos = [], 0
        for size in (n, k, n, k, n, k):
            parts.append(a[pos:pos + size])
            pos += size
        w, b, mw, mb, vw, vb = parts
        return cls(w.reshape(vocab_size, k).copy(), b.copy(), mw.reshape(vocab_size, k).copy(), mb.copy(),
                   vw.reshape(vocab_size, k).copy(), vb.copy(), float(a[pos]))


def features(seqs, vocab_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalised id counts as (row, id, value) of the non-zero entries, ordered by row and id."""
    ids = np.concatenate([np.zeros(0, np.int64), *(np.asarray(s, dtype=np.int64) for s in seqs)])
    rows = np.repeat(np.arange(len(seqs)), [len(s) for s in seqs])
    known = (ids >= 0) & (ids < vocab_size)
    cells, counts = np.unique(rows[known] * vocab_size + ids[known], return_counts=True)
    rows, ids = np.divmod(cells, vocab_size)
    norms = np.sqrt(np.bincount(rows, counts.astype(np.float64) ** 2, minlength=len(seqs)))
    return rows, ids, counts / norms[rows]


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def mini_batches(frames: Iterable[tuple], size: int) -> Iterator[tuple]:
    """Cut a stream of (sequences, labels) into batches of ``size`` rows; the last may be shorter."""
    seqs, labels = [], []
    for more_seqs, more_labels in frames:
        seqs += list(more_seqs)
        labels += list(more_labels)
        whole = len(seqs) - len(seqs) % size
        for at in range(0, whole, size):
            yield seqs[at:at + size], np.asarray(labels[at:at + size], dtype=np.int64)
        seqs, labels = seqs[whole:], labels[whole:]
    if seqs:
        yield seqs, np.asarray(labels, dtype=np.int64)


# Mini-batches whose features are counted together.
TOGETHER = 64


def sparse_batches(seqs: list, labels: np.ndarray, size: int, vocab_size: int) -> Iterator[tuple]:
    """The features of each mini-batch as (its ids, row, column, value, labels); a column stands for one of its ids."""
    rows, ids, values = features(seqs, vocab_size)
    batch, edges = rows // size, np.arange(-(-len(seqs) // size) + 1)
    cells, columns = np.sort(batch * vocab_size + ids), np.empty(vocab_size, np.int64)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    entries, firsts = np.searchsorted(batch, edges), np.searchsorted(cells, edges * vocab_size)
    for i in edges[:-1]:
        own, first = slice(entries[i], entries[i + 1]), firsts[i]
        used = cells[first:firsts[i + 1]] - i * vocab_size
        columns[used] = np.arange(len(used))
        yield used, rows[own] - i * size, columns[ids[own]], values[own], labels[i * size:(i + 1) * size]


class SparseSteps:
    """AdamW steps on some rows of a weight matrix; rows without a gradient are caught up when asked for.

    A row that gets no gradient for d steps has its moments decay by beta1^d and
    beta2^d. Its weights move by a multiple of m / sqrt(v), and that multiple
    depends only on the steps in between. ``path`` holds it for every step that
    may have been a row's last one, and each step brings it up to date. It
    shrinks by beta1 / sqrt(beta2) a step, so terms below 1e-12 are left out;
    ``eps`` keeps its weight of the first step.
    """

    def __init__(self, p: LinearParams, s: TrainSettings):
        self.p, self.s, self.start = p, s, int(p.step)
        self.current = np.full(len(p.w), self.start)
        shrink, self.keep = s.beta1 / np.sqrt(s.beta2), 1 - s.learning_rate * s.weight_decay
        self.reach = int(np.ceil(np.log(1e-12) / np.log(shrink))) if 0 < shrink < 1 else 1
        self.fading = shrink ** np.arange(self.reach, 0, -1)
        self.path = np.zeros(0)
        self._make_room(1024)

    def _make_room(self, steps: int) -> None:
        """Lengthen ``path`` to ``steps`` and tabulate the powers that catching up over as many steps takes."""
        s, n = self.s, np.arange(steps + 1)
        self.path = np.concatenate([self.path, np.zeros(steps - len(self.path))])
        self.kept, self.decay1, self.decay2 = self.keep ** n, s.beta1 ** n, s.beta2 ** n
        # Rows that never had a gradient rest at zero; any divisor keeps them there.
        self.eps = s.eps * np.where(self.start + n > 0, np.sqrt(1 - s.beta2 ** (self.start + n)), 1.0)

    def catch_up(self, ids: np.ndarray) -> None:
        """Bring the rows ``ids`` to the current step."""
        p, now = self.p, int(self.p.step)
        since = self.current.take(ids)
        behind = since < now
        ids, since = ids[behind], since[behind]
        if not len(ids):
            return
        self.current[ids] = now
        gap, since = now - since, since - self.start
        moved = self.s.learning_rate * (self.path.take(since) * self.kept.take(np.maximum(gap - self.reach, 0)))
        m, v = p.mw.take(ids, axis=0), p.vw.take(ids, axis=0)
        ratio = m / (np.sqrt(v) + self.eps.take(since)[:, None])
        p.w[ids] = p.w.take(ids, axis=0) * self.kept.take(gap)[:, None] - moved[:, None] * ratio
        p.mw[ids], p.vw[ids] = m * self.decay1.take(gap)[:, None], v * self.decay2.take(gap)[:, None]

    def _lengthen_path(self) -> None:
        """Add the current step to the way of the rows whose last gradient came before it."""
        s, step = self.s, int(self.p.step)
        done = step - self.start
        if done > len(self.path):
            self._make_room(2 * len(self.path))
        recent = self.path[max(done - self.reach, 0):done]
        recent *= self.keep
        recent += self.fading[-len(recent):] * (np.sqrt(1 - s.beta2 ** step) / (1 - s.beta1 ** step))

    def step(self, ids: np.ndarray, gradient: np.ndarray, bias_gradient: np.ndarray) -> None:
        """One step with a gradient for the rows ``ids``, which are current, and for the bias."""
        p, s = self.p, self.s
        p.step += 1
        self._lengthen_path()
        self.current[ids] = int(p.step)
        rows = [a.take(ids, axis=0) for a in (p.w, p.mw, p.vw)]
        p.w[ids], p.mw[ids], p.vw[ids] = self._moved(*rows, gradient)
        p.b, p.mb, p.vb = self._moved(p.b, p.mb, p.vb, bias_gradient)

    def _moved(self, w: np.ndarray, m: np.ndarray, v: np.ndarray, g: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        s, step = self.s, self.p.step
        m, v = s.beta1 * m + (1 - s.beta1) * g, s.beta2 * v + (1 - s.beta2) * g * g
        rate = (m / (1 - s.beta1 ** step)) / (np.sqrt(v / (1 - s.beta2 ** step)) + s.eps)
        return w * self.keep - s.learning_rate * rate, m, v


def adamw_shard_pass(p: LinearParams, frames: Iterable[tuple], s: TrainSettings, rng_key: tuple) -> dict:
    """One pass of mini-batch AdamW over a stream of (sequences, labels) already in training order.

    Updates ``p`` and returns the batch-loss sum, batch count and confusion
    counts of the (dropout-on) training predictions. The time of a batch does
    not depend on the size of the vocabulary.
    """
    k = s.num_classes
    conf = np.zeros((k, k), dtype=np.int64)
    loss_sum, n_batches = 0.0, 0
    steps = SparseSteps(p, s)
    chunks = mini_batches(frames, s.batch_size * TOGETHER)
    for used, rows, column, values, y in (b for c in chunks for b in sparse_batches(*c, s.batch_size, s.vocab_size)):
        # Only the ids of this batch get a column.
        x = np.zeros((len(y), len(used)))
        if s.dropout > 0:
            rng = np.random.default_rng([*rng_key, n_batches])
            values = values * (rng.random(x.shape)[rows, column] >= s.dropout) / (1.0 - s.dropout)
        x[rows, column] = values
        steps.catch_up(used)
        prob = softmax_rows(x @ p.w.take(used, axis=0) + p.b)
        n = len(y)
        loss_sum -= float(np.log(np.maximum(prob[np.arange(n), y], 1e-300)).sum()) / n
        conf += np.bincount(y * k + prob.argmax(axis=1), minlength=k * k).reshape(k, k)
        g = prob
        g[np.arange(n), y] -= 1.0
        g /= n
        steps.step(used, x.T @ g, g.sum(axis=0))
        n_batches += 1
    for at in range(0, s.vocab_size, 4096):
        steps.catch_up(np.arange(at, min(at + 4096, s.vocab_size)))
    return {"loss_sum": loss_sum, "n_batches": n_batches, "confusion": conf}


# Parameters in one block of a shard's result.
BLOCK = 1 << 20
SHARD_RESULT = "block int, shard int, n long, n_batches long, loss_sum double, confusion array<long>, params binary"


def _shard_trainer(shipped, settings: TrainSettings, epoch: int):
    """Trains one shard; its totals come as block -1, its parameters as blocks from 0 on."""
    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        p = LinearParams.from_flat(shipped.value, settings.vocab_size, settings.num_classes)
        out = adamw_shard_pass(p, ((f["seq"], f["label"]) for f in frames), settings, (settings.seed, epoch, shard))
        if not out["n_batches"]:
            return
        flat, n = p.flat(), int(out["confusion"].sum())
        parts = [(-1, out["confusion"].ravel().tolist(), None)]
        parts += [(i, None, flat[at:at + BLOCK].tobytes()) for i, at in enumerate(range(0, len(flat), BLOCK))]
        for block, confusion, params in parts:
            yield pd.DataFrame({
                "block": [block], "shard": [shard], "n": [n], "n_batches": [out["n_batches"]], "loss_sum": [out["loss_sum"]],
                "confusion": [confusion], "params": [params],
            })

    return train


def _average_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The average of one parameter block over all shards, weighted by their rows; totals pass as they are."""
    rows = rows.sort_values("shard")
    if rows["block"].iat[0] < 0:
        return rows
    total = 0.0
    for n, params in zip(rows["n"], rows["params"]):
        total = total + n * np.frombuffer(params)
    return rows.head(1).assign(params=[(total / rows["n"].sum()).tobytes()])


@dataclass
class EpochResult:
    """The averaged parameters, the epoch's totals and (shard, rows, batches, loss, accuracy) of every shard."""

    params: LinearParams
    train_loss: float
    train_confusion: np.ndarray
    n_rows: int
    shards: list[tuple[int, int, int, float, float]] = field(default_factory=list)


def deal_rows(train_rows: DataFrame, settings: TrainSettings) -> DataFrame:
    """``train_rows`` (example_id, label, seq) with every shard in a partition of its own, the same in all epochs."""
    shard = F.pmod(F.xxhash64(F.lit(settings.seed), F.col("example_id")), F.lit(settings.shards)).cast("int")
    rows = train_rows.select("example_id", F.col("label").cast("long").alias("label"), "seq", shard.alias("shard"))
    return rows.repartitionById(settings.shards, "shard").drop("shard")


def train_epoch(
    spark: SparkSession, train_rows: DataFrame, params: LinearParams, settings: TrainSettings, epoch: int
) -> EpochResult:
    """One distributed epoch over ``train_rows`` (example_id, label, seq); without rows the parameters stay."""
    return train_dealt(spark, deal_rows(train_rows, settings), params, settings, epoch)


def train_dealt(
    spark: SparkSession, dealt: DataFrame, params: LinearParams, settings: TrainSettings, epoch: int
) -> EpochResult:
    """``train_epoch`` over rows from ``deal_rows``, which can be kept for many epochs."""
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(params.flat())
    order = seeded_hash(settings.seed, F.lit(epoch), F.col("example_id"))
    ordered = dealt.withColumn("order_key", order).sortWithinPartitions("order_key", "example_id")
    trained = ordered.select("label", "seq").mapInPandas(_shard_trainer(shipped, settings, epoch), SHARD_RESULT)
    k = settings.num_classes
    conf, blocks, n_rows, n_batches, loss_sum, shards = np.zeros((k, k), dtype=np.int64), [], 0, 0, 0.0, []
    averaged = trained.groupBy("block").applyInPandas(_average_block, SHARD_RESULT)
    for r in sorted(averaged.collect(), key=lambda r: (r["block"], r["shard"])):
        if r["block"] >= 0:
            blocks.append(np.frombuffer(r["params"]))
            continue
        own = np.asarray(r["confusion"], dtype=np.int64).reshape(k, k)
        conf += own
        n_rows, n_batches, loss_sum = n_rows + r["n"], n_batches + r["n_batches"], loss_sum + r["loss_sum"]
        shards.append((r["shard"], r["n"], r["n_batches"], r["loss_sum"] / r["n_batches"], float(own.trace()) / r["n"]))
    shipped.unpersist()
    new = LinearParams.from_flat(np.concatenate(blocks), settings.vocab_size, k) if n_rows else params
    return EpochResult(new, loss_sum / max(n_batches, 1), conf, n_rows, shards)


def linear_scorer(spark: SparkSession, params: LinearParams, vocab_size: int):
    """Arrow UDF: id sequence -> struct<prediction:int, score:double, logits:array<double>>."""
    ship_package(spark)
    shipped = spark.sparkContext.broadcast((params.w, params.b))

    @F.pandas_udf("prediction int, score double, logits array<double>")
    def score(seqs: pd.Series) -> pd.DataFrame:
        w, b = shipped.value
        rows, ids, values = features(list(seqs), vocab_size)
        z = np.stack([np.bincount(rows, w[ids, c] * values, minlength=len(seqs)) for c in range(len(b))], axis=1) + b
        prob = softmax_rows(z)
        pred = prob.argmax(axis=1)
        return pd.DataFrame({"prediction": pred.astype(np.int32), "score": prob[np.arange(len(pred)), pred],
                             "logits": list(z)})

    return score


def unmasked_sequence(input_ids: str = "input_ids", attention_mask: str = "attention_mask") -> F.Column:
    """The ids under the attention mask (the start id, the kept ids and the end id)."""
    return F.slice(F.col(input_ids), 1, F.aggregate(F.col(attention_mask), F.lit(0), lambda a, m: a + m))
