"""The linear hazard-type model: class scores from vocabulary-id counts.

A model version is a vocabulary (token -> id), a weight table (id, class ->
weight) and its length settings. A text is split into word tokens, mapped to
ids (unknown tokens to ``unk_id``), cut to ``max_length - 2`` ids and framed by
the start and end ids. Two feature modes turn that sequence into logits:

* ``sum``: the logit of class c is the sum of the sequence's weights for c
  (the start id's weights act as the class bias);
* ``l2_counts``: the sequence's id counts are L2-normalised, multiplied by the
  weights and a separate bias is added (the mode the trainer fits).

Two execution paths compute the same numbers:

* ``logits`` keeps the work in the JVM: tokens are exploded with their
  position, one broadcast join attaches each token's weight vector, and a hash
  aggregate sums them back per key. The input must be unique on the key;
  when it is already hash-partitioned on it (as after ``dropDuplicates``) the
  aggregate needs no extra shuffle.
* ``predict_text`` is an Arrow ``pandas_udf`` over the text column with the
  model broadcast once per executor. It needs no key and no shuffle, so a
  scoring job stays one narrow stage from scan to append.

Both paths broadcast the model at every input size. Its tables are counted
first, and a model over ``MAX_MODEL_CELLS`` is refused before any of its rows
leave the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.scoring import SENTINEL_LABEL, SENTINEL_SCORE
from claimsift.functions.text import ASCII_WS_RUN_PY, word_tokens

# Largest model (vocabulary ids x classes) the scoring paths will broadcast.
MAX_MODEL_CELLS = 50_000_000


class ModelTooLarge(ValueError):
    """A model's weight table exceeds the broadcast bound."""


@dataclass(frozen=True)
class ModelSettings:
    """Length and special-id settings stored with a model version."""

    model_uri: str
    num_classes: int
    max_length: int
    bos_id: int
    pad_id: int
    eos_id: int
    unk_id: int
    features: str = "sum"
    bias: tuple[float, ...] | None = None


FEATURE_MODES = ("sum", "l2_counts")


def read_settings(versions: DataFrame, model_uri: str) -> ModelSettings:
    """The settings row of ``model_uri`` from a model-versions table."""
    rows = versions.filter(F.col("model_uri") == model_uri).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"model version {model_uri!r} not found (or not unique)")
    r = rows[0]
    return ModelSettings(
        model_uri, int(r["num_classes"]), int(r["max_length"]), int(r["bos_id"]),
        int(r["pad_id"]), int(r["eos_id"]), int(r["unk_id"]),
    )


class LinearTextModel:
    """A pinned model version: settings, vocabulary and weight vectors per id."""

    def __init__(self, settings: ModelSettings, vocabulary: DataFrame, weights: DataFrame):
        if settings.features not in FEATURE_MODES:
            raise ValueError(f"unknown feature mode {settings.features!r}; expected one of {FEATURE_MODES}")
        self.settings = settings
        self.vocabulary = vocabulary.select("token", "token_id")
        self.weights = weights.filter(F.col("model_uri") == settings.model_uri).select(
            "token_id", "class_id", "weight"
        )
        self._special: dict[int, list[float]] | None = None
        self._n_ids: int | None = None

    @classmethod
    def from_tables(
        cls, versions: DataFrame, vocabulary: DataFrame, weights: DataFrame, model_uri: str
    ) -> LinearTextModel:
        return cls(read_settings(versions, model_uri), vocabulary, weights)

    # ---- shared pieces -------------------------------------------------

    @property
    def num_classes(self) -> int:
        return self.settings.num_classes

    def count_ids(self) -> int:
        """One above the highest token id; raises ``ModelTooLarge`` for a model too large to broadcast."""
        if self._n_ids is None:
            s = self.settings
            tables = self.vocabulary.select("token_id").unionAll(self.weights.select("token_id"))
            found = tables.agg(F.max("token_id").alias("top"), F.count(F.lit(1)).alias("rows")).first()
            n_ids = 1 + max(found["top"] or 0, s.bos_id, s.eos_id, s.unk_id)
            if max(n_ids * self.num_classes, found["rows"]) > MAX_MODEL_CELLS:
                raise ModelTooLarge(f"{n_ids} ids x {self.num_classes} classes exceeds {MAX_MODEL_CELLS} weights")
            self._n_ids = n_ids
        return self._n_ids

    def weight_vectors(self) -> DataFrame:
        """One row per token id with its ``array<double>`` of class weights (absent = 0)."""
        k = self.num_classes
        return self.weights.groupBy("token_id").agg(
            F.array(
                *[F.coalesce(F.sum(F.when(F.col("class_id") == c, F.col("weight"))), F.lit(0.0)) for c in range(k)]
            ).alias("w")
        )

    def token_lookup(self) -> DataFrame:
        """Vocabulary tokens with their id and weight vector, checked for size."""
        self.count_ids()
        return F.broadcast(self.vocabulary.join(self.weight_vectors(), "token_id", "left"))

    def special_weights(self) -> dict[int, list[float]]:
        """Weight vectors of the start, end and unknown ids (zeros when absent)."""
        if self._special is None:
            s = self.settings
            ids = {s.bos_id, s.eos_id, s.unk_id}
            rows = self.weight_vectors().filter(F.col("token_id").isin(list(ids))).collect()
            found = {r["token_id"]: list(r["w"]) for r in rows}
            self._special = {i: found.get(i, [0.0] * self.num_classes) for i in ids}
        return self._special

    # ---- JVM path ------------------------------------------------------

    def logits(self, df: DataFrame, key: list[str], text_col: str) -> DataFrame:
        """Key plus ``logits`` (array<double>) and ``n_positions`` for every row with text.

        ``df`` must be unique on ``key``; rows with NULL text are skipped.
        """
        if self.settings.features == "l2_counts":
            return self._l2_logits(df, key, text_col)
        s, k = self.settings, self.num_classes
        special = self.special_weights()
        body = F.slice(word_tokens(text_col), 1, s.max_length - 2)
        toks = df.filter(F.col(text_col).isNotNull()).select(
            *key, F.explode_outer(body).alias("token")
        )
        unk = F.array(*[F.lit(v) for v in special[s.unk_id]])
        joined = toks.join(self.token_lookup(), "token", "left").select(
            *key,
            F.col("token").isNotNull().alias("_tok"),
            F.when(F.col("token").isNull(), F.lit(None))
            .when(F.col("token_id").isNull(), unk)
            .otherwise(F.coalesce(F.col("w"), F.array_repeat(F.lit(0.0), k)))
            .alias("w"),
        )
        sums = joined.groupBy(*key).agg(
            *[F.sum(F.col("w")[c]).alias(f"_z{c}") for c in range(k)],
            F.count_if("_tok").alias("_n"),
        )
        frame = [special[s.bos_id][c] + special[s.eos_id][c] for c in range(k)]
        z = F.array(*[F.coalesce(F.col(f"_z{c}"), F.lit(0.0)) + F.lit(frame[c]) for c in range(k)])
        return sums.select(*key, z.alias("logits"), (F.col("_n") + 2).cast("int").alias("n_positions"))

    def _l2_logits(self, df: DataFrame, key: list[str], text_col: str) -> DataFrame:
        """Logits of the ``l2_counts`` mode: counts per (key, id), then one weighted sum per key.

        Both aggregations group by the key (the first also by the id), so on
        input hash-partitioned by the key neither adds a shuffle.
        """
        s, k = self.settings, self.num_classes
        body = F.slice(word_tokens(text_col), 1, s.max_length - 2)
        framed = F.concat(F.array(F.lit(None).cast("string")), body, F.array(F.lit(None).cast("string")))
        toks = df.filter(F.col(text_col).isNotNull()).select(
            *key, F.posexplode(framed).alias("pos", "token"), F.size(framed).alias("_len")
        )
        self.count_ids()
        vocab = F.broadcast(self.vocabulary)
        ids = toks.join(vocab, "token", "left").select(
            *key,
            F.when(F.col("pos") == 0, F.lit(s.bos_id))
            .when(F.col("pos") == F.col("_len") - 1, F.lit(s.eos_id))
            .otherwise(F.coalesce("token_id", F.lit(s.unk_id)))
            .alias("id"),
        )
        counts = ids.groupBy(*key, "id").agg(F.count(F.lit(1)).cast("double").alias("c"))
        weights = F.broadcast(self.weight_vectors().withColumnRenamed("token_id", "id"))
        joined = counts.join(weights, "id", "left")
        sums = joined.groupBy(*key).agg(
            *[F.sum(F.col("c") * F.coalesce(F.col("w")[c], F.lit(0.0))).alias(f"_z{c}") for c in range(k)],
            F.sum(F.col("c") * F.col("c")).alias("_sq"),
            F.sum("c").alias("_n"),
        )
        bias = list(s.bias or [0.0] * k)
        z = F.array(*[F.col(f"_z{c}") / F.sqrt(F.col("_sq")) + F.lit(float(bias[c])) for c in range(k)])
        return sums.select(*key, z.alias("logits"), F.col("_n").cast("int").alias("n_positions"))

    # ---- Arrow path ----------------------------------------------------

    def local_arrays(self) -> tuple[dict[str, int], np.ndarray]:
        """The vocabulary as a dict and the weights as an (ids x classes) matrix, both of checked size."""
        n_ids = self.count_ids()
        vocab_pdf, weights_pdf = self.vocabulary.toPandas(), self.weights.toPandas()
        vocab = dict(zip(vocab_pdf["token"].tolist(), vocab_pdf["token_id"].astype(int).tolist()))
        w = np.zeros((n_ids, self.num_classes), dtype=np.float64)
        np.add.at(
            w,
            (weights_pdf["token_id"].to_numpy(dtype=np.int64), weights_pdf["class_id"].to_numpy(dtype=np.int64)),
            weights_pdf["weight"].to_numpy(dtype=np.float64),
        )
        return vocab, w

    def predict_text(self, spark: SparkSession):
        """An Arrow UDF: text -> struct<label:int, score:double> (unrounded).

        NULL text gives the sentinel (99, 0.0). The model travels once per
        executor as a broadcast variable.
        """
        s = self.settings
        vocab, w = self.local_arrays()
        bias = np.asarray(s.bias if s.bias is not None else [0.0] * self.num_classes, dtype=np.float64)
        shipped = spark.sparkContext.broadcast(
            (vocab, w, s.bos_id, s.eos_id, s.unk_id, s.max_length, s.features, bias)
        )
        return make_text_predictor(shipped)


def make_text_predictor(shipped):
    """Build the Arrow scoring UDF around a broadcast model tuple."""

    @F.pandas_udf("label int, score double")
    def predict_text(texts: pd.Series) -> pd.DataFrame:
        vocab, w, bos, eos, unk, max_length, features, bias = shipped.value
        splitter = re.compile(ASCII_WS_RUN_PY)
        n = len(texts)
        labels = np.full(n, SENTINEL_LABEL, dtype=np.int32)
        scores = np.full(n, SENTINEL_SCORE, dtype=np.float64)
        present = np.flatnonzero(texts.notna().to_numpy())
        if len(present):
            seqs, starts, pos = [], [], 0
            for i in present:
                toks = [t for t in splitter.split(texts.iat[i]) if t][: max_length - 2]
                starts.append(pos)
                seq = [bos, *[vocab.get(t, unk) for t in toks], eos]
                seqs.extend(seq)
                pos += len(seq)
            ids = np.asarray(seqs, dtype=np.int64)
            if features == "l2_counts":
                rows = np.repeat(np.arange(len(present)), np.diff([*starts, len(ids)]))
                uniq, cnt = np.unique(rows * w.shape[0] + ids, return_counts=True)
                r, i = uniq // w.shape[0], uniq % w.shape[0]
                z = np.zeros((len(present), w.shape[1]))
                np.add.at(z, r, w[i] * cnt[:, None])
                z = z / np.sqrt(np.bincount(r, cnt.astype(np.float64) ** 2, minlength=len(present)))[:, None] + bias
            else:
                z = np.add.reduceat(w[ids], np.asarray(starts), axis=0)
            m = z.max(axis=1, keepdims=True)
            labels[present] = z.argmax(axis=1)
            scores[present] = 1.0 / np.exp(z - m).sum(axis=1)
        return pd.DataFrame({"label": labels, "score": scores})

    return predict_text


def with_prediction(df: DataFrame, predictor, text_col: str, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Add the predicted label and the score rounded half up to 3 decimals."""
    from claimsift.functions.scoring import round_score

    p = predictor(F.col(text_col))
    out = df.withColumn("_pred", p)
    return out.withColumns(
        {label_col: F.col("_pred.label"), score_col: round_score(F.col("_pred.score"))}
    ).drop("_pred")

