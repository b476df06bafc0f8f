"""Text quality classifier: a generalised additive model with pairwise interactions.

Every signal of a text is binned, and each has a lookup table of log-odds,
learned by shallow trees that boost one signal after another in cycles. Pairs
of signals that still explain errors get two-dimensional tables the same way.
A score is a sum of table entries, so a reviewer can read why a text scored low.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.llm.text_signals import TextSignals
from claimsift.llm.texts import labelled_texts, score_texts

SIGNALS = (
    "log_words", "mean_word", "symbol_share", "exclaim_share", "upper_share", "digit_share", "bar_share",
    "repeat_share", "distinct_share", "dup_line_share",
)
# Labelled rows drawn per class for the fit; the rest of the corpus is only scored.
MOST_PER_CLASS = 10_000


@dataclass
class AdditiveModel:
    """Bin edges per signal, a table per signal and a table per chosen pair of signals."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(x))))


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """One regression tree over ordered bins: the step of log-odds for each bin."""
    out = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            out[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            out[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return out


def _tree_of_two(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins: the best split of one signal, then a split of the other on each side."""
    best, out = -np.inf, np.zeros_like(gradient)
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            step = np.vstack([np.tile(_tree(g[a:b].sum(0), w[a:b].sum(0), 1), (b - a, 1)) for a, b in ((0, cut), (cut, len(g)))])
            worth = float((step * g).sum() - 0.5 * (step**2 * w).sum())
            if worth > best:
                best, out = worth, step.T if turned else step
    return out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 120, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Fit on rows of signals ``x`` with labels 0 and 1.

    Without rows every score is 0.5; with a single class it is near that class.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges)
    model.tables = [np.zeros(len(e) + 1) for e in edges]
    if not len(y):
        return model
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(share / (1 - share)))
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*sums(at[:, i], len(table)))
            table += step
            total += step[at[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        return tuple(s.reshape(shape) for s in sums(at[:, i] * shape[1] + at[:, j], shape[0] * shape[1]))

    left = {p: float(_gain(*grid(*p)).sum()) for p in combinations(range(x.shape[1]), 2)}
    for pair in sorted(left, key=left.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros(grid(*pair)[0].shape)
    for _ in range(rounds // 12):
        for (i, j), table in model.pairs.items():
            step = rate * _tree_of_two(*grid(i, j))
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def _signals(data: bytes | None) -> list[float]:
    text = TextSignals(data)
    return [float(getattr(text, name)) for name in SIGNALS]


def train(
    documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", most: int = MOST_PER_CLASS
) -> AdditiveModel:
    """Fit on about ``most`` labelled texts per class; only their signals reach the driver."""
    rows = labelled_texts(documents, labels, label, most, text, key)
    signals = score_texts(rows, "text", {"x": pa.list_(pa.float64())}, lambda: lambda ts: [(_signals(t),) for t in ts])
    table = signals.select("y", "x").toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))
    order = np.lexsort((table["y"].to_numpy(), *x.T))  # the same model however the rows arrive
    return fit(x[order], table["y"].to_numpy().astype(float)[order])


def add_quality(df: DataFrame, model: AdditiveModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on); a null text counts as empty."""

    def run(rows):
        scores = model.score(np.array([_signals(t) for t in rows]).reshape(-1, len(SIGNALS)))
        return [(float(s), int(s >= threshold)) for s in scores]

    return score_texts(df, text, {"score": pa.float64(), "predicted": pa.int32()}, lambda: run)
