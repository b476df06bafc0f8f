"""Language identification by error-correcting output codes.

Every language gets a codeword of bits, and one linear classifier over hashed
byte trigrams predicts each bit. A text gets the language whose codeword costs
least, where each bit's logistic loss counts by how reliable its classifier is.
If the runner-up is nearly as good the text is flagged as ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.texts import bounded_sample, score_texts

UNKNOWN = "und"
BUCKETS = 2048
# Labelled rows drawn per language for the fit.
MOST_PER_LANGUAGE = 1000
# Least lead in probability over the runner-up that is not ambiguous.
MIN_LEAD = 0.1
_BLOCK = 1 << 20
# Letters in lower case, every other ASCII character a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(data: bytes | None) -> bool:
    if not data:
        return False
    return bool(_ASCII_LETTER.search(data)) or (not data.isascii() and any(map(str.isalpha, data.decode("utf-8", "replace"))))


def trigram_profile(data: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams: a vector of length one, whatever the text's length."""
    total = np.zeros(BUCKETS)
    for at in range(0, max(1, len(data)), _BLOCK):
        block = np.frombuffer(b" " + data[max(0, at - 1) : at + _BLOCK + 1].translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
        mixed = (block[:-2] * 65_536 + block[1:-1] * 256 + block[2:]) * np.uint32(2_654_435_761)
        total += np.bincount(mixed >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(total / total.sum())


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages use every way to split them in two; more use random
    splits, the set with the largest least distance of 20 drawn.
    """
    if languages <= 5:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=languages - 1)][1:]).T.reshape(languages, -1)
    rng, best, widest = np.random.default_rng(0), None, -1
    for _ in range(20):
        code = rng.choice((-1, 1), (languages, int(12 * np.ceil(np.log2(languages)))))
        apart = (code[:, None] != code[None, :]).sum(2) + 10**6 * np.eye(languages, dtype=int)
        balanced = (np.abs(code.sum(0)) < languages).all()
        if balanced and apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its probability and the lead over the runner-up."""
        margins = profiles @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -word * margins) * self.trust).sum(1) for word in self.code], axis=1)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        odds /= odds.sum(1, keepdims=True)
        ranked = np.sort(odds, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
        return odds.argmax(1), ranked[:, -1], lead


def fit(profiles: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Logistic classifiers for all bits at once, by accelerated gradient steps; languages weigh alike."""
    if len(languages) < 2:
        none = np.zeros((BUCKETS, 0))
        return LanguageModel(languages, np.zeros((len(languages), 0)), none, np.zeros(0), np.zeros(0))
    code = codewords(len(languages))
    goal = code[language].astype(np.float32)
    share = 1 / np.bincount(language, minlength=len(languages))[language]
    share = (share / share.sum())[:, None].astype(np.float32)
    x = np.hstack([profiles, np.ones((len(profiles), 1))]).astype(np.float32)
    w = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for step in range(steps):
        pull = goal * share / (1 + np.exp(goal * (x @ ahead)))
        new = ahead + 2.0 * (x.T @ pull - 1e-5 * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    right = ((np.sign(x @ w) == goal) * share).sum(0)
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.1)
    return LanguageModel(languages, code, w[:-1].astype(float), w[-1].astype(float), trust / trust.mean())


def train(labelled: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", most: int = MOST_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``most`` texts of each language; rows without a letter or a label are left out."""
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    rows = bounded_sample(rows, label, most, key).select(F.col(label).alias("y"), F.col(text).alias("text"))

    def run(ts):
        return [(trigram_profile(t).astype(np.float32).tobytes() if has_letter(t) else None,) for t in ts]

    found = score_texts(rows, "text", {"x": pa.binary()}, lambda: run).where("x is not null").select("y", "x").toArrow()
    table = sorted(zip(found["y"].to_pylist(), found["x"].to_pylist()))
    languages = sorted({y for y, _ in table})
    x = np.frombuffer(b"".join(x for _, x in table), np.float32).reshape(-1, BUCKETS)
    return fit(x, np.array([languages.index(y) for y, _ in table], int), languages)


def add_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if the model knows no language.
    """

    def run(rows):
        out = [(UNKNOWN, 0.0, False)] * len(rows)
        known = [i for i, t in enumerate(rows) if has_letter(t)] if model.languages else []
        for at in range(0, len(known), 512):
            some = known[at : at + 512]
            best, score, lead = model.predict(np.stack([trigram_profile(rows[i]) for i in some]))
            for i, b, s, d in zip(some, best, score, lead):
                out[i] = (model.languages[b], float(s), bool(d < MIN_LEAD))
        return out

    return score_texts(df, text, {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}, lambda: run)
