"""Toxicity score from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand in for letters become plain letters, everything else a space.
One Aho-Corasick automaton then finds all lexicon entries at word starts. A hit
inside an exception phrase does not count. The weights of the hits are summed
and divided by the logarithm of the text's length.

The lexicon holds word beginnings, and whole words of two and three letters, with
log-odds weights, learned from labelled texts on top of a small list of insults.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm import simhash_join
from claimsift.llm.texts import labelled_texts, saved, score_texts

# English insults that count before anything is learned.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "imbecile", "bastard")
# Phrases of whole words in which such words are harmless.
EXCEPTIONS = (
    "trash can", "trash cans", "trash bin", "trash bins", "trash bag", "trash bags", "clown fish", "clown fishes", "clownfish",
    "clownfishes", "sore loser", "sore losers", "loser bracket", "loser brackets", "stupid me",
)
# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    ord(c): plain
    for plain, others in {
        "a": "аα", "b": "вβ", "c": "с", "d": "ԁ", "e": "еε", "g": "ɡ", "h": "н", "i": "іιı", "j": "ј", "k": "кκ", "m": "м",
        "o": "оο", "p": "рρ", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ν", "x": "хχ", "y": "у",
    }.items()
    for c in others
}
# Digits and signs written for letters. The letters i, l and j count as one, as 1 stands for any of them.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "l": "i", "j": "i"}
MIN_PREFIX, MAX_PREFIX = 4, 10
# Labelled rows drawn per class for learning.
MOST_PER_CLASS = 4000
# Differing fingerprint bits up to which labelled texts count as near copies; unrelated texts differ in about 32 of 64.
NEAR_BITS = 8


class _Fold(dict):
    """Maps every character once: a letter to its plain form, anything else to a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char).lower()
        plain = "".join(c for c in plain if not unicodedata.combining(c)).translate(LOOK_ALIKES)
        plain = "".join(STAND_INS.get(c, c) for c in plain)
        self[code] = plain if plain.isalpha() else "" if unicodedata.category(char) in ("Cf", "Mn") else " "
        return self[code]


FOLD = _Fold()
# Digits on their own are numbers, not letters in disguise: 455 is no short word.
NUMBER = re.compile(r"[0-9](?<!\w[0-9])[0-9]*(?!\w)")


def fold(text: str) -> str:
    """The folded text, with a space before and after."""
    return f" {NUMBER.sub(' ', text).translate(FOLD)} "


@dataclass
class Lexicon:
    """Folded word beginnings with weights, folded exception phrases and the rate that scores 0.5."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    cut: float = 0.2

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word}", (len(word), weight))
        for phrase in self.exceptions:
            found.add_word(folded := f" {' '.join(fold(phrase).split())} ", (len(folded) - 1, None))
        if len(found):
            found.make_automaton()
        return found

    def score(self, rate: float) -> float:
        return rate / (rate + self.cut)


def toxic_rate(text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Summed weight of the hits outside exception phrases over the logarithm of the length, and the number of hits."""
    if not len(automaton):
        return 0.0, 0
    hits: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(fold(text)):
        start = end - size + 1
        if weight is None:
            harmless.append((start, end - 1))  # without the closing space
        else:  # of entries that start alike, the heaviest counts
            hits[start] = max(weight, hits.get(start, 0.0))
    harmless.sort()
    starts, reached = [a for a, _ in harmless], list(accumulate((b for _, b in harmless), max, initial=-1))
    total = [w for at, w in hits.items() if reached[bisect_right(starts, at)] < at]
    return sum(total) / math.log(math.e + len(text) / 6), len(total)


def _beginnings(text: str) -> set[str]:
    """Word beginnings; words of two and three letters stand whole, with the space after them."""
    words = set(fold(text).split())
    short = {f"{w} " for w in words if 1 < len(w) < MIN_PREFIX}
    return short | {w[:n] for w in words for n in range(MIN_PREFIX, min(len(w), MAX_PREFIX) + 1)}


def choose_entries(
    texts: list[np.ndarray], groups: np.ndarray, names: list[str], clean: list[int], n_clean: int, needed: int = 3
) -> dict[str, float]:
    """Greedy cover: entries until ``needed`` of them explain each toxic text, or too few groups of near copies gain.

    ``texts`` holds the numbers of each text's entries in ``names``, ``groups``
    the group of each text. Words that merely occur beside an insult gain little
    once the insult itself is chosen, so they stay out.
    """
    entry = np.concatenate([np.zeros(0, np.int64), *texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[np.argsort(entry, kind="stable")]
    where = np.split(owner, np.cumsum(np.bincount(entry, minlength=len(names)))[:-1]) if names else []
    support = [len(np.unique(groups[at])) for at in where]
    n_groups = len(np.unique(groups))
    least = max(3, n_groups // 400)
    left = np.full(len(texts), needed)
    # Gains only ever shrink, so an entry whose gain still holds when it comes up is the best one.
    # Equal gain: the longer beginning is the safer one.
    queue = [(-support[i], -len(e), i) for i, e in enumerate(names)]
    heapq.heapify(queue)
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    while queue:
        old, size, i = heapq.heappop(queue)
        best = names[i]
        # Other beginnings of the same words add nothing.
        if best in begun or any(best[:n] in chosen for n in range(1, len(best))):
            continue
        gain = len(np.unique(groups[where[i][left[where[i]] > 0]]))
        if gain < least:
            continue
        if gain < -old:
            heapq.heappush(queue, (-gain, size, i))
            continue
        left[where[i]] -= 1
        begun.update(best[:n] for n in range(1, len(best) + 1))
        odds = (support[i] / n_groups) / ((clean[i] + 0.5) / (n_clean + 1))
        chosen[best] = min(1.0, math.log(odds) / 5)
    return chosen


def near_copies(rows: DataFrame) -> DataFrame:
    """Add ``copied`` to a bounded sample with ``simhash``: one value per group of near copies, null for texts without any."""
    found = rows.groupBy("simhash").count().toArrow()
    prints, counts = found["simhash"].to_numpy(), found["count"].to_numpy()
    near, first = simhash_join.bucket_links(prints, NEAR_BITS)
    group = {p: p for p in [*prints[counts > 1].tolist(), *first.tolist()]} | dict(zip(near.tolist(), first.tolist()))
    groups = pa.table({"simhash": pa.array(group.keys(), pa.int64()), "copied": pa.array(group.values(), pa.int64())})
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(groups)), "simhash", "left")


def best_cut(rates: list[tuple[float, int]]) -> float:
    """The rate that parts toxic from other texts with the fewest errors, halfway (in ratio) between its neighbours."""
    ranked = sorted((r, y) for r, y in rates if r > 0)
    errors = sum(1 - y for _, y in ranked)
    best = (errors, 0)
    for i, (_, y) in enumerate(ranked, 1):
        errors += 2 * y - 1
        best = min(best, (errors, i))
    at = best[1]
    if not ranked:
        return Lexicon.cut
    if at == len(ranked):
        return 2 * ranked[-1][0]
    return math.sqrt(ranked[at][0] * ranked[at - 1][0]) if at else ranked[0][0] / 2


def train(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", most: int = MOST_PER_CLASS
) -> Lexicon:
    """Learn entries, weights and the cut from about ``most`` labelled texts per class.

    Without labelled toxic texts the insults alone count.
    """
    rows = labelled_texts(documents, labels, label, most, text, key).where("text is not null").distinct()
    rows = near_copies(saved(simhash_join.add_fingerprint(rows)))
    alone = F.col("copied").isNull()
    # A group of near copies counts once, or one long text would bring in all of its words.
    totals = {r["y"]: r["n"] for r in rows.groupBy("y").agg((F.count_if(alone) + F.countDistinct("copied")).alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    lexicon = Lexicon({"".join(fold(w).split()): 1.0 for w in INSULTS})
    if not n_toxic:
        return lexicon

    def found(some: DataFrame) -> DataFrame:
        run = lambda texts: [(sorted(_beginnings(t.decode("utf-8", "replace"))),) for t in texts]
        return score_texts(some, "text", {"entries": pa.list_(pa.string())}, lambda: run).select("y", "copied", F.explode("entries").alias("entry"))

    counted = found(rows.where(alone)).unionAll(found(rows.where(~alone)).distinct()).groupBy("entry").agg(
        F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")
    )
    # So many toxic texts that chance alone would hardly put all of them on one side, given the thousands of candidates.
    telling = counted.where(
        (F.col("toxic") >= max(3, n_toxic // 400, math.ceil(8 / math.log((n_toxic + n_clean + 1) / n_toxic))))
        & (F.col("toxic") / n_toxic > 20 * (F.col("clean") + 0.5) / (n_clean + 1))
    ).select("entry", "clean").toArrow().sort_by([("entry", "descending")])
    names = telling["entry"].to_pylist()

    def numbers():
        number = {e: i for i, e in enumerate(names)}
        return lambda texts: [([number[e] for e in _beginnings(t.decode("utf-8", "replace")) if e in number],) for t in texts]

    toxic = score_texts(rows.where("y = 1"), "text", {"entries": pa.list_(pa.int32())}, numbers).select("copied", "entries").toArrow()
    _, groups = np.unique([f"{i} alone" if c is None else str(c) for i, c in enumerate(toxic["copied"].to_pylist())], return_inverse=True)
    texts = [e.values.to_numpy() for e in toxic["entries"]]
    lexicon.weights |= choose_entries(texts, groups, names, telling["clean"].to_pylist(), n_clean)

    def rates():
        automaton = lexicon.automaton()
        return lambda texts: [(toxic_rate(t.decode("utf-8", "replace"), automaton)[0],) for t in texts]

    lexicon.cut = best_cut([(r["rate"], r["y"]) for r in score_texts(rows, "text", {"rate": pa.float64()}, rates).select("rate", "y").collect()])
    return lexicon


def add_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``n_hits``; a null or empty text scores 0."""

    def make():
        automaton = lexicon.automaton()

        def judge(data):
            rate, hits = toxic_rate((data or b"").decode("utf-8", "replace"), automaton)
            score = lexicon.score(rate)
            return score, int(score >= threshold), hits

        return lambda rows: [judge(data) for data in rows]

    return score_texts(df, text, {"score": pa.float64(), "predicted": pa.int32(), "n_hits": pa.int64()}, make)
