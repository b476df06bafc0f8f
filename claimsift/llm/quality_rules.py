"""Rule-based text filter as a short-circuit cascade.

A text is kept if it passes every rule. Rules are tried one after another and
the first failure ends the work on a text, so they are ordered by the share of
texts they reject per second they cost, both measured on a bounded sample. The
order changes only the time, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.text_signals import TextSignals
from claimsift.llm.texts import score_texts

# Rows of the sample that orders the rules.
SAMPLE_ROWS = 400


@dataclass(frozen=True)
class Rule:
    """Accepts a text whose ``signal`` (an attribute of TextSignals) lies within ``low`` and ``high``."""

    signal: str
    low: float = float("-inf")
    high: float = float("inf")

    def accepts(self, text: TextSignals) -> bool:
        return self.low <= getattr(text, self.signal) <= self.high


# Too short, or over half of the words in repeated passages.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_share", high=0.5))
# Marks of junk: symbol noise, shouting, tables, numbers, text without spaces.
MORE_RULES = (
    Rule("symbol_share", high=0.1),
    Rule("exclaim_share", high=0.5),
    Rule("bar_share", high=0.2),
    Rule("upper_share", high=0.7),
    Rule("digit_share", high=0.6),
    Rule("mean_word", low=2, high=20),
    Rule("dup_line_share", high=0.6),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(df: DataFrame, rules: tuple[Rule, ...], text: str = "text") -> list[Rule]:
    """``rules`` by sampled rejections per second, best first; as given for an empty table."""

    def make():
        def run(rows):
            out = []
            for data in rows:
                costs, fails = [], []
                for rule in rules:
                    start = time.perf_counter()
                    fails.append(int(not rule.accepts(TextSignals(data))))
                    costs.append(time.perf_counter() - start)
                out.append((costs, fails))
            return out

        return run

    few = df.select(F.col(text).alias("text")).limit(SAMPLE_ROWS)
    measured = score_texts(few, "text", {"costs": pa.list_(pa.float64()), "fails": pa.list_(pa.int64())}, make)
    sums = measured.select(F.posexplode(F.arrays_zip("costs", "fails")).alias("at", "one")).groupBy("at").agg(
        F.sum("one.costs").alias("cost"), F.sum("one.fails").alias("fails")
    )
    gain = {r["at"]: (r["fails"] / max(r["cost"], 1e-9), -r["cost"]) for r in sums.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: gain.get(i, (0, 0)), reverse=True)]


def apply_rules(
    df: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = MORE_RULES,
    counts: tuple[str, ...] = COUNTS,
) -> DataFrame:
    """Add the asked ``counts`` (long), ``base_failed`` and ``kept`` to every row.

    ``base_failed``: a rule of ``base`` fails; ``kept``: no rule fails at all.
    Counts are made for every text, kept or not. A null text has no words.
    Input columns with these names are replaced, all others stay.
    """
    first, then = order_rules(df, base, text), order_rules(df, more, text)

    def make():
        def judge(data):
            signals = TextSignals(data)
            failed = not all(rule.accepts(signals) for rule in first)
            kept = not failed and all(rule.accepts(signals) for rule in then)
            return (*(getattr(signals, c) for c in counts), failed, kept)

        return lambda rows: [judge(data) for data in rows]

    fields = dict.fromkeys(counts, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_()}
    return score_texts(df, text, fields, make)
