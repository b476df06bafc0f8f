"""Column expressions for class scores, labels and losses.

All of them are built-in Spark expressions over an ``array<double>`` of
logits, so they run inside the JVM and never overflow: every exponent is
taken after subtracting the row's largest logit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.functions.text import trim_ascii_ws

# Class and score given to a row that cannot be scored.
SENTINEL_LABEL = 99
SENTINEL_SCORE = 0.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exp_sum(logits: Column | str) -> Column:
    """Sum over classes of exp(z - max z); at least 1 for a non-empty array."""
    z = _col(logits)
    m = F.array_max(z)
    return F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))


def argmax_class(logits: Column | str) -> Column:
    """0-based index of the largest logit; the lowest index wins a tie."""
    z = _col(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def top_probability(logits: Column | str) -> Column:
    """Softmax probability of the predicted class, 1 / sum exp(z - max z)."""
    return F.lit(1.0) / exp_sum(logits)


def probabilities(logits: Column | str) -> Column:
    """Softmax over the logits array, computed without overflow."""
    z = _col(logits)
    m = F.array_max(z)
    s = exp_sum(z)
    return F.transform(z, lambda x: F.exp(x - m) / s)


def cross_entropy(logits: Column | str, target: Column | str) -> Column:
    """ln(sum exp z) - z[target], as max z + ln(sum exp(z - max z)) - z[target]."""
    z = _col(logits)
    t = _col(target).cast("int")
    return F.array_max(z) + F.log(exp_sum(z)) - F.get(z, t)


def round_score(score: Column | str, digits: int = 3) -> Column:
    """Round half up to ``digits`` decimals and store as a 32-bit float."""
    return F.round(_col(score).cast("double"), digits).cast("float")


def parse_label(label: Column | str) -> Column:
    """Integer class from a predictor's label text such as ``LABEL_3`` or `` 3 ``.

    Every ``LABEL_`` is removed, surrounding white space is trimmed, and the
    rest must be an optional sign and ASCII digits within the INT range;
    anything else gives NULL.
    """
    s = trim_ascii_ws(F.replace(_col(label), F.lit("LABEL_"), F.lit("")))
    return F.when(F.regexp_like(s, F.lit("^[+-]?[0-9]+$")), s.try_cast("int"))


def model_version(model_uri: Column | str) -> Column:
    """The integer after the last '/' of a model URI (NULL when absent)."""
    return F.substring_index(_col(model_uri), "/", -1).try_cast("int")
