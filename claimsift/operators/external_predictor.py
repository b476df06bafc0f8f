"""Scoring with a caller's own batch predictor, such as an ONNX Runtime session.

The caller passes a factory that builds the predictor once per Python worker;
the predictor takes a list of texts and returns one answer per text, a mapping
with ``label`` (``LABEL_<k>`` or a bare integer) and ``score``. Answers are
parsed like the external predictor's logged output: a NULL or non-string
text, an answer without ``label`` or ``score``, or a label that is not an
integer gives the sentinel (99, 0.0). When a batch fails with ``KeyError``,
``ValueError`` or ``TypeError`` it is retried text by text, so only the
offending rows fall back; any other error fails the task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from claimsift.functions.scoring import SENTINEL_LABEL, SENTINEL_SCORE

Predictor = Callable[[Sequence[str]], Sequence[Mapping]]

_INT = re.compile(r"^[+-]?[0-9]+$")
_EDGE_WS = re.compile(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_answer(answer: Mapping) -> tuple[int, float]:
    """(label, score) from one answer; raises KeyError or ValueError when unusable."""
    label, score = answer["label"], answer["score"]
    if label is None or score is None:
        raise ValueError("missing label or score")
    text = _EDGE_WS.sub("", str(label).replace("LABEL_", ""))
    if not _INT.match(text) or not _INT_MIN <= int(text) <= _INT_MAX:
        raise ValueError(f"unparsable label {label!r}")
    return int(text), float(score)


def _score_batch(predict: Predictor, texts: list[str]) -> list[tuple[int, float]]:
    try:
        return [parse_answer(a) for a in predict(texts)]
    except (KeyError, ValueError, TypeError):
        out = []
        for t in texts:
            try:
                out.append(parse_answer(predict([t])[0]))
            except (KeyError, ValueError, TypeError, IndexError):
                out.append((SENTINEL_LABEL, SENTINEL_SCORE))
        return out


def batch_predictor_udf(make_predictor: Callable[[], Predictor], batch_size: int = 64, spark=None):
    """An iterator Arrow UDF: text -> struct<label:int, score:double> from the caller's predictor.

    ``make_predictor`` must be importable or picklable on the executors (a
    closure is shipped by value).
    """
    from pyspark.sql import SparkSession

    from claimsift.session import ship_package

    ship_package(spark or SparkSession.getActiveSession())

    @F.pandas_udf("label int, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = make_predictor()
        for texts in batches:
            labels = np.full(len(texts), SENTINEL_LABEL, dtype=np.int32)
            scores = np.full(len(texts), SENTINEL_SCORE, dtype=np.float64)
            usable = [i for i, t in enumerate(texts) if isinstance(t, str)]
            for start in range(0, len(usable), batch_size):
                idx = usable[start:start + batch_size]
                for i, (label, score) in zip(idx, _score_batch(predictor, [texts.iat[i] for i in idx])):
                    labels[i], scores[i] = label, score
            yield pd.DataFrame({"label": labels, "score": scores})

    return predict
