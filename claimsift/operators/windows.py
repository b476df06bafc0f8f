"""Score texts that are longer than the model's length limit, window by window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.text import word_tokens
from claimsift.operators.model import LinearTextModel, with_prediction

NO_HAZARD = 0


def score_windows(df: DataFrame, model: LinearTextModel, key: list[str], text: str) -> DataFrame:
    """One row per row of ``df``, which must be unique on ``key``, for its most alarming window.

    A text is cut into ``n_windows`` runs of as many words as the model reads at
    once. ``label``, ``score`` and ``window`` (from 1) are those of the window
    with the highest score among those that show a hazard, or among all if none
    does; the earliest one wins a tie. ``missed_hazard`` tells that the first
    window, all that ordinary scoring reads, shows none. A blank text has one
    empty window. A null text has none and gets the sentinel label with score 0.
    """
    size = model.settings.max_length - 2
    words = df.select(*key, word_tokens(text).alias("_words"))
    last = F.greatest(F.ceil(F.size("_words") / size), F.lit(1)).cast("int") - 1
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice("_words", i * size + 1, F.lit(size)), " "))
    windows = words.select(*key, F.posexplode_outer(F.when(F.col("_words").isNotNull(), cut)).alias("_at", "_text"))
    scored = with_prediction(windows, model.predict_text(df.sparkSession), "_text")
    hazard = F.col("label").between(1, model.num_classes - 1)
    # Grouping by the key of the de-duplicated input needs no further shuffle.
    best = scored.groupBy(*key).agg(
        F.count("_at").cast("int").alias("n_windows"),
        F.min(F.struct("_at", "label")).alias("_first"),
        F.max(F.struct(hazard.alias("hazard"), "score", (-F.col("_at")).alias("back"), "label")).alias("_best"),
    )
    return best.select(
        *key, "n_windows", F.col("_first.label").alias("first_label"), F.col("_best.label").alias("label"), F.col("_best.score").alias("score"),
        (1 - F.col("_best.back")).cast("int").alias("window"),
        ((F.col("_first.label") == NO_HAZARD) & (F.col("_best.label") != NO_HAZARD)).alias("missed_hazard"),
    )
