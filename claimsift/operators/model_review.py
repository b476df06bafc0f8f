"""What a model version looks at, and what changes when another version takes over.

The strength of a token for a class is its weight there minus its mean weight
over all classes: an amount added to every class moves no prediction, so it
does not count as evidence either.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import nsmallest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsift.functions.scoring import SENTINEL_LABEL
from claimsift.functions.text import ASCII_WS_RUN_PY, word_tokens
from claimsift.operators.feed import VERSION_KEY, distinct_versions
from claimsift.operators.model import LinearTextModel
from claimsift.operators.predictions import distinct_log_rows
from claimsift.operators.prepare import usable_examples

# Ids up to this one stand for boundaries, padding and unknown words.
LAST_SPECIAL_ID = 3


def token_strengths(model: LinearTextModel) -> DataFrame:
    """Each vocabulary token with ``strength``, an array with one value per class; model tables of checked size."""
    words = model.vocabulary.where(F.col("token_id") > LAST_SPECIAL_ID)
    model.count_ids()
    mean = F.aggregate("w", F.lit(0.0), lambda total, x: total + x) / F.lit(float(model.num_classes))
    return words.join(model.weight_vectors(), "token_id").select(
        "token", F.transform("w", lambda x: x - mean).alias("strength")
    )


def compare_models(labelled: DataFrame, old: LinearTextModel, new: LinearTextModel) -> DataFrame:
    """Per class, how many labelled examples ``new`` fixes and breaks against ``old``.

    Both versions read each text in the same pass, so no predictions are joined.
    """
    spark = labelled.sparkSession
    right = usable_examples(labelled).select(
        "target_class",
        (old.predict_text(spark)("text")["label"] == F.col("target_class")).alias("was"),
        (new.predict_text(spark)("text")["label"] == F.col("target_class")).alias("now"),
    )
    return right.groupBy("target_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.expr("was AND now")).alias("both_right"),
        F.count_if(F.expr("NOT was AND now")).alias("fixed"),
        F.count_if(F.expr("was AND NOT now")).alias("broken"),
        F.count_if(F.expr("NOT was AND NOT now")).alias("both_wrong"),
        F.avg(F.col("was").cast("double")).alias("old_recall"),
        F.avg(F.col("now").cast("double")).alias("new_recall"),
    )


def _explainer(model: LinearTextModel, spark: SparkSession, k: int):
    """An Arrow UDF: text -> its predicted class and the ``k`` words that speak most for it, with their positions counted."""
    table = token_strengths(model).toPandas()
    shipped = spark.sparkContext.broadcast(dict(zip(table["token"], table["strength"])))
    predict, longest = model.predict_text(spark).func, model.settings.max_length - 2

    @F.pandas_udf("label int, words array<struct<token: string, n: long>>")
    def explain(texts: pd.Series) -> pd.DataFrame:
        strengths, splitter, found = shipped.value, re.compile(ASCII_WS_RUN_PY), []
        labels = predict(texts)["label"]
        for text, label in zip(texts, labels):
            counts = Counter([t for t in splitter.split(text) if t][:longest])
            speaking = ((-n * strengths[t][label], t, n) for t, n in counts.items() if t in strengths and strengths[t][label] > 0)
            found.append([{"token": t, "n": n} for _, t, n in nsmallest(k, speaking)])
        return pd.DataFrame({"label": labels, "words": found})

    return explain


def explain_predictions(feed: DataFrame, model: LinearTextModel, k: int = 5) -> DataFrame:
    """The ``k`` tokens that speak most for each claim version's predicted class.

    A token's contribution is its strength for that class times its positions
    within the model's length limit. Each text is reduced to its best tokens
    where it is read, so the de-duplication, the only shuffle of the feed,
    carries no texts, and no task holds the words of many texts at once.
    """
    explain = _explainer(model, feed.sparkSession, k)
    told = feed.where(F.col("Narrative").isNotNull()).select(*VERSION_KEY, explain("Narrative").alias("found"))
    words = distinct_versions(told).select(*VERSION_KEY, "found.label", F.posexplode("found.words").alias("place", "word"))
    return words.select("*", "word.token").join(F.broadcast(token_strengths(model)), "token").select(
        *VERSION_KEY, (F.col("place") + 1).alias("rank"), "label", "token",
        (F.col("word.n") * F.get("strength", F.col("label"))).alias("contribution"),
    )


def strongest_tokens(model: LinearTextModel, k: int) -> DataFrame:
    """(class_id, token, strength): the ``k`` tokens with the highest positive strength for each class."""
    by_class = token_strengths(model).select("token", F.posexplode("strength").alias("class_id", "strength"))
    order = Window.partitionBy("class_id").orderBy(F.col("strength").desc(), "token")
    return (
        by_class.where("strength > 0").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k).select("class_id", "token", "strength")
    )


def drift_by_token(log: DataFrame, feed: DataFrame, model: LinearTextModel, k: int = 20) -> DataFrame:
    """Weekly share of scored texts that contain each class's strongest tokens, and its shift since the first week.

    Texts are reduced to the strong tokens they contain before they meet the
    log, so the join carries no narratives.
    """
    # At most k tokens a class.
    rows = strongest_tokens(model, k).collect()
    strong = log.sparkSession.createDataFrame(rows, "class_id int, token string, strength double")
    tokens = sorted({r["token"] for r in rows})
    known = F.array(*[F.lit(t) for t in tokens]).cast("array<string>")
    texts = distinct_versions(
        feed.where(F.col("Narrative").isNotNull()).select(*VERSION_KEY, F.array_intersect(word_tokens("Narrative"), known).alias("found"))
    )
    scored = distinct_log_rows(log.where(F.col("label") != SENTINEL_LABEL)).groupBy(
        *VERSION_KEY, F.to_date(F.date_trunc("week", "rec_create_date")).alias("week_start")
    ).count()
    # A null token counts every row of the week.
    each = scored.join(texts, VERSION_KEY).select(
        "week_start", "count", F.explode(F.array_append("found", F.lit(None).cast("string"))).alias("token")
    )
    weekly = each.groupBy("week_start", "token").agg(F.sum("count").alias("n_rows"))
    found = weekly.groupBy("week_start").agg(
        F.max(F.when(F.col("token").isNull(), F.col("n_rows"))).alias("n_week"),
        F.map_from_entries(F.collect_list(F.when(F.col("token").isNotNull(), F.struct("token", "n_rows")))).alias("by_token"),
    )
    # One row per week meets at most k tokens a class.
    grid = found.join(F.broadcast(strong)).withColumn(
        "n_rows", F.coalesce(F.try_element_at("by_token", F.col("token")), F.lit(0).cast("long"))
    ).withColumn("share", F.col("n_rows") / F.col("n_week"))
    first = F.first("share").over(Window.partitionBy("class_id", "token").orderBy("week_start"))
    return grid.select(
        "week_start", "class_id", "token", "strength", "n_rows", "share", (F.col("share") - first).alias("shift")
    )
