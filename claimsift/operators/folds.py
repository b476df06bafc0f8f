"""Cross-validation folds that keep examples of the same case together.

Examples are linked when they share a claim or a normalized text. A model that
has seen one of them knows the others, so a whole group goes into one fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.components import connected_components
from claimsift.functions.distributed import global_rank
from claimsift.functions.text import normalized_text
from claimsift.operators.prepare import SEED, seeded_hash


def _links(examples: DataFrame, value: F.Column, key: str) -> DataFrame:
    """Each example linked to the first one with the same non-null value: a star, not all pairs."""
    valued = examples.select(F.col(key).alias("a"), value.alias("v")).where("v is not null")
    # Stored, so that the join can split the examples of a crowded value.
    first = valued.groupBy("v").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("v", "b").checkpoint()
    return valued.join(first, "v").where("a != b").select("a", "b")


def linked_groups(examples: DataFrame, key: str = "example_id", claim: str = "claim_id", text: str = "text") -> DataFrame:
    """(key, ``group_id``): the lowest key that an example reaches over shared claims and texts, itself included.

    ``key`` must be unique. Null claims and null or blank texts link nothing.
    """
    # Texts travel as digests.
    folded = F.nullif(normalized_text(text), F.lit(""))
    links = _links(examples, F.col(claim), key).unionAll(_links(examples, F.sha2(folded, 256), key))
    found = connected_components(links).select(F.col("node").alias(key), "component").checkpoint()
    return examples.select(key).join(found, key, "left").select(key, F.coalesce("component", key).alias("group_id"))


def assign_folds(groups: DataFrame, folds: int = 5, seed: int = SEED, key: str = "example_id") -> DataFrame:
    """Add ``fold`` (from 0) to rows with a ``group_id``, which never crosses two folds.

    Groups are lined up by a seeded hash and the line is cut into equal parts,
    so a fold misses its share by less than the largest group.
    """
    line = global_rank(groups.withColumn("_h", seeded_hash(seed, F.col("group_id"))), ["_h", "group_id", key], name="_r")
    ends = line.groupBy("group_id").agg(F.min("_r").alias("_first")).checkpoint()
    n = groups.count()
    fold = F.floor((F.col("_first") - 1) * folds / F.lit(max(n, 1))).cast("int")
    return line.select(key, "group_id").join(ends, "group_id").select(key, "group_id", fold.alias("fold"))
