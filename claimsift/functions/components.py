"""Connected components of a table of links by alternating star contractions.

Every round rewires all links with two grouped minima and two joins; no task
and no driver ever holds a component. The minima are stored before they are
joined, so that adaptive execution can split the links of a crowded node over
several tasks. It cannot do so for a side that is grouped in the join's own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the least node of its neighbourhood."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them; links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("a").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
        links.select(F.col("b"), F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return counts.where("out > 1 or (out > 0 and into > 0)").isEmpty()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return (node, component): the least node reachable, for every node with a link.

    Links may repeat, run either way or join a node to itself; those with a
    null end are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNull().alias("x"), F.col(right).isNull().alias("y"))
    now = ends.where("not x and not y and a != b").select("a", "b").distinct().checkpoint()
    # Every node points at one root, and no root points anywhere: then nothing can move any more.
    while not _is_forest_of_stars(now):
        now = _small_star(_large_star(now).checkpoint()).checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
