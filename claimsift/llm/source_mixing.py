"""Mix documents to target weights by budgeting down a tree of domains, languages and sources.

Each node's budget is dealt to its children by weight. A child that holds too
little takes all it has, and its shortage goes to its siblings; only when a
whole family is short does the rest move up to the family's own siblings. A
leaf fills its budget from seeded epochs: whole passes over its documents while
they fit, then the first documents of one more shuffled pass.

Everything is DataFrame functions. Where an epoch breaks off is found from sums
over slices of the hash order, so only one slice of each leaf is ever sorted,
and document texts are not shuffled if the table of leaves is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.llm.texts import saved

# Slices of the hash order of a leaf.
SLICES = 4096
# Leaves up to this number are broadcast (under 200 bytes each); more are joined by shuffle.
MOST_BROADCAST = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _weight(path: list[Column], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of a node: that of its own path, 1 where none is given."""
    out = F.lit(1.0)
    for names, weight in weights.items():
        if len(names) == len(path):
            if weight <= 0:
                raise ValueError("weights must be positive")
            same = F.lit(True)
            for column, name in zip(path, names):
                same = same & (column == name)
            out = F.when(same, F.lit(float(weight))).otherwise(out)
    return out


def deal_budget(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: Column) -> DataFrame:
    """Add ``budget`` to every leaf; ``leaves`` has a column per level and ``capacity``.

    Children are ordered by how soon they run full. The first that does not
    run full fixes the common rate of all that follow.
    """
    above = leaves.agg(F.least(budget, F.coalesce(F.sum("capacity"), F.lit(0))).cast("double").alias("above")).withColumn("root", F.lit(0))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], ["root", *levels[: depth - 1]]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn("root", F.lit(0))
        nodes = nodes.withColumn("weight", _weight([F.col(c) for c in path], weights)).join(above, parent)
        by_fill = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), levels[depth - 1])
        taken = F.coalesce(F.sum("capacity").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("above") - taken) / waiting)
        nodes = nodes.withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
        common = F.max(F.when(~F.col("full"), F.col("rate"))).over(Window.partitionBy(*parent))
        above = nodes.select(
            "root", *path, F.when(F.col("full"), F.col("capacity")).otherwise(F.greatest(common, F.lit(0.0)) * F.col("weight")).alias("above")
        )
    return leaves.join(above.drop("root"), levels).withColumnRenamed("above", "budget")


def mix_sources(
    df: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float] | None = None, share: float = 1.0,
    epochs: int = 2, key: str = "doc_id", text: str = "text", seed: int = 0,
) -> DataFrame:
    """Rows of ``df`` as often as the mix takes them, with ``epoch`` (0, 1, ...) added.

    ``levels`` names the tree's levels from the top, each with its expression;
    ``weights`` maps paths of names to weights, 1 where none is given. The
    budget is ``share`` of all words, and no document is taken more than
    ``epochs`` times. The document that crosses a leaf's budget is still taken.
    A null level counts as an empty name, a text without words is taken with the
    rest at no cost, and rows equal in key and text share their fate. An input
    column named ``epoch`` is replaced.
    """
    names = [f"__{name}" for name in levels]
    rows = df.select(*[c for c in df.columns if c.lower() != "epoch"])
    tree = [F.coalesce(e.cast("string"), F.lit("")).alias(n) for n, e in zip(names, levels.values())]
    order = F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`"))
    rows = rows.select("*", *tree, order.alias("__order"))
    slim = saved(rows.select(*names, "__order", count_words(F.col(f"`{text}`")).alias("words")))
    leaves = slim.groupBy(*names).agg(F.sum("words").alias("words")).withColumn("capacity", F.col("words") * epochs)
    named = {tuple(k): v for k, v in (weights or {}).items()}
    leaves = deal_budget(leaves, names, named, F.lit(share) * F.sum("words"))
    whole = F.when(F.col("words") > 0, F.floor(F.col("budget") / F.col("words") + 1e-9)).otherwise(1).cast("int")
    leaves = saved(leaves.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("words")))
    small = leaves.count() <= MOST_BROADCAST
    leaf = (lambda table: F.broadcast(table)) if small else (lambda table: table)

    # The last, broken epoch of a leaf has a hash order of its own.
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("__order"))
    slice_of = F.shiftrightunsigned(place, 64 - SLICES.bit_length() + 1)
    # shiftrightunsigned keeps the order of unsigned numbers, so places are compared as such.
    unsigned = place.bitwiseXOR(F.lit(-(2**63)))
    broken = slim.join(leaf(leaves.where("rest >= 0.5").select(*names, "whole", "rest")), names)
    broken = broken.select(*names, "rest", "words", slice_of.alias("slice"), unsigned.alias("place"))
    sums = broken.groupBy(*names, "slice").agg(F.sum("words").alias("n"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    edge = sums.where("before < rest and before + n >= rest").select(*names, "slice", "before")
    inside = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (
        broken.join(leaf(edge), [*names, "slice"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(inside), F.lit(0)))
        .where("before < rest").groupBy(*names).agg(F.max("place").alias("cut"))
    )
    plan = saved(leaves.select(*names, "whole").join(cuts, names, "left"))
    taken = rows.join(leaf(plan), names).withColumn(
        "copies", F.col("whole") + F.when(unsigned <= F.col("cut"), 1).otherwise(0)
    )
    taken = taken.where("copies > 0").withColumn("epoch", F.explode(F.expr("sequence(0, copies - 1)")))
    return taken.drop(*names, "__order", "whole", "cut", "copies")
