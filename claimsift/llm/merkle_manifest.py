"""Merkle manifest of a table: one hash tree per group of rows, and one tree over the groups' roots.

Every row becomes a leaf, the hash of its values with their lengths. Within a
group, leaves stand in key order; while several nodes remain, every two
neighbours (a last one alone) are hashed to their parent.

The tree is built ``SPAN`` levels at a time: 2^SPAN neighbouring nodes meet in
one group, never more. What is stored is a row per node with its parent
``SPAN`` levels up and the siblings passed on the way. To check rows, a
recursive query starts with the links of their leaves, climbs along those of
the nodes above, gathers the siblings and folds each claimed leaf hash with
them up to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.distributed import bounded_broadcast, global_rank
from claimsift.llm.texts import saved

SPAN = 6
# Name of the tree over the groups' roots; names of groups start with a character.
TOP = ""
DIGEST = 32

# Most nodes above the leaves that are sent to every executor; more of them are joined by a shuffle.
MOST_SENT = 100_000

# A step names the place of a sibling's digest in ``siblings``: negative if it stands before the path, 0 if there is none.
FOLD_SQL = """aggregate({steps}, {hash}, (hash, s) -> unhex(sha2(if(s < 0,
  concat(lower(hex(substring({siblings}, -s, 32))), lower(hex(hash))),
  concat(lower(hex(hash)), if(s = 0, '', lower(hex(substring({siblings}, s, 32)))))), 256)))"""
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT of, up_tree, up_hop, up_place, {start_fold} AS folded, siblings AS proof FROM {leaves}
  UNION ALL
  SELECT c.of, n.up_tree, n.up_hop, n.up_place, {fold}, concat(c.proof, n.siblings)
  FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_hop = n.hop AND c.up_place = n.place
)
SELECT of.*, folded, proof FROM climb WHERE up_tree = '' AND up_hop = {top_hop}
"""


def leaf_hash(*values: Column) -> Column:
    """sha256 over all values, each as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` with their links, the groups' roots and the root of all."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None
    top_hop: int


def _parents(level: str) -> Column:
    """The hashes of every two neighbours of an array column; of a last one alone, if there is one."""
    def pair(i: Column) -> Column:
        both = F.concat(hex_text(F.get(level, 2 * i)), F.coalesce(hex_text(F.get(level, 2 * i + 1)), F.lit("")))
        return F.unhex(F.sha2(both, 256))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), pair)


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves: the binary digits of n - 1."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _grow(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees above ``level`` (tree, top, height, place, digest, of).

    ``height`` counts the levels above, ``top`` is the tree's place in the tree
    over all roots and ``of`` is what a leaf carries along. Returns the links of
    every hop and the finished roots (tree, top, digest).
    """
    links, roots = [], []
    for hop in count():
        roots.append(level.where("height = 0").select("tree", "top", "digest"))
        level = level.where("height > 0")
        if level.isEmpty():
            break
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "of")))
        block = level.groupBy("tree", "top", "height", F.shiftright("place", SPAN).alias("block")).agg(members.alias("members"))
        block = block.withColumn("level0", F.transform("members", lambda m: m["digest"]))
        for up in range(SPAN):
            block = block.withColumn(f"level{up + 1}", F.when(F.col("height") > up, _parents(f"level{up}")))
        block = saved(block)

        siblings = [F.get(f"level{up}", F.shiftright("i", up).bitwiseXOR(F.lit(1))) for up in range(SPAN)]
        steps, place = [], F.lit(1)
        for up, sibling in enumerate(siblings):
            step = F.when(sibling.isNull(), 0).when(F.shiftright("i", up) % 2 == 1, -place).otherwise(place)
            steps.append(F.when(F.col("height") > up, step.cast("smallint")))
            place = place + F.when(sibling.isNull(), 0).otherwise(DIGEST)
        last = (F.col("height") <= SPAN) & (F.col("tree") != TOP)
        links.append(block.select("*", F.posexplode("members").alias("i", "member")).select(
            "tree", F.lit(hop).alias("hop"), "member.place", "member.of",
            F.filter(F.array(*steps), lambda s: s.isNotNull()).alias("steps"),
            F.concat(*[F.coalesce(sibling, F.lit(b"")) for sibling in siblings]).alias("siblings"),
            F.when(last, TOP).otherwise(F.col("tree")).alias("up_tree"), F.when(last, 0).otherwise(hop + 1).alias("up_hop"),
            F.when(last, F.col("top")).otherwise(F.col("block")).alias("up_place"),
        ))
        digest = F.coalesce(*[F.get(f"level{up}", F.lit(0)) for up in range(SPAN, 0, -1)])
        level = block.select("tree", "top", F.greatest(F.lit(0), F.col("height") - SPAN).alias("height"), F.col("block").alias("place"),
                             digest.alias("digest"), F.lit(None).alias("of"))
    return links, saved(reduce(DataFrame.unionAll, roots))


def build(df: DataFrame, key: str, group: str, leaf: Column, keep: dict[str, Column]) -> Manifest:
    """Build the trees of ``df``: one per value of ``group`` (null: one of its own) in order of ``key``, nulls first.

    ``leaf`` hashes a row and ``keep`` names what else of it the leaves shall
    carry. Repeated rows are leaves of their own; equal keys stand in the order
    of their hashes. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("!"))
    rows = df.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), *[c.alias(n) for n, c in keep.items()])
    ranked = global_rank(rows, [F.col("tree"), F.col("key"), F.col("leaf")], name="row")
    groups = ranked.groupBy("tree").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = saved(global_rank(groups, [F.col("tree")], name="top").select("tree", "first", (F.col("top") - 1).alias("top"), _height(F.col("n")).alias("height")))
    leaves = ranked.join(bounded_broadcast(groups), "tree").select(
        "tree", "top", "height", (F.col("row") - F.col("first")).alias("place"), F.col("leaf").alias("digest"),
        F.struct("tree", "key", "leaf", *keep).alias("of"),
    )
    links, roots = _grow(leaves)
    subroots = roots.select(F.lit(TOP).alias("tree"), F.lit(0).cast("long").alias("top"), _height(F.lit(groups.count())).alias("height"),
                            F.col("top").alias("place"), "digest", F.lit(None).alias("of"))
    top_links, top_root = _grow(subroots)
    # A group's only leaf is its root already.
    alone = leaves.where("height = 0").select(
        "of", F.array().cast("array<smallint>").alias("steps"), F.lit(b"").alias("siblings"), F.lit(TOP).alias("up_tree"),
        F.lit(0).alias("up_hop"), F.col("top").alias("up_place"),
    )
    nodes = [level.drop("of") for level in links[1:] + top_links]
    root = top_root.first()
    return Manifest(
        reduce(DataFrame.unionAll, [level.select(*alone.columns) for level in links[:1]], alone),
        saved(reduce(DataFrame.unionAll, nodes)) if nodes else alone.selectExpr("'' as tree", "0 as hop", "0L as place", "* except (of)").limit(0),
        roots.select("tree", F.col("digest").alias("subroot")), bytes(root["digest"]) if root else None, len(top_links),
    )


def climb(manifest: Manifest, claimed: str) -> DataFrame:
    """Fold the hash that leaves carry as ``claimed`` up to the root.

    Returns key, leaf and what the leaves carry, their group's ``subroot``,
    ``folded`` (the root that follows from the claimed hash and the stored
    siblings) and ``proof`` (the digests of the siblings from leaf to root, one
    after another).
    """
    spark = manifest.leaves.sparkSession
    query = CLIMB_SQL.replace("{start_fold}", FOLD_SQL.format(steps="steps", siblings="siblings", hash=f"of.`{claimed}`"))
    query = query.replace("{fold}", FOLD_SQL.format(steps="n.steps", siblings="n.siblings", hash="c.folded"))
    # Each leaf adds one row a round, however many leaves there are.
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    try:
        nodes = bounded_broadcast(manifest.nodes, MOST_SENT)
        climbed = saved(spark.sql(query, leaves=manifest.leaves, nodes=nodes, top_hop=manifest.top_hop))
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", before)
    return climbed.join(bounded_broadcast(manifest.subroots), "tree").drop("tree")
