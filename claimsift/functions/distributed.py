"""Plan-shape helpers: size-checked broadcasts and a distributed global rank.

``bounded_broadcast`` only marks a side for broadcasting after counting, at
most ``max_rows + 1`` rows, that it really is small; beyond the bound the
join stays a shuffle join. ``global_rank`` numbers rows in a total order
without funnelling them through one task: a range-partitioned sort, a count
per sorted partition, and running offsets over that small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.session import ensure_checkpoint_dir

# Default row bound for a broadcast side (model tables and dimensions).
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, per ``within`` group.

    ``order`` must be a total order (end it with a unique column) so that the
    result does not depend on partitioning. The sorted rows are checkpointed
    once to the shared checkpoint folder, which pins the position tags across
    the two passes and survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(c) for c in within], *order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_gr_part"),
        F.monotonically_increasing_id().alias("_gr_tag"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_gr_part").agg(
        F.count(F.lit(1)).alias("_gr_n"), F.min("_gr_tag").alias("_gr_first")
    )
    # One row per sorted partition, so this window is bounded by the partition count.
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_gr_part",
        "_gr_first",
        F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_before"),
    )
    pos = tagged.join(F.broadcast(offsets), "_gr_part").withColumn(
        "_gr_pos", F.col("_gr_before") + F.col("_gr_tag") - F.col("_gr_first")
    )
    if within:
        # One row per group. Few groups (the usual case, e.g. split x epoch) are
        # broadcast so that a group holding most rows is not shuffled into one task.
        starts = pos.groupBy(*within).agg(F.min("_gr_pos").alias("_gr_start"))
        pos = pos.join(bounded_broadcast(starts), list(within)).withColumn(
            "_gr_pos", F.col("_gr_pos") - F.col("_gr_start")
        )
    out = pos.withColumn(name, (F.col("_gr_pos") + 1).cast("long"))
    return out.drop("_gr_part", "_gr_tag", "_gr_n", "_gr_first", "_gr_before", "_gr_pos", "_gr_start")
