"""Exact range join of embeddings: all pairs of vectors with a cosine of at least a threshold.

On the unit sphere a cosine bound is a distance bound r. Pivots, drawn from the
vectors themselves, cut the space into cells of nearest vectors. A vector x
must also visit another cell j if a vector there may lie within r of it; by the
triangle inequality that needs d(x, p_j) <= radius_j + r, and x no further than
r from the plane that halves the way between its own pivot and p_j. Cells are
then joined independently, each pair in one cell. Crowded cells are cut into
chunks that meet pairwise; a task holds one chunk and streams the rest past it.

The pruning depends on the data: vectors spread evenly over many dimensions are
nearly equally far from all pivots and visit most cells, while clustered ones
visit few. A vector is copied once per visit, so cells grow with the table up to
the memory of a task, and only then does their number grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsift.functions.components import connected_components
from claimsift.llm.texts import saved, task_count
from claimsift.session import ship_package

# Least rows of a cell, and most bytes of its vectors in double precision.
CELL_ROWS = 4096
CELL_BYTES = 32 << 20
MAX_PIVOTS = 2048
# Distances to pivots that are held at once, and rows of a batch that is passed on.
SLICE_DISTANCES = 1 << 20
SLICE_ROWS = 4096
# Chunks that one cell can have.
MAX_CHUNKS = 1 << 20
# Slack for rounding in the distance bounds; every pair is verified by its cosine.
SLACK = 1e-9


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of one length as double-precision unit rows."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest component first keeps very large and very small vectors finite.
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cell_rows(total: int, size: int, tasks: int) -> int:
    """Rows of a cell: a quarter of a task's share of the table, within what a task can hold of vectors of ``size``."""
    return max(1, min(max(CELL_ROWS, total // (4 * tasks)), CELL_BYTES // (8 * max(size, 1))))


def _slices(batch: pa.RecordBatch, goals: dict[int, int]) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Parts of a batch with vectors of one length, and that length; the more goals a vector may have, the fewer rows."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths).tolist():
        same = batch.filter(pa.array(lengths == n)) if (lengths != n).any() else batch
        step = max(1, SLICE_DISTANCES // goals.get(n, 1))
        for at in range(0, len(same), step):
            yield same.slice(at, step), n


def _count_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _home(pivots: dict[int, np.ndarray]):
    """mapInArrow function: each vector's nearest pivot and its distance."""

    def run(batches):
        for whole in batches:
            for batch, size in _slices(whole, {n: len(p) for n, p in pivots.items()}):
                x = unit_rows(batch.column("vector"))
                d = _distances(x, pivots[size]) if size in pivots else np.zeros((len(x), 1))
                home = d.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), size), pa.int32()), pa.array(home, pa.int32()),
                     pa.array(d[np.arange(len(x)), home])], ["size", "cell", "far"]
                )

    return run


def _deal(pivots: dict[int, np.ndarray], radius: dict[int, np.ndarray], chunks: dict[int, np.ndarray], reach: float):
    """mapInArrow function: copies of each vector for its own cell and the cells it may reach."""

    def run(batches):
        apart = {size: np.maximum(_distances(p, p), 1e-12) for size, p in pivots.items()}
        for whole in batches:
            for batch, size in _slices(whole, {n: int(parts.sum()) for n, parts in chunks.items()}):
                x, ids = unit_rows(batch.column("vector")), batch.column("class_id").to_numpy()
                d = _distances(x, pivots[size]) if size in pivots else np.zeros((len(x), 1))
                home, cell = d.argmin(1), np.arange(d.shape[1])
                near = d[np.arange(len(x)), home][:, None]
                visits = d <= radius[size] + reach + SLACK
                if size in pivots:
                    visits &= (d**2 - near**2) / (2 * apart[size][home]) <= reach + SLACK
                # Each pair of cells meets once: in the higher one if their sum is even, else in the lower one.
                # So every cell is visited from half of the others.
                visits &= (cell != home[:, None]) & ((cell > home[:, None]) == ((cell + home[:, None]) % 2 == 0))
                parts = chunks[size]
                own = ids % parts[home]
                rows, cells = np.nonzero(visits)
                # A vector meets its own chunk and the later ones of its cell, and all chunks of the cells it visits.
                stay, go = parts[home] - own, parts[cells]
                take = np.concatenate([np.repeat(np.arange(len(x)), stay), np.repeat(rows, go)])
                chunk = np.concatenate([np.repeat(own, stay) + _count_up(stay), _count_up(go)])
                goal = (size * MAX_PIVOTS + np.concatenate([np.repeat(home, stay), np.repeat(cells, go)])) * MAX_CHUNKS + chunk
                inner = np.concatenate([_count_up(stay) == 0, np.zeros(go.sum(), bool)])
                for at in range(0, len(take), SLICE_ROWS):
                    part = slice(at, at + SLICE_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(goal[part], pa.int64()), pa.array(inner[part]),
                         *(batch.column(n).take(pa.array(take[part])) for n in ("class_id", "copies", "vector"))],
                        ["cell", "inner", "class_id", "copies", "vector"],
                    )

    return run


def _spread(ids_a: np.ndarray, ids_b: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row and each column reaches through the links of one block."""
    while True:
        new_b = np.minimum(ids_b, np.where(hit, ids_a[:, None], ids_b[None, :]).min(0))
        new_a = np.minimum(ids_a, np.where(hit, new_b[None, :], ids_a[:, None]).min(1))
        if (new_a == ids_a).all() and (new_b == ids_b).all():
            return ids_a, ids_b
        ids_a, ids_b = new_a, new_b


def _meet(a: tuple, b: tuple, threshold: float) -> Iterator[tuple]:
    """(id, links, reached id) of the rows of two blocks that link; a block may meet itself."""
    hit = a[2] @ b[2].T >= threshold
    if a is b:
        np.fill_diagonal(hit, False)
    rows, cols = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
    if len(rows):
        hit = hit[np.ix_(rows, cols)]
        least_a, least_b = _spread(a[0][rows], b[0][cols], hit)
        yield a[0][rows], hit @ b[1][cols], least_a
        if a is not b:
            yield b[0][cols], a[1][rows] @ hit, least_b


def _join(threshold: float):
    """mapInArrow function over rows sorted by cell, its own rows first: link counts and connecting links."""

    def run(batches):
        cell, inner = None, []
        for whole in batches:
            keys = whole.column("cell").to_numpy()
            role = whole.column("inner").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(role.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                if keys[start] != cell:
                    cell, inner = keys[start], []
                part = whole.slice(start, end - start)
                for at in range(0, len(part), 1024):
                    piece = part.slice(at, 1024)
                    block = (piece.column("class_id").to_numpy(), piece.column("copies").to_numpy(),
                             unit_rows(piece.column("vector")))
                    if role[start]:
                        inner.append(block)
                    found = [row for other in inner for row in _meet(other, block, threshold)]
                    if found:
                        ids, n, other = (np.concatenate(c) for c in zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(other, pa.int64())],
                            ["class_id", "n", "other"],
                        )

    return run


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per input row: key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine with this one, in double
    precision, is at least ``threshold``; ``component_id`` is the least key
    reachable by links, and ``kept`` marks the row that has it. Equal vectors are
    joined as one class that counts as often as it occurs. A vector that is null,
    empty, zero or holds a null or non-finite component links with nothing, nor
    do vectors of different lengths. Rows with a null key come back without
    links. Rows that share a key are each judged by their own vector. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    spark = df.sparkSession
    ship_package(spark)
    reach = float(np.sqrt(2 - 2 * threshold))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    # Vectors travel as they are stored and are compared in double precision.
    number = "float" if rows.schema["vector"].dataType.elementType == T.FloatType() else "double"
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{number}>"))
    usable = F.expr(
        "key is not null and size(vector) > 0 and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('inf'))"
        " and exists(vector, v -> v != 0)"
    )
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda v: v + F.lit(0.0).cast(number))))
    rows = saved(rows.select("key", "vector", F.xxhash64("vector").alias("digest")))
    classes = saved(
        rows.where("vector is not null").groupBy("digest", "vector")
        .agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("class_id", F.monotonically_increasing_id())
    )
    total, longest = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    most = cell_rows(total, longest, task_count(spark))
    wanted = min(MAX_PIVOTS, -(-total // most))
    # A bounded draw: the pivots only shape the cells, never the result.
    drawn = classes.orderBy(F.xxhash64("digest")).limit(wanted).select("vector").collect()
    pivots: dict[int, np.ndarray] = {}
    for n in {len(r["vector"]) for r in drawn}:
        pivots[n] = unit_rows(pa.array([r["vector"] for r in drawn if len(r["vector"]) == n]))
    sizes = (
        classes.select("vector").mapInArrow(_home(pivots), "size int, cell int, far double")
        .groupBy("size", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect()
    )
    radius, chunks = {}, {}
    for n in {r["size"] for r in sizes}:
        cells = len(pivots.get(n, [0]))
        radius[n], chunks[n] = np.full(cells, -np.inf), np.ones(cells, np.int64)
        for r in (r for r in sizes if r["size"] == n):
            radius[n][r["cell"]] = r["far"]
            chunks[n][r["cell"]] = min(MAX_CHUNKS, -(-r["n"] // (2 * most)))
    found = saved(
        classes.select("class_id", "copies", "vector")
        .mapInArrow(_deal(pivots, radius, chunks, reach), f"cell long, inner boolean, class_id long, copies long, vector array<{number}>")
        .repartition(task_count(spark), "cell")
        .sortWithinPartitions("cell", F.desc("inner"))
        .mapInArrow(_join(threshold), "class_id long, n long, other long")
        .groupBy("class_id", "other").agg(F.sum("n").alias("n"))
    )
    links = found.groupBy("class_id").agg(F.sum("n").alias("n"))
    component = saved(connected_components(found, "class_id", "other").withColumnRenamed("node", "class_id"))
    # Stored before it is joined, so that the members of a large component are split over tasks.
    least = saved(component.join(classes.select("class_id", "least"), "class_id").groupBy("component").agg(F.min("least").alias("component_id")))
    by_class = (
        classes.join(links, "class_id", "left")
        .join(component.join(least, "component").select("class_id", "component_id"), "class_id", "left")
        .select("digest", "vector", F.expr("coalesce(n, 0L) + copies - 1").alias("n_links"),
                F.coalesce("component_id", "least").alias("component_id"))
    )
    return rows.join(by_class, ["digest", "vector"], "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "key") == F.col("key"), F.lit(True)).alias("kept"),
    )
