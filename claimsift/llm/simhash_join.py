"""Near-duplicate texts by SimHash, joined with a generalised pigeonhole.

A fingerprint has 64 bits; two texts link when few bits differ. Bits that
behave alike are grouped into the same of ``PARTS`` partitions. If partition i
is probed with threshold t_i and the thresholds sum to distance - PARTS + 1, a
linked pair must agree within t_i in some partition, so thresholds may be moved
away from crowded values. Each fingerprint gets its own thresholds by dynamic
programming over the candidates that a value histogram predicts (at most 2^16
entries a partition, whatever the corpus size). Candidates meet in buckets and
their full distance is verified there.

Buckets grow with the corpus. One beyond ``DEEP`` rows is divided by the same
pigeonhole once more: of distance + 1 blocks of the other bits, a linked pair
agrees in one. So the comparisons for each text stay few in a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.components import connected_components
from claimsift.functions.distributed import bounded_broadcast
from claimsift.llm.texts import ASCII_LOWER, saved, score_texts, task_count
from claimsift.session import ship_package

PARTS = 4
WIDTH = 16
# Rows of one bucket beyond which further bits divide it, and the most bits of one block.
DEEP, BLOCK = 4_000, 16
# Rows of one bucket that a task compares at once; larger buckets are cut into pairs of chunks.
CHUNK = 20_000
# Predicted candidates that one more probe must save.
PROBE_COST = 50.0
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words than
    ``shingle`` make one shingle; no word gives 0.
    """
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE].tolist(), ends[at : at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(line[s:e], 42) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def add_fingerprint(df: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``simhash`` (long) to every row; a null text counts as one without words."""
    return score_texts(df, text, {"simhash": pa.int64()}, lambda: lambda rows: [(fingerprint(t, shingle),) for t in rows])


def group_bits(fingerprints: DataFrame) -> list[list[int]]:
    """Split the 64 bits into PARTS groups of bits that correlate, from counts over all fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both = np.concatenate([bits, np.ones((len(bits), 1), np.float32)], axis=1)
            total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["c"])

    parts = fingerprints.select("simhash").mapInArrow(count, "c array<double>")
    # One vector of 65 * 65 sums, added up position by position.
    sums = parts.select(F.posexplode("c")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    total = np.zeros(65 * 65)
    for r in sums:
        total[r["pos"]] = r["n"]
    total = total.reshape(65, 65)
    n = max(total[64, 64], 1.0)
    mean = total[64, :64] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    alike = np.abs((total[:64, :64] / n - np.outer(mean, mean)) / np.outer(spread, spread))
    left, groups = set(range(64)), []
    for _ in range(PARTS):
        group = [min(left, key=lambda b: (spread[b], b))]
        left.discard(group[0])
        while len(group) < WIDTH:
            group.append(max(left, key=lambda b: (round(alike[b, group].sum(), 6), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _bits(values: np.ndarray) -> np.ndarray:
    octets = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def part_values(values: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The WIDTH-bit value of each fingerprint in each partition: shape (PARTS, rows)."""
    bits = _bits(values).astype(np.int64)
    return np.stack([bits[:, g] @ (1 << np.arange(WIDTH)) for g in groups])


def _flips(distance: int) -> np.ndarray:
    """All WIDTH-bit masks with exactly ``distance`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), distance)], np.int64)


def allocate(counts: np.ndarray, distance: int) -> np.ndarray:
    """Thresholds per partition and row that sum to distance - PARTS + 1 at the least predicted cost.

    ``counts[t, i, row]``: cost of probing partition i of a row up to t - 1
    differing bits (t = 0: not probed).
    """
    steps, parts, rows = counts.shape
    budget = distance + 1  # thresholds counted from -1 upwards
    best = np.full((budget + 1, rows), np.inf)
    best[0] = 0
    picks = []
    for i in range(parts):
        options = np.full((steps, budget + 1, rows), np.inf)
        for t in range(min(steps, budget + 1)):
            options[t, t:] = best[: budget + 1 - t] + counts[t, i]
        picks.append(options.argmin(0))
        best = options.min(0)
    chosen, left = np.zeros((parts, rows), np.int64), np.full(rows, budget)
    for i in reversed(range(parts)):
        chosen[i] = picks[i][left, np.arange(rows)]
        left -= chosen[i]
    return chosen - 1


def _buckets(keys: np.ndarray, prints: np.ndarray, others: list[int], deep: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, buckets): rows of a crowded key once for each block of the bits ``others``, all other rows once."""
    rows = np.flatnonzero(~deep[keys])
    yield rows, keys[rows] << (BLOCK + 5)
    rows = np.flatnonzero(deep[keys])
    if len(rows):
        bits = _bits(prints[rows]).astype(np.int64)
        for j in range(distance + 1):
            block = others[j :: distance + 1][:BLOCK]
            yield rows, (keys[rows] << (BLOCK + 5)) + ((j + 1) << BLOCK) + bits[:, block] @ (1 << np.arange(len(block)))


def _probe(groups: list[list[int]], histogram: np.ndarray, distance: int):
    """mapInArrow function: the buckets of a fingerprint's own values and of the further values that it probes."""
    deep = histogram.ravel() > DEEP
    others = [[b for g in groups if g is not own for b in g] for own in groups]
    masks = [_flips(d) for d in range(min(distance, WIDTH) + 1)]
    values = np.arange(1 << WIDTH)
    near = np.zeros((len(masks) + 1, PARTS, 1 << WIDTH), np.float32)
    for d, flips in enumerate(masks):
        near[d + 1] = near[d] + PROBE_COST * len(flips) * (d > 0)
        for mask in flips:
            near[d + 1] += histogram[:, values ^ mask]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            own = part_values(prints, groups)
            limits = allocate(np.stack([near[:, i, own[i]] for i in range(PARTS)], axis=1), distance)
            for i in range(PARTS):
                for d, flips in enumerate(masks):
                    rows = np.arange(len(prints)) if d == 0 else np.flatnonzero(limits[i] >= d)
                    if not len(rows):
                        continue
                    keys = (own[i][rows][:, None] ^ flips[None, :]).ravel() + (i << WIDTH)
                    # A row always lies under its own value, where others find it; it looks there only if t_i >= 0.
                    looks = np.repeat(limits[i][rows] >= d, len(flips))
                    copies = np.repeat(prints[rows], len(flips))
                    for at, bucket in _buckets(keys, copies, others[i], deep, distance):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(bucket, pa.int64()), pa.array(looks[at]), pa.array(copies[at], pa.int64())],
                            ["bucket", "looks", "simhash"],
                        )

    return run


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a[:, None] ^ b[None, :]) <= distance


def bucket_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect what one bucket connects: each row with the least of its component, not all pairs.

    Every row is visited once and reaches all unvisited rows within
    ``distance``; work memory stays one row block wide.
    """
    left, right = [], []
    unseen = np.sort(prints)
    while len(unseen):
        first, frontier, unseen = unseen[0], unseen[:1], unseen[1:]
        while len(frontier) and len(unseen):
            block, frontier = frontier[:256], frontier[256:]
            hit = _close(unseen, block, distance).any(1)
            if hit.any():
                left.append(unseen[hit])
                right.append(np.full(int(hit.sum()), first))
                frontier, unseen = np.concatenate([frontier, unseen[hit]]), unseen[~hit]
    none = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _small_buckets(keys: np.ndarray, prints: np.ndarray, longest: int, distance: int) -> tuple[list, list]:
    """Links inside runs of equal keys of at most ``longest`` rows, comparing rows at each offset at once."""
    left, right = [], []
    for step in range(1, longest):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        at = np.flatnonzero(same & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance))
        left.append(prints[at])
        right.append(prints[at + step])
    return left, right


def _verify(distance: int):
    """mapInArrow function over rows sorted by bucket: verified links of each bucket."""

    def solve(keys, prints, looks):
        edges = np.flatnonzero(np.diff(keys)) + 1
        sizes = np.diff(np.concatenate([[0], edges, [len(keys)]]))
        large = np.repeat(sizes > 8, sizes)
        left, right = _small_buckets(keys[~large], prints[~large], 8, distance)
        starts = np.concatenate([[0], edges]).astype(np.int64)
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
            if looks[start : start + size].any():
                a, b = bucket_links(prints[start : start + size], distance)
                left.append(a)
                right.append(b)
        if not left:
            return None
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("bucket", "simhash", "looks")]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if cut:
                if (out := solve(held[0][:cut], held[1][:cut], held[2][:cut])) is not None:
                    yield out
                held = [h[cut:] for h in held]
        if len(held[0]) and (out := solve(*held)) is not None:
            yield out

    return run


def _dealt(probes: DataFrame) -> DataFrame:
    """Cut buckets that are still crowded into chunks, and give each pair of chunks a bucket of its own."""
    sizes = probes.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK)
    chunks = F.least(F.ceil(F.col("n") / CHUNK), F.lit(1024)).cast("int")
    crowded = bounded_broadcast(saved(sizes.select("bucket", chunks.alias("chunks"))))
    met = probes.join(crowded, "bucket", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int")
    return met.select("bucket", "looks", "simhash", own.alias("own"), F.explode(F.expr("sequence(0, chunks - 1)")).alias("other")).select(
        F.expr("bucket * 1048576 + least(own, other) * 1024 + greatest(own, other)").alias("bucket"), "looks", "simhash"
    )


def link_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``distance`` bits.

    Every linked pair is connected, directly or through other links. Buckets
    beyond DEEP rows are divided by further bits. What still exceeds CHUNK rows
    is dealt over several tasks, each comparing two chunks.
    """
    if not 0 <= distance < PARTS + WIDTH:
        raise ValueError(f"distance must be 0 to {PARTS + WIDTH - 1}")
    spark = fingerprints.sparkSession
    ship_package(spark)
    distinct = saved(fingerprints.select("simhash").where("simhash is not null").distinct())
    groups = group_bits(distinct)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PARTS << WIDTH, np.int64)
        for batch in batches:
            own = part_values(batch.column(0).to_numpy(), groups)
            for i in range(PARTS):
                counts += np.bincount(own[i] + (i << WIDTH), minlength=PARTS << WIDTH)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["key", "n"])

    histogram = np.zeros(PARTS << WIDTH)
    # At most PARTS * 2^WIDTH rows, however many fingerprints there are.
    counted = distinct.mapInArrow(values, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    histogram[counted["key"].to_numpy()] = counted["n"].to_numpy()
    probes = distinct.mapInArrow(
        _probe(groups, histogram.reshape(PARTS, -1), distance), "bucket long, looks boolean, simhash long"
    )
    if (histogram > DEEP).any():
        probes = _dealt(probes)
    return (
        probes.repartition(task_count(spark), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_verify(distance), "a long, b long")
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per input row: key, ``simhash`` and ``component_id``, the least key it reaches by links.

    Texts with equal fingerprints are one class, however many there are; only
    distinct fingerprints are compared. Rows with a null key keep their
    fingerprint, but take no part in links and get a null component. Repeated
    keys are repeated in the result.
    """
    prints = saved(add_fingerprint(df.select(F.col(key).alias("doc_key"), F.col(text).alias("__text")), "__text", shingle).drop("__text"))
    classes = saved(prints.where("doc_key is not null").groupBy("simhash").agg(F.min("doc_key").alias("first_key")))
    found = saved(connected_components(link_fingerprints(classes, distance)))
    linked = found.withColumnRenamed("node", "simhash").join(classes, "simhash")
    least = saved(linked.groupBy("component").agg(F.min("first_key").alias("least_key")))
    linked = linked.join(least, "component").select("simhash", "least_key")
    # Stored, so that the last join can split the rows of a crowded fingerprint.
    classes = saved(classes.join(linked, "simhash", "left").select("simhash", F.coalesce("least_key", "first_key").alias("component_id")))
    return prints.join(classes, "simhash", "left").select(
        F.col("doc_key").alias(key), "simhash", F.when(F.col("doc_key").isNotNull(), F.col("component_id")).alias("component_id")
    )
