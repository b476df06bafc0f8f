"""SimHash fingerprints and links against plain Python over every pair."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from claimsift.llm import simhash_join as sim
from test_vector_range_join import components


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c d e f a b c", "Été ÉTÉ x\x85y z", "w " * 70_000])
def test_fingerprint(text):
    assert sim.fingerprint(None if text is None else text.encode()) % 2**64 == plain_fingerprint(text)


def flipped(rng, value: int, bits: int) -> int:
    for b in rng.choice(64, bits, replace=False):
        value ^= 1 << int(b)
    return value


@pytest.mark.parametrize("chunk,deep,distance", [(20_000, 4_000, 3), (16, 8, 3), (20_000, 0, 3), (20_000, 0, 5), (20_000, 4_000, 0), (20_000, 0, 0)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, chunk, deep, distance):
    monkeypatch.setattr(sim, "CHUNK", chunk)
    monkeypatch.setattr(sim, "DEEP", deep)
    rng = np.random.default_rng(2)
    base = [int(v) for v in rng.integers(0, 2**63, 120)]
    # Close pairs, just too distant pairs and one crowd around a single value.
    values = base + [flipped(rng, v, int(n)) for v, n in zip(base, rng.integers(1, 8, 120))]
    values += [flipped(rng, base[0], int(n)) for n in rng.integers(1, 4, 300)]
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    arr = np.array(values)
    near = np.bitwise_count(arr[:, None] ^ arr[None, :]) <= distance
    expected = components(len(values), {(a, b) for a, b in zip(*np.nonzero(near)) if a < b})
    found = sim.link_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"), distance).collect()
    at = {v: i for i, v in enumerate(values)}
    assert components(len(values), {(at[r["a"]], at[r["b"]]) for r in found}) == expected


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "a"), (3, long.upper(), "b"), (9, long + " end", None), (4, None, "c"), (8, "", "d"), (8, "", "d"),
            (None, long, "e"), (7, "quite another text", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = sorted(((r["doc_id"] or -1), r["component_id"]) for r in sim.near_duplicates(df).collect())
    assert got == [(-1, None), (3, 3), (4, 4), (5, 3), (7, 7), (8, 4), (8, 4), (9, 3)]
    assert sim.near_duplicates(df.limit(0)).collect() == []


def test_rows_of_a_crowded_fingerprint_are_split(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    df = spark.range(0, 40_000, 1, 16).selectExpr("id as doc_id", "if(id % 10 = 0, concat('w', id, ' x y'), 'the same text') as text")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = sim.near_duplicates(df)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
