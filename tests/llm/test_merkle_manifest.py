"""The manifest against a plain tree over lists; all rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from claimsift.llm import merkle_manifest
from claimsift.llm.jobs import audited_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, n_chars_found long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, bool]]]:
    """The root above a list of nodes, and per level the sibling of node ``at`` and whether it stands before it."""
    path = []
    while len(nodes) > 1:
        pair = nodes[at - at % 2 : at - at % 2 + 2]
        path.append((pair[1 - at % 2], at % 2 == 1) if len(pair) == 2 else (None, False))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], path


def plain_audit(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, row_hash(row[:5]), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted(groups[lang], key=lambda leaf: leaf[:3]) for lang in langs}
    subroots = [climb([leaf[2] for leaf in leaves[lang]], 0)[0] for lang in langs]
    out = []
    for i, lang in enumerate(langs):
        for k, (_, _, leaf, row) in enumerate(leaves[lang]):
            path = climb([x[2] for x in leaves[lang]], k)[1]
            root, above = climb(subroots, i)
            folded = row_hash((*row[:3], row[5], row[4]))
            for sibling, before in path + above:
                folded = digest(*([sibling, folded] if before else [folded, sibling or ""]))
            proof = digest(*[s for s, _ in path + above if s])
            out.append((row[0], leaf, subroots[i], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 16, "b": 17}, {"a": 33, "": 1, None: 5, "é": 300, "B": 3}])
def test_audit_equals_plain_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            n_chars = None if i % 5 == 4 else i
            # Every third row is corrupted on purpose; a null length stays null.
            rows.append((i * 7 % 31 if i % 11 else None, "s", lang, n_chars, ["x" * i, "é\\n", "", None][i % 4], None if n_chars is None else n_chars + (i % 3 == 0)))
    rows += rows[:1]
    got = audited_documents(spark.createDataFrame(rows, SCHEMA), "n_chars_found").collect()
    assert sorted(map(tuple, got), key=str) == plain_audit(rows)


def test_changed_rows_are_found_without_changing_the_others(spark):
    df = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("part"), F.lit("v").alias("v"))
    manifest = merkle_manifest.build(df, "doc_id", "part", merkle_manifest.leaf_hash(F.col("doc_id"), F.col("v")), {
        "claimed": merkle_manifest.leaf_hash(F.col("doc_id"), F.when(F.col("doc_id") == 42, "w").otherwise(F.col("v")))
    })
    folded = merkle_manifest.climb(manifest, "claimed")
    assert [r["key"] for r in folded.where(F.col("folded") != F.lit(manifest.root)).collect()] == [42]


def test_empty_table(spark):
    assert audited_documents(spark.createDataFrame([], SCHEMA), "n_chars_found").collect() == []
