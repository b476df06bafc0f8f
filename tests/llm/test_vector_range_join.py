"""Embedding range join against all pairs computed at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import vector_range_join as join
from claimsift.functions.components import connected_components


def components(n: int, links: set[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


@pytest.mark.parametrize("cell_rows", [8, 4096])
def test_matches_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(join, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 6))
    x = centres[rng.integers(0, 20, 220)] + rng.normal(size=(220, 6)) * rng.choice([0.05, 0.4], (220, 1))
    x[40:60] = x[3]
    x[60:70] = 3 * x[4]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    hit = (u @ u.T >= 0.95) & ~np.eye(220, dtype=bool)
    label = components(220, set(zip(*np.nonzero(hit))))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, cell string")
    got = {r["vec_id"]: r for r in join.link_vectors(df).collect()}
    assert len(got) == 220
    for i in range(220):
        assert (got[i]["n_links"], got[i]["component_id"]) == (hit[i].sum(), label[i])
        assert got[i]["kept"] == (label[i] == i)


def test_crowded_cells_and_small_slices_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(join, "CELL_BYTES", 5 * 8 * 6)
    monkeypatch.setattr(join, "MAX_PIVOTS", 3)
    monkeypatch.setattr(join, "SLICE_DISTANCES", 64)
    monkeypatch.setattr(join, "SLICE_ROWS", 7)
    rng = np.random.default_rng(6)
    x = (np.ones(6) + rng.normal(size=(150, 6)) * rng.choice([0.1, 0.5], (150, 1))).astype(np.float32)
    u = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hit = (u @ u.T >= 0.95) & ~np.eye(150, dtype=bool)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in join.link_vectors(df).collect()}
    assert got == dict(enumerate(hit.sum(1)))


def test_repeated_keys_are_rows_of_their_own(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, join.link_vectors(df).collect())) == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False)]


def test_cells_grow_with_the_table_up_to_a_tasks_memory():
    assert [join.cell_rows(n, 64, 200) for n in (1000, 10**7, 10**9)] == [4096, 12_500, 65_536]
    assert join.cell_rows(10**9, 4096, 200) == 1024 and join.cell_rows(0, 0, 8) == 4096


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [1.0, None]), (8, []), (9, [1.0, 0.0, 0.0]), (10, [-0.0, 1.0]), (11, [0.0, 1e-300]), (None, [1.0, 0.0])]
    got = {r["vec_id"]: r for r in join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {k: v["n_links"] for k, v in got.items()} == {
        1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 1, 11: 1, None: 0}
    assert (got[2]["component_id"], got[2]["kept"], got[11]["component_id"]) == (1, False, 10)


def test_empty_table(spark):
    assert join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)], "a long, b long")
    got = dict(connected_components(links).select("node", "component").collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert connected_components(links.where(F.lit(False))).count() == 0
