"""Vocabulary ids of made-up texts: looked up where the texts are, or joined when the vocabulary needs it."""

from __future__ import annotations

import pytest

from claimsift.operators import prepare

TEXTS = [(1, " fire\t\tsmell  smoke "), (2, None), (3, ""), (4, " \n\x0b"), (5, "smoke fire fire\x1c fire"), (6, "Fire")]
WORDS = [("fire", 10), ("smoke", 11)]


def ids(spark, words: list) -> tuple:
    texts = spark.createDataFrame(TEXTS, "example_id long, text string")
    found = prepare.token_ids(texts, ["example_id"], "text", spark.createDataFrame(words, "token string, token_id int"))
    return {r["example_id"]: r["token_ids"] for r in found.collect()}, found._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_neither_exploded_nor_gathered(spark):
    found, plan = ids(spark, WORDS)
    assert found == {1: [10, 3, 11], 2: [], 3: [], 4: [], 5: [3, 3, 10], 6: [3]}
    assert not any(step in plan for step in ("Generate", "Join", "Aggregate"))


def test_large_vocabulary_is_joined(spark, monkeypatch):
    expected, _ = ids(spark, WORDS)
    monkeypatch.setattr(prepare, "BROADCAST_MAX_ROWS", 1)
    found, plan = ids(spark, WORDS)
    assert found == expected and "Join" in plan


def test_token_with_two_ids_keeps_both(spark):
    found, _ = ids(spark, [*WORDS, ("fire", 12)])
    assert found[1] == [10, 12, 3, 11]


@pytest.mark.parametrize("classes, k", [([0, 1, 1, None, 2], 3), ([1, 2], None), ([0, 2], None), ([0], None), ([], None)])
def test_classes_are_checked(spark, classes, k):
    rows = spark.createDataFrame([(i, "text", c) for i, c in enumerate(classes)], "example_id long, text string, target_class long")
    if k:
        assert prepare.require_valid_classes(rows) == k
    else:
        with pytest.raises(prepare.InvalidTrainingTable):
            prepare.require_valid_classes(rows)
