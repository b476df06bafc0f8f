"""The word cache stays within its bytes, and long texts without spaces are cut like short ones. All texts are made up."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from claimsift.llm import piece_lattice
from claimsift.llm.unit_cache import LONGEST, UnitCache, units


def lengths(new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stands for a tokenizer: the ids of a unit are its characters."""
    return np.concatenate([[ord(c) for c in u] for u in new]), np.array([len(u) for u in new]), np.zeros(len(new))


def test_cache_is_bounded_and_always_right():
    rng, cache = random.Random(5), UnitCache(lengths, most=100_000)
    common = ["".join(rng.choices("abc", k=6)) for _ in range(50)]
    for _ in range(200):
        words = rng.choices(common, k=20) + ["".join(rng.choices("defg", k=rng.choice([3, 9, 500]))) for _ in range(20)]
        text = " ".join(rng.sample(words, len(words)))
        cut = units(text)
        assert "".join(map(chr, cache.join(cache.find([cut])[0]))) == text
        assert cache.bytes <= 110_000
        assert sum(len(u) > LONGEST for u in cache.index if type(u) is str) == len([u for u in cache.passing if type(u) is str])
    cache.find([[]])
    assert 4 * len(cache.ids) < 110_000 and set(common) <= set(cache.index)


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_lattice.load_model(os.path.join(folder, "piece_bpe_32k.model"))


def test_long_words_are_cut_like_short_ones(model, monkeypatch):
    parsed, rng = piece_lattice.parse_model(model), random.Random(6)
    words = ["".join(rng.choices("price,123\nth日e", k=n)) for n in (5, 40, 300)]
    together = piece_lattice.best_pieces(parsed, words)
    monkeypatch.setattr(piece_lattice, "LONG", 20)
    alone = piece_lattice.best_pieces(parsed, words)
    score = {i: s for i, s in parsed.pieces.values()}
    totals = [[sum(score.get(i, parsed.byte_score) for i in part.tolist()) for part in np.split(ids, np.cumsum(sizes)[:-1])] for ids, sizes, _ in (together, alone)]
    assert totals[0] == pytest.approx(totals[1])
    assert together[2] == pytest.approx(alone[2])


def test_long_text_without_spaces_takes_seconds(model):
    text = "price,123\n" * 20_000
    start = time.process_time()
    (ids, runner_ups, exact), = piece_lattice.make_segmenter(model, 3)([text.encode()])
    assert exact and len(runner_ups) == 2
    assert time.process_time() - start < 60
