"""Sparse AdamW steps against the plain loop over the whole weight matrix, on made-up sequences."""

from __future__ import annotations

import time

import numpy as np

from claimsift.operators.train import (
    SHARD_ROWS, LinearParams, SparseSteps, TrainSettings, adamw_shard_pass, features, mini_batches, softmax_rows,
)


def dense_pass(p: LinearParams, frames: list[tuple], s: TrainSettings) -> None:
    for seqs, y in mini_batches(frames, s.batch_size):
        rows, ids, values = features(seqs, s.vocab_size)
        x = np.zeros((len(seqs), s.vocab_size))
        x[rows, ids] = values
        g = softmax_rows(x @ p.w + p.b)
        g[np.arange(len(y)), y] -= 1.0
        g /= len(y)
        p.step += 1
        for w, m, v, gradient in ((p.w, p.mw, p.vw, x.T @ g), (p.b, p.mb, p.vb, g.sum(axis=0))):
            m[:] = s.beta1 * m + (1 - s.beta1) * gradient
            v[:] = s.beta2 * v + (1 - s.beta2) * gradient**2
            rate = (m / (1 - s.beta1**p.step)) / (np.sqrt(v / (1 - s.beta2**p.step)) + s.eps)
            w -= s.learning_rate * (rate + s.weight_decay * w)


def made_up_frames(vocab: int, rows: int, seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    # Few ids are common and most are rare, so gaps between two occurrences range from 1 to hundreds of steps.
    seqs = [(vocab * rng.random(12) ** 4).astype(int).tolist() for _ in range(rows)]
    return [(seqs, [seq[0] % 3 for seq in seqs])]


def test_equals_the_dense_loop():
    s = TrainSettings(num_classes=3, vocab_size=400, dropout=0.0, batch_size=4)
    sparse, dense = LinearParams.zeros(400, 3), LinearParams.zeros(400, 3)
    for epoch in range(2):
        frames = made_up_frames(400, 2000, epoch)
        adamw_shard_pass(sparse, frames, s, (0, epoch, 0))
        dense_pass(dense, frames, s)
    assert np.abs(dense.w).max() > 1
    np.testing.assert_allclose(sparse.flat(), dense.flat(), atol=2e-4)


def test_time_of_a_batch_does_not_grow_with_the_vocabulary():
    frames, seconds = made_up_frames(1000, 6000), []
    for vocab in (1000, 200_000):
        s, p = TrainSettings(num_classes=3, vocab_size=vocab), LinearParams.zeros(vocab, 3)
        start = time.process_time()
        adamw_shard_pass(p, frames, s, (0, 0, 0))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 3 * seconds[0] + 0.5


def test_catching_up_costs_little_beside_the_steps():
    """Rows that rest for hundreds of steps are caught up without going through these steps again."""
    s, p = TrainSettings(num_classes=3, vocab_size=4000), LinearParams.zeros(4000, 3)
    adamw_shard_pass(p, made_up_frames(4000, 8000), s, (0, 0, 0))
    steps, seconds = SparseSteps(p, s), []
    for gap in (1, 400):
        for _ in range(gap):
            steps.step(np.arange(1), np.zeros((1, 3)), np.zeros(3))
        start = time.process_time()
        steps.catch_up(np.arange(4000))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 5 * seconds[0] + 0.01


def test_larger_tables_get_more_shards():
    s = TrainSettings(num_classes=3, vocab_size=30)
    assert [s.for_rows(n).shards for n in (0, 4 * SHARD_ROWS, 4 * SHARD_ROWS + 1)] == [4, 4, 5]


def test_averaged_step_counts_are_rounded_down_for_resting_rows():
    """Shards of unequal size average to a broken number of steps; a resting row counts whole ones."""
    s = TrainSettings(num_classes=3, vocab_size=2)
    moved = []
    for start in (90.0, 90.7):
        p = LinearParams.zeros(2, 3)
        p.step, p.mw[1], p.vw[1] = start, 0.5, 0.25
        steps = SparseSteps(p, s)
        for _ in range(5):
            steps.step(np.arange(1), np.zeros((1, 3)), np.zeros(3))
        steps.catch_up(np.array([1]))
        moved.append(p.w[1].copy())
    assert moved[0].all() and (moved[0] == moved[1]).all()
