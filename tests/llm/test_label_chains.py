"""The two-label random field against plain enumeration and one unbroken chain."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import crf, line_quality
from logloom.llm.wordspans import text_pieces

TRANSITION = np.array([[0.9, -1.2], [-0.4, 1.5]])


def unbroken(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Marginals by one chain, an item at a time, with both labels kept."""
    own = np.exp(np.stack([np.zeros(len(scores)), scores], axis=1))
    step = np.exp(transition)
    before, after = own.copy(), np.ones_like(own)
    for i in range(1, len(scores)):
        before[i] *= before[i - 1] @ step
        before[i] /= before[i].sum()
    for i in range(len(scores) - 2, -1, -1):
        after[i] = step @ (own[i + 1] * after[i + 1])
        after[i] /= after[i].sum()
    both = before * after
    return both[:, 1] / both.sum(1)


def test_marginals_equal_enumeration():
    scores = np.array([0.3, -2.0, 1.1, 0.0, 2.5])
    total, ones = 0.0, np.zeros(5)
    for labels in itertools.product((0, 1), repeat=5):
        weight = np.exp(np.dot(labels, scores) + sum(TRANSITION[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        ones += weight * np.array(labels)
    assert crf.marginals(scores, np.array([0, 5]), TRANSITION) == pytest.approx(ones / total, abs=1e-12)


@pytest.mark.parametrize("transition", [TRANSITION, np.array([[6.0, -6.0], [-6.0, 6.0]]), np.zeros((2, 2))])
def test_long_texts_are_one_chain(transition):
    counts = [1000, 0, 1, 128, 129, 256, 0, 257, 3, 5000]
    first = np.concatenate([[0], np.cumsum(counts)])
    scores = np.random.default_rng(5).normal(0, 3, first[-1])
    scores[::97] = 0
    scores[200:260] = -40  # beyond the clipping bound
    found = crf.marginals(scores, first, transition)
    for a, b in zip(first[:-1], first[1:]):
        if b > a:
            assert found[a:b] == pytest.approx(unbroken(np.clip(scores[a:b], -30, 30), transition), abs=1e-9)


def test_no_items():
    assert len(crf.marginals(np.empty(0), np.array([0]), TRANSITION)) == 0
    assert len(crf.marginals(np.empty(0), np.array([0, 0, 0]), TRANSITION)) == 0


def test_fit_learns_from_neighbours_across_a_whole_text():
    """One telling item at the start decides the labels of 600 others that tell nothing."""
    first = np.arange(0, 601 * 40 + 1, 601)
    labels = np.repeat(np.arange(40) % 2, 601)
    signal = np.zeros(len(labels))
    signal[first[:-1]] = 2 * labels[first[:-1]] - 1
    model = crf.fit(labels, first, 1, lambda w: signal * w[0], lambda e: np.array([signal @ e]), steps=1000)
    found = crf.marginals(signal * model.weights[0], first, model.transition)
    assert ((found >= 0.5) == labels).all()


def test_lines_of_a_joined_text_get_labels_of_both_kinds():
    rng = np.random.default_rng(8)
    prose = lambda: " ".join(rng.choice(["river", "stone", "walked", "under", "a", "bright", "morning"], 12)).capitalize() + "."
    junk = lambda: " ".join(rng.choice(["$$$", "CLICK", "!!!", ">>", "BUY"], 6))  # made-up junk
    lines = lambda kind: "\n".join(kind() for _ in range(rng.integers(2, 9)))
    sample = pa.table({"text": [lines(prose if i % 2 else junk) for i in range(300)] + ["", "\n"],
                       "label": pa.array([i % 2 for i in range(300)] + [0, 1], pa.int32())})
    model = line_quality.fit_lines(sample)
    texts = pa.RecordBatch.from_pydict({"text": [lines(prose) + "\n" + lines(junk) + "\n" + lines(prose) for _ in range(50)]})
    for rows, data, offsets in text_pieces(texts):
        features, _, first = line_quality.line_features(data, offsets)
        good = crf.marginals(features @ model.weights, first, model.transition) >= 0.5
        truth = ["river" in line.lower() or line.endswith(".") for text in rows.column("text").to_pylist() for line in text.split("\n")]
        assert (good == np.array(truth)).mean() > 0.98
