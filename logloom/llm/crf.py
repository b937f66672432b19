"""A linear-chain conditional random field with two labels, 0 and 1.

All texts of a batch are handled at once: the forward and backward passes step
through positions, and each step is one array operation over blocks of texts.
A long text is cut into blocks so that steps stay few.  What a block does to the
state that enters it is a 2 x 2 matrix, so each block starts from the very state
that an unbroken chain would have there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BLOCK = 128  # items that one array operation after another steps through
PAIRS = 1 << 18  # pairs of neighbours handled at once in training
FULL_STEPS = 400  # gradient steps before they get smaller
_MOST = 30.0


@dataclass
class Model:
    """``weights`` of the features, and ``transition[y, z]``, the score of
    label z after label y."""

    weights: np.ndarray
    transition: np.ndarray


def _longer_than(lengths: np.ndarray) -> np.ndarray:
    """For t = 0, 1, ... how many of the lengths, sorted downwards, exceed t."""
    return np.searchsorted(-lengths, -np.arange(int(lengths[0]) + 1 if len(lengths) else 1), side="left")


def _block_matrices(odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opening: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What each block does to a state, as [label before, label of its last
    item, block], up to a factor.  ``opening`` blocks have no item before them."""
    out = np.empty((2, 2, len(starts)))
    out[:] = np.where(opening, np.eye(2)[:, :, None], step[:, :, None])
    out[:, 1] *= odds[starts]
    for t, k in enumerate(_longer_than(lengths)[1:-1], 1):
        zero, one = out[:, 0, :k], out[:, 1, :k]
        out[:, 0, :k], out[:, 1, :k] = zero * step[0, 0] + one * step[1, 0], (zero * step[0, 1] + one * step[1, 1]) * odds[starts[:k] + t]
        if t % 8 == 0:
            out[:, :, :k] /= out[:, :, :k].sum((0, 1))
    return out / out.sum((0, 1))


def _passes(scores: np.ndarray, first: np.ndarray, transition: np.ndarray):
    """Odds of label 1 from what lies before (with the item's own score) and
    from what lies after each item; and which items a text goes on after."""
    odds, step = np.exp(np.clip(scores, -_MOST, _MOST)), np.exp(transition)
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    opening = np.cumsum(blocks) - blocks  # each text's first block
    place = np.arange(blocks.sum()) - np.repeat(opening, blocks)
    starts = np.repeat(first[:-1], blocks) + place * BLOCK
    lengths = np.minimum(np.repeat(counts, blocks) - place * BLOCK, BLOCK)
    order = np.argsort(-lengths, kind="stable")

    entering, leaving = np.ones(len(starts)), np.ones(len(starts))  # odds before a block, and from what lies after it
    cut = order[np.repeat(blocks, blocks)[order] > 1]
    if len(cut):
        does = np.empty((2, 2, len(starts)))
        does[:, :, cut] = _block_matrices(odds, starts[cut], lengths[cut], place[cut] == 0, step)
        texts = np.argsort(-blocks, kind="stable")
        longer = _longer_than(blocks[texts])
        for j in range(1, len(longer) - 1):
            last = opening[texts[:longer[j]]] + j - 1
            entering[last + 1] = (does[0, 1, last] + does[1, 1, last] * entering[last]) / (does[0, 0, last] + does[1, 0, last] * entering[last])
        for j in range(len(longer) - 2, 0, -1):
            next_one = opening[texts[:longer[j]]] + j
            leaving[next_one - 1] = ((does[1, 0, next_one] + does[1, 1, next_one] * leaving[next_one])
                                     / (does[0, 0, next_one] + does[0, 1, next_one] * leaving[next_one]))

    starts, lengths, later = starts[order], lengths[order], leaving[order]
    follows = (step[0, 1] + step[1, 1] * entering) / (step[0, 0] + step[1, 0] * entering)
    now = odds[starts] * np.where(place == 0, 1.0, follows)[order]
    before, after = np.empty(len(odds)), np.empty(len(odds))
    before[starts], after[starts + lengths - 1] = now, later
    active = _longer_than(lengths)
    for t in range(1, len(active) - 1):
        at, now = starts[:active[t]] + t, now[:active[t]]
        now = odds[at] * (step[0, 1] + step[1, 1] * now) / (step[0, 0] + step[1, 0] * now)
        before[at] = now
    for t in range(len(active) - 2, 0, -1):
        k = active[t]
        ahead = odds[starts[:k] + t] * later[:k]
        later[:k] = (step[1, 0] + step[1, 1] * ahead) / (step[0, 0] + step[0, 1] * ahead)
        after[starts[:k] + t - 1] = later[:k]
    goes_on = np.ones(len(odds), dtype=bool)
    goes_on[first[1:][counts > 0] - 1] = False
    return odds, before, after, goes_on


def marginals(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every item, by the forward-backward algorithm.

    ``scores`` are the items' own log-odds of label 1, text after text;
    ``first`` has the index of each text's first item, and one more at the end.
    """
    _, before, after, _ = _passes(scores, first, transition)
    odds = before * after
    return odds / (1 + odds)


def fit(labels: np.ndarray, first: np.ndarray, size: int, score: Callable[[np.ndarray], np.ndarray],
        gather: Callable[[np.ndarray], np.ndarray], steps: int = 80, rate: float = 0.2, ridge: float = 1e-5) -> Model:
    """Maximise the likelihood of ``labels`` by gradient steps.

    ``score(weights)`` gives each item's log-odds, and ``gather(errors)`` sums
    errors per item into the ``size`` weights that scored it.  After
    ``FULL_STEPS`` the steps shrink towards nothing, so that a long fit settles
    at the maximum instead of ending wherever it swings around it.
    """
    values, speed, scale = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    items = max(len(labels), 1)
    for turn in range(1, steps + 1):
        transition = values[size:].reshape(2, 2)
        odds, before, after, goes_on = _passes(score(values[:size]), first, transition)
        i = np.flatnonzero(goes_on)
        expected = np.zeros(4)
        for some in np.array_split(i, len(i) // PAIRS + 1):
            ahead = odds[some + 1] * after[some + 1]
            pairs = np.exp(transition).reshape(4, 1) * np.stack([np.ones(len(some)), ahead, before[some], before[some] * ahead])
            expected += (pairs / pairs.sum(0)).sum(1)
        after *= before
        errors = labels - after / (1 + after)
        seen = np.bincount(2 * labels[i] + labels[i + 1], minlength=4)
        slope = np.concatenate([gather(errors), seen - expected]) / items - ridge * values
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        pace = rate * min(1.0, (steps + 1 - turn) / max(steps - FULL_STEPS, 1))
        values = values + pace * (speed / (1 - 0.9 ** turn)) / (np.sqrt(scale / (1 - 0.99 ** turn)) + 1e-8)
    return Model(values[:size], values[size:].reshape(2, 2))
