"""Toxic spans and document toxicity from a conditional random field over words.

Only whole documents are labelled, so words get their training labels first: a
word of a toxic document is toxic if the word itself, or its beginning, is far
more frequent in toxic documents than in others.  Near copies count as one
document there, or every word of a toxic text that is copied often would look
toxic.  The field then learns from words, beginnings and neighbouring labels,
and finds spans that no list holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import crf
from logloom.llm.training_rows import fitted, labelled_sample
from logloom.llm.wordspans import Words, character_offsets, find_words, letters_only, mix, text_pieces, \
    window_hashes, window_starts, word_hashes

SAMPLE_PER_CLASS = 3_000
SLOT_BITS = 18  # weights of each kind of feature: 2 ** SLOT_BITS
BEGINNINGS = (4, 5, 6)  # bytes
MIN_LIFT = 12.0  # how much more frequent a telling word or beginning is in toxic documents
MIN_SURPRISE = 14.0  # and minus the log chance that so many toxic documents hold it by accident


def _features(words: Words) -> np.ndarray:
    """Weight indexes of each word: one for the word and one for each beginning."""
    hashes = [word_hashes(words)]
    padded = np.concatenate([words.data, np.full(max(BEGINNINGS), 32, np.uint8)])
    begun = np.zeros(len(words.starts), dtype=np.uint64)
    ended = np.zeros(len(words.starts), dtype=bool)
    for i in range(max(BEGINNINGS)):
        byte = padded[words.starts + i]
        ended |= byte == 32
        begun = begun * np.uint64(257) + np.where(ended, 0, byte).astype(np.uint64)
        if i + 1 in BEGINNINGS:
            hashes.append(np.where(ended, np.uint64(i), mix(begun + np.uint64(i))))  # shorter words share one slot
    return np.stack([(h >> np.uint64(64 - SLOT_BITS)).astype(np.int32) + np.int32(k << SLOT_BITS) for k, h in enumerate(hashes)])


def _sum_weights(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    total = weights[slots[0]]
    for own in slots[1:]:  # one kind of feature at a time keeps temporary arrays small
        total += weights[own]
    return total


def _find(data: np.ndarray, texts: np.ndarray) -> Words:
    return find_words(letters_only(data), texts)


def toxic_amount(chances: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How much toxicity each text holds, as the log of its words' summed
    squared chances; squares keep the many tiny ones of a long text small."""
    sums = np.concatenate([[0.0], np.cumsum(chances ** 2)])
    return np.log(np.maximum(sums[first[1:]] - sums[first[:-1]], 0) + 0.01)


def _copy_keys(words: Words) -> np.ndarray:
    """A key that near copies mostly share: the lowest hash of three words in a row."""
    starts = window_starts(words.first, 3)
    keys = mix(np.arange(len(words.counts), dtype=np.uint64) + np.uint64(len(words.data)))
    if len(starts):
        np.minimum.at(keys, np.searchsorted(words.first, starts, side="right") - 1, window_hashes(word_hashes(words), 3)[starts])
    return keys


class ToxicModel:
    """A fitted field, and how the amount of toxic words becomes a score."""

    def __init__(self, chain: crf.Model, slope: float, offset: float):
        self.chain = crf.Model(chain.weights.astype(np.float32), chain.transition)
        self.slope, self.offset = slope, offset

    def tag(self, words: Words) -> np.ndarray:
        """Probability of each word being toxic."""
        return crf.marginals(_sum_weights(self.chain.weights, _features(words)), words.first, self.chain.transition)

    def score(self, chances: np.ndarray, words: Words) -> np.ndarray:
        """Probability of each text being toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * toxic_amount(chances, words.first) + self.offset, -30, 30)))


def fit_words(sample: pa.Table) -> ToxicModel:
    size = (1 + len(BEGINNINGS)) << SLOT_BITS
    features, counts, toxic = [np.empty((1 + len(BEGINNINGS), 0), np.int32)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    copies = [np.empty(0, np.uint64)]
    for batch in sample.combine_chunks().to_batches():
        for rows, data, texts in text_pieces(batch):
            words = _find(data, texts)
            features.append(_features(words))
            counts.append(words.counts)
            copies.append(_copy_keys(words))
            toxic.append(rows.column("label").to_numpy().astype(np.int64))
    slots, counts, toxic = np.concatenate(features, axis=1), np.concatenate(counts), np.concatenate(toxic)
    if not (toxic.any() and (toxic == 0).any() and slots.size):
        return ToxicModel(crf.Model(np.zeros(size), np.zeros((2, 2))), 0.0, 0.0 if not len(toxic) else 4.0 * toxic.mean() - 2)
    owners = np.repeat(np.arange(len(counts)), counts)
    _, group = np.unique(np.concatenate(copies), return_inverse=True)
    toxic_group = np.bincount(group, toxic) > 0
    by_class = np.zeros((2, size), dtype=np.int64)
    for own in slots:
        held = np.unique(own + group[owners] * size)  # once for each group of copies
        for t in (0, 1):
            by_class[t] += np.bincount(held[toxic_group[held // size] == t] % size, minlength=size)
    rates = [(docs + 0.5) / ((toxic_group == t).sum() + 1) for t, docs in enumerate(by_class)]
    telling = (rates[1] >= MIN_LIFT * rates[0]) & (-by_class[1] * np.log(toxic_group.mean()) >= MIN_SURPRISE)
    labels = ((_sum_weights(telling.astype(np.int8), slots) > 0) & (toxic[owners] == 1)).astype(np.int8)

    first = np.concatenate([[0], np.cumsum(counts)])
    gather = lambda e: sum(np.bincount(own, e, minlength=size) for own in slots)
    chain = crf.fit(labels, first, size, lambda w: _sum_weights(w, slots), gather, steps=40, rate=0.3)

    chances = crf.marginals(_sum_weights(chain.weights, slots), first, chain.transition)
    both = np.column_stack([toxic_amount(chances, first), np.ones(len(counts))])
    scored = crf.fit(toxic, np.arange(len(toxic) + 1), 2, lambda w: both @ w, lambda e: e @ both, steps=400, ridge=1e-3)
    return ToxicModel(chain, *scored.weights)


SPAN = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _spans(words: Words, chances: np.ndarray) -> pa.Array:
    """Runs of words that are likelier toxic than not, as character offsets."""
    out: list[list[dict]] = [[] for _ in words.counts]
    hits = np.flatnonzero(chances >= 0.5)
    owners = np.searchsorted(words.first, hits, side="right") - 1
    for text in np.unique(owners):
        own, base = hits[owners == text], words.texts[text]
        ends = [int(words.starts[w]) + len(words.data[words.starts[w]:words.texts[text + 1]].tobytes().split(b" ", 1)[0]) for w in own]
        places = character_offsets(words.data[base:words.texts[text + 1]], np.column_stack([words.starts[own], ends]) - base)
        for w, previous, (begin, end) in zip(own, np.concatenate([[-2], own[:-1]]), places.tolist()):
            if w == previous + 1:
                out[text][-1]["end"] = end
            else:
                out[text].append({"begin": begin, "end": end})
    return pa.array(out, SPAN)


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for toxicity and tag its toxic spans.

    The model is fitted on at most ``sample_per_class`` documents of each value
    of ``labels.toxic`` (1 is toxic) that satisfy ``usable``, a condition on
    doc_id.  Returns one row per input row: (doc_id, score, spans), with the
    score between 0 and 1 and spans of (begin, end) character offsets.

    A null or wordless text holds nothing toxic.  Without labels of both values
    every score is the same.  Other columns are ignored.
    """
    model = fitted(labelled_sample(docs, labels, "toxic", sample_per_class, usable), fit_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                words = _find(data, texts)
                chances = model.tag(words)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(model.score(chances, words)), _spans(words, chances)],
                    names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, score double, spans array<struct<begin: int, end: int>>")
