"""Document quality from line labels of a conditional random field.

Each line is described by its own shape and by that of the lines next to it.
The field labels all lines of a document together; the document's score is the
mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import crf
from logloom.llm.training_rows import fitted, labelled_sample
from logloom.llm.wordspans import find_words, text_pieces, word_hashes

SAMPLE_PER_CLASS = 2_500

_KINDS = np.zeros((256, 5), dtype=np.float32)  # capital, small letter, digit, symbol, space
for _b in range(256):
    _c = chr(_b)
    _KINDS[_b, 1 if _b > 127 or _c.islower() else 0 if _c.isupper() else 2 if _c.isdigit() else 4 if _c.isspace() else 3] = 1
_KINDS = np.ascontiguousarray(_KINDS.T)


def line_features(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features by line, bytes by line, index of each text's first line).
    Every text has a line, an empty one if need be."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([texts[:-1], breaks[~np.isin(breaks, texts)]]), kind="stable")
    first = np.concatenate([np.searchsorted(starts, texts[:-1], side="left"), [len(starts)]])
    first[:-1] += np.arange(len(texts) - 1) - np.searchsorted(texts[:-1], texts[:-1], side="left")  # empty texts share an offset
    lengths = np.diff(starts, append=len(data))

    edges = np.concatenate([starts, [len(data)]])
    shares = np.stack([np.diff(np.concatenate([[0], np.cumsum(k[data], dtype=np.float64)])[edges]) for k in _KINDS], axis=1)
    shares /= np.maximum(lengths, 1)[:, None]

    words = find_words(data, texts)
    hashes = word_hashes(words, lower_ascii=True)
    size = np.diff(words.starts, append=len(data))
    line = np.searchsorted(starts, words.starts, side="right") - 1
    count = np.bincount(line, minlength=len(starts))
    per_line = lambda which: np.bincount(line[which], minlength=len(starts)) / np.maximum(count, 1)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    doubled = np.zeros(len(data) + 1, dtype=bool)
    doubled[1:-1] = (data[1:] == data[:-1]) & _KINDS[3][data[1:]].astype(bool)
    marks = np.diff(np.concatenate([[0], np.cumsum(doubled[:-1])])[edges]) / np.maximum(count, 1)

    own = np.column_stack([shares, per_line(same), per_line(size <= 2), per_line(size <= 4), np.minimum(marks, 2),
                           np.log1p(lengths) / 5, np.log1p(lengths / np.maximum(count, 1)) / 2, lengths == 0])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), lengths, first


def _joined(sample: pa.Table) -> pa.RecordBatch:
    """Texts of label 1 and 0 in pairs, as one text each, which of them comes
    first taking turns: (text, label of the first, lines of the first, label of
    the second)."""
    texts, labels = sample.column("text").to_pylist(), sample.column("label").to_numpy()
    pairs = [(i, j) if turn % 2 else (j, i) for turn, (i, j) in enumerate(zip(np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)))]
    return pa.RecordBatch.from_pydict({
        "text": pa.array([f"{texts[i]}\n{texts[j]}" for i, j in pairs], pa.large_string()),
        "label": pa.array([int(labels[i]) for i, _ in pairs], pa.int32()),
        "lines": pa.array([texts[i].count("\n") + 1 for i, _ in pairs], pa.int64()),
        "then": pa.array([int(labels[j]) for _, j in pairs], pa.int32())})


def fit_lines(sample: pa.Table) -> crf.Model:
    """Fit the field on texts whose lines take the label of their document, and
    on the same texts joined in pairs of a good and a bad one, from which it
    learns that a document can hold lines of both kinds."""
    parts = []
    for batch in [*sample.combine_chunks().to_batches(), _joined(sample)]:
        for rows, data, texts in text_pieces(batch):
            features, _, first = line_features(data, texts)
            labels = np.repeat(rows.column("label").to_numpy(), np.diff(first))
            if "then" in rows.schema.names:
                place = np.arange(len(labels)) - np.repeat(first[:-1], np.diff(first))
                second = place >= np.repeat(rows.column("lines").to_numpy(), np.diff(first))
                labels = np.where(second, np.repeat(rows.column("then").to_numpy(), np.diff(first)), labels)
            parts.append((features, np.diff(first), labels))
    width = line_features(np.empty(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if not parts:
        return crf.Model(np.zeros(width), np.zeros((2, 2)))
    features, counts, labels = (np.concatenate(x) for x in zip(*parts))
    return crf.fit(labels, np.concatenate([[0], np.cumsum(counts)]), width, lambda w: features @ w, lambda e: e @ features,
                   steps=300)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality.

    The model is fitted on at most ``sample_per_class`` documents of each value
    of ``labels.quality`` (1 is good) that satisfy ``usable``, a condition on
    doc_id.  Returns one row per input row: (doc_id, score, good_lines, lines),
    with the score between 0 and 1 and the number of lines that are likelier
    good than bad.

    A null text counts as empty, and an empty text is one empty line.  Without
    labels every score is 0.5.  Other columns are ignored.
    """
    model = fitted(labelled_sample(docs, labels, "quality", sample_per_class, usable), fit_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                features, lengths, first = line_features(data, texts)
                good = crf.marginals(features @ model.weights, first, model.transition)
                weight = lengths + 1.0
                total = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.clip(total, 0, 1)),
                     pa.array(np.add.reduceat((good >= 0.5).astype(np.int64), first[:-1])), pa.array(np.diff(first))],
                    names=["doc_id", "score", "good_lines", "lines"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, score double, good_lines bigint, lines bigint")
