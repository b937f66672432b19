"""Removal of long passages that an earlier document already holds.

Every word starts a suffix of its document.  Two passages of ``window_words``
words are equal exactly when their suffixes run through the same node of that
depth in the suffix tree of the corpus, so only the nodes at that depth which
more than one document reaches are needed.  They are found by splitting the
suffixes with prefixes of two lengths:

1. Short prefixes.  Of all half-window prefixes inside a window the one with
   the lowest hash speaks for the window, so equal windows choose equally and
   neighbouring windows mostly share their choice.  Prefixes met in one
   document only are leaves; a bit map of the others goes to every task.
2. Full prefixes.  The windows that are left are grouped by all their words.
   They are sent by their short prefix, so a branch of the tree is one row.
   The lowest doc_id of a node keeps the passage, every other one loses it.
   Repeats among the windows that a task compares at once are settled there, so
   however common a passage is, each such lot sends on one window of its kind
   (or one per row of the lowest doc_id).

Runs of removed windows are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.bit_filter import filter_bits, maybe_in
from logloom.llm.wordspans import find_words, text_pieces, window_hashes, window_starts, word_hashes
from logloom.session import materialize

SETTLED_AT_ONCE = 1 << 19  # windows compared within a task, to bound its memory


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of each ``size`` consecutive values."""
    low, span = values, 1
    while span * 2 <= size:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = size - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _windows(data: np.ndarray, texts: np.ndarray, size: int):
    """For the texts' windows: index of the first word, hash of all words,
    lowest hash of a half-window prefix; and the texts' words."""
    words = find_words(data, texts)
    starts = window_starts(words.first, size)
    if not len(starts):
        return words, starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = word_hashes(words)
    half = size // 2
    prefixes = sliding_minimum(window_hashes(hashes, half), size - half + 1)
    return words, starts, window_hashes(hashes, size)[starts], prefixes[starts]


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.Array:
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values)))


def _short_prefixes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                words, starts, _, prefixes = _windows(data, texts, size)
                owners = np.searchsorted(words.first, starts, side="right") - 1
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (prefixes[1:] != prefixes[:-1]) | (owners[1:] != owners[:-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), _lists(prefixes[new].view(np.int64), owners[new], len(rows))],
                    names=["doc_id", "prefixes"])
    return run


def _runs(places: np.ndarray, *alike: np.ndarray) -> np.ndarray:
    """Where runs of consecutive places begin within which every array of
    ``alike`` has one value; and the number of places at the end."""
    if not len(places):
        return np.zeros(1, dtype=np.int64)
    breaks = np.flatnonzero(np.any([np.diff(places) != 1, *(np.diff(x) != 0 for x in alike)], axis=0)) + 1
    return np.concatenate([[0], breaks, [len(places)]])


def _settled(windows: np.ndarray, prefixes: np.ndarray, owners: np.ndarray, places: np.ndarray,
             ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Settle the repeats among some windows.  Rows with ``settled`` words are
    runs to remove; the others hold the windows that other tasks may know."""
    order = np.lexsort((ids[owners], windows))
    heads = np.flatnonzero(np.diff(windows[order], prepend=~windows[order[:1]]))
    lowest = np.empty(len(order), dtype=np.int64)
    lowest[order] = np.repeat(ids[owners[order[heads]]], np.diff(heads, append=len(order)))
    settled = ids[owners] > lowest
    # rows of one doc_id never cut each other, but each may be cut by another document
    left, again = np.flatnonzero(~settled), np.flatnonzero(settled)
    branches = _runs(places[left], owners[left], prefixes[left])
    runs = _runs(places[again], owners[again])
    at = np.concatenate([left[branches[:-1]], again[runs[:-1]]])
    spread = windows[again[runs[:-1]]] + owners[again[runs[:-1]]].astype(np.uint64)
    lists = np.concatenate([branches, np.full(len(runs) - 1, branches[-1])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([prefixes[left[branches[:-1]]], spread]).view(np.int64)),
         pa.array(ids[owners[at]]), pa.array(keys[owners[at]]), pa.array(places[at]),
         pa.array(np.concatenate([np.zeros(len(branches) - 1), np.diff(runs)]).astype(np.int32)),
         pa.ListArray.from_arrays(lists, pa.array(windows[left].view(np.int64)))],
        names=["prefix", "doc_id", "text_key", "place", "settled", "windows"])


def _full_prefixes(size: int, shared: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            found, row, held = [], 0, 0
            for rows, data, texts in text_pieces(batch):
                words, starts, windows, prefixes = _windows(data, texts, size)
                kept = np.flatnonzero(maybe_in(shared, prefixes))
                owners = np.searchsorted(words.first, starts[kept], side="right") - 1
                found.append((windows[kept], prefixes[kept], (owners + row).astype(np.int32),
                              (starts[kept] - words.first[owners]).astype(np.int32)))
                row, held = row + len(rows), held + len(kept)
                del words, starts, windows, prefixes, kept, owners
                if held >= SETTLED_AT_ONCE or held and row == len(batch):
                    together = [np.concatenate(x) for x in zip(*found)]
                    found, held = [], 0
                    yield _settled(*together, ids, keys)
    return run


def _rows_in(keys: np.ndarray, inside: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(keys, batch.column("text_key").to_numpy().view(np.uint64)) == inside))
    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                totals, removed, kept_texts = [], [], []
                for i, repeats in enumerate(rows.column("repeats")):
                    words = data[texts[i]:texts[i + 1]].tobytes().split()
                    totals.append(len(words))
                    if repeats.is_valid and len(repeats):
                        places, lengths = (repeats.values.field(k).to_numpy() for k in ("place", "length"))
                        edges = (np.bincount(places, minlength=len(words) + 1)
                                 - np.bincount(places + lengths + size - 1, minlength=len(words) + 1))
                        keep = np.cumsum(edges)[:len(words)] == 0
                        words = list(compress(words, keep.tolist()))
                    removed.append(totals[-1] - len(words))
                    kept_texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept_texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window_words: int = 50) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    A word goes if any run of ``window_words`` consecutive words around it
    also starts in a document with a smaller doc_id.  Words are runs of
    characters other than ASCII white space, compared unchanged.  Returns one
    row per input row: (doc_id, n_words, n_removed, kept_text), the kept words
    joined by single spaces.

    A null text counts as empty.  Texts shorter than a window stay whole, as do
    rows with a null doc_id, which are not compared.  Rows with the same
    doc_id never cut each other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    compared = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")

    def in_several(prefixes: DataFrame, key: str) -> DataFrame:
        return prefixes.groupBy(key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
            "first_id < last_id")

    short = compared.mapInArrow(_short_prefixes(window_words), "doc_id bigint, prefixes array<bigint>")
    shared = filter_bits(in_several(short.select("doc_id", F.explode("prefixes").alias("prefix")), "prefix"), "prefix")
    windows = compared.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _full_prefixes(window_words, shared),
        "prefix bigint, doc_id bigint, text_key bigint, place int, settled int, windows array<bigint>")
    # Neighbouring windows travel as one row; they part only where their short prefix has brought them.
    of_node = Window.partitionBy("prefix", "window")
    repeats = materialize(
        windows.repartition("prefix")
        .select("prefix", "doc_id", "text_key", "place", "settled", F.posexplode_outer("windows").alias("step", "window"))
        .withColumn("place", F.col("place") + F.coalesce("step", F.lit(0)))
        .withColumn("first_id", F.min("doc_id").over(of_node))
        .where("settled > 0 OR doc_id > first_id").groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("place", F.greatest("settled", F.lit(1)).alias("length"))).alias("repeats")), "repeats")

    # Only texts that may hold repeats are sent to where their repeats are.
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    cut_keys = filter_bits(repeats, "text_key")
    whole = keyed.mapInArrow(_rows_in(cut_keys, False), keyed.schema).select("doc_id", "text", F.lit(None).cast(repeats.schema["repeats"].dataType).alias("repeats"))
    cut = keyed.mapInArrow(_rows_in(cut_keys, True), keyed.schema).join(repeats, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeats")
    return whole.unionByName(cut).mapInArrow(
        _cut(window_words), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
