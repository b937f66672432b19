"""The best documents for each of many query texts, by exact BM25-like scores.

Queries ("items") and documents are both vectors over the items' terms, and a
score is their product.  Both sides form hierarchies: documents that share
their weightiest term lie together in leaves, leaves in branches, and items
likewise.  A node holds the largest value of every coordinate below it, so the
product of two nodes is at least every score between them.  Where it stays
under the weakest of the items' k-th best scores so far, all pairs of the two
nodes are skipped at once, and no result is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.wordspans import text_pieces
from logloom.session import materialize

BLOCK_BYTES = 16 << 20  # text of the items that are searched for, and sent to tasks, at once
ITEM_BRANCH, ITEM_LEAF = 64, 8
DOC_BRANCH, DOC_LEAF = 512, 32
FIRST_LEAVES = 16  # leaves scored before bounds are compared again; doubles every time

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[i for i in range(128) if not chr(i).isalnum()]] = 0


def text_terms(data: np.ndarray, texts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts that lie end to end in ``data``, and where each
    text's terms begin.  A term is a run of ASCII letters, digits and other
    characters beyond ASCII, with A-Z read as a-z."""
    lower = _LOWER[data]
    inside = lower != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts[:-1][texts[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    kept = lower[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), len(kept)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return terms, np.searchsorted(starts, texts)


def _counted(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes of each text with their counts, and where each text's
    begin; codes below 0 are left out."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key, count = np.unique((owner * size + codes)[codes >= 0], return_counts=True)
    return key % size, count, np.searchsorted(key, np.arange(len(first)) * size)


@dataclass
class Vectors:
    """Sparse rows: row i has ``codes`` and ``values`` from ``first[i]`` to ``first[i + 1]``."""

    codes: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], lengths)
        return Vectors(self.codes[at], self.values[at], first)

    def maxima(self, rows: int) -> Vectors:
        """One row for every ``rows`` rows, with the largest value of each code."""
        node = np.repeat(np.arange(len(self)) // rows, np.diff(self.first))
        order = np.lexsort((self.codes, node))
        node, codes = node[order], self.codes[order]
        heads = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(codes, prepend=-1) != 0))
        values = np.maximum.reduceat(self.values[order], heads) if len(heads) else self.values
        return Vectors(codes[heads], values, np.searchsorted(node[heads], np.arange(-(-len(self) // rows) + 1)))

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Each row's product with every column of ``weights`` (codes x columns)."""
        out = np.zeros((len(self), weights.shape[1]), dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.first))
        if len(filled):
            out[filled] = np.add.reduceat(self.values[:, None] * weights[self.codes], self.first[filled])
        return out


def by_weightiest(rows: Vectors, weights: np.ndarray) -> np.ndarray:
    """An order of rows in which those with the same weightiest code are together."""
    owner = np.repeat(np.arange(len(rows)), np.diff(rows.first))
    order = np.lexsort((-weights[rows.codes] * rows.values, owner))
    top = np.full(len(rows), -1)
    filled = np.diff(rows.first) > 0
    top[filled] = rows.codes[order][rows.first[:-1][filled]]
    return np.argsort(top, kind="stable")


class BestRows:
    """The k best scores of every item so far, with the ids that have them."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, k), dtype=np.int64)
        self.ids = np.zeros((items, k), dtype=np.int64)
        self.no_id = np.zeros((items, k), dtype=bool)

    def least(self) -> np.ndarray:
        """The lowest score that can still enter, by item."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        scores, ids, no_id = (np.concatenate(x) for x in (
            (self.scores[item], scores), (self.ids[item], ids), (self.no_id[item], no_id)))
        best = np.lexsort((ids, no_id, -scores))[:self.k]
        self.scores[item], self.ids[item], self.no_id[item] = scores[best], ids[best], no_id[best]


def search_batch(items: Vectors, docs: Vectors, ids: np.ndarray, no_id: np.ndarray, best: BestRows) -> int:
    """Enter every document that belongs among the best of an item, and return
    how many pairs of an item and a document were scored for it."""
    scored = 0
    leaves = docs.maxima(DOC_LEAF)
    branches = leaves.maxima(DOC_BRANCH // DOC_LEAF)
    local = np.zeros(int(max(items.codes.max(initial=0), docs.codes.max(initial=0))) + 1, dtype=np.int64)
    for begin in range(0, len(items), ITEM_BRANCH):
        own = np.arange(begin, min(begin + ITEM_BRANCH, len(items)))
        branch = items.take(own)
        codes = np.unique(branch.codes)
        local[codes] = np.arange(1, len(codes) + 1)  # 0 stands for all other terms and weighs nothing
        weights = np.zeros((len(codes) + 1, len(own)), dtype=np.int64)
        weights[local[branch.codes], np.repeat(np.arange(len(own)), np.diff(branch.first))] = branch.values

        def among(rows: Vectors, chosen: np.ndarray, columns: np.ndarray) -> np.ndarray:
            part = rows.take(chosen)
            part.codes = local[part.codes]
            return part.products(columns)

        near = np.flatnonzero(among(branches, np.arange(len(branches)), weights.max(1, keepdims=True))[:, 0] >= best.least()[own].min())
        below = (near[:, None] * (DOC_BRANCH // DOC_LEAF) + np.arange(DOC_BRANCH // DOC_LEAF)).ravel()
        below = below[below < len(leaves)]
        groups = [np.arange(i, min(i + ITEM_LEAF, len(own))) for i in range(0, len(own), ITEM_LEAF)]
        bounds = among(leaves, below, np.stack([weights[:, g].max(1) for g in groups], axis=1))
        for group, bound in zip(groups, bounds.T):
            order, at, step = np.argsort(-bound, kind="stable"), 0, FIRST_LEAVES
            while at < len(order):
                some = order[at:at + step]
                some = below[some[bound[some] >= best.least()[own[group]].min()]]
                if not len(some):
                    break  # bounds fall along the order
                rows = (some[:, None] * DOC_LEAF + np.arange(DOC_LEAF)).ravel()
                rows = rows[rows < len(docs)]
                scores = among(docs, rows, weights[:, group])
                scored += scores.size
                for column, item in enumerate(own[group]):
                    good = np.flatnonzero(scores[:, column] >= best.least()[item])
                    if len(good):
                        best.add(item, scores[good, column], ids[rows[good]], no_id[rows[good]])
                at, step = at + step, step * 2
        local[codes] = 0
    return scored


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    spark = docs.sparkSession
    data = [(t or "").encode() for t in items["text"].to_pylist()]
    found, first = text_terms(np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in data])]).astype(np.int64))
    coded = found.dictionary_encode()
    names = spark.sparkContext.broadcast(coded.dictionary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                terms, first = text_terms(data, texts)
                codes = pc.fill_null(pc.index_in(terms, names.value), -1).to_numpy()
                codes, counts, begins = _counted(codes.astype(np.int64), first, max(len(names.value), 1))
                begins = pa.array(begins, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(begins, pa.array(codes, pa.int32())), pa.ListArray.from_arrays(begins, pa.array(counts, pa.int64()))],
                    names=["doc_id", "length", "codes", "counts"])

    vectors = materialize(docs.mapInArrow(count_terms, "doc_id bigint, length bigint, codes array<int>, counts array<bigint>"), "term_counts")
    n, total = vectors.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = vectors.select(F.explode("codes").alias("code")).groupBy("code").count().toArrow()  # at most one row per item term
    documents = np.zeros(len(coded.dictionary), dtype=np.int64)
    documents[held["code"].to_numpy()] = held["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in documents.tolist()], dtype=np.int64)

    codes, counts, begins = _counted(coded.indices.to_numpy().astype(np.int64), first, max(len(weight), 1))
    rows = Vectors(codes, counts * weight[codes], begins)
    order = by_weightiest(rows, np.ones(len(weight), dtype=np.int64))
    tree = spark.sparkContext.broadcast((rows.take(order), weight, items["item_id"].take(order).combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight, item_ids = tree.value
        best = BestRows(len(items), k)
        for batch in batches:
            lists = batch.column("codes")
            first = lists.offsets.to_numpy().astype(np.int64)
            inside = slice(first[0], first[-1])
            tf = batch.column("counts").values.to_numpy()[inside]
            m = np.repeat(batch.column("m").to_numpy(), np.diff(first))
            rows = Vectors(lists.values.to_numpy()[inside].astype(np.int64), 1_000_000_000 * tf // (1000 * tf + 8 * m), first - first[0])
            order = by_weightiest(rows, weight)
            ids = batch.column("doc_id").take(pa.array(order))
            search_batch(items, rows.take(order), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), best)
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [item_ids.take(pa.array(item)), pa.array(best.ids[item, place], pa.int64(), mask=best.no_id[item, place]), pa.array(best.scores[item, place])],
            names=["item_id", "doc_id", "score"])

    # Decimals, as the product leaves 64 bits on large corpora.
    m = F.expr(f"25 + CAST((75 * CAST(length AS DECIMAL(18)) * {n}BD) div {max(total, 1)}BD AS BIGINT)")
    return vectors.where("size(codes) > 0").select("doc_id", "codes", "counts", m.alias("m")).mapInArrow(
        search, "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for every item, among all documents.

    With N documents that have terms, L terms in all of them, n in one and df
    documents that hold a term, a term found tf times adds
    ``floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 8m))`` for each
    time it stands in the item, where ``m = 25 + 75nN div L``.

    Returns (item_id, rank, doc_id, score) with scores above 0, highest first,
    equal ones by doc_id.  Texts that share an item_id are one item, equal ones
    once, and so are items without an id.  Repeated document rows count each; a
    null doc_id comes last among equals.  Null and empty texts have no terms.
    Other columns are ignored.
    """
    text = lambda name: F.make_valid_utf8(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text(text_col).alias("text"))
    wanted = materialize(
        items.select(F.col(item_col).cast("bigint").alias("item_id"), text(item_text_col).alias("text")).groupBy("item_id")
        .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")), "search_items")
    blocks = math.ceil((wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES)
    found = None
    for block in range(blocks):
        part = _search_block(rows, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
