"""Languages of a document as a mixture.

A table of byte trigram frequencies per language comes from all labelled
texts.  A document is cut into short pieces, and expectation-maximisation
estimates which share of it each language has, from how likely each language
makes each piece.  Languages are then given up one by one as long as the
likelihood, penalised by the number of languages, does not suffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.wordspans import letters_only, text_pieces

GRAM_BITS = 16
PIECE = 256  # bytes that are in one language
TURNS = 12
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """A slot for the three bytes that start at each byte."""
    letters = np.concatenate([letters_only(data), np.full(2, 32, np.uint8)]).astype(np.uint32)
    packed = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            counts = totals.setdefault(lang, np.zeros(1 << GRAM_BITS, dtype=np.int64))
            for _, data, _ in text_pieces(rows):
                counts += np.bincount(_grams(data), minlength=1 << GRAM_BITS)
    for lang, counts in totals.items():
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts[grams])],
            names=["lang", "gram", "n"])


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of (text, lang) rows, and the log-likelihood of each trigram
    slot in each.  The result's size depends on the number of languages only."""
    counted = (texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
               .mapInArrow(_gram_counts, "lang string, gram int, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(counted.column("lang")).to_pylist())
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    row = np.searchsorted(np.array(languages, dtype=object), np.array(counted.column("lang").to_pylist(), dtype=object)) if languages else []
    counts[row, counted.column("gram").to_numpy()] += counted.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def mixture(likelihoods: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language shares of each document from its pieces' log-likelihoods
    (pieces x languages); ``first`` has each document's first piece."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    best = likelihoods.max(1, keepdims=True)
    likely = np.exp(likelihoods - best)

    def estimate(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = active / active.sum(1, keepdims=True)
        for _ in range(TURNS):
            joint = likely * shares[owner] + 1e-300 * active[owner]
            shares = np.add.reduceat(joint / joint.sum(1, keepdims=True), first[:-1]) / counts[:, None]
        fit = np.log((likely * shares[owner]).sum(1) + 1e-300)
        return shares, np.add.reduceat(fit, first[:-1]) - 0.5 * np.log(counts + 1) * active.sum(1)

    active = np.ones((len(counts), likelihoods.shape[1]))
    shares, value = estimate(active)
    for _ in range(likelihoods.shape[1] - 1):
        fewer = active.copy()
        fewer[np.arange(len(counts)), np.where(active > 0, shares, 2).argmin(1)] = 0
        fewer = np.where(active.sum(1, keepdims=True) > 1, fewer, active)
        new_shares, new_value = estimate(fewer)
        better = (new_value >= value) & (active.sum(1) > 1)
        if not better.any():
            break
        active, shares = np.where(better[:, None], fewer, active), np.where(better[:, None], new_shares, shares)
        value = np.where(better, new_value, value)
    return shares


FOUND = "struct<lang: string, share: double, languages: array<struct<lang: string, share: double>>>"


def with_language(docs: DataFrame, usable: Column | None = None, out: str = "language", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Add the languages of every text as a struct column ``out``: ``lang``, the
    language with the largest share, its ``share``, and the shares of all
    ``languages`` found.

    Languages are learned from all rows with a text and a language that satisfy
    ``usable`` (all by default).  A text that is null or has no letter is
    ``und`` with share 0, as is every text if no language can be learned.  All
    rows and columns stay; a column named ``out`` is replaced.
    """
    learned = docs if usable is None else docs.where(usable)
    names, table = learn_languages(learned.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    kind = pa.struct([("lang", pa.string()), ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in text_pieces(batch, "searched"):
                known = pc.fill_null(pc.match_substring_regex(rows.column("searched"), r"\pL"), False).to_numpy(zero_copy_only=False)
                known = known & bool(names)
                picked, score = np.full(len(rows), UNKNOWN, dtype=object), np.zeros(len(rows))
                shares = np.zeros((len(rows), max(len(names), 1)))
                if known.any():
                    shares[known] = _shares(data, texts[:-1][known], texts[1:][known], table)
                    picked[known] = np.array(names, dtype=object)[shares[known].argmax(1)]
                    score = np.clip(shares.max(1), 0, 1)
                row, lang = np.nonzero(shares > 1e-6)
                each = pa.StructArray.from_arrays([pa.array(np.array(names or [UNKNOWN], dtype=object)[lang], pa.string()),
                                                   pa.array(shares[row, lang])], fields=list(kind))
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)), each)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.StructArray.from_arrays([pa.array(picked, pa.string()), pa.array(score), found],
                                                                    names=["lang", "share", "languages"])],
                    names=[*rows.schema.names[:-1], "found"])

    kept = [c for c in docs.columns if c != out]
    held = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.col(f"`{text_col}`").alias("searched"))
    schema = ", ".join([*(f"{c} {t}" for c, t in held.dtypes[:-1]), f"found {FOUND}"])
    return held.mapInArrow(run, schema).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], F.col("found").alias(out))


def _shares(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Language shares of the texts between the given bytes."""
    pieces = -(-(ends - begins) // PIECE)
    first = np.concatenate([[0], np.cumsum(pieces)])
    starts = np.repeat(begins, pieces) + (np.arange(first[-1]) - np.repeat(first[:-1], pieces)) * PIECE
    bounds = np.column_stack([starts, np.minimum(starts + PIECE, np.repeat(ends, pieces))]).ravel()
    grams = _grams(data)
    sums = [np.add.reduceat(np.append(row[grams], np.float32(0)), bounds)[::2] for row in table]
    return mixture(np.stack(sums, axis=1).astype(np.float64), first)
