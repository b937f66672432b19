"""Words of whole Arrow text columns as numpy arrays.

Tasks that need every word of every text work on the column's UTF-8 bytes at
once instead of looping over words in Python.  A word is a run of bytes other
than space, tab, newline, vertical tab, form feed and carriage return; such
bytes never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
PIECE_BYTES = 2 << 20  # text handled at once in a task; a longer text is handled alone
_HASH_BYTES = 4 << 20

_rng = np.random.default_rng(20260301)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[list(SPACES)] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG = 4096


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_PLACE = _powers(np.uint64(0xD1342543DE82EF95), _LONG)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: ``data`` holds the texts' bytes end to end,
    ``texts`` the byte offset of each text (one more at the end), ``starts``
    the byte offset of each word and ``first`` the index of each text's first
    word (one more at the end)."""

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_pieces(batch: pa.RecordBatch, column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with at most ``piece_bytes`` of text (or
    one row) and yield each with its bytes and text offsets; null is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + piece_bytes, side="right")) - 1)
        yield (batch.slice(row, stop - row), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


def find_words(data: np.ndarray, texts: np.ndarray) -> Words:
    """Locate the words of texts stored end to end in ``data``."""
    word = ~_IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = texts[:-1][texts[:-1] < len(data)]
    begins[edges] = word[edges]  # a text's first byte never continues the text before
    starts = np.flatnonzero(begins)
    return Words(data, texts, starts, np.searchsorted(starts, texts))


def word_hashes(words: Words, lower_ascii: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z read as a-z if asked."""
    table = _BYTE_LOWER if lower_ascii else _BYTE
    starts, size = words.starts, len(words.data)
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _HASH_BYTES)))
        begin, end = starts[at], starts[to] if to < len(starts) else size
        own = starts[at:to] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(own, append=end - begin))
        value = table[words.data[begin:end]] * _PLACE[place % _LONG]
        if len(place) and place.max() >= _LONG:
            value *= _powers(np.uint64(0xA0761D6478BD642F), int(place.max()) // _LONG + 1)[place // _LONG]
        out[at:to] = np.add.reduceat(value, own)
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by first word."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    if size <= 8:
        total = hashes[:len(hashes) - size + 1].copy()
        for i in range(1, size):
            total = total * _STEP + hashes[i:len(hashes) - size + 1 + i]
        return mix(total)
    # Sums of hash * step^place: dividing by step^first makes equal runs equal.
    place = _powers(_STEP, len(hashes))
    inverse = _powers(np.uint64(pow(int(_STEP), -1, 1 << 64)), len(hashes) - size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * place, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * inverse)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words at which a run of ``size`` words of one text starts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    skipped = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(counts.sum()) + skipped


_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def letters_only(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and accented Latin capitals in lower case, and a
    space for every other ASCII character.  No byte moves."""
    out = _LETTERS[data]
    after_c3 = np.flatnonzero(data[:-1] == 0xC3) + 1
    capitals = after_c3[(out[after_c3] >= 0x80) & (out[after_c3] <= 0x9E)]
    out[capitals] += 32
    return out


def character_offsets(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Turn byte offsets within one text's bytes into character offsets."""
    return np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[at]
