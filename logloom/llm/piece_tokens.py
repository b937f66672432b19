"""SentencePiece encoding and decoding of whole Arrow columns.

Words are not merged one at a time.  The distinct words of many texts lie in one
flat array of symbols, and every round merges, in all words at once, the pair
of symbols that ranks best in its word.  Merged symbols are closed up, and
finished words leave the array, until no pair is left.

A word is a run of characters of which every two neighbours stand together in
some piece of the vocabulary: no merge can reach across any other place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.wordspans import text_pieces

SPACE = "▁"  # how pieces write a space
_PROBE = "ﬁ  Å 　x "  # text that common normalizers change
_SLOTS = 1 << 22
PIECE_IDS = 1 << 20  # ids decoded at once in a task; a longer list is decoded alone


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(10)


class Vocabulary:
    """The tables of a byte-fallback BPE model that merging and decoding need."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        size = len(library)
        ids = range(size)
        pieces = library.id_to_piece(list(ids))
        own_bytes = [i for i in ids if library.is_byte(i)]
        silent = [i for i in ids if library.is_control(i)]
        normal = sorted(set(ids) - {*own_bytes, *silent, library.unk_id()})
        if library.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE):
            raise ValueError("the model must keep texts as they are and begin them with a space")
        if len(own_bytes) != 256 or any(library.is_unused(i) for i in normal):
            raise ValueError("the model must write unknown characters as bytes and use all its pieces")

        self.byte_ids = np.array(sorted(own_bytes, key=lambda i: int(pieces[i][1:-1], 16)), dtype=np.int32)
        written = [p.replace(SPACE, " ").encode() for p in pieces]
        for value, i in enumerate(self.byte_ids.tolist()):
            written[i] = bytes([value])
        for i in silent:
            written[i] = b""
        written[library.unk_id()] = library.decode([library.unk_id()]).encode()
        spaced = [p.startswith(SPACE) and i not in set(own_bytes) for i, p in enumerate(pieces)]
        # Every piece twice: as it is, and as the first of a text, which lacks the space before the text.
        self.written = pa.array(written + [w[1:] if s else w for w, s in zip(written, spaced)], pa.large_binary())
        self.silent = np.zeros(size, dtype=bool)
        self.silent[silent] = True

        found = {pieces[i]: i for i in normal}
        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in found.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE)]

        # Pieces with equal scores share a rank; the last rank means "no piece".
        scores = np.array([library.get_score(i) for i in normal])
        levels, level = np.unique(-scores, return_inverse=True)
        self.rank = np.full(size + 1, len(levels), dtype=np.int32)
        self.rank[normal] = level
        pairs = np.array([(found[p[:k]], found[p[k:]], i) for p, i in found.items() for k in range(1, len(p))
                          if p[:k] in found and p[k:] in found], dtype=np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self.size, self.keys, self.made = size, keys[order], pairs[order, 2].astype(np.int32)
        self.paired = np.zeros(_SLOTS, dtype=bool)
        self.paired[_slots(pairs[:, 0].astype(np.uint32), pairs[:, 1].astype(np.uint32))] = True

        # Ranks at which a merged piece may merge on at once, before the next pair of its own rank.
        self.restless = np.zeros(len(levels) + 1, dtype=bool)
        for side in (0, 1):
            self.restless[self.rank[pairs[self.rank[pairs[:, 2]] <= self.rank[pairs[:, side]], side]]] = True

        self.joined = np.zeros(_SLOTS, dtype=bool)
        text = np.frombuffer("\n".join(found).replace(SPACE, " ").encode("utf-32-le"), dtype=np.uint32)
        self.joined[_slots(text[:-1], text[1:])] = True

        # Where all pieces of spaces share the last rank, spaces merge from the left on, so a long run
        # falls into longest pieces, each a word of its own.
        runs = [k for k in range(2, max(map(len, found)) + 1) if SPACE * k in found]
        last = {int(self.rank[found[SPACE * k]]) for k in runs} == {len(levels) - 1}
        self.space_run = runs[-1] if last and len(library.encode(" " * (runs[-1] - 1))) == 1 else 0

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces makes, or ``size`` for none."""
        out = np.full(len(left), self.size, dtype=np.int32)
        some = np.flatnonzero(self.paired[_slots(left.astype(np.uint32), right.astype(np.uint32))])
        key = left[some].astype(np.int64) * self.size + right[some]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == key, self.made[at], np.int32(self.size))
        return out


@cache
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _before_better(vocab: Vocabulary, symbols: np.ndarray, word: np.ndarray, made: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the merges ``at`` come, from left to right, before one that
    makes a pair of the same or a better rank in its word, or are that one."""
    rank, new = vocab.rank[made[at]], made[at]
    ahead = np.minimum(at + 2, len(word) - 1)
    behind = np.maximum(at - 1, 0)
    left = symbols[behind].copy()
    merged_too = np.flatnonzero(np.diff(at, prepend=-9) == 2)
    left[merged_too] = new[merged_too - 1]
    better = ((vocab.rank[vocab.merged(new, symbols[ahead])] <= rank) & (at + 2 < len(word)) & (word[ahead] == word[at])
              | (vocab.rank[vocab.merged(left, new)] <= rank) & (at > 0) & (word[behind] == word[at]))
    earlier = np.cumsum(better) - better
    firsts = np.flatnonzero(np.diff(word[at], prepend=-1))
    return earlier == np.repeat(earlier[firsts], np.diff(firsts, append=len(at)))


def merge_words(vocab: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of words that lie end to end, in rounds over all words.

    Returns the final symbols and the word that each belongs to; the symbols
    of one word are in order, the words are not.
    """
    none = vocab.size
    word = np.repeat(np.arange(len(lengths)), lengths)
    made = np.full(len(symbols), none, dtype=np.int32)
    inside = np.flatnonzero(word[:-1] == word[1:])
    made[inside] = vocab.merged(symbols[inside], symbols[inside + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        rank = vocab.rank[made]
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(word)))
        going = best < vocab.rank[none]
        if not going.all():
            done.append((symbols[~going], word[~going]))
            symbols, word, made, rank, best = symbols[going], word[going], made[going], rank[going], best[going]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        place = np.arange(len(at))
        begins = np.diff(at, prepend=-2) != 1
        chosen = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0  # no symbol in two merges
        at = at[chosen]
        same = word[at[1:]] == word[at[:-1]]
        if same.any():
            several = np.append(same, False) | np.append(False, same)  # of words with more than one such pair
            several[several] = vocab.restless[rank[at[several]]]
            ready = np.ones(len(at), dtype=bool)
            ready[several] = _before_better(vocab, symbols, word, made, at[several])
            at = at[ready]
        symbols[at] = made[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, word, made = symbols[keep], word[keep], made[keep]
        at -= np.arange(len(at))  # where the merged symbols lie now
        changed = np.concatenate([at, at[at > 0] - 1])
        made[changed] = none
        changed = changed[changed < len(word) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        made[changed] = vocab.merged(symbols[changed], symbols[changed + 1])
    if not done:
        return symbols, word
    return np.concatenate([s for s, _ in done]), np.concatenate([w for _, w in done])


def _cuts(vocab: Vocabulary, chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin, given the code points of texts and where those begin."""
    cut = np.ones(len(chars), dtype=bool)
    known = vocab.char_ids[chars] >= 0
    cut[1:] = ~(vocab.joined[_slots(chars[:-1], chars[1:])] & known[:-1] & known[1:])
    cut[texts[:-1][texts[:-1] < len(chars)]] = True
    starts = np.flatnonzero(cut)
    if vocab.space_run:
        ends = np.append(starts[1:], len(chars))
        long = starts[ends - starts > vocab.space_run]
        for begin in long[chars[long + vocab.space_run] == 32].tolist():
            own = chars[begin:ends[np.searchsorted(starts, begin)]]
            run = len(own) if (own == 32).all() else int(np.argmax(own != 32))
            cut[begin:begin + run:vocab.space_run] = True
        starts = np.flatnonzero(cut)
    return starts


def encode(vocab: Vocabulary, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts that lie end to end as UTF-8 in ``data``, from the byte
    offsets ``texts`` on, and where each text's ids begin."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).copy()
    chars[chars == ord(SPACE)] = 32
    texts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[texts]
    starts = _cuts(vocab, chars, texts)
    bounds = np.append(starts, len(chars)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds * 4), pa.py_buffer(chars)])
    coded = words.dictionary_encode()
    _, offsets, buffer = coded.dictionary.buffers()
    own = np.frombuffer(offsets, dtype=np.int64)[:len(coded.dictionary) + 1] // 4
    distinct = np.frombuffer(buffer, dtype=np.uint32)[:own[-1]] if len(own) > 1 else np.empty(0, np.uint32)

    symbols = vocab.char_ids[distinct]
    unknown = symbols[own[:-1]] < 0  # such a character is a word of its own
    lengths = np.where(unknown, 0, np.diff(own))
    ids, word = merge_words(vocab, symbols[symbols >= 0], lengths)
    spelled = [chr(c).encode() for c in distinct[own[:-1][unknown]].tolist()]
    ids = np.concatenate([ids, vocab.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]])
    word = np.concatenate([word, np.repeat(np.flatnonzero(unknown), [len(s) for s in spelled])])
    ids = ids[np.argsort(word, kind="stable")]
    counts = np.bincount(word, minlength=len(lengths))
    heads = np.cumsum(counts) - counts

    taken = pa.LargeListArray.from_arrays(pa.array(np.append(heads, len(ids))), pa.array(ids)).take(coded.indices)
    return taken.values.to_numpy(), taken.offsets.to_numpy()[np.searchsorted(starts, texts)]


def decode(vocab: Vocabulary, ids: np.ndarray, texts: np.ndarray) -> pa.Array:
    """The texts whose ids lie end to end in ``ids``, from ``texts`` on."""
    heard = np.append(np.flatnonzero(~vocab.silent[ids]), len(ids))
    first = heard[np.searchsorted(heard, texts[:-1])]  # the first id that writes something
    pieces = ids.copy()
    pieces[first[first < texts[1:]]] += vocab.size
    written = vocab.written.take(pa.array(pieces))
    _, offsets, data = written.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts]
    out = pa.Array.from_buffers(pa.large_string(), len(texts) - 1, [None, pa.py_buffer(ends), data])
    try:
        out.validate(full=True)
    except pa.ArrowInvalid:  # byte pieces that are no character
        return pa.array([vocab.library.decode(ids[a:b].tolist()) for a, b in zip(texts[:-1], texts[1:])], pa.large_string())
    return out


def _send_model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def with_piece_ids(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "piece_ids") -> DataFrame:
    """Add the ids that a SentencePiece BPE model gives each text, as the
    array<int> column ``out``, equal to the library's own for whole texts.

    ``model_file`` is read here and sent to the tasks.  Models that normalize
    texts or lack byte pieces are refused.  A null or empty text has no ids.
    All rows and other columns are kept; a column named ``out`` is replaced.
    """
    model = _send_model(docs, model_file)
    kept = [c for c in docs.columns if c != out]
    text = F.make_valid_utf8(F.col(f"`{text_col}`").cast("string"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.value)
        for batch in batches:
            for part, data, texts in text_pieces(batch):
                ids, begins = encode(vocab, data, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))],
                    names=["row", "ids"])

    kind = rows.select("row", F.array(F.lit(0)).alias("ids")).schema
    return rows.mapInArrow(run, kind).select(*[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("ids").alias(out))


def with_decoded_text(df: DataFrame, model_file: str, ids_col: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """Add the text that a SentencePiece BPE model decodes from the ids in
    ``ids_col``, as column ``out``, equal to the library's own.

    No ids, or null, give an empty text; null ids within an array are skipped.
    An id that the model does not have is an error.  All rows and other columns
    are kept; a column named ``out`` is replaced.
    """
    model = _send_model(df, model_file)
    kept = [c for c in df.columns if c != out]
    ids = F.coalesce(F.array_compact(F.col(f"`{ids_col}`").cast("array<int>")), F.array().cast("array<int>"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.value)
        for batch in batches:
            begins = batch.column("ids").offsets.to_numpy()
            ids, row = batch.column("ids").values.to_numpy(), 0
            while row < len(batch):
                stop = max(row + 1, int(np.searchsorted(begins, begins[row] + PIECE_IDS, side="right")) - 1)
                texts = decode(vocab, ids[begins[row]:begins[stop]], begins[row:stop + 1] - begins[row])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(row, stop - row), texts.cast(pa.string())], names=["row", "text"])
                row = stop

    kind = rows.select("row", F.lit("").alias("text")).schema
    return rows.mapInArrow(run, kind).select(*[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("text").alias(out))
