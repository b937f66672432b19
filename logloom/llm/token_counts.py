"""Token counts of the sections of documents.

Tokenizers merge characters across section boundaries, so counts of sections
encoded one by one do not add up to the count of the document.  Here every
document is encoded once, whole.  Each token covers a span of the text, spans
are joined to the sections they fall in, and a token that crosses a boundary is
given to one side by a stated rule, so a document's sections add up exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.wordspans import text_pieces

# How the byte-level vocabularies cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


@cache
def _encoder(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def _encode(encoding, text: str) -> np.ndarray:
    """The tokens of a text.  The library's pattern fails on very long runs of
    white space, so those are taken out as the pattern would: up to their last
    character, or whole at the end of the text."""
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        tokens += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def attribute_tokens(token_bytes: np.ndarray, sections: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section, given the bytes of each token and the byte at
    which each section begins.  A token belongs to the section that holds its
    first byte, or with ``rule="last"`` its last one."""
    ends = np.cumsum(token_bytes)
    at = ends - token_bytes if rule == "first" else ends - 1
    return np.bincount(np.searchsorted(sections, at, side="right") - 1, minlength=len(sections))


def section_tokens(docs: DataFrame, ranks_file: str, fields: list[str] = ["text"], rule: str = "first",
                   id_col: str = "doc_id") -> DataFrame:
    """Count the tokens of every section of every document.

    A document is its ``fields`` joined by newlines, and each line of a field
    is a section, its newline included.  ``ranks_file`` is a byte-level
    vocabulary with lines of base64 token and rank; it is read here and sent to
    the tasks.  Returns one row per document: (doc_id, n_tokens, sections), with
    an array of (field, line, tokens) that adds up to n_tokens.

    A null or empty field is one empty section, which holds only the newline
    that joins it to the next.  Repeated rows are counted each.  Other columns
    are ignored.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    parts = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in fields]
    whole = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.concat_ws("\n", *parts).alias("text"),
                        F.array(*[F.octet_length(p).cast("bigint") + 1 for p in parts]).alias("field_bytes"))
    kind = pa.struct([("field", pa.string()), ("line", pa.int32()), ("tokens", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoder(ranks.value)
        names = np.array(fields, dtype=object)
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                totals, counts, field_of, line_of, offsets = [], [], [], [], [0]
                field_bytes = rows.column("field_bytes").flatten().to_numpy().reshape(len(rows), -1)
                for i, text in enumerate(rows.column("text").to_pylist()):
                    own = data[texts[i]:texts[i + 1]]
                    begins = np.concatenate([[0], np.cumsum(field_bytes[i])[:-1]])
                    sections = np.union1d(np.flatnonzero(own == 10) + 1, begins)
                    sections = sections[(sections < max(len(own), 1)) | np.isin(sections, begins)]
                    tokens = _encode(encoding, text)
                    field = np.searchsorted(begins, sections, side="right") - 1
                    totals.append(len(tokens))
                    counts.append(attribute_tokens(lengths[tokens], sections, rule))
                    field_of.append(field)
                    line_of.append(np.arange(len(sections)) - np.searchsorted(sections, begins)[field])
                    offsets.append(offsets[-1] + len(sections))
                join = lambda x: np.concatenate(x).astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [pa.array(names[join(field_of)], pa.string()), pa.array(join(line_of)), pa.array(join(counts))], fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)],
                    names=["doc_id", "n_tokens", "sections"])

    return whole.mapInArrow(run, "doc_id bigint, n_tokens bigint, sections array<struct<field: string, line: int, tokens: int>>")
