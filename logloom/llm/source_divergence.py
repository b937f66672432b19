"""How far the sources of each language differ in the terms they use.

Tasks count terms with Arrow's own functions and pass on one row per language,
source and term of a batch.  The merged counts are cut into shards by term; a
shard holds its terms' counts for all sources of a language as one matrix, and
sums its part of every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.wordspans import text_pieces
from logloom.session import materialize

NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES = 16 << 20
SHARD_CELLS = 2_000_000  # counts (terms times sources) of one shard


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    for batch in batches:
        for rows, _, _ in text_pieces(batch, piece_bytes=PIECE_BYTES):
            lists = pc.split_pattern_regex(pc.ascii_lower(rows.column("text").cast(pa.large_string())), NOT_LETTERS)
            terms = lists.flatten().dictionary_encode()
            groups = pc.struct_field(rows.column("groups"), "lang"), pc.struct_field(rows.column("groups"), "source")
            group = pa.table({"lang": groups[0], "source": groups[1], "row": np.arange(len(rows))})
            named = group.group_by(["lang", "source"], use_threads=False).aggregate([("row", "list")])
            owner = np.empty(len(rows), dtype=np.int32)
            members = named["row_list"].combine_chunks()
            owner[members.flatten().to_numpy()] = pc.list_parent_indices(members).to_numpy()
            in_documents = pa.table({"row": pc.list_parent_indices(lists), "term": terms.indices}).group_by(
                ["row", "term"], use_threads=False).aggregate([([], "count_all")])
            counts = pa.table({"group": owner[in_documents["row"].to_numpy()], "term": in_documents["term"],
                               "n": in_documents["count_all"]}).group_by(["group", "term"], use_threads=False).aggregate(
                [("n", "sum"), ([], "count_all")])
            out = pa.table({"lang": named["lang"].take(counts["group"]), "source": named["source"].take(counts["group"]),
                            "term": pa.chunked_array([terms.dictionary.cast(pa.string())]).take(counts["term"]),
                            "n": counts["n_sum"], "docs": counts["count_all"]})
            yield from out.filter(pc.greater(pc.binary_length(out["term"]), 0)).to_batches(max_chunksize=100_000)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (counts + 2) / totals), three digits at a time: the
    product itself would leave 64 bits on large corpora."""
    whole, rest = np.divmod(counts + 2, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_divergences(top_terms: int):
    def run(shard: pa.Table) -> pa.Table:
        """Rows without a term list the sources of the language; the others hold counts."""
        listed = pc.is_null(shard["term"])
        sources = shard.filter(listed).sort_by("source")
        counted = shard.filter(pc.invert(listed))
        terms = counted["term"].combine_chunks().dictionary_encode()
        names = terms.dictionary.take(pc.sort_indices(terms.dictionary))
        matrix = np.zeros((len(sources), len(names)), dtype=np.int64)
        matrix[pc.index_in(counted["source"], sources["source"].combine_chunks()).to_numpy(),
               pc.index_in(counted["term"], names).to_numpy()] = counted["n"].to_numpy()
        totals = sources["words"].to_numpy()
        smoothing = 2 * sources["kept_terms"].to_numpy()
        p = shares(matrix, (totals + smoothing)[:, None]) if len(names) else matrix
        q = shares(matrix.sum(0), totals.sum() + smoothing[:1]) if len(names) else matrix.sum(0)
        out = []
        for i in range(len(sources)):
            value = distances(p, p[i]).sum(1)
            others = np.flatnonzero(np.arange(len(sources)) != i)
            out.append(("pair", i, sources["source"].take(others), value[others]))
            own = np.flatnonzero((matrix[i] > 0) & (p[i] > q))
            value = distances(p[i, own], q[own])
            best = np.argsort(-value, kind="stable")[:top_terms]
            out.append(("term", i, pa.chunked_array([names.take(own[best])]), value[best]))
        sizes = [len(value) for *_, value in out]
        return pa.table({
            "lang": pa.array([shard["lang"][0].as_py()] * sum(sizes), pa.string()),
            "source": sources["source"].take(np.repeat([i for _, i, _, _ in out], sizes)).cast(pa.string()),
            "part": pa.array(np.repeat([part for part, *_ in out], sizes).tolist(), pa.string()),
            "item": pa.chunked_array([c.cast(pa.string()) for _, _, items, _ in out for c in items.chunks], pa.string()),
            "value": np.concatenate([value for *_, value in out])})
    return run


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language by their terms.

    Terms are runs of characters other than ASCII non-letters, A-Z read as a-z,
    and a language keeps those in at least ``least_documents`` of its documents.
    A source's share of a term is 1 + floor(10^9 * (count + 2) / (N + 2 * V)),
    with N its kept words and V the language's kept terms; the distance of two
    shares p and q is floor((p - q)^2 / (p + q)).

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has every
    other source of the language, with the sum of distances over all kept
    terms.  Part ``term`` has the ``top_terms`` terms that the source uses more
    than the language as a whole, by distance.  Ranks run from 1 by falling
    value, then by item.

    Null text, language and source count as empty text.  Repeated rows count
    each.  A source without kept terms still has its pairs, and a source alone
    in its language none.  An empty table gives an empty table; other columns are ignored.
    """
    lang, source, text = (F.make_valid_utf8(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))) for c in (lang_col, source_col, text_col))
    rows = docs.select(F.struct(lang.alias("lang"), source.alias("source")).alias("groups"), text.alias("text"))
    # Counts arrive merged by batch, so a common term has few rows per task and is merged in one shuffle.
    found = rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint").repartition("lang", "term")
    merged = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    kept = materialize(
        merged.withColumn("in_documents", F.sum("docs").over(term)).where(F.col("in_documents") >= least_documents)
        .withColumn("first", (F.row_number().over(term.orderBy("source")) == 1).cast("bigint"))
        .select("lang", "term", "source", "n", "first"), "kept_terms")

    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.sum("first").alias("first"))
    sources = (rows.select("groups.*").distinct().join(words, ["lang", "source"], "left").fillna(0)
               .withColumn("kept_terms", F.sum("first").over(Window.partitionBy("lang")))
               .withColumn("shards", F.ceil(F.greatest(F.lit(1), F.col("kept_terms") * F.count("*").over(Window.partitionBy("lang")))
                                            / SHARD_CELLS).cast("int")))
    sources = materialize(sources.drop("first"), "language_sources")
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    counts = kept.join(sources.select("lang", "shards").distinct(), "lang").select(
        "lang", shard.alias("shard"), "source", "term", "n", F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("kept_terms"))
    listed = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source",
                            F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"), "words", "kept_terms")
    parts = counts.unionByName(listed).groupBy("lang", "shard").applyInArrow(
        _shard_divergences(top_terms), "lang string, source string, part string, item string, value bigint")
    total = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return total.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
