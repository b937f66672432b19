"""Groups of documents whose sets of word shingles are nearly equal.

The join is exact for its threshold and never pairs up a whole group:

1. Every text becomes its sorted set of shingle hashes.  Documents with equal
   sets form one class, which costs one row from there on.
2. A set links with another only if that one holds nearly all of its shingles.
   The shingles with the lowest hashes are counted over all sets, and a set
   with too many that no other set holds is alone.  In most corpora that
   settles most texts, also those that quote passages of others.
3. Index lists by position, for the other sets: the range of hash values is cut into more parts
   than two linked sets can have differing shingles, so linked sets agree on
   all shingles of some part.  A list holds the sets that agree on one part.
   Passages that unrelated documents share are spread over all parts and fill
   few, but in a large corpus those few still chain many documents together.
   So sets of similar size that lists connect are compared by sketches, whose
   distance is never more than the number of shingles in which two sets differ.
   Sets connected by pairs near enough are a family.
4. Within a family, members are sorted by size and an inverted index gives the
   overlap of one set with all others.  A set that is highly similar to the
   last one indexed derives its overlaps from that one's, touching only the
   lists of the shingles in which the two differ.  Lists are in the order of
   the members' positions, so the blocks before a set and those of members too
   large to link are skipped unread.  Only links that connect something
   new are kept.  Large families are cut into blocks, and tasks take pairs of
   blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.bit_filter import filter_bits, maybe_in
from logloom.llm.wordspans import find_words, mix, text_pieces, window_hashes, word_hashes
from logloom.operators.components import connected_components
from logloom.session import materialize, temporary_table

CLASS_RATIO = 1.25  # sizes of the largest and smallest sets that share index lists
# Parts beyond the fewest that linked sets must agree on, at least and per shingle of the
# largest set.  With as many spare parts as empty ones, no list of empty parts is needed.
SPARE_PARTS, SPARE_SHARE = 2, 0.02
CUTS = 4  # ways to cut a set into parts that are tried before lists of empty parts are used
BLOCK_SHINGLES = 2_000_000  # shingles of one block of a family
BLOCK_SETS = 2_000
BLOCK_SKETCHES = 4_000
SKETCH_BITS = 1024  # of the smallest sets
# Share of all shingles that are counted over all sets: a part, and a multiple of the share that linked sets may lack.
PROBE_SHARE, PROBE_FACTOR = 0.05, 1.5

_STAMP = np.uint64(0x8CB92BA72F3D8DD7)


def shingle_sets(data: np.ndarray, texts: np.ndarray, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text with fewer
    words than a shingle has one shingle of all its words; one without words
    has none."""
    words = find_words(data, texts)
    hashes = word_hashes(words, lower_ascii=True)
    windows = window_hashes(hashes, shingle_words)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= shingle_words:
            yield np.unique(windows[begin:end - shingle_words + 1])
        elif end > begin:
            yield window_hashes(hashes[begin:end], int(end - begin)) ^ np.uint64(end - begin)
        else:
            yield np.empty(0, np.uint64)


def _size_limits(percent: int, longest: int) -> list[int]:
    """Upper set sizes of the size classes, up to the class of ``longest``."""
    limits = [2]
    while limits[-1] < longest:
        limits.append(int(limits[-1] * max(CLASS_RATIO, 101 / percent)) + 1)
    return limits


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the index lists that a sorted shingle set belongs to.

    Two sets of sizes a <= b that link differ in at most
    (a + b) * (100 - percent) / (100 + percent) shingles.  A set joins the
    lists of its own size class and of the class of the smallest set that it
    can link to.

    Agreeing parts are no help where they are empty.  A set with more empty
    parts than spare ones is cut once more, by other hashes.  Of two linked
    sets, the one that needs fewer cuts has a filled part in common with the
    other in its last cut.
    """
    size, keys = len(shingles), []
    limits = _size_limits(percent, size)
    smallest = -(-size * percent // 100)
    for level in {int(np.searchsorted(limits, size)), int(np.searchsorted(limits, smallest))}:
        most_differing = limits[level] * (100 - percent) // percent
        if not most_differing:
            continue  # only equal sets link, and those are one class already
        spare = max(SPARE_PARTS, int(limits[level] * SPARE_SHARE))
        parts = most_differing + 1 + spare
        own = shingles
        for cut in range(CUTS):
            if cut:
                own = np.sort(mix(shingles ^ np.uint64(cut)))
            part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            begins = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            place = part[begins] + np.uint64((level << 40) + (cut << 56))
            keys.append(mix(np.add.reduceat(mix(own ^ _STAMP), begins) ^ mix(place)))
            if parts - len(begins) <= spare:
                break
        else:  # so few shingles that the agreeing parts may all be empty, however they are cut
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[begins])
            keys.append(mix(mix(empty + np.uint64(level << 40)) ^ _STAMP))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return _signed(np.array([np.add.reduce(mix(s + _STAMP)) + np.uint64(len(s)) for s in sets], dtype=np.uint64))


def _list_arrays(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(_signed(np.concatenate(values or [np.empty(0, np.uint64)]))))


def sketch(shingles: np.ndarray) -> bytes:
    """Whether each remainder of the hashes has an odd number of shingles, for
    a power of two that grows with the set."""
    bits = SKETCH_BITS
    while bits < 2 * len(shingles):
        bits *= 2
    return np.packbits(np.bincount(shingles & np.uint64(bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def _folded(words: np.ndarray, width: int) -> np.ndarray:
    """The shorter sketch that the same set would have."""
    while len(words) > width:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def _summaries(shingle_words: int, percent: int):
    # The same range of hashes for every set, wide enough to find more shingles of its own than a linked set can have.
    probed = np.uint64(min(PROBE_SHARE + PROBE_FACTOR * (100 - percent) / 100, 0.999) * 2**64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's set, and once for each set its probes: the shingles in the
        probed range, and how many of them other sets must hold if it links."""
        seen: set[int] = set()
        for batch in batches:
            for rows, data, texts in text_pieces(batch):
                sets = list(shingle_sets(data, texts, shingle_words))
                ids, probes, needed = _set_ids(sets), [], []
                for set_id, shingles in zip(ids.tolist(), sets):
                    fresh = len(shingles) and set_id not in seen
                    seen.add(set_id)
                    probes.append(shingles[:np.searchsorted(shingles, probed)] if fresh else np.empty(0, np.uint64))
                    needed.append(len(probes[-1]) - len(shingles) * (100 - percent) // 100 if fresh else None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids), pa.array(needed, pa.int64()), _list_arrays(probes)],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "needed", "lists"])
    return run


def _index_lists(bits: np.ndarray, shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _member_sets(bits, shingle_words)(batches):
            values, offsets = sets.column("shingles").flatten().to_numpy().view(np.uint64), sets.column("shingles").offsets.to_numpy()
            shingles = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [sets.column("set_id"), pa.array([sketch(s) for s in shingles], pa.binary()),
                 _list_arrays([part_signatures(s, percent) for s in shingles])], names=["set_id", "sketch", "lists"])
    return run


def _entries_in(bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """An entry for each set and list, for lists that may be marked in ``bits``."""
        for batch in batches:
            lists = batch.column("lists")
            values = lists.flatten()
            wanted = np.flatnonzero(maybe_in(bits, values.to_numpy().view(np.uint64)))
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))[wanted]
            yield pa.RecordBatch.from_arrays([batch.column("set_id").take(pa.array(owner)), values.take(pa.array(wanted))], names=["set_id", "list"])
    return run


def _member_sets(bits: np.ndarray, shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            wanted = maybe_in(bits, batch.column("text_key").to_numpy().view(np.uint64))
            for rows, data, texts in text_pieces(batch.filter(pa.array(wanted))):
                sets = list(shingle_sets(data, texts, shingle_words))
                ids = _set_ids(sets)
                fresh = [i for i, set_id in enumerate(ids.tolist()) if not (set_id in seen or seen.add(set_id))]
                yield pa.RecordBatch.from_arrays([pa.array(ids[fresh]), _list_arrays([sets[i] for i in fresh])],
                                                 names=["set_id", "shingles"])
    return run


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that link and together connect every
    group of linked sets: at most one pair fewer than there are sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # One list after the other, each in the order of the sets' positions.
    index = np.sort(codes * len(order) + np.repeat(np.arange(len(order)), sizes))
    holders = index % len(order)

    def holding(tokens: np.ndarray, begin: int, end: int) -> np.ndarray:
        """How many of the tokens each set from position ``begin`` to before
        ``end`` holds.  The rest of each list is skipped."""
        if begin >= end or not len(tokens):
            return np.zeros(max(end - begin, 0), dtype=np.int64)
        heads, tails = np.searchsorted(index, [tokens * len(order) + begin, tokens * len(order) + end])
        lengths = tails - heads
        at = np.arange(lengths.sum()) + np.repeat(heads - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(holders[at] - begin, minlength=end - begin)

    group, links = np.arange(len(order)), []
    largest = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    base, base_overlaps = 0, np.empty(0, dtype=np.int64)  # overlaps of the base with the sets after it that can link to it
    for i in range(len(order)):
        own = codes[ends[i]:ends[i + 1]]
        if base < i < largest[base] and sizes[i] + sizes[base] - 2 * base_overlaps[i - base - 1] < sizes[i] // 4:
            other = codes[ends[base]:ends[base + 1]]
            known = largest[base]
            overlaps = np.concatenate([
                base_overlaps[i - base:] + holding(np.setdiff1d(own, other, assume_unique=True), i + 1, known)
                - holding(np.setdiff1d(other, own, assume_unique=True), i + 1, known),
                holding(own, known, largest[i])])
        else:
            overlaps = base_overlaps = holding(own, i + 1, largest[i])
            base = i
        block = slice(i + 1, largest[i])
        linked = 100 * overlaps >= percent * (sizes[i] + sizes[block] - overlaps)
        for j in np.flatnonzero(linked & (group[block] != group[i])) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def near_sketches(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets which may link, by their sizes
    and their sketches (as 64-bit words)."""
    order = np.argsort(sizes, kind="stable")
    sizes, widths = sizes[order], np.array([len(sketches[i]) for i in order])
    largest = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    group, links = np.arange(len(order)), []
    for width in np.unique(widths):
        begin, end = np.searchsorted(widths, [width, width + 1])
        table = np.stack([_folded(sketches[i], width) for i in order[begin:largest[end - 1]]])
        for i in range(begin, end):
            block = slice(i + 1, largest[i])
            apart = np.bitwise_count(table[i + 1 - begin:largest[i] - begin] ^ table[i - begin]).sum(1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[block] + sizes[i])
            for j in np.flatnonzero(near & (group[block] != group[i])) + i + 1:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((int(order[i]), int(order[j])))
    return links


def _sketch_links(percent: int):
    def run(members: pa.Table) -> pa.Table:
        ids = members.column("set_id").to_numpy()
        words = [np.frombuffer(s, dtype=np.uint64) for s in members.column("sketch").to_pylist()]
        pairs = np.array(near_sketches(members.column("size").to_numpy(), words, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return run


def _in_block_pairs(members: DataFrame, blocks: Column, keys: tuple[str, ...] = ("family",)) -> DataFrame:
    """Deal each family's members to ``blocks`` blocks, and repeat each for
    every pair (low, high) of blocks that its own is in."""
    sizes = members.groupBy(*keys).agg(blocks.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(sizes, [*keys]).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _sets_to_compare(probed: DataFrame, summaries: DataFrame) -> DataFrame:
    """The sets (set_id, text_key, size) of which other sets hold enough
    shingles for a link, with the key of one text each."""
    shared = materialize(_shared_lists(probed).select("list"), "shared_shingles")
    entries = probed.select("set_id", "lists").mapInArrow(_entries_in(filter_bits(shared, "list")), "set_id bigint, list bigint")
    held = entries.join(shared, "list").groupBy("set_id").agg(F.count("*").alias("held"))
    # A set read by several tasks has its probes and what it needs as often.
    sets = summaries.where("needed IS NOT NULL").groupBy("set_id").agg(
        F.sum("needed").alias("needed"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"))
    return materialize(sets.join(held, "set_id", "left").where("needed <= coalesce(held, 0)").select("set_id", "text_key", "size"), "met_sets")


def _shared_lists(listed: DataFrame) -> DataFrame:
    """The lists that hold several sets, each with one of these."""
    return (listed.select("set_id", F.explode("lists").alias("list")).groupBy("list")
            .agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a != last").select("list", "a"))


def _family_links(percent: int):
    def run(members: pa.Table) -> pa.Table:
        ids = members.column("set_id").to_numpy()
        lists = members.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        links = connecting_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3, percent: int = 90, text_keys: bool = False) -> DataFrame:
    """Group documents by near-equal text.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z.  Two documents link when their sets of distinct shingles have at
    least ``percent`` of their union in common.  Returns one row per input row:
    (doc_id, n_shingles, component_id), where component_id is the smallest
    doc_id that links lead to, its own included.

    A null or wordless text has no shingles and links with nothing.  Rows that
    repeat a doc_id stay separate rows.  A null doc_id is never a component_id
    unless the whole group has none.  With ``text_keys``, the ``xxhash64`` of
    each row's text is added as text_key.  An empty table gives an empty table;
    other columns are ignored.

    The result is exact for every ``percent``.  Below about 85, passages that
    many documents share chain those through index lists, and sketches of all
    pairs in such a chain are compared.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
    read = texts.mapInArrow(
        _summaries(shingle_words, percent),
        "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, needed bigint, lists array<bigint>")
    with temporary_table(read, "shingle_probes") as probed:
        summaries = materialize(probed.drop("lists"), "shingle_sets")
        met = _sets_to_compare(probed, summaries)
    read = texts.select("text", "text_key").mapInArrow(
        _index_lists(filter_bits(met, "text_key"), shingle_words, percent), "set_id bigint, sketch binary, lists array<bigint>")
    with temporary_table(read, "shingle_lists") as listed:
        shared = materialize(_shared_lists(listed), "shared_lists")
        # Most lists hold one set; their entries are dropped before the join.
        entries = listed.select("set_id", "lists").mapInArrow(_entries_in(filter_bits(shared, "list")), "set_id bigint, list bigint")
        near = materialize(entries.join(shared, "list").select("a", F.col("set_id").alias("b")).where("a != b").distinct(), "near_sets")
        chained = connected_components(near, "listed_sets").select(F.col("node").alias("set_id"), F.col("root").alias("family"))
        sketches = listed.groupBy("set_id").agg(F.first("sketch").alias("sketch"))
        candidates = materialize(met.join(chained, "set_id").join(sketches, "set_id"), "listed_sets")
    # Sizes of linked sets are at most one level apart; a level meets itself and the next.
    level = F.floor(F.log("size") / math.log(101 / percent)).cast("int")
    levels = candidates.select("set_id", "family", "size", "sketch", F.explode(F.array(level - 1, level)).alias("level"))
    near = (_in_block_pairs(levels, F.ceil(F.count("*") / BLOCK_SKETCHES), ("family", "level"))
            .groupBy("family", "level", "low", "high").applyInArrow(_sketch_links(percent), "a bigint, b bigint"))
    families = connected_components(near, "set_families").select(F.col("node").alias("set_id"), F.col("root").alias("family"))

    members = materialize(candidates.select("set_id", "text_key", "size").join(families, "set_id"), "set_members")
    placed = _in_block_pairs(members, F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS))).select(
        "set_id", "family", "low", "high")
    sets = texts.select("text", "text_key").mapInArrow(
        _member_sets(filter_bits(members, "text_key"), shingle_words), "set_id bigint, shingles array<bigint>")
    links = (sets.dropDuplicates(["set_id"]).join(placed, "set_id").groupBy("family", "low", "high")
             .applyInArrow(_family_links(percent), "a bigint, b bigint"))

    groups = connected_components(links, "linked_sets").select(F.col("node").alias("set_id"), "root")
    classes = summaries.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(groups, "set_id", "left")
    roots = classes.where("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("root_id"))
    named = classes.join(roots, "root", "left").select("set_id", F.coalesce("root_id", "first_id").alias("first_id"))
    return summaries.join(named, "set_id").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
        *["text_key"] * text_keys)
