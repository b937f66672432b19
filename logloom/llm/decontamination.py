"""Finding short test items inside long documents.

Jaccard similarity says nothing about a short item in a long document, so the
search asks for containment: the share of an item's word shingles that a
document holds.  Items are partitioned by size, and each partition has its own
number of minimum hashes.  An item of at most n shingles of which a share t
must be present can miss at most (1 - t) * n of them, so one more minimum hash
than that is always met: no leaked item is overlooked.  Candidates are then
verified by comparing the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.session import materialize


def text_words(text: Column | str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_words(rows: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """Add ``words``, as the output of a generator: the optimizer may copy a
    plain expression into every step of the loop over shingles."""
    return rows.select(*keep, F.explode(F.array(text_words(text_col))).alias("words"))


def _per_shingle(words: str, sizes: list[int], build) -> Column:
    """``build`` applied to the words of each run of words of a column that has one of the ``sizes``."""
    def runs(size: int) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - size)
        return F.when(F.size(words) >= size, F.transform(
            places, lambda i: build(*[F.get(F.col(words), i + k) for k in range(size)])))

    return runs(sizes[0]) if len(sizes) == 1 else F.flatten(F.array_compact(F.array(*[runs(size) for size in sizes])))


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``containment`` of an item's distinct
    shingles of ``shingle_words`` words, case and punctuation aside.

    Returns one row per document row and item found: (doc_id, text_key,
    item_id, item_shingles, found_shingles, share), with ``text_key`` the
    ``xxhash64`` of the document's text.

    An item of fewer words is one shingle of its own length, so its words have
    to follow each other in the document.  Null and wordless texts match
    nothing.  Repeated document or item rows are reported once.  A null doc_id
    or item_id is reported as null.  Other columns are ignored.
    """
    least = F.ceil(F.col("item_shingles") * F.lit(containment))
    listed = materialize(
        # An id within a struct joins where it is null, too.
        _with_words(items.select(F.struct(F.col(item_col).alias("id")).alias("item_id"), F.col(item_text_col).alias("text")), "text", "item_id")
        .where("size(words) > 0")
        .select("item_id", F.least(F.size("words"), F.lit(shingle_words)).alias("shingle_size"), F.when(
            F.size("words") >= shingle_words, F.array_distinct(_per_shingle("words", [shingle_words], lambda *w: F.concat_ws(" ", *w))))
            .otherwise(F.array(F.concat_ws(" ", "words"))).alias("shingles"))
        .distinct().withColumn("item_shingles", F.size("shingles")), "test_items")
    sizes = sorted(r[0] for r in listed.select("shingle_size").distinct().collect()) or [shingle_words]

    partition_size = F.pow(F.lit(2), F.ceil(F.log2("item_shingles")))
    hashes_needed = F.floor(partition_size * F.lit(1 - containment) + F.lit(1e-9)) + 1
    by_hash = Window.partitionBy("item_id", "shingles").orderBy("hash")
    probes = materialize(
        listed.select("item_id", "shingles", "item_shingles", F.explode("shingles").alias("shingle"))
        .withColumn("hash", F.xxhash64(*[F.get(F.split("shingle", " "), F.lit(k)) for k in range(shingle_words)]))  # skips the nulls of short ones
        .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= hashes_needed)
        .select("hash", "item_id").distinct(), "test_item_hashes")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    hashed = (_with_words(keyed, "text", "doc_id", "text_key")
              .select("doc_id", "text_key", _per_shingle("words", sizes, F.xxhash64).alias("hashes"))
              .select("doc_id", "text_key", F.explode("hashes").alias("hash")))
    candidates = materialize(
        hashed.join(probes, "hash").select("doc_id", "text_key", "item_id").distinct(), "test_item_candidates")

    wanted = candidates.select(F.col("text_key").alias("wanted_key")).distinct()
    held = keyed.join(wanted, F.col("text_key") == F.col("wanted_key"), "left_semi").dropDuplicates(["text_key"])
    found_texts = (_with_words(held, "text", "text_key")
                   .select("text_key", F.array_distinct(_per_shingle("words", sizes, lambda *w: F.concat_ws(" ", *w)))
                           .alias("doc_shingles")))
    verified = (candidates.select("text_key", "item_id").distinct().join(found_texts, "text_key").join(listed, "item_id")
                .withColumn("found_shingles", F.size(F.array_intersect("shingles", "doc_shingles")))
                .where(F.col("found_shingles") >= least)
                .groupBy("text_key", "item_id").agg(F.max_by(F.struct("item_shingles", "found_shingles"),
                                                            F.col("found_shingles") / F.col("item_shingles")).alias("best"))
                .select("text_key", "item_id", "best.*"))
    return (candidates.join(verified, ["text_key", "item_id"])
            .withColumn("share", F.col("found_shingles") / F.col("item_shingles"))
            .select("doc_id", "text_key", F.col("item_id.id").alias("item_id"), "item_shingles", "found_shingles", "share"))
