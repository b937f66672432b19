"""Mixing sources to target weights under a cap on repetition.

Targets come from capped water-filling: every source gets its share of the
mix by weight, sources above ``max_epochs`` times their size are clamped there,
and what they cannot take is dealt again by weight to the others until none is
above its cap.  Documents are then repeated whole as often as every document
of the source can be, and a seeded order decides which get one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.operators.ranking import total_order_positions
from logloom.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SLICES = 1 << 18  # pieces of the seeded order; only the piece at the cut is ordered row by row


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (weight, source_size): shares of ``total`` by
    weight, none above ``max_epochs * source_size``.

    If ``total`` exceeds what all caps allow, every source is at its cap.
    """
    cap, level = F.col("source_size") * F.lit(float(max_epochs)), 0.0
    clamped = -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        free = sources.agg(F.count(F.when(full, 1)).alias("clamped"), F.sum(F.when(full, cap)).alias("used"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if free["clamped"] == clamped or not free["weight"]:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        clamped = free["clamped"]
        level = max(level, (total - (free["used"] or 0.0)) / free["weight"])


def _decided(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int,
             id_col: str, text_col: str, source_col: str, keep: list[Column], ties: list[str]) -> DataFrame:
    """Add to the ``keep`` columns of each row: doc_id, source, size, source_size,
    target, ``repeats`` of the whole text and the words ``more`` of one last copy.
    Rows of equal doc_id and size are ordered by ``ties``, names in ``keep``."""
    sized = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), *keep,
    ).withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed)))
    rows, sized = sized, materialize(sized.select("doc_id", "source", "size", "draw"), "mix_sizes")
    if not keep:
        rows = sized
    sums = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sources")
    ordered = total_order_positions(sums, [F.col("source").asc_nulls_last()], "position")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = materialize(ordered.withColumn("weight", weight), "mix_weights")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    targets = materialize(
        water_fill(weighted, total * share, max_epochs)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("extra", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("bigint"))
        .select("source", "source_size", "target", "repeats", "extra"), "mix_targets")

    piece = F.shiftrightunsigned("draw", 64 - SLICES.bit_length() + 1)
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (sized.groupBy("source", piece.alias("piece")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .join(targets.select(F.col("source").alias("own"), "extra"), F.col("source").eqNullSafe(F.col("own")))
              .where("before < extra AND before + words >= extra")
              .select(F.col("source").alias("cut_source"), F.col("piece").alias("cut"), F.col("extra") - F.col("before")))
    cuts = materialize(pieces.toDF("cut_source", "cut", "left"), "mix_cuts")
    placed = (rows.withColumn("piece", piece)
              .join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
              .join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left"))
    at_cut = F.col("piece") == F.col("cut")
    running = Window.partitionBy("source").orderBy("draw", "doc_id", "size", *ties).rowsBetween(Window.unboundedPreceding, -1)
    partly = placed.where(at_cut).withColumn("gap", F.col("left") - F.coalesce(F.sum("size").over(running), F.lit(0))) \
        .withColumn("more", F.greatest(F.lit(0), F.least("size", "gap"))).drop("gap")
    whole = placed.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "more", F.when(F.col("piece") < F.coalesce("cut", F.lit(SLICES)), F.least("size", "extra")).otherwise(F.lit(0)))
    return whole.unionByName(partly)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``weights`` repeat over the sources in code point order, a null source
    last.  The mix holds ``share`` times the words of all documents.  Returns
    one row per input row: (doc_id, source, size, source_size, target, taken),
    where ``taken`` counts repeated words.  A document is taken
    ``floor(target / source_size)`` times or once more; at the cut between the
    two, one document is repeated in part, so a source's words meet its target
    to within one word per repeated row.  The same seed gives the same mix.

    Null and empty texts have size 0 and add nothing; a source without words
    has target 0.  Other columns are ignored.
    """
    return _decided(docs, weights, share, max_epochs, seed, id_col, text_col, source_col, [], []).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + F.col("more")).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
                    seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix that ``mix_sources`` decides on, as documents.

    Each document has one row per time it is taken, numbered from 1 in
    ``copy``; the last copy of a document taken in part ends after the words
    taken.  All columns are kept.  ``size`` and ``taken``, added with ``copy``
    in place of columns of those names, count the words of the whole document
    and those taken of it in all copies.  Documents of which nothing is taken
    are left out.
    """
    names = [c for c in docs.columns if c not in ("size", "taken", "copy")]
    held = [F.col(f"`{c}`").alias(f"held_{i}") for i, c in enumerate(names)]
    text_name = f"held_{names.index(text_col)}"
    text = F.col(text_name)
    decided = _decided(docs, weights, share, max_epochs, seed, id_col, text_col, source_col, held, [text_name])
    copies = (decided.withColumn("taken", (F.col("repeats") * F.col("size") + F.col("more")).cast("bigint")).where("taken > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("repeats") + F.when(F.col("more") > 0, 1).otherwise(0)).cast("int")))))
    cut = (F.col("copy") > F.col("repeats")) & (F.col("more") < F.col("size"))
    begin = F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), F.col("more").cast("int")), "")
    return copies.select(*[(F.when(cut, begin).otherwise(text) if c == text_col else F.col(f"held_{i}")).alias(c)
                           for i, c in enumerate(names)], "size", "taken", "copy")
