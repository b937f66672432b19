"""Preparation of a raw text corpus for training, in stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables, and returns documents.  Between stages the
documents are written to the shared checkpoint folder and read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import decontamination, language_mix, mixing, similar_sets, surrogates
from logloom.llm.bit_filter import filter_bits, maybe_in
from logloom.llm.jobs import SOURCE_WEIGHTS, SURROGATE_KEY
from logloom.session import materialize
from logloom.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.5
COPY_SHINGLE_WORDS, COPY_PERCENT = 5, 80  # near copies have this share of their word shingles in common


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a text in a known language: those without
    letters, and those of which no language has half."""
    found = language_mix.with_language(docs, out="_language")
    return found.where((F.col("_language.lang") != language_mix.UNKNOWN) & (F.col("_language.share") >= MIN_LANGUAGE_SHARE)).drop("_language")


def _rows_marked(bits: np.ndarray, marked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows whose text may be marked in ``bits``, or the others."""
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(bits, batch.column("_text_key").to_numpy().view(np.uint64)) == marked))
    return run


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies,
    and one of the rows that repeat a document.  Rows are told apart by doc_id
    and text, so a text of its own stays under a repeated doc_id too.  Rows
    without a doc_id stay."""
    groups = materialize(similar_sets.similar_documents(
        docs, shingle_words=COPY_SHINGLE_WORDS, percent=COPY_PERCENT, text_keys=True).where("doc_id IS NOT NULL"), "copy_groups")
    surplus = materialize(groups.where("doc_id != component_id").select("doc_id", "text_key").distinct(), "surplus_copies")
    repeated = materialize(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))

    def same_row(own: DataFrame, rows: DataFrame) -> Column:
        return (own["doc_id"] == rows["doc_id"]) & (own["_text_key"] == rows["text_key"])

    # Only texts that may be surplus take part in the join, which can have to move them between tasks.
    bits = filter_bits(surplus, "text_key")
    others, doubtful = (keyed.mapInArrow(_rows_marked(bits, marked), keyed.schema) for marked in (False, True))
    kept = others.unionByName(doubtful.join(surplus, same_row(doubtful, surplus), "left_anti"))
    if not repeated.isEmpty():
        wordless = F.when(F.col("n_shingles") == 0, F.col("text_key"))  # such texts are in no group
        first = (groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").groupBy("doc_id", wordless)
                 .agg(F.min("text_key").alias("text_key")).select("doc_id", "text_key"))
        again = kept.join(first, same_row(kept, first), "left_semi").dropDuplicates(["doc_id", "_text_key"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(again)
    return kept.select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_items(docs, read_table(spark, folder, "benchmark"))
    leaked = materialize(leaks.select("text_key").distinct(), "leaked_texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_key"], "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return surrogates.with_surrogates(docs, SURROGATE_KEY, spans_col=None)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: every document as often as it is taken, the last copy
    cut where only a part is."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("test items", without_test_items),
    ("personal data", without_personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_{name}")
    return docs
