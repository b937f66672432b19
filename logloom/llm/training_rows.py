"""A bounded sample of labelled texts to fit a model on."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``.  A null id is in fold 0."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int, usable: Column) -> DataFrame:
    """Up to ``rows_per_class`` texts of label 0 and as many of label 1, as
    (text, label), chosen by a hash of doc_id among the ``usable`` ones.

    Rows without a doc_id, text or label are left out; of repeated labels of a
    document the largest counts.
    """
    known = (labels.select(F.col("doc_id"), F.col(label_col).cast("int").alias("label")).where(usable & F.col("label").isin(0, 1))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.union(part)
    # at most 2 * rows_per_class short rows are broadcast
    return (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).select("text", "label"))


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """The model that ``fit`` makes of a bounded sample, fitted in one task."""
    schema = pa.schema([("text", pa.string()), ("label", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(pa.Table.from_batches([b.cast(schema) for b in batches], schema))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(schema.empty_table())
