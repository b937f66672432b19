"""Reading the raw input tables.

Every input table lives as ``<folder>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one input table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))

