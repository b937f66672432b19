"""Partition layout: spreading, merging and tagging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PID = "pid"


def spread_rows(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions, rows dealt round-robin (a full shuffle)."""
    return df.repartition(n)


def merge_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, without a shuffle; rows
    that shared a partition still do, and the count never grows."""
    return df.coalesce(n)


def tag_partition(df: DataFrame, out: str = PID) -> DataFrame:
    """Every row with the index of the partition holding it."""
    return df.withColumn(out, F.spark_partition_id())
