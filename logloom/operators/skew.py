"""Skew-safe aggregation and joins.

A single key (a crawler address, the word "the") can hold a large share of all
rows.  Plain hash partitioning would send all of it to one task.  These
operators spread such keys over several tasks with a *salt* computed from a
hash of a row identifier (never a random number, so a retried task makes the
same choice) and merge the pieces afterwards.  Results are always identical to
the unsalted computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import bucket

SALT = "_salt"


def salted_count(df: DataFrame, keys: list[str], salt_cols: list[str | Column],
                 salts: int = 16, out: str = "count") -> DataFrame:
    """Rows per key in two stages: per (key, salt), then per key.

    The first shuffle is on (key, salt), so a hot key is split over ``salts``
    tasks; the second moves at most ``salts`` partial counts per key.
    """
    salted = df.select(*keys, bucket(salts, *salt_cols).alias(SALT))
    partial = salted.groupBy(*keys, SALT).agg(F.count(F.lit(1)).alias("_part"))
    return partial.groupBy(*keys).agg(F.sum("_part").cast("bigint").alias(out))


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = 2_000_000,
             max_share: float = 0.001) -> DataFrame:
    """Keys holding more than ``rows_per_task`` rows *and* more than
    ``max_share`` of all rows, with the number of salts each needs.

    The share test bounds the result to at most ``1 / max_share`` keys, so it
    is always safe to broadcast.  The total is a scalar subquery, so nothing
    runs until the caller's plan does.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    # A null key never matches in an equi-join, so it is never worth salting.
    for k in keys:
        counts = counts.filter(F.col(k).isNotNull())
    floor = F.greatest(F.lit(rows_per_task).cast("double"), total * F.lit(max_share))
    return (counts.filter(F.col("_rows") > floor)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")))


def skew_join(big: DataFrame, small: DataFrame, keys: list[str],
              salt_cols: list[str | Column], rows_per_task: int = 2_000_000,
              max_share: float = 0.001, hot: DataFrame | None = None) -> DataFrame:
    """Inner equi-join where ``big`` may have a few very hot keys.

    Rows of a hot key on the big side get a salt from a hash of
    ``salt_cols``; the small side's rows for that key are copied once per salt.
    Other keys join as usual with salt 0.  Equal to ``big.join(small, keys)``.
    """
    hot = hot if hot is not None else hot_keys(big, keys, rows_per_task, max_share)
    hot_b = F.broadcast(hot)
    big_s = (big.join(hot_b, keys, "left")
             .withColumn(SALT, F.when(F.col("_salts").isNotNull(),
                                      F.pmod(F.xxhash64(*salt_cols), F.col("_salts")).cast("int"))
                         .otherwise(F.lit(0)))
             .drop("_salts"))
    small_s = (small.join(hot_b, keys, "left")
               .withColumn(SALT, F.explode(F.when(F.col("_salts").isNotNull(),
                                                  F.sequence(F.lit(0), F.col("_salts") - 1))
                                           .otherwise(F.array(F.lit(0)))))
               .drop("_salts"))
    return big_s.join(small_s, [*keys, SALT], "inner").drop(SALT)


def replicated_join(big: DataFrame, small: DataFrame, keys: list[str],
                    salt_cols: list[str | Column], salts: int = 8) -> DataFrame:
    """Salt every key: each big row gets one of ``salts`` salts, and every small
    row is copied ``salts`` times.  Simple and exact; use when the small side is
    cheap to copy and hot keys are not known."""
    big_s = big.withColumn(SALT, bucket(salts, *salt_cols))
    small_s = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return big_s.join(small_s, [*keys, SALT], "inner").drop(SALT)
