"""Joins, set operations, de-duplication and sampling on DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ranking import total_order_positions

# --------------------------------------------------------------------------
# filters


def allow_list_filter(df: DataFrame, allowed: dict[str, list], spark=None,
                      inline_limit: int = 1000) -> DataFrame:
    """Keep rows whose every listed field equals one of its allowed values.

    An empty list keeps nothing; an empty map keeps everything.  Short lists
    become ``IN`` predicates that Parquet can push down; longer ones become a
    semi join with a table of the values, which Spark broadcasts if it is small.
    """
    out = df
    for field, values in allowed.items():
        values = list(values)
        if not values:
            return out.limit(0)
        if len(values) <= inline_limit or spark is None:
            out = out.filter(F.col(field).isin(values))
        else:
            keep = spark.createDataFrame([(v,) for v in values], [field]).distinct()
            out = out.join(keep, field, "left_semi")
    return out.select(*df.columns)


def range_filter(df: DataFrame, column: str, low, high,
                 low_inclusive: bool = True, high_inclusive: bool = True) -> DataFrame:
    """Keep rows with ``low <= column <= high``; each bound can be exclusive."""
    c = F.col(column)
    lower = c >= low if low_inclusive else c > low
    upper = c <= high if high_inclusive else c < high
    return df.filter(lower & upper)


# --------------------------------------------------------------------------
# joins


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                value_cols: list[str], order: list[Column] | None = None) -> DataFrame:
    """Enrich each row from a lookup table without ever multiplying rows.

    The lookup is first reduced to one row per key (the first by ``order``
    when a key repeats; by the values themselves otherwise), then left-joined.
    Spark broadcasts the reduced lookup if its size allows.
    """
    order = order or [F.col(c) for c in value_cols]
    ranked = (lookup.select(F.col(right_key).alias("_lk"), *value_cols,
                            F.struct(*order).alias("_ord"))
              .groupBy("_lk")
              .agg(F.min_by(F.struct(*value_cols), F.col("_ord")).alias("_v"))
              .select("_lk", *[F.col("_v").getField(c).alias(c) for c in value_cols]))
    return df.join(ranked, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def anti_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``other`` (a null key never
    matches, so such rows are kept)."""
    keys = other.select(F.col(right_key).alias("_ak")).distinct()
    return df.join(keys, F.col(left_key) == F.col("_ak"), "left_anti")


def struct_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Inner join that keeps each side whole as a nested record ``_1``, ``_2``."""
    l = left.select(F.col(left_key).alias("_jk"), F.struct(*left_cols).alias("_1"))
    r = right.select(F.col(right_key).alias("_jk"), F.struct(*right_cols).alias("_2"))
    return l.join(r, "_jk", "inner").select("_1", "_2")


# --------------------------------------------------------------------------
# de-duplication and sampling


def first_per_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One whole row per key.

    With ``order`` the first row by that order wins (``min_by`` on a struct of
    the order columns, a mergeable aggregate, so hot keys are combined before
    the shuffle).  Without it an arbitrary row survives.
    """
    if order is None:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in others]))


def sample_with_replacement(df: DataFrame, fraction: float, seed: int,
                            id_col: str | None = None) -> DataFrame:
    """A seeded sample with replacement of about ``fraction`` of the rows.

    Without ``id_col`` this is Spark's Poisson sampler (same seed, input and
    partitioning give the same rows).  With ``id_col`` each row's number of
    copies is drawn from a Poisson distribution driven by a hash of its id and
    the seed, so the sample does not depend on partitioning at all.
    """
    if id_col is None:
        return df.sample(withReplacement=True, fraction=fraction, seed=seed)
    # Sums of Poisson draws are Poisson: a large fraction is the sum of several
    # draws of at most 10, each by its own hash and by the inverse distribution.
    draws = max(1, math.ceil(fraction / 10))
    p = math.exp(-fraction / draws)
    cdf = [p]
    while cdf[-1] < 1 - 1e-15 and p > 0:
        p = p * fraction / draws / len(cdf)
        cdf.append(cdf[-1] + p)
    chances = F.array(*[F.lit(c) for c in cdf])
    drawn = F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), lambda i: F.size(F.filter(
        chances, lambda c: c <= F.pmod(F.xxhash64(F.col(id_col), F.lit(seed), i), F.lit(1 << 53)) / F.lit(float(1 << 53)))))
    copies = F.aggregate(drawn, F.lit(0), lambda total, n: total + n)
    return (df.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies", "_c"))


def sample_exact(df: DataFrame, n_draws: int, seed: int, id_col: str,
                 with_replacement: bool = True) -> DataFrame:
    """Exactly ``n_draws`` rows (fewer only when the input has fewer rows and
    draws are without replacement), as ``draw`` 1..n.

    Rows are numbered once with a distributed sort.  With replacement, each
    draw takes the row at a hashed position; without, the rows are numbered by
    a hash of (id, seed) and the first ``n_draws`` are taken.  A larger number
    of draws starts with the same ones.
    """
    cols = list(df.columns)
    if not with_replacement:
        numbered = total_order_positions(df, [F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col)], "_pos")
        return numbered.where(F.col("_pos") <= n_draws).select(F.col("_pos").cast("int").alias("draw"), *cols)
    numbered = total_order_positions(df, [F.col(id_col)], "_pos")
    total = numbered.count()
    draws = (df.sparkSession.range(1, n_draws + 1).select(F.col("id").cast("int").alias("draw"))
             .withColumn("_pos", F.pmod(F.xxhash64(F.col("draw"), F.lit(seed)), F.lit(max(total, 1))) + 1))
    return draws.join(numbered, "_pos").select("draw", *cols)
