"""Ranking: top rows per group, global top-k and total orders.

Top-N per group filters a ``row_number`` against a literal, which Spark plans
as a ``WindowGroupLimit`` on both sides of the shuffle, so each task keeps only
N rows per group before anything moves.  A global top-k is ``orderBy().limit()``
(``TakeOrderedAndProject``): every partition keeps its k best, with no total
sort.  Ties are always broken by extra columns so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import materialize


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` never sorts the whole table; the rank window
    then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_group_total(df: DataFrame, group: list[str], measure: str, out: str) -> DataFrame:
    """Attach the sum of ``measure`` over each group to every detail row."""
    return df.withColumn(out, F.sum(measure).over(Window.partitionBy(*group)))


def positions_within_groups(df: DataFrame, group: list[str], order: list[Column],
                            pos_col: str = "pos") -> DataFrame:
    """Number the rows of each group 1..n by ``order`` (a total order within
    the group) without gathering a group in one task.

    The table is range-partitioned and sorted by (group, order), so a group
    larger than a task spans several partitions.  Each partition counts its
    rows per group; a running sum of those counts over the partitions of a
    group gives each piece its offset, and a row's position is the offset plus
    its place inside the piece.  Only one small row per (partition, group)
    piece is aggregated.  With no group this is a total order of the table.

    The sorted rows, with their partition and place recorded as columns, are
    written once to the shared checkpoint folder before they are read twice:
    a second evaluation could sample other range bounds, and a lost executor
    must not change which partition a row sits in.
    """
    keys = [F.col(g) for g in group]
    sorted_df = df.orderBy(*keys, *order)
    tagged = materialize(sorted_df
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_in", F.monotonically_increasing_id()), "sorted_positions")
    # monotonically_increasing_id counts rows within a partition in its lower
    # bits, so subtracting a piece's first id gives the place inside the piece.
    pieces = (tagged.groupBy("_pid", *group)
              .agg(F.min("_in").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col("_pid").alias("_p"),
                             "_first", "_offset")
    condition = F.col("_pid") == F.col("_p")
    for g in group:
        condition = condition & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    side = F.broadcast(offsets) if not group else offsets
    out = (tagged.join(side, condition)
           .withColumn(pos_col, (F.col("_offset") + F.col("_in") - F.col("_first") + 1).cast("bigint")))
    return out.drop("_pid", "_in", "_p", "_first", "_offset", *[f"_g_{g}" for g in group])


def total_order_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Number every row 1..n in a total order without a single-task window:
    a range-partitioned sort plus per-partition offsets (one small row per
    partition, broadcast back)."""
    return positions_within_groups(df, [], order, pos_col)
