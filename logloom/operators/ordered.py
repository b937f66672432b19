"""Rows in time order, without ever gathering one key's rows in a single task.

A busy key may hold a large share of all rows.  So time is cut into slots: rows
are put in order within (key, slot), and what one slot hands on to the next is
worked out from one small row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward(df: DataFrame, key: str, at: str, columns: list[str], slot: int, next_at: str | None = None) -> DataFrame:
    """Replace each of ``columns`` by its last value that is not null at or
    before the row, among rows of the same ``key`` in order of ``at``.

    ``at`` is an integer that no two rows of a key share, and a window holds at
    most the rows of ``slot`` units of it.  ``next_at``, if named, is added with
    ``at`` of the key's next row, null for its last.
    """
    slotted = df.withColumn("_slot", F.floor(F.col(at) / slot))
    ends = slotted.groupBy(key, "_slot").agg(
        F.min(at).alias("_first"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(at))).alias(f"_end_{c}") for c in columns])
    slots = Window.partitionBy(key).orderBy("_slot")
    earlier = slots.rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(key, "_slot", F.lead("_first").over(slots).alias("_next"),
                            *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_old_{c}") for c in columns])
    rows = Window.partitionBy(key, "_slot").orderBy(at)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in df.columns if c not in columns]
    return slotted.join(handed_on, [key, "_slot"]).select(
        *others, *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_old_{c}")).alias(c) for c in columns],
        *([F.coalesce(F.lead(at).over(rows), F.col("_next")).alias(next_at)] if next_at else []))


def exact_percentiles(counts: DataFrame, group: str, value: str, count: str, percents: dict[str, int]) -> DataFrame:
    """For each group, the smallest value that at least so many percent of its
    rows don't exceed, from the number of rows per value.

    ``percents`` names the result columns.  Values (integers) are first added
    up in ranges, at most some ten thousand a group; only the range that holds
    the answer is then put in order value by value.
    """
    size = F.col(value).cast("double")
    ranges = counts.withColumn("_range", F.signum(size) * F.floor(F.log2(F.abs(size) + 1) * 256))
    summed = ranges.groupBy(group, "_range").agg(F.sum(count).alias("_n"))
    in_order = Window.partitionBy(group).orderBy("_range")
    up_to = summed.select(group, "_range", "_n", F.sum("_n").over(in_order).alias("_up_to"),
                          F.sum("_n").over(Window.partitionBy(group)).alias("_all"))
    wanted = up_to.withColumn("_percent", F.explode(F.array(*[F.lit(p) for p in sorted(set(percents.values()))])))
    needed = F.col("_percent") * F.col("_all")
    before = F.col("_up_to") - F.col("_n")
    hit = wanted.where((F.col("_up_to") * 100 >= needed) & (before * 100 < needed)).select(group, "_range", "_percent", "_all", before.alias("_before"))
    inside = Window.partitionBy(group, "_percent").orderBy(value)
    found = (ranges.join(hit, [group, "_range"])
             .withColumn("_reached", F.col("_before") + F.sum(count).over(inside)).where(F.col("_reached") * 100 >= needed))
    return found.groupBy(group).agg(*[F.min(F.when(F.col("_percent") == p, F.col(value))).alias(name) for name, p in percents.items()])
