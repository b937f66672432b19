"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import materialize


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Map every node of ``edges`` (a, b; numbers or text) to one node of its
    component, as (node, root).

    Each round points every node at the neighbour (or itself) of lowest random
    rank and contracts the graph, so it shrinks by a constant share whatever
    its shape; a star, however large, is gone after two or three rounds.
    Loops, repeated and null edges are allowed and change nothing.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), f"{label}_edges")
    hooks: list[DataFrame] = []
    while not edges.isEmpty():
        def rank(name: str):
            return F.xxhash64(F.col(name), F.lit(len(hooks)))

        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b")).select(
            F.col("a").alias("node"), F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("root"))
        hook = materialize(hook, f"{label}_hooks")
        hooks.append(hook)
        edges = materialize(
            edges.join(hook.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(hook.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            f"{label}_edges")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = hooks.pop()
    while hooks:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = hooks.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
