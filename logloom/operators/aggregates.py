"""Aggregate functions for SQL under names of their own."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_aggregate(spark: SparkSession, name: str, built_in: str) -> None:
    """Make the built-in aggregate ``built_in`` callable from SQL as ``name``
    in this session.  It keeps its partial step, so tasks send one buffer per
    group and never its rows."""
    identifier = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier
    registry = spark._jsparkSession.sessionState().functionRegistry()
    registry.createOrReplaceTempFunction(name, registry.lookupFunctionBuilder(identifier(built_in)).get(), "built-in")
