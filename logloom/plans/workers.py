"""Worker-table jobs: partition layout and a mergeable mean salary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import layout
from logloom.operators.aggregates import register_aggregate
from logloom.sources.tables import read_table


def workers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workers")


def repartition_rows_job(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    return layout.tag_partition(layout.spread_rows(workers(spark, folder), n))


def coalesce_rows_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return layout.tag_partition(layout.merge_partitions(workers(spark, folder), n))


def tag_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    return layout.tag_partition(workers(spark, folder))


def workers_by_department(staff: DataFrame, n: int = 4) -> DataFrame:
    """Workers in ``n`` partitions by ranges of (department, id), each sorted,
    with the partition in ``pid``.  A large department spans several partitions."""
    return layout.tag_partition(staff.repartitionByRange(n, "dept", "worker_id").sortWithinPartitions("dept", "worker_id"))


def workers_by_department_job(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return workers_by_department(workers(spark, folder), n)


def salary_mean(spark: SparkSession, staff: DataFrame, keys: list[str] | None = None,
                name: str = "salary_avg") -> DataFrame:
    """Mean salary (nulls skipped, zeros counted, null when no salary), by the
    aggregate registered for SQL as ``name``."""
    register_aggregate(spark, name, "avg")
    return staff.groupBy(*(keys or [])).agg(F.expr(f"{name}(salary)").alias(name))


def worker_salary_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_mean(spark, workers(spark, folder))


WORKER_COLUMNS_SQL = "SELECT worker_id, name, dept, salary FROM workers"

WORKER_SALARY_MEAN_SQL = "SELECT avg(salary) AS salary_avg FROM workers"
