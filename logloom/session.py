"""Session set-up and shared scratch locations.

Jobs that write intermediate or output data (sinks, catalog tables, stream
checkpoints) place it under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir``).  Only when the session names none, as
in a laptop or test session, do we create and register a folder of our own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partition sizing: scans split files into pieces of at most 256 MB, and
# adaptive execution merges small shuffle partitions up to 256 MB and splits
# skewed ones, so ``shuffle_partitions`` can be set generously (about one per
# 256 MB of the largest shuffle) without producing tiny tasks.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides it, and size
    ``shuffle_partitions`` to the data (about 128-256 MB per shuffle partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data.

    Uses the folder the session already names; if there is none (local runs),
    creates a temporary one and registers it as the checkpoint folder.  On a
    cluster every executor would write to its own disk there, so a shared
    folder has to be named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="logloom-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under ``path``, or none if nothing was written there."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return it read back: lineage is cut, later readers see exactly the same
    rows, and unlike an eager ``checkpoint()`` the input is computed once."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``materialize`` for a ``with`` block, at whose end the written files are
    deleted.  Whatever is derived from them has to be written inside it."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)


def fresh_name(label: str) -> str:
    """A unique catalog identifier, so repeated runs never collide."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a run-specific catalog database whose files live under the
    shared checkpoint folder, and return its name."""
    name = fresh_name(label)
    location = scratch_path(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
