"""Stream sources, exactly-once sinks and run helpers.

Sources: a folder of Parquet tables read as a stream (new files are picked up
as they land), a folder of text files, a message broker and a socket.  Sinks
keep results exact under replays: every micro-batch writes into a location
named by its batch id with overwrite, so a batch that is re-run after a
failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --------------------------------------------------------------------------
# sources


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``, with the schema taken from the
    existing data so no inference is needed.  All files present are taken in
    one trigger unless ``max_files_per_trigger`` is set, so results that depend
    on arrival order do not depend on how the table is cut into files.

    A table stored as a folder of files (``name.parquet/part-*``) is watched
    as that folder; a table stored as one file is read from its parent folder
    with a file-name filter, since a stream source needs a folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    existing = spark.read.parquet(path)
    files = existing.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(existing.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def parquet_folder_stream(spark: SparkSession, folder: str, schema,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_folder_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder`` (files already there
    included); read files are remembered in the query's checkpoint."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def broker_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                  starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of the subscribed topics from a Kafka-compatible broker, in the
    broker's shape (topic, partition, offset, key, value, timestamp).  Needs
    the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text connection.  The source cannot replay, so lines
    sent while the query is down are lost."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


# --------------------------------------------------------------------------
# sinks


def batch_folder_sink(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each batch overwrites ``out/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_table_sink(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for ``complete`` mode: the whole result table of the
    batch replaces the previous one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_batches(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """All rows written by ``batch_folder_sink``, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For ``update``-mode output: the value of each key from the last batch
    that changed it."""
    others = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in others])


# --------------------------------------------------------------------------
# running


def start(writer, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a query with ``partitions`` state partitions (the session's
    shuffle partitions by default; size them for the cluster at full size, as
    the checkpoint fixes their number).

    A query copies the session's settings when it starts and records its
    state partitioning in the checkpoint on its first batch, so the setting is
    changed only around ``start`` and the session is left as it was.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB (off the JVM heap, so state larger than
    memory is fine) unless the session already chose a provider, and let each
    commit write a change log instead of a full store snapshot."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG_CHECKPOINTING, "false") != "true":
            spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop;
    re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_batches_then_stop(query: StreamingQuery, batches: int, timeout_s: float = 300) -> int:
    """Let a running query complete at least ``batches`` micro-batches, then
    stop it (a batch may be in flight).  Returns the batches seen."""
    deadline = time.time() + timeout_s
    seen = 0
    while time.time() < deadline:
        progress = query.recentProgress
        seen = len([p for p in progress if p.get("numInputRows", 0) > 0])
        if seen >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    return seen


