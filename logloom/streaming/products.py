"""Event-time windows over the product-view stream.

Events carry their own time in the line; windows are epoch-aligned and
half-open.  An optional watermark on the event time bounds both the
de-duplication state (a row re-sent with the same id) and the window state, at
the price of dropping events that come later still.  Ranking cannot
run inside a streaming plan, so the top-N is taken from window counts once
they are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import ranking
from logloom.session import read_if_written, scratch_path
from logloom.sources.lines import parse_product_events
from logloom.streaming import io
from logloom.streaming.words import run_update_mode


def distinct_events(lines: DataFrame, delay: str | None = None) -> DataFrame:
    """Parsed events, each id once, behind a watermark of ``delay`` if given."""
    events = parse_product_events(lines)
    return ((events.withWatermark("event_time", delay) if delay else events)
            .dropDuplicates(["event_id", "event_time"]))


def product_slice_counts(events: DataFrame, slide: str = "10 seconds") -> DataFrame:
    """Views per product in slices as long as the step between windows, so a
    stream counts each event once however many windows it falls in."""
    return (events.groupBy(F.window("event_time", slide), "category", "product").count()
            .select(F.col("window.start").alias("slice_start"), "category", "product", "count"))


def product_window_counts(slices: DataFrame, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Views per window from the slices it is made of; ``size`` has to be a
    multiple of ``slide``."""
    return (slices.groupBy(F.window("slice_start", size, slide), "category", "product")
            .agg(F.sum("count").alias("count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "category", "product", "count"))


def top_products(window_counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the most views per window and category."""
    top = ranking.top_n_per_group(window_counts, ["window_start", "window_end", "category"],
                                  [F.desc("count"), F.asc("product")], n)
    return top.select("window_start", "window_end", "category", "product", "count",
                      F.col("rank").cast("int"))


def window_top_n(spark: SparkSession, lines: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                 late_delay: str | None = None, n: int = 3) -> DataFrame:
    """Counts per slice, category and product kept up to date in ``update``
    mode, then added up per window and ranked once the stream has delivered
    everything.  Late events are included, or with ``late_delay`` only those no
    later than that."""
    io.use_rocksdb_state(spark)
    counts = product_slice_counts(distinct_events(lines, late_delay), slide)
    slices = run_update_mode(spark, counts, ["slice_start", "category", "product"], "product_slice_counts")
    return top_products(product_window_counts(slices, size, slide), n)


def closed_window_counts(spark: SparkSession, lines: DataFrame, size: str = "10 minutes",
                         slide: str = "5 minutes", delay: str = "20 seconds",
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Views per window and category, each window emitted once when the
    watermark (``delay`` behind the newest event time) passes its end; events
    older than the watermark are dropped."""
    io.use_rocksdb_state(spark)
    events = distinct_events(lines, delay)
    counts = (events.groupBy(F.window("event_time", size, slide), "category").count()
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "category", "count"))
    out = out or scratch_path(spark, "closed_window_counts")
    checkpoint = checkpoint or scratch_path(spark, "closed_window_counts_ckpt")
    q = io.start(counts.writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True), spark)
    io.run_available(q)
    return read_if_written(spark, out, counts.schema)


def stream_window_top_n_job(spark: SparkSession, folder: str) -> DataFrame:
    return window_top_n(spark, io.table_stream(spark, folder, "product_events"))


def stream_watermark_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return closed_window_counts(spark, io.table_stream(spark, folder, "product_events"))


# --------------------------------------------------------------------------
# DuckDB statement for the windowed top-N over the whole table, used by the
# test-suite.  Epoch-aligned 60 s windows every 10 s: an event at second t
# belongs to the windows starting at floor(t/10)*10 - 50 ... floor(t/10)*10.

WINDOW_TOP_N_SQL = r"""
WITH raw AS (SELECT DISTINCT event_id, line FROM product_events),
f AS (
  SELECT event_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fs
  FROM raw),
e AS (
  SELECT event_id, try_strptime(fs[1], '%Y-%m-%d-%H:%M:%S') AS t, fs[2] AS category, fs[3] AS product
  FROM f WHERE len(fs) >= 3 AND regexp_full_match(fs[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}')),
w AS (
  SELECT e.*, to_timestamp((floor(epoch(t) / 10) * 10 - 10 * k)::DOUBLE) AS ws
  FROM e, range(0, 6) r(k) WHERE t IS NOT NULL),
c AS (
  SELECT ws, category, product, count(*)::BIGINT AS count FROM w GROUP BY ws, category, product),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ws, category ORDER BY count DESC, product) AS rank FROM c)
SELECT ws::TIMESTAMP AS window_start, (ws + INTERVAL 60 SECOND)::TIMESTAMP AS window_end,
       category, product, count, rank::INTEGER AS rank
FROM r WHERE rank <= 3
"""
