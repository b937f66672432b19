"""A growing table of requests, loaded from the live access log, with hourly
alerts on server failures and abandoned carts that are kept up to date with it.

The table itself tells which lines are stored.  Each batch adds only lines that
its days lack, so a line that is sent again, a batch that runs again after a
failure and a restart all leave the table as it was.  Copies of a line carry the
same time, so only the days of the batch are read for this.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import ordered
from logloom.plans.journeys import TIMED_REQUESTS_SQL, request_time, utc_day
from logloom.session import read_if_written, scratch_path
from logloom.sources.lines import keep_where, parse_access_log
from logloom.streaming import io

STORED = ["line_id", "day", "request_time", "ip", "method", "endpoint", "response_code", "content_size"]
STORE_SCHEMA = ("line_id bigint, request_time timestamp, ip string, method string, endpoint string, "
                "response_code int, content_size bigint, day date")
QUARANTINE_SCHEMA = "line_id bigint, line string"


def stored_form(lines: DataFrame) -> DataFrame:
    """Requests with a readable time, by the UTC day of that time."""
    rows = parse_access_log(lines).rows.withColumn("request_time", request_time("date_time"))
    return keep_where(rows.withColumn("day", utc_day(F.unix_seconds("request_time"))), F.col("day").isNotNull(), STORED)


def request_store_sink(store: str, quarantine: str, then: Callable[[SparkSession, list], None] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that adds a batch's new requests to ``store``,
    partitioned by day, and its unreadable lines to ``quarantine``.  ``then``
    is called with the days of the batch once they are stored."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("line_id", "line").distinct()
        good = stored_form(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [row["day"] for row in good.select("day").distinct().collect()]
            known = read_if_written(spark, store, STORE_SCHEMA).where(F.col("day").isin(days)).select("line_id")
            good.join(known, "line_id", "left_anti").write.mode("append").partitionBy("day").parquet(store)
            rejected = read_if_written(spark, quarantine, QUARANTINE_SCHEMA).select("line_id")
            (lines.join(good.select("line_id"), "line_id", "left_anti").join(rejected, "line_id", "left_anti")
             .write.mode("append").parquet(quarantine))
        finally:
            good.unpersist()
        if then and days:
            then(spark, days)
    return write


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return read_if_written(spark, store, STORE_SCHEMA).select(*STORED)


def start_request_store(lines: DataFrame, store: str, quarantine: str, checkpoint: str,
                        then: Callable[[SparkSession, list], None] | None = None) -> StreamingQuery:
    """Load all lines that are available and stop; started again with the same
    checkpoint, go on from there."""
    return (lines.writeStream.foreachBatch(request_store_sink(store, quarantine, then))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def error_hours(requests: DataFrame, min_failures: int = 2, min_share: float = 0.05) -> DataFrame:
    """Requests and server failures (status 500 and up) of each UTC hour, the
    endpoint that failed most, and whether failures were unusually frequent."""
    hour = F.floor(F.unix_seconds("request_time") / 3600) * 3600
    endpoints = requests.groupBy("day", hour.alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") >= 500).alias("failures"))
    worst = F.min(F.when(F.col("failures") > 0, F.struct((-F.col("failures")).alias("order"), "endpoint")))
    hours = endpoints.groupBy("day", "hour").agg(F.sum("requests").alias("requests"), F.sum("failures").alias("failures"), worst.alias("worst"))
    share = F.col("failures") / F.col("requests")
    return hours.select(
        "day", F.timestamp_seconds("hour").alias("hour_start"), F.timestamp_seconds(F.col("hour") + 3600).alias("hour_end"), "requests", "failures",
        share.alias("failure_share"), F.col("worst.endpoint").alias("worst_endpoint"),
        ((F.col("failures") >= min_failures) & (share >= min_share)).alias("alert"))


ALERT_SCHEMA = ("hour_start timestamp, hour_end timestamp, requests bigint, failures bigint, failure_share double, "
                "worst_endpoint string, alert boolean, day date")


def refresh_alerts(store: str, alerts: str, min_failures: int = 2, min_share: float = 0.05) -> Callable[[SparkSession, list], None]:
    """Work out the given days' alerts anew from the stored requests, so late
    lines correct them, and replace only those days."""
    def refresh(spark: SparkSession, days: list) -> None:
        changed = read_store(spark, store).where(F.col("day").isin(days))
        (error_hours(changed, min_failures, min_share).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(alerts))
    return refresh


def unfollowed_carts(requests: DataFrame, wait: int = 3600) -> DataFrame:
    """Cart requests (line_id, ip, cart_time) that no request for the cart or
    the checkout by the same address follows within ``wait`` seconds.

    Of one address and second only the last request can be unfollowed, so no
    more than that is put in order.
    """
    steps = requests.select("line_id", "ip", F.unix_seconds("request_time").alias("at"), F.substring_index("endpoint", "?", 1).alias("path"))
    seconds = steps.where(F.col("path").isin("/cart", "/checkout")).groupBy("ip", "at").agg(F.max(F.struct("line_id", "path")).alias("last"))
    followed = ordered.fill_forward(seconds, "ip", "at", [], slot=3600, next_at="next_at")
    return followed.where((F.col("last.path") == "/cart") & (F.col("next_at").isNull() | (F.col("next_at") - F.col("at") > wait))).select(
        F.col("last.line_id").alias("line_id"), "ip", F.timestamp_seconds("at").alias("cart_time"))


CART_SCHEMA = "line_id bigint, ip string, cart_time timestamp, day date"


def refresh_carts(store: str, carts: str, wait: int = 3600) -> Callable[[SparkSession, list], None]:
    """Find the unfollowed carts of the given days and the days before them
    anew, as a late checkout may follow a cart of the evening before, and
    replace those days in ``carts``.  ``wait`` is at most a day.

    Each day also has a row without line_id, which holds the time of its latest
    request.  So a day whose last open cart was followed is replaced too, and
    readers can tell how far the log has come.
    """
    def refresh(spark: SparkSession, days: list) -> None:
        near = lambda *shifts: F.col("day").isin(sorted({day + timedelta(days=k) for day in days for k in shifts}))
        requests = read_store(spark, store).where(near(-1, 0, 1))
        found = unfollowed_carts(requests, wait).withColumn("day", utc_day(F.unix_seconds("cart_time")))
        latest = requests.groupBy("day").agg(F.max("request_time").alias("cart_time"))
        (found.unionByName(latest, allowMissingColumns=True).where(near(-1, 0)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(carts))
    return refresh


def abandoned_carts(spark: SparkSession, carts: str, wait: int = 3600) -> DataFrame:
    """The carts that are abandoned as far as the log has come: a cart younger
    than ``wait`` seconds is still open.  Can be read while the stream runs."""
    rows = read_if_written(spark, carts, CART_SCHEMA)
    latest = rows.where("line_id IS NULL").agg(F.max("cart_time").alias("_latest"))  # one row
    return (rows.where("line_id IS NOT NULL").join(latest, F.unix_seconds("cart_time") + wait < F.unix_seconds("_latest"))
            .select("line_id", "ip", "cart_time"))


# --------------------------------------------------------------------------
# runners over the access_log table, read as a stream


def stream_request_store_job(spark: SparkSession, folder: str) -> DataFrame:
    store, quarantine, checkpoint = (scratch_path(spark, f"requests_{kind}") for kind in ("store", "quarantine", "checkpoint"))
    io.run_available(start_request_store(io.table_stream(spark, folder, "access_log"), store, quarantine, checkpoint))
    return read_store(spark, store)


def stream_error_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    store, quarantine, checkpoint, alerts = (scratch_path(spark, f"alerts_{kind}") for kind in ("store", "quarantine", "checkpoint", "hours"))
    lines = io.table_stream(spark, folder, "access_log")
    io.run_available(start_request_store(lines, store, quarantine, checkpoint, refresh_alerts(store, alerts)))
    return read_if_written(spark, alerts, ALERT_SCHEMA).drop("day")


def stream_abandoned_carts_job(spark: SparkSession, folder: str) -> DataFrame:
    store, quarantine, checkpoint, carts = (scratch_path(spark, f"carts_{kind}") for kind in ("store", "quarantine", "checkpoint", "open"))
    lines = io.table_stream(spark, folder, "access_log")
    io.run_available(start_request_store(lines, store, quarantine, checkpoint, refresh_carts(store, carts)))
    return abandoned_carts(spark, carts)


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

REQUEST_STORE_SQL = f"""
SELECT line_id, t::DATE AS day, t AS request_time, ip, method, endpoint, response_code, content_size FROM ({TIMED_REQUESTS_SQL})"""

ERROR_ALERTS_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', t) AS h FROM ({TIMED_REQUESTS_SQL})),
w AS (SELECT h, endpoint, row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, endpoint) AS k
      FROM r WHERE response_code >= 500 GROUP BY h, endpoint),
s AS (SELECT h, count(*) AS requests, count(*) FILTER (response_code >= 500) AS failures FROM r GROUP BY h)
SELECT s.h AS hour_start, s.h + INTERVAL 1 HOUR AS hour_end, requests, failures, failures / requests AS failure_share,
       w.endpoint AS worst_endpoint, failures >= 2 AND failures / requests >= 0.05 AS alert
FROM s LEFT JOIN w ON w.h = s.h AND w.k = 1"""

ABANDONED_CARTS_SQL = f"""
WITH r AS ({TIMED_REQUESTS_SQL}),
c AS (SELECT *, lead(t) OVER (PARTITION BY ip ORDER BY t, line_id) AS next_t FROM r WHERE path IN ('/cart', '/checkout'))
SELECT line_id, ip, t AS cart_time FROM c
WHERE path = '/cart' AND coalesce(next_t > t + INTERVAL 60 MINUTE, true) AND t + INTERVAL 60 MINUTE < (SELECT max(t) FROM r)"""
