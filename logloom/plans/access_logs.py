"""Access-log reports.

The raw log is parsed once into typed request rows (see
``logloom.sources.lines.parse_access_log``); every report here is a
``DataFrame -> DataFrame`` function over those rows, and each has a
``*_job(spark, folder)`` runner that reads the ``access_log`` table.

Scale notes: each report de-duplicates only the columns it needs, keyed by
``line_id`` (an evenly spread key), after which it is a partial/final hash
aggregate, so a crawler address holding a tenth of all lines is combined
map-side before any shuffle.  The top-k reports never sort the whole table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import text as T
from logloom.operators import ranking, skew
from logloom.plans.visits import PARSED_VISITS_SQL
from logloom.session import materialize, scratch_path
from logloom.sources.lines import Parsed, keep_where, parse_access_log, unique_rows, visits_with_copies
from logloom.sources.tables import read_table


def parsed_requests(spark: SparkSession, folder: str) -> Parsed:
    return parse_access_log(read_table(spark, folder, "access_log"))


def _requests(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return unique_rows(parsed_requests(spark, folder), cols)


def parse_access_log_job(spark: SparkSession, folder: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Parse the log, write malformed lines (id and text) to a quarantine
    folder, and return the typed request rows."""
    parsed = parsed_requests(spark, folder)
    target = quarantine_path or scratch_path(spark, "access_log_quarantine")
    parsed.quarantine.write.mode("errorifexists").parquet(target)
    return parsed.rows


# --------------------------------------------------------------------------
# single reports


def log_size_stats(requests: DataFrame) -> DataFrame:
    """Request count, smallest, largest and mean response size.

    ``avg_size_int`` is the integer mean (sum divided by count, truncated
    toward zero); on no rows every statistic but the count is null.
    """
    s = requests.agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
        F.avg(F.col("content_size").cast("double")).alias("avg_size"),
        F.sum("content_size").alias("_sum"),
    )
    return s.select(
        "requests", "min_size", "max_size", "avg_size",
        F.when(F.col("requests") > 0, F.expr("_sum div requests")).cast("bigint").alias("avg_size_int"),
    )


def log_status_counts(requests: DataFrame, limit: int | None = None) -> DataFrame:
    """Requests per response code; optionally only the ``limit`` busiest."""
    counts = requests.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))
    if limit is not None:
        counts = counts.orderBy(F.desc("requests"), "response_code").limit(limit)
    return counts


def log_frequent_ips(requests: DataFrame, n: int = 10, cap: int | None = None) -> DataFrame:
    """Addresses with more than ``n`` requests; ``cap`` optionally keeps only
    the busiest ones."""
    counts = (requests.groupBy("ip").agg(F.count(F.lit(1)).alias("total"))
              .filter(F.col("total") > n))
    if cap is not None:
        counts = counts.orderBy(F.desc("total"), "ip").limit(cap)
    return counts


def log_top_endpoints(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested endpoints, ties by endpoint text."""
    counts = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("total"))
    top = ranking.top_k(counts, [F.desc("total"), F.asc("endpoint")], k)
    return top.select("rank", "endpoint", "total")


def bytes_by_ip(requests: DataFrame) -> DataFrame:
    """Total response bytes and request count per address."""
    return requests.groupBy("ip").agg(
        F.sum("content_size").cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).alias("requests"))


def size_avg_by_method_status(requests: DataFrame) -> DataFrame:
    """Mean response size and request count per (method, response code)."""
    return requests.groupBy("method", "response_code").agg(
        F.avg(F.col("content_size").cast("double")).alias("avg_size"),
        F.count(F.lit(1)).alias("requests"))


def endpoint_counts_by_ip(requests: DataFrame) -> DataFrame:
    """How often each address requested each endpoint."""
    return requests.groupBy("ip", "endpoint").count()


def ip_request_counts_salted(requests: DataFrame, salts: int = 16) -> DataFrame:
    """Requests per address, counted per (address, salt) first so a dominant
    address is spread over ``salts`` tasks.  Salts come from a hash of
    ``line_id``, so retries agree; the result equals a plain count."""
    return skew.salted_count(requests, ["ip"], ["line_id"], salts=salts, out="requests")


def request_city_join(requests: DataFrame, visits: DataFrame, salts: int = 8) -> DataFrame:
    """Each request with every distinct city its address visited from.

    Requests are salted and the few cities of an address copied once per salt,
    so a crawler's requests spread over several tasks without a pass that
    looks for such addresses first.
    """
    cities = visits.select("ip", "city").distinct()
    joined = skew.replicated_join(requests.select("line_id", "ip"), cities, ["ip"], ["line_id"], salts=salts)
    return joined.select("line_id", "ip", "city")


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Requests and bytes per hour of the request's own time.

    The log's time text (``04/Mar/2026:05:05:05 +0800``) carries its zone, so
    hours are exact UTC hours whatever order lines arrived in; lines whose
    time cannot be read are counted under a null hour.
    """
    ts = F.try_to_timestamp(F.col("date_time"), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
    return (requests.select(hour.alias("hour"), "content_size")
            .groupBy("hour").agg(F.count(F.lit(1)).alias("requests"),
                                 F.sum("content_size").cast("bigint").alias("bytes")))


def daily_top_endpoints(requests: DataFrame, n: int = 3) -> DataFrame:
    """Each UTC day's ``n`` most requested endpoints (ties by endpoint), by the
    request's own time; lines whose time cannot be read are left out."""
    ts = F.try_to_timestamp(F.col("date_time"), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    # Whole days since the epoch give the UTC date whatever the session's zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    days = keep_where(requests.select(day.alias("day"), "endpoint"), F.col("day").isNotNull(), ["day", "endpoint"])
    counts = days.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    top = ranking.top_n_per_group(counts, ["day"], [F.desc("requests"), F.asc("endpoint")], n)
    return top.select("day", F.col("rank").cast("int"), "endpoint", "requests")


def error_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints with the most error responses (status 400 and up),
    ties by endpoint, with their request count and error share."""
    per = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("response_code") >= 400, 1).otherwise(0)).cast("bigint").alias("errors"))
    failing = per.filter(F.col("errors") > 0).withColumn("error_share", F.col("errors") / F.col("requests"))
    top = ranking.top_k(failing, [F.desc("errors"), F.asc("endpoint")], k)
    return top.select(F.col("rank").cast("int"), "endpoint", "requests", "errors", "error_share")


MALFORMED_REASONS = ["empty", "too_few_fields", "short_request", "bad_status", "bad_size"]


def malformed_lines_by_reason(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantined access-log lines counted by the first layout rule they
    break (each line id once), to watch the quality of the feed."""
    split = (raw.select("line_id", F.col(line_col).alias("line"),
                        T.split_char(F.col(line_col), "#").alias("_f"))
             .withColumn("_r", T.split_char(T.field_at("_f", 4), " ")))
    fields, request = F.col("_f"), F.col("_r")
    reason = (F.when(F.col("line") == "", "empty")
              .when(F.size(fields) < 7, "too_few_fields")
              .when(F.size(request) < 3, "short_request")
              .when(T.strict_int(T.field_at(fields, 5), "int").isNull(), "bad_status")
              .when(T.strict_int(T.field_at(fields, 6), "bigint").isNull(), "bad_size"))
    flagged = keep_where(split.select("line_id", reason.alias("reason")), F.col("reason").isNotNull(),
                         ["line_id", "reason"])
    # Copies of a line share its reason, so a hash distinct keeps one per id.
    return flagged.distinct().groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


# --------------------------------------------------------------------------
# the combined report


def access_log_report(parsed_rows: DataFrame, frequent_n: int = 10, top_k: int = 3,
                      status_limit: int | None = None) -> DataFrame:
    """The four reports in one long table (report, item, value).

    The parsed rows are persisted once and shared by the four aggregations.
    The small combined result is written to the shared checkpoint folder,
    after which the shared rows are released.
    """
    shared = parsed_rows.select("ip", "endpoint", "response_code", "content_size") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = log_size_stats(shared)
        size = stats.select(F.lit("size").alias("report"), F.explode(F.array(
            F.struct(F.lit("min").alias("item"), F.col("min_size").cast("double").alias("value")),
            F.struct(F.lit("max").alias("item"), F.col("max_size").cast("double").alias("value")),
            F.struct(F.lit("avg").alias("item"), F.col("avg_size").alias("value")),
            F.struct(F.lit("avg_int").alias("item"), F.col("avg_size_int").cast("double").alias("value")),
        )).alias("kv")).select("report", "kv.item", "kv.value")
        status = log_status_counts(shared, status_limit).select(
            F.lit("status").alias("report"), F.col("response_code").cast("string").alias("item"),
            F.col("requests").cast("double").alias("value"))
        frequent = log_frequent_ips(shared, frequent_n).select(
            F.lit("frequent_ip").alias("report"), F.col("ip").alias("item"),
            F.col("total").cast("double").alias("value"))
        top = log_top_endpoints(shared, top_k).select(
            F.lit("top_endpoint").alias("report"), F.col("endpoint").alias("item"),
            F.col("total").cast("double").alias("value"))
        report = size.unionByName(status).unionByName(frequent).unionByName(top)
        return materialize(report, "access_log_report")
    finally:
        shared.unpersist()


# --------------------------------------------------------------------------
# runners over the access_log table


def log_size_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_size_stats(_requests(spark, folder, ["content_size"]))


def log_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_status_counts(_requests(spark, folder, ["response_code"]))


def log_frequent_ips_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_frequent_ips(_requests(spark, folder, ["ip"]))


def log_top_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_top_endpoints(_requests(spark, folder, ["endpoint"]))


def access_log_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_report(_requests(spark, folder, ["ip", "endpoint", "response_code", "content_size"]))


def bytes_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_by_ip(_requests(spark, folder, ["ip", "content_size"]))


def size_avg_by_method_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return size_avg_by_method_status(_requests(spark, folder, ["method", "response_code", "content_size"]))


def endpoint_counts_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint_counts_by_ip(_requests(spark, folder, ["ip", "endpoint"]))


def ip_request_counts_salted_job(spark: SparkSession, folder: str) -> DataFrame:
    return ip_request_counts_salted(_requests(spark, folder, ["ip"]))


def requests_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_per_hour(_requests(spark, folder, ["date_time", "content_size"]))


def daily_top_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_top_endpoints(_requests(spark, folder, ["date_time", "endpoint"]))


def error_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return error_endpoints(_requests(spark, folder, ["endpoint", "response_code"]))


def malformed_lines_by_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_lines_by_reason(read_table(spark, folder, "access_log"))


def request_city_join_salted_job(spark: SparkSession, folder: str) -> DataFrame:
    # Only distinct (ip, city) pairs are needed, which copies cannot change.
    visits = visits_with_copies(read_table(spark, folder, "visit_log"))
    return request_city_join(unique_rows(parsed_requests(spark, folder), ["ip"]), visits)


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.  They
# read the raw ``access_log`` table and re-state the parsing rules in SQL.

PARSED_REQUESTS_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, line FROM access_log),
f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '#') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '#'), '#') END AS fs
  FROM raw),
r AS (
  SELECT *, CASE WHEN fs[5] IS NULL THEN NULL
                 WHEN fs[5] = '' THEN ['']
                 WHEN rtrim(fs[5], ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(fs[5], ' '), ' ') END AS rq
  FROM f),
p AS (
  SELECT line_id, fs[1] AS ip, fs[2] AS client_identity, fs[3] AS user_id, fs[4] AS date_time,
         rq[1] AS method, rq[2] AS endpoint, rq[3] AS protocol,
         CASE WHEN regexp_full_match(fs[6], '[+-]?[0-9]+') THEN TRY_CAST(fs[6] AS INTEGER) END AS response_code,
         CASE WHEN regexp_full_match(fs[7], '[+-]?[0-9]+') THEN TRY_CAST(fs[7] AS BIGINT) END AS content_size,
         len(fs) AS nf, coalesce(len(rq), 0) AS nr
  FROM r)
SELECT line_id, ip, client_identity, user_id, date_time, method, endpoint, protocol,
       response_code, content_size
FROM p
WHERE nf >= 7 AND nr >= 3 AND response_code IS NOT NULL AND content_size IS NOT NULL
"""


def _over_requests(body: str) -> str:
    return f"WITH requests AS ({PARSED_REQUESTS_SQL})\n{body}"


LOG_SIZE_STATS_SQL = _over_requests("""
SELECT count(*)::BIGINT AS requests, min(content_size) AS min_size, max(content_size) AS max_size,
       avg(content_size::DOUBLE) AS avg_size,
       CASE WHEN count(*) > 0 THEN (sum(content_size) // count(*))::BIGINT END AS avg_size_int
FROM requests""")

LOG_STATUS_COUNTS_SQL = _over_requests("""
SELECT response_code, count(*)::BIGINT AS requests FROM requests GROUP BY response_code""")

LOG_FREQUENT_IPS_SQL = _over_requests("""
SELECT ip, count(*)::BIGINT AS total FROM requests GROUP BY ip HAVING count(*) > 10""")

LOG_TOP_ENDPOINTS_SQL = _over_requests("""
SELECT rank::INTEGER AS rank, endpoint, total FROM (
  SELECT endpoint, count(*)::BIGINT AS total,
         row_number() OVER (ORDER BY count(*) DESC, endpoint) AS rank
  FROM requests GROUP BY endpoint) WHERE rank <= 3""")

BYTES_BY_IP_SQL = _over_requests("""
SELECT ip, sum(content_size)::BIGINT AS total_bytes, count(*)::BIGINT AS requests
FROM requests GROUP BY ip""")

SIZE_AVG_BY_METHOD_STATUS_SQL = _over_requests("""
SELECT method, response_code, avg(content_size::DOUBLE) AS avg_size, count(*)::BIGINT AS requests
FROM requests GROUP BY method, response_code""")

IP_REQUEST_COUNTS_SQL = _over_requests("""
SELECT ip, count(*)::BIGINT AS requests FROM requests GROUP BY ip""")

ENDPOINT_COUNTS_BY_IP_SQL = _over_requests("""
SELECT ip, endpoint, count(*)::BIGINT AS count FROM requests GROUP BY ip, endpoint""")

ACCESS_LOG_REPORT_SQL = _over_requests("""
, stats AS (
  SELECT min(content_size)::DOUBLE AS mn, max(content_size)::DOUBLE AS mx,
         avg(content_size::DOUBLE) AS av,
         CASE WHEN count(*) > 0 THEN (sum(content_size) // count(*))::DOUBLE END AS ai
  FROM requests)
SELECT 'size' AS report, 'min' AS item, mn AS value FROM stats
UNION ALL SELECT 'size', 'max', mx FROM stats
UNION ALL SELECT 'size', 'avg', av FROM stats
UNION ALL SELECT 'size', 'avg_int', ai FROM stats
UNION ALL SELECT 'status', response_code::VARCHAR, count(*)::DOUBLE FROM requests GROUP BY response_code
UNION ALL SELECT 'frequent_ip', ip, count(*)::DOUBLE FROM requests GROUP BY ip HAVING count(*) > 10
UNION ALL SELECT 'top_endpoint', endpoint, total::DOUBLE FROM (
  SELECT endpoint, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, endpoint) AS rk
  FROM requests GROUP BY endpoint) WHERE rk <= 3""").replace("\n, stats", ", stats")

REQUESTS_PER_HOUR_SQL = _over_requests("""
SELECT date_trunc('hour', try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z'))::TIMESTAMP AS hour,
       count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes
FROM requests GROUP BY 1""")

DAILY_TOP_ENDPOINTS_SQL = _over_requests("""
, d AS (
  SELECT (try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC')::DATE AS day, endpoint
  FROM requests),
c AS (SELECT day, endpoint, count(*)::BIGINT AS requests FROM d WHERE day IS NOT NULL GROUP BY day, endpoint),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, endpoint) AS rank FROM c)
SELECT day, rank::INTEGER AS rank, endpoint, requests FROM r WHERE rank <= 3""").replace("\n, d AS", ", d AS")

ERROR_ENDPOINTS_SQL = _over_requests("""
, e AS (
  SELECT endpoint, count(*)::BIGINT AS requests,
         sum(CASE WHEN response_code >= 400 THEN 1 ELSE 0 END)::BIGINT AS errors
  FROM requests GROUP BY endpoint),
r AS (SELECT *, row_number() OVER (ORDER BY errors DESC, endpoint) AS rank FROM e WHERE errors > 0)
SELECT rank::INTEGER AS rank, endpoint, requests, errors, errors / requests AS error_share
FROM r WHERE rank <= 10""").replace("\n, e AS", ", e AS")

MALFORMED_LINES_BY_REASON_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, line FROM access_log),
f AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '#') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '#'), '#') END AS fs
  FROM raw),
r AS (
  SELECT *, CASE WHEN fs[5] IS NULL THEN NULL
                 WHEN fs[5] = '' THEN ['']
                 WHEN rtrim(fs[5], ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(fs[5], ' '), ' ') END AS rq
  FROM f),
c AS (
  SELECT line_id,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(fs) < 7 THEN 'too_few_fields'
              WHEN coalesce(len(rq), 0) < 3 THEN 'short_request'
              WHEN NOT regexp_full_match(fs[6], '[+-]?[0-9]+') OR TRY_CAST(fs[6] AS INTEGER) IS NULL THEN 'bad_status'
              WHEN NOT regexp_full_match(fs[7], '[+-]?[0-9]+') OR TRY_CAST(fs[7] AS BIGINT) IS NULL THEN 'bad_size'
         END AS reason
  FROM r)
SELECT reason, count(*)::BIGINT AS lines FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

REQUEST_CITY_JOIN_SQL = f"""
WITH requests AS ({PARSED_REQUESTS_SQL}),
visits AS ({PARSED_VISITS_SQL})
SELECT r.line_id, r.ip, c.city
FROM requests r JOIN (SELECT DISTINCT ip, city FROM visits) c ON r.ip = c.ip"""
