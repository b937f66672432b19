"""What visitors do on the site over time, from the access log: their visits,
the product behind each checkout, and a report per day.

All times are the requests' own, in UTC.  One address may send a large share of
all lines; its requests are combined per slot of time before they are put in
order, so no task has to hold them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators import ordered, ranking
from logloom.operators.components import connected_components
from logloom.plans.access_logs import PARSED_REQUESTS_SQL, parsed_requests
from logloom.plans.products import PRODUCT_LINES_SQL
from logloom.plans.visits import PARSED_VISITS_SQL
from logloom.session import materialize
from logloom.sources.lines import Parsed, keep_where, parse_visit_log, product_count_lines, unique_rows
from logloom.sources.tables import read_table

TIME_FORM = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def request_time(date_time: Column | str) -> Column:
    """The log's time text (``04/Mar/2026:05:05:05 +0800``) as a timestamp, null in any other form."""
    text = F.col(date_time) if isinstance(date_time, str) else date_time
    return F.when(text.rlike(TIME_FORM), F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def utc_day(seconds: Column) -> Column:
    """The UTC date of a number of seconds since 1970, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def timed_requests(parsed: Parsed, cols: list[str]) -> DataFrame:
    """One row per line id with ``at``, the request's time in seconds since
    1970, and ``cols``; requests without a readable time are left out."""
    rows = unique_rows(parsed, ["date_time", *cols]).select("line_id", F.unix_seconds(request_time("date_time")).alias("at"), *cols)
    return keep_where(rows, F.col("at").isNotNull(), ["line_id", "at", *cols])


def visitor_sessions(requests: DataFrame, pause: int = 1800) -> DataFrame:
    """Each address's requests in sessions: a gap of more than ``pause``
    seconds starts a new one.

    Requests of one address within a slot of ``pause`` seconds always belong
    together, so they are combined first, map-side; what is left to put in
    order is one row per address and slot.
    """
    edge = F.struct("at", "line_id", "endpoint")
    slots = requests.groupBy("ip", F.floor(F.col("at") / pause).alias("slot")).agg(
        F.min(edge).alias("first"), F.max(edge).alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    gap = F.col("first.at") - F.lag("last.at").over(in_order)
    numbered = slots.withColumn("new", F.coalesce(gap > pause, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(in_order))
    sessions = numbered.groupBy("ip", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return sessions.select("ip", F.timestamp_seconds("first.at").alias("session_start"), F.timestamp_seconds("last.at").alias("session_end"),
                           "requests", "bytes", F.col("first.endpoint").alias("entry_endpoint"), F.col("last.endpoint").alias("exit_endpoint"))


def checkout_attribution(requests: DataFrame, look_back: int = 86400) -> DataFrame:
    """Each checkout with the product page that its address viewed last, at
    most ``look_back`` seconds before.

    Views are reduced to the last one of each second, so what is put in order
    is at most one row per address and second.
    """
    path = F.substring_index("endpoint", "?", 1)
    steps = requests.select("line_id", "ip", "at", path.alias("path")).where((F.col("path") == "/checkout") | F.col("path").startswith("/products/"))
    viewed = F.when(F.col("path") != "/checkout", F.struct("at", "line_id", "path"))
    seconds = steps.groupBy("ip", "at").agg(F.max(viewed).alias("view"), F.max(F.col("path") == "/checkout").alias("checkout"))
    latest = ordered.fill_forward(seconds, "ip", "at", ["view"], slot=3600).where("checkout").select("ip", "at", "view")
    near = F.when(F.col("at") - F.col("view.at") <= look_back, F.col("view"))
    return (steps.where(F.col("path") == "/checkout").select("line_id", "ip", "at").join(latest, ["ip", "at"])
            .select("line_id", "ip", F.timestamp_seconds("at").alias("checkout_time"), near["path"].alias("product_path"),
                    F.timestamp_seconds(near["at"]).alias("product_time")))


def daily_site_report(requests: DataFrame) -> DataFrame:
    """Traffic, visitors, errors, response sizes and the busiest endpoint of
    each UTC day, and the change in requests from the calendar day before.

    Several counts read the requests, so these are stored once with their day;
    otherwise every count would remove copies and read times anew.
    """
    rows = materialize(requests.select(utc_day(F.col("at")).alias("day"), "ip", "endpoint", "response_code", "content_size"),
                       "requests_by_day")
    by_visitor = rows.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"), F.count_if(F.col("response_code") >= 400).alias("errors"))
    days = by_visitor.groupBy("day").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("visitors"),
                                         F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"))
    sizes = ordered.exact_percentiles(rows.groupBy("day", "content_size").agg(F.count(F.lit(1)).alias("n")),
                                      "day", "content_size", "n", {"median_size": 50, "p95_size": 95})
    endpoints = rows.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("n"))
    busiest = ranking.top_n_per_group(endpoints, ["day"], [F.desc("n"), F.asc("endpoint")], 1).select("day", F.col("endpoint").alias("top_endpoint"))
    # One row a day is left here, so a single task orders them at any size.
    day_before = Window.orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    changes = days.withColumn("requests_change", F.col("requests") - F.sum("requests").over(day_before))
    return changes.join(sizes, "day").join(busiest, "day").select(
        "day", "requests", "visitors", "bytes", "errors", "median_size", "p95_size", "top_endpoint", "requests_change")


def checkout_funnel(requests: DataFrame, within: int = 86400) -> DataFrame:
    """Addresses with a product view on each UTC day, those that ask for the
    cart after such a view, and those that go on to a checkout, each at most
    ``within`` seconds after the view.

    The next cart after a view, and the next checkout after that cart, decide:
    if they come too late, so does every other.  Requests of one second are in
    order of line_id.
    """
    path = F.substring_index("endpoint", "?", 1)
    steps = requests.select("line_id", "ip", "at", path.alias("path")).where(
        F.col("path").isin("/cart", "/checkout") | F.col("path").startswith("/products/"))
    place = F.row_number().over(Window.partitionBy("ip", "at").orderBy("line_id"))
    second = 1 << 31  # places of one second
    backward = steps.withColumn("order", -(F.col("at") * second + place)).select(
        "ip", "order", "at", "path", F.when(F.col("path") == "/checkout", F.col("at")).alias("checkout_at"))
    paid = ordered.fill_forward(backward, "ip", "order", ["checkout_at"], slot=60 * second)
    carts = paid.withColumn("cart", F.when(F.col("path") == "/cart", F.struct("at", "checkout_at"))).drop("checkout_at")
    views = ordered.fill_forward(carts, "ip", "order", ["cart"], slot=60 * second).where(F.col("path").startswith("/products/"))
    in_time = lambda name: F.max(F.coalesce(F.col(name) - F.col("at") <= within, F.lit(False)).cast("int"))
    visitors = views.groupBy(utc_day(F.col("at")).alias("day"), "ip").agg(
        in_time("cart.at").alias("cart"), in_time("cart.checkout_at").alias("checkout"))
    return visitors.groupBy("day").agg(F.count(F.lit(1)).alias("viewers"), F.sum("cart").alias("carts"), F.sum("checkout").alias("checkouts"))


def visitor_profiles(requests: DataFrame, visits: DataFrame, product_lines: DataFrame) -> DataFrame:
    """One row per address with what the access log, the visit log and the
    product export know about it.

    Each input is summed by address and a second key first, so a dominant
    address arrives as few rows; the three are then merged in one shuffle.
    """
    seen = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"),
                                      F.max(request_time("date_time")).alias("last_request"))
    # The smallest of (-count, text): most frequent first, ties by text.
    most = lambda count, text: F.min(F.struct((-F.col(count)).alias("order"), F.col(text).alias("text")))["text"]
    homes = visits.groupBy("ip", "city").agg(F.count(F.lit(1)).alias("n")).groupBy("ip").agg(
        F.sum("n").alias("visits"), most("n", "city").alias("home_city"))
    bought = product_lines.groupBy(F.col("ipaddress").alias("ip"), "category").agg(F.sum("count").alias("n")).groupBy("ip").agg(
        most("n", "category").alias("top_category"))
    known = seen.unionByName(homes, allowMissingColumns=True).unionByName(bought, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return known.groupBy("ip").agg(total("requests"), total("bytes"), F.max("last_request").alias("last_request"), total("visits"),
                                   F.max("home_city").alias("home_city"), F.max("top_category").alias("top_category"))


def linked_visitors(requests: DataFrame, max_logins: int = 10) -> DataFrame:
    """Every address (``ip:...``) and login (``user:...``) with the visitor it
    belongs to, and how many addresses and logins that visitor has.

    An address and a login seen in one request belong together, directly or
    through others, and the first member in binary order names the visitor.  An
    address with more than ``max_logins`` logins is a shared gateway, which is
    linked to nothing; a login of ``-`` or no text is none.
    """
    login = F.when(~F.col("user_id").isin("-", ""), F.concat(F.lit("user:"), "user_id"))
    seen = materialize(requests.select(F.concat(F.lit("ip:"), "ip").alias("a"), login.alias("b")).distinct(), "seen_logins")
    addresses = materialize(seen.groupBy("a").agg(F.count("b").alias("logins")), "seen_addresses")
    gateways = addresses.where(F.col("logins") > max_logins)
    sets = connected_components(seen.where("b IS NOT NULL").join(gateways, "a", "left_anti"), "visitor_links")
    members = addresses.select(F.col("a").alias("member")).union(seen.select("b").where("b IS NOT NULL").distinct())
    owned = members.join(sets.withColumnRenamed("node", "member"), "member", "left").select("member", F.coalesce("root", "member").alias("root"))
    visitors = owned.groupBy("root").agg(F.min("member").alias("visitor"), F.count_if(F.col("member").startswith("ip:")).alias("addresses"),
                                         F.count_if(F.col("member").startswith("user:")).alias("logins"))
    return owned.join(visitors, "root").select("member", "visitor", "addresses", "logins")


# --------------------------------------------------------------------------
# runners over the access_log table (visitor_profiles: also visit_log and product_counts)


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(timed_requests(parsed_requests(spark, folder), ["ip", "endpoint", "content_size"]))


def checkout_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return checkout_attribution(timed_requests(parsed_requests(spark, folder), ["ip", "endpoint"]))


def daily_site_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_site_report(timed_requests(parsed_requests(spark, folder), ["ip", "endpoint", "response_code", "content_size"]))


def checkout_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return checkout_funnel(timed_requests(parsed_requests(spark, folder), ["ip", "endpoint"]))


def linked_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return linked_visitors(parsed_requests(spark, folder).rows)


def visitor_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_profiles(unique_rows(parsed_requests(spark, folder), ["ip", "date_time", "content_size"]),
                            unique_rows(parse_visit_log(read_table(spark, folder, "visit_log")), ["ip", "city"]),
                            product_count_lines(read_table(spark, folder, "product_counts")))


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

TIMED_REQUESTS_SQL = f"""
SELECT *, TRY_STRPTIME(date_time, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMP AS t, split_part(endpoint, '?', 1) AS path
FROM ({PARSED_REQUESTS_SQL})
WHERE regexp_full_match(date_time, '[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
  AND TRY_STRPTIME(date_time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL"""

VISITOR_SESSIONS_SQL = f"""
WITH r AS ({TIMED_REQUESTS_SQL}),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS new FROM r WINDOW w AS (PARTITION BY ip ORDER BY t, line_id)),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY ip ORDER BY t, line_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes,
       arg_min(endpoint, (t, line_id)) AS entry_endpoint, arg_max(endpoint, (t, line_id)) AS exit_endpoint
FROM s GROUP BY ip, session"""

CHECKOUT_ATTRIBUTION_SQL = f"""
WITH r AS ({TIMED_REQUESTS_SQL}),
p AS (SELECT c.line_id, c.ip, c.t, v.path, v.t AS seen,
             row_number() OVER (PARTITION BY c.line_id ORDER BY v.t DESC NULLS LAST, v.line_id DESC) AS k
      FROM (SELECT * FROM r WHERE path = '/checkout') c
      LEFT JOIN (SELECT * FROM r WHERE starts_with(path, '/products/')) v
        ON v.ip = c.ip AND v.t <= c.t AND v.t >= c.t - INTERVAL 24 HOUR)
SELECT line_id, ip, t AS checkout_time, path AS product_path, seen AS product_time FROM p WHERE k = 1"""

DAILY_SITE_REPORT_SQL = f"""
WITH r AS (SELECT *, t::DATE AS day FROM ({TIMED_REQUESTS_SQL})),
e AS (SELECT day, endpoint, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, endpoint) AS k FROM r GROUP BY day, endpoint),
d AS (SELECT day, count(*) AS requests, count(DISTINCT ip) AS visitors, sum(content_size)::BIGINT AS bytes,
             count(*) FILTER (response_code >= 400) AS errors,
             quantile_disc(content_size, 0.5) AS median_size, quantile_disc(content_size, 0.95) AS p95_size
      FROM r GROUP BY day)
SELECT d.day, d.requests, d.visitors, d.bytes, d.errors, d.median_size, d.p95_size, e.endpoint AS top_endpoint,
       d.requests - b.requests AS requests_change
FROM d JOIN e ON e.day = d.day AND e.k = 1 LEFT JOIN d b ON b.day = d.day - 1"""

CHECKOUT_FUNNEL_SQL = f"""
WITH r AS ({TIMED_REQUESTS_SQL}),
v AS (SELECT * FROM r WHERE starts_with(path, '/products/')),
c AS (SELECT v.line_id, v.ip, v.t, c.t AS ct, c.line_id AS cl FROM v JOIN r c
        ON c.path = '/cart' AND c.ip = v.ip AND (c.t, c.line_id) > (v.t, v.line_id) AND c.t <= v.t + INTERVAL 24 HOUR),
k AS (SELECT DISTINCT c.line_id FROM c JOIN r k
        ON k.path = '/checkout' AND k.ip = c.ip AND (k.t, k.line_id) > (c.ct, c.cl) AND k.t <= c.t + INTERVAL 24 HOUR)
SELECT t::DATE AS day, count(DISTINCT ip) AS viewers,
       count(DISTINCT ip) FILTER (line_id IN (SELECT line_id FROM c)) AS carts,
       count(DISTINCT ip) FILTER (line_id IN (SELECT line_id FROM k)) AS checkouts
FROM v GROUP BY day"""

VISITOR_PROFILES_SQL = f"""
WITH a AS (SELECT ip, count(*) AS requests, sum(content_size)::BIGINT AS bytes FROM ({PARSED_REQUESTS_SQL}) GROUP BY ip),
l AS (SELECT ip, max(t) AS last_request FROM ({TIMED_REQUESTS_SQL}) GROUP BY ip),
c AS (SELECT ip, city, count(*) AS n FROM ({PARSED_VISITS_SQL}) GROUP BY ip, city),
h AS (SELECT ip, sum(n)::BIGINT AS visits, first(city ORDER BY n DESC, city) AS home_city FROM c GROUP BY ip),
p AS (SELECT ipaddress AS ip, category, sum(count) AS n FROM ({PRODUCT_LINES_SQL}) GROUP BY ALL),
t AS (SELECT ip, first(category ORDER BY n DESC, category) AS top_category FROM p GROUP BY ip)
SELECT ip, coalesce(requests, 0) AS requests, coalesce(bytes, 0) AS bytes, last_request, coalesce(visits, 0) AS visits, home_city, top_category
FROM a FULL JOIN l USING (ip) FULL JOIN h USING (ip) FULL JOIN t USING (ip)"""
