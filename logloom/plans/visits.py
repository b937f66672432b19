"""Page-visit reports: unique visitors per day and page, and the daily top
pages for chosen cities.

Unique-visitor counts use ``count_distinct``, which Spark plans as an
aggregate on (date, page, ip) followed by a count per (date, page): the first
shuffle includes the visitor, so a dominant address or page never lands in a
single task whole.  Per-day top-N filters ``row_number`` against a literal,
planned as a ``WindowGroupLimit`` that keeps three rows per day before the
shuffle by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators import ranking, relational
from logloom.session import scratch_database, scratch_path
from logloom.sources.lines import parse_visit_log, unique_rows, visits_with_copies
from logloom.sources.tables import read_table

DEFAULT_CITIES = ("riverton",)


def parse_visit_log_job(spark: SparkSession, folder: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Parse visit lines; lines with fewer than four fields are written to a
    quarantine folder (id and text)."""
    parsed = parse_visit_log(read_table(spark, folder, "visit_log"))
    target = quarantine_path or scratch_path(spark, "visit_log_quarantine")
    parsed.quarantine.write.mode("errorifexists").parquet(target)
    return parsed.rows


def page_daily_uv(visits: DataFrame) -> DataFrame:
    """Distinct visitors and visits per (date, page)."""
    per_visitor = visits.groupBy("date", "page", "ip").agg(F.count(F.lit(1)).alias("_n"))
    return per_visitor.groupBy("date", "page").agg(
        F.count(F.lit(1)).alias("uv"), F.sum("_n").cast("bigint").alias("visits"))


def daily_top_pages(visits: DataFrame, cities: list[str] | tuple[str, ...] = DEFAULT_CITIES,
                    n: int = 3) -> DataFrame:
    """For visits from ``cities``, each day's ``n`` pages with the most unique
    visitors (ties by page), with the day's total over those pages; busiest
    days first.  An empty city list keeps nothing."""
    chosen = relational.allow_list_filter(visits, {"city": list(cities)})
    uv = chosen.groupBy("date", "page").agg(F.count_distinct("ip").alias("uv"))
    top = ranking.top_n_per_group(uv, ["date"], [F.desc("uv"), F.asc("page")], n)
    with_total = ranking.with_group_total(top, ["date"], "uv", "day_total")
    return (with_total
            .select("date", "page", "uv", F.col("rank").cast("int"), F.col("day_total").cast("bigint"))
            .orderBy(F.desc("day_total"), "date", "rank"))


def save_daily_top_pages(spark: SparkSession, result: DataFrame, table: str) -> DataFrame:
    """Save as a catalog table, failing if it exists, and return it read back
    in report order."""
    result.write.mode("errorifexists").saveAsTable(table)
    return spark.table(table).orderBy(F.desc("day_total"), "date", "rank")


def daily_uv_summary(top_pages: DataFrame) -> DataFrame:
    """One line per day: the day's total and ``date,page_uv,...`` in rank order."""
    return top_pages.groupBy("date").agg(
        F.sum("uv").cast("bigint").alias("day_total"),
        F.sort_array(F.collect_list(F.struct("rank", "page", "uv"))).alias("_top"),
    ).select(
        "date", "day_total",
        F.concat(F.col("date"), F.array_join(F.transform(
            "_top", lambda t: F.concat(F.lit(","), t["page"], F.lit("_"), t["uv"].cast("string"))), ""))
        .alias("summary"))


def city_spellings(visits: DataFrame) -> DataFrame:
    """Each city as written, its trimmed lower-case form, and its visits:
    shows how many visits exact-text city lists miss through case and
    surrounding spaces."""
    per = visits.groupBy("city").agg(F.count(F.lit(1)).alias("visits"))
    return per.select("city", F.lower(F.trim(F.col("city"))).alias("normalized"), "visits")


def visitor_days(visits: DataFrame) -> DataFrame:
    """The distinct days, as days since 1970, on which each address appears.
    Dates that no calendar has, or in another form than yyyy-MM-dd, are left out."""
    date = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    return visits.select("ip", F.unix_date(date).alias("day")).where("day IS NOT NULL").distinct()


def visitor_retention(visits: DataFrame) -> DataFrame:
    """How many of each day's new visitors appear again on each later day."""
    days = visitor_days(visits)
    first = F.min("day").over(Window.partitionBy("ip"))
    seen = days.select(first.alias("first"), (F.col("day") - first).alias("day_offset")).groupBy("first", "day_offset").agg(
        F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return seen.select(F.date_from_unix_date("first").alias("cohort_date"), "day_offset", "visitors", size.alias("cohort_size"),
                       (F.col("visitors") / size).alias("share"))


def active_visitors(visits: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct visitors of each day with visits, over the calendar days of
    each period that end with it.

    A visitor counts from a day of theirs until the period has passed or they
    come again.  So each such day adds one visitor and takes one away later, and
    the sums of these changes are the answer: no visitor is repeated per day.
    """
    back = F.lead("day").over(Window.partitionBy("ip").orderBy("day"))
    days = visitor_days(visits).withColumn("back", back)
    names = [f"visitors_{n}d" for n in periods]
    change = lambda day, values: F.struct(day.alias("day"), *[v.cast("bigint").alias(c) for c, v in zip(names, values)])
    none = F.lit(0)
    leaves = [change(F.least(F.col("day") + n, F.coalesce("back", F.col("day") + n)), [F.lit(-1) if n == m else none for m in periods]) for n in periods]
    changes = days.select(F.inline(F.array(change(F.col("day"), [F.lit(1)] * len(periods)), *leaves)))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in names], F.max(F.col(names[0]) > 0).alias("visited"))
    so_far = Window.orderBy("day")  # one row per day
    return daily.select(F.date_from_unix_date("day").alias("day"), *[F.sum(c).over(so_far).alias(c) for c in names], "visited").where("visited").drop("visited")


def visit_cube(visits: DataFrame) -> DataFrame:
    """Visits and distinct visitors by date, city and page, with subtotals for
    every combination of the three; a column left open is null."""
    per_visitor = visits.groupBy("date", "city", "page", "ip").agg(F.count(F.lit(1)).alias("n"))
    # The address stays in the key of the large shuffle, so the grand total is spread as well.
    held = (per_visitor.groupingSets([[*[c for i, c in enumerate(("date", "city", "page")) if mask & 1 << i], "ip"] for mask in range(8)],
                                     "date", "city", "page", "ip").agg(F.grouping_id().alias("level"), F.sum("n").alias("n")))
    return held.groupBy("level", "date", "city", "page").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("visitors")).drop("level")


def city_page_visits_sql(spark: SparkSession, visits: DataFrame, city: str = "northgate") -> DataFrame:
    """Visits per page for one city, through a view and a bound SQL parameter."""
    visits.createOrReplaceTempView("visits")
    return spark.sql(CITY_PAGE_VISITS_STATEMENT, args={"city": city})


CITY_PAGE_VISITS_STATEMENT = """
SELECT page, count(*) AS visits
FROM visits
WHERE city = :city
GROUP BY page
"""


# --------------------------------------------------------------------------
# runners over the visit_log table


def daily_top_pages_job(spark: SparkSession, folder: str,
                        cities: list[str] | tuple[str, ...] = DEFAULT_CITIES,
                        database: str | None = None, table: str = "daily_top3") -> DataFrame:
    """The flagship report: read visit lines, keep the chosen cities, rank
    pages per day and save the result as catalog table ``table``."""
    # Copies of a line repeat the same visitor, so distinct counts need no
    # de-duplication pass.
    visits = visits_with_copies(read_table(spark, folder, "visit_log"))
    result = daily_top_pages(visits, cities)
    database = database or scratch_database(spark, "reports")
    return save_daily_top_pages(spark, result, f"`{database}`.`{table}`")


def page_daily_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_visit_log(read_table(spark, folder, "visit_log"))
    return page_daily_uv(unique_rows(parsed, ["ip", "date", "page"]))


def daily_uv_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    visits = visits_with_copies(read_table(spark, folder, "visit_log"))
    return daily_uv_summary(daily_top_pages(visits))


def visits_allowlist_filter_job(spark: SparkSession, folder: str,
                                allowed: dict[str, list] | None = None) -> DataFrame:
    rows = parse_visit_log(read_table(spark, folder, "visit_log")).rows
    allowed = {"city": ["riverton", "northgate"]} if allowed is None else allowed
    return relational.allow_list_filter(rows, allowed, spark)


def city_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_visit_log(read_table(spark, folder, "visit_log"))
    return city_spellings(unique_rows(parsed, ["city"]))


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_retention(visits_with_copies(read_table(spark, folder, "visit_log")))


def active_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_visitors(visits_with_copies(read_table(spark, folder, "visit_log")))


def visit_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return visit_cube(parse_visit_log(read_table(spark, folder, "visit_log")).rows)


def city_page_visits_sql_job(spark: SparkSession, folder: str, city: str = "northgate") -> DataFrame:
    parsed = parse_visit_log(read_table(spark, folder, "visit_log"))
    return city_page_visits_sql(spark, unique_rows(parsed, ["page", "city"]), city)


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

PARSED_VISITS_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, line FROM visit_log),
f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fs
  FROM raw)
SELECT line_id, fs[1] AS ip, fs[2] AS date, fs[3] AS page, fs[4] AS city
FROM f WHERE len(fs) >= 4
"""


def _over_visits(body: str) -> str:
    return f"WITH visits AS ({PARSED_VISITS_SQL})\n{body}"


DAILY_TOP_PAGES_SQL = _over_visits("""
, uv AS (
  SELECT date, page, count(DISTINCT ip)::BIGINT AS uv
  FROM visits WHERE city IN ('riverton') GROUP BY date, page),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY uv DESC, page) AS rank FROM uv)
SELECT date, page, uv, rank::INTEGER AS rank, (sum(uv) OVER (PARTITION BY date))::BIGINT AS day_total
FROM ranked WHERE rank <= 3""").replace("\n, uv AS", ", uv AS")

PAGE_DAILY_UV_SQL = _over_visits("""
SELECT date, page, count(DISTINCT ip)::BIGINT AS uv, count(*)::BIGINT AS visits
FROM visits GROUP BY date, page""")

DAILY_UV_SUMMARY_SQL = f"""
WITH top AS ({DAILY_TOP_PAGES_SQL})
SELECT date, sum(uv)::BIGINT AS day_total,
       date || string_agg(',' || page || '_' || uv::VARCHAR, '' ORDER BY rank) AS summary
FROM top GROUP BY date"""

VISITS_ALLOWLIST_SQL = _over_visits("""
SELECT line_id, ip, date, page, city FROM visits WHERE city IN ('riverton', 'northgate')""")

CITY_PAGE_VISITS_SQL = _over_visits("""
SELECT page, count(*)::BIGINT AS visits FROM visits WHERE city = 'northgate' GROUP BY page""")

CITY_SPELLINGS_SQL = _over_visits("""
SELECT city, lower(trim(city)) AS normalized, count(*)::BIGINT AS visits FROM visits GROUP BY city""")

VISITOR_DAYS_SQL = f"""
SELECT DISTINCT ip, TRY_CAST(date AS DATE) AS day FROM ({PARSED_VISITS_SQL})
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL"""

VISITOR_RETENTION_SQL = f"""
WITH v AS ({VISITOR_DAYS_SQL}),
c AS (SELECT ip, day, min(day) OVER (PARTITION BY ip) AS cohort_date FROM v),
n AS (SELECT cohort_date, count(DISTINCT ip) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS visitors, cohort_size, count(*) / cohort_size AS share
FROM c JOIN n USING (cohort_date) GROUP BY cohort_date, day, cohort_size"""

ACTIVE_VISITORS_SQL = f"""
WITH v AS ({VISITOR_DAYS_SQL}), d AS (SELECT DISTINCT day FROM v)
SELECT d.day, count(DISTINCT ip) FILTER (v.day = d.day) AS visitors_1d,
       count(DISTINCT ip) FILTER (v.day > d.day - 7) AS visitors_7d, count(DISTINCT ip) AS visitors_30d
FROM d JOIN v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""

VISIT_CUBE_SQL = _over_visits("""
SELECT date, city, page, count(*)::BIGINT AS visits, count(DISTINCT ip)::BIGINT AS visitors
FROM visits GROUP BY CUBE (date, city, page) HAVING count(*) > 0""")
