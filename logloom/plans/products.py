"""Product-count export jobs: totals, per-category folds and the per-category
top rows loaded through a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators import ranking, skew
from logloom.sources import catalog
from logloom.sources.lines import parse_product_events, product_count_lines
from logloom.sources.tables import read_table

PRODUCT_COUNT_COLUMNS = [("ipaddress", "string"), ("category", "string"),
                         ("product", "string"), ("count", "int")]


def product_count_totals(lines: DataFrame) -> DataFrame:
    """Sum of counts and number of lines per (category, product)."""
    return lines.groupBy("category", "product").agg(
        F.sum("count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("lines"))


def product_count_fold(lines: DataFrame) -> DataFrame:
    """Per category: lines, total, smallest and largest count.  Every part is
    a mergeable aggregate (a zero value, a per-row step and a merge), so the
    result does not depend on how lines are grouped before merging."""
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("count").cast("bigint").alias("total"),
        F.min("count").cast("bigint").alias("min_count"),
        F.max("count").cast("bigint").alias("max_count"))


def top_rows_per_category(counts: DataFrame, n: int = 3) -> DataFrame:
    """Each category's ``n`` rows with the highest count (nulls last), ties by
    address then product; rows are ranked as they are, not summed."""
    order = [F.col("count").desc_nulls_last(), F.asc("ipaddress"), F.asc("product")]
    top = ranking.top_n_per_group(counts, ["category"], order, n)
    return top.select("ipaddress", "category", "product", "count", F.col("rank").cast("int"))


def category_top_products(spark: SparkSession, database: str, path: str,
                          source_table: str = "product_counts", result_table: str = "top3_result") -> DataFrame:
    """Load the count file into a recreated delimited table, rank each
    category's rows and append the top three to ``result_table`` (created
    when absent).  Returns the rows appended."""
    counts = catalog.reload_delimited_table(spark, database, source_table, path, PRODUCT_COUNT_COLUMNS)
    top = top_rows_per_category(counts)
    target = f"`{database}`.`{result_table}`"
    catalog.append_to_table(top, target)
    return top


def similar_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most often come with the same
    addresses: addresses that have both, divided by those that have either.

    Pairs are counted once, in one direction.  An address with very many
    products is spread over several tasks.
    """
    owned = lines.select("ipaddress", F.struct("category", "product").alias("item")).distinct()
    others = owned.withColumnRenamed("item", "other")
    together = (skew.skew_join(owned, others, ["ipaddress"], ["item"], rows_per_task=2000).where(F.col("item") < F.col("other"))
                .groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared")))
    sizes = owned.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    rated = (together.join(sizes, "item").join(sizes.toDF("other", "m"), "other")
             .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))))
    both_ways = rated.select("item", "other", "shared", "similarity").union(rated.select("other", "item", "shared", "similarity"))
    top = ranking.top_n_per_group(both_ways, ["item"], [F.desc("similarity"), F.asc("other")], k)
    return top.select("item.category", "item.product", F.col("rank").cast("int"), F.col("other.category").alias("other_category"),
                      F.col("other.product").alias("other_product"), "shared", "similarity")


def product_view_trends(events: DataFrame) -> DataFrame:
    """Views per product and UTC day, in the seven calendar days that end with
    it and in the seven before.  Days without views count as none."""
    number = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    daily = events.groupBy(number.alias("number"), "category", "product").agg(F.count(F.lit(1)).alias("views"))
    days = Window.partitionBy("category", "product").orderBy("number")
    return daily.select(F.date_from_unix_date("number").alias("day"), "category", "product", "views",
                        F.sum("views").over(days.rangeBetween(-6, 0)).alias("views_7d"),
                        F.coalesce(F.sum("views").over(days.rangeBetween(-13, -7)), F.lit(0)).alias("previous_7d"))


def similar_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_products(product_count_lines(read_table(spark, folder, "product_counts")))


def product_view_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "product_events").select("event_id", "line")
    return product_view_trends(parse_product_events(lines).distinct())


def product_count_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_count_totals(product_count_lines(read_table(spark, folder, "product_counts")))


def product_count_fold_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_count_fold(product_count_lines(read_table(spark, folder, "product_counts")))


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

PRODUCT_LINES_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, line FROM product_counts),
f AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fs
  FROM raw),
t AS (SELECT line_id, fs[1] AS ipaddress, fs[2] AS category, fs[3] AS product,
             trim(fs[4], ' ') AS c, len(fs) AS nf FROM f)
SELECT line_id, ipaddress, category, product, TRY_CAST(c AS BIGINT) AS count FROM t
WHERE nf >= 4 AND regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
"""

PRODUCT_COUNT_TOTALS_SQL = f"""
SELECT category, product, sum(count)::BIGINT AS total, count(*)::BIGINT AS lines
FROM ({PRODUCT_LINES_SQL}) GROUP BY category, product"""

PRODUCT_COUNT_FOLD_SQL = f"""
SELECT category, count(*)::BIGINT AS lines, sum(count)::BIGINT AS total,
       min(count)::BIGINT AS min_count, max(count)::BIGINT AS max_count
FROM ({PRODUCT_LINES_SQL}) GROUP BY category"""

CATEGORY_TOP_PRODUCTS_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, line FROM product_counts),
f AS (
  SELECT line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fs
  FROM raw WHERE line <> ''),
t AS (
  SELECT fs[1] AS ipaddress, fs[2] AS category, fs[3] AS product,
         CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS count
  FROM f),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY count DESC NULLS LAST, ipaddress, product) AS rank
  FROM t)
SELECT ipaddress, category, product, count, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH o AS (SELECT DISTINCT ipaddress, category, product FROM ({PRODUCT_LINES_SQL})),
n AS (SELECT category, product, count(*) AS n FROM o GROUP BY ALL),
p AS (SELECT a.category, a.product, b.category AS other_category, b.product AS other_product, count(*) AS shared
      FROM o a JOIN o b ON a.ipaddress = b.ipaddress AND (a.category, a.product) <> (b.category, b.product) GROUP BY ALL),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.category = p.category AND x.product = p.product
             JOIN n y ON y.category = other_category AND y.product = other_product)
SELECT category, product, row_number() OVER (PARTITION BY category, product
         ORDER BY similarity DESC, other_category, other_product)::INT AS rank,
       other_category, other_product, shared, similarity
FROM s QUALIFY rank <= 5"""

PRODUCT_VIEW_TRENDS_SQL = r"""
WITH raw AS (SELECT DISTINCT event_id, line FROM product_events),
f AS (SELECT string_split(rtrim(line, ','), ',') AS fs FROM raw),
e AS (SELECT TRY_STRPTIME(fs[1], '%Y-%m-%d-%H:%M:%S')::DATE AS day, fs[2] AS category, fs[3] AS product FROM f
      WHERE len(fs) >= 3 AND regexp_full_match(fs[1], '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}')),
d AS (SELECT day, category, product, count(*) AS views FROM e WHERE day IS NOT NULL GROUP BY ALL)
SELECT a.day, a.category, a.product, a.views,
       sum(b.views) FILTER (b.day > a.day - 7)::BIGINT AS views_7d,
       coalesce(sum(b.views) FILTER (b.day <= a.day - 7), 0)::BIGINT AS previous_7d
FROM d a JOIN d b ON a.category = b.category AND a.product = b.product AND b.day BETWEEN a.day - 13 AND a.day
GROUP BY ALL"""
