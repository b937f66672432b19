"""Physical plans have the shape the jobs rely on for scale."""

import contextlib
import io

from pyspark.sql import functions as F

from logloom.operators import relational, skew
from logloom.plans import access_logs, visits, words
from logloom.sources.lines import visits_with_copies
from logloom.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_top_pages_limits_rows_per_day_before_the_shuffle(spark, small):
    v = visits_with_copies(read_table(spark, small, "visit_log"))
    text = plan(visits.daily_top_pages(v))
    assert "WindowGroupLimit" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_never_sorts_the_whole_table(spark, small):
    rows = access_logs.parsed_requests(spark, small).rows
    text = plan(access_logs.log_top_endpoints(rows))
    assert "TakeOrderedAndProject" in text
    text = plan(words.top_words(words.word_count(read_table(spark, small, "text_lines"))))
    assert "TakeOrderedAndProject" in text


def test_reports_stay_in_the_jvm_and_aggregate_partially(spark, small):
    rows = access_logs.parsed_requests(spark, small).rows
    for df in (access_logs.log_status_counts(rows), access_logs.bytes_by_ip(rows),
               words.word_count(read_table(spark, small, "text_lines"))):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)
        assert "partial_count" in text or "partial_sum" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(words.text_volume(read_table(spark, small, "text_lines")))
    assert "ReadSchema: struct<line:string>" in text


def test_lookup_is_broadcast(spark, small):
    facts = spark.range(100).withColumn("key", F.col("id") % 5)
    joined = relational.lookup_join(facts, read_table(spark, small, "classes"), "key", "id", ["classname"])
    assert "BroadcastHashJoin" in plan(joined)


def test_hot_key_list_is_broadcast(spark):
    big = spark.range(1000).withColumn("ip", F.lit("x"))
    small = spark.createDataFrame([("x", "c")], "ip string, city string")
    text = plan(skew.skew_join(big, small, ["ip"], ["id"], rows_per_task=10))
    assert text.count("BroadcastExchange") >= 2


def test_parsers_split_each_line_once(spark, small):
    text = plan(access_logs.parsed_requests(spark, small).rows)
    assert "Generate" in text
    filters = [line for line in text.splitlines() if line.startswith("Condition") or "Filter" in line]
    assert not any("split(" in line for line in filters)


def test_lookup_is_broadcast_only_if_small(spark):
    facts = spark.range(100).withColumn("key", F.col("id") % 5)
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(5)], "id bigint, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = relational.lookup_join(facts, lookup, "key", "id", ["name"])
        assert "BroadcastHashJoin" not in plan(joined)
        assert joined.filter(F.col("name").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_city_join_reads_each_table_once(spark, small):
    text = access_logs.request_city_join_salted_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 2


def test_json_objects_are_parsed_once(spark, small):
    from logloom.plans import students
    assert plan(students.students(spark, small)).count("from_json(") == 1
