"""Operator laws: salted equals plain, ordering across partitions, sampling,
lookups, co-grouping, layout and the mergeable mean."""

import math

import pytest
from pyspark.sql import functions as F

from logloom.operators import layout, ranking, relational, skew
from logloom.operators.aggregates import register_aggregate


def hot_table(spark, n=2000):
    # One key holds most rows; a few others are rare; one key is null.
    rows = [(i, "hot" if i % 10 < 7 else f"k{i % 13}" if i % 10 < 9 else None) for i in range(n)]
    return spark.createDataFrame(rows, "line_id bigint, ip string")


def test_salted_count_equals_plain_count(spark):
    df = hot_table(spark)
    plain = {r["ip"]: r["count"] for r in df.groupBy("ip").count().collect()}
    salted = {r["ip"]: r["requests"] for r in skew.salted_count(df, ["ip"], ["line_id"], 8, "requests").collect()}
    assert salted == plain


def test_skew_join_salts_hot_keys_and_equals_plain_join(spark):
    big = hot_table(spark)
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "z"), ("nope", "d")],
                                  "ip string, city string")
    hot = skew.hot_keys(big, ["ip"], rows_per_task=100, max_share=0.05)
    hot_rows = {r["ip"]: r["_salts"] for r in hot.collect()}
    assert hot_rows == {"hot": 14}
    salted = skew.skew_join(big, small, ["ip"], ["line_id"], rows_per_task=100, max_share=0.05)
    plain = big.join(small, "ip")

    def key(r):
        return r["line_id"], r["city"]

    assert sorted(map(key, salted.collect())) == sorted(map(key, plain.collect()))
    replicated = skew.replicated_join(big, small, ["ip"], ["line_id"], salts=4)
    assert sorted(map(key, replicated.collect())) == sorted(map(key, plain.collect()))


def test_total_order_positions_across_partitions(spark):
    rows = [(i, (i * 37) % 11 if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "line_id bigint, age bigint").repartition(7)
    order = [F.col("age").desc_nulls_last(), F.col("line_id").asc()]
    got = ranking.total_order_positions(df, order).collect()
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r["pos"], r["line_id"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(expect)]


def test_top_n_per_group_breaks_ties_and_keeps_short_groups(spark):
    df = spark.createDataFrame([("d1", "b", 5), ("d1", "a", 5), ("d1", "c", 5), ("d1", "z", 9), ("d2", "x", 1)],
                               "date string, page string, uv bigint")
    top = ranking.top_n_per_group(df, ["date"], [F.desc("uv"), F.asc("page")], 3)
    got = sorted((r["date"], r["rank"], r["page"]) for r in top.collect())
    assert got == [("d1", 1, "z"), ("d1", 2, "a"), ("d1", 3, "b"), ("d2", 1, "x")]


def test_allow_list_filter(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "city string, page string")
    assert relational.allow_list_filter(df, {}).count() == 3
    assert relational.allow_list_filter(df, {"city": []}).count() == 0
    many = [f"v{i}" for i in range(5000)] + ["b"]
    assert [r["city"] for r in relational.allow_list_filter(df, {"city": many}, spark).collect()] == ["b"]
    assert relational.allow_list_filter(df, {"city": ["a", "c"], "page": ["x"]}).count() == 1


def test_lookup_join_never_multiplies_rows(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "line_id bigint, key bigint")
    lookup = spark.createDataFrame([(10, "b"), (10, "a"), (30, "c")], "id bigint, name string")
    out = relational.lookup_join(facts, lookup, "key", "id", ["name"], order=[F.col("name")])
    assert sorted((r["line_id"], r["name"]) for r in out.collect()) == [(1, "a"), (2, None), (3, None)]


def test_first_per_key_takes_whole_first_row(spark):
    df = spark.createDataFrame([(3, "a", 1), (1, "a", None), (2, None, 5), (4, None, 6)],
                               "line_id bigint, name string, v bigint")
    out = relational.first_per_key(df, ["name"], [F.col("line_id")])
    assert sorted((r["name"] or "", r["line_id"], r["v"]) for r in out.collect()) == [("", 2, 5), ("a", 1, None)]


def test_sample_fraction_by_id_is_partition_independent(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_id")
    a = relational.sample_with_replacement(df, 0.1, 7, id_col="line_id")
    b = relational.sample_with_replacement(df.repartition(9), 0.1, 7, id_col="line_id")
    ga, gb = sorted(r[0] for r in a.collect()), sorted(r[0] for r in b.collect())
    assert ga == gb
    assert abs(len(ga) - 2000) <= 5 * math.sqrt(2000) + 1
    assert len(set(ga)) < len(ga)  # some rows drawn more than once


def test_sample_exact(spark):
    df = spark.range(50).withColumnRenamed("id", "line_id")
    draws = relational.sample_exact(df, 30, 3, "line_id")
    rows = draws.collect()
    assert sorted(r["draw"] for r in rows) == list(range(1, 31))
    assert len({r["line_id"] for r in rows}) < 30  # with replacement, repeats are expected
    again = relational.sample_exact(df.repartition(4), 30, 3, "line_id").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    distinct = relational.sample_exact(df, 30, 3, "line_id", with_replacement=False).collect()
    assert len({r["line_id"] for r in distinct}) == 30
    assert relational.sample_exact(df.limit(0), 2, 3, "line_id").count() == 0


def test_layout_laws(spark):
    df = spark.createDataFrame([(i, f"d{i % 3 if i % 4 else 0}") for i in range(200)],
                               "worker_id bigint, dept string").repartition(5)
    spread = layout.tag_partition(layout.spread_rows(df, 7))
    assert spread.count() == 200 and {r["pid"] for r in spread.collect()} == set(range(7))
    merged = layout.tag_partition(layout.merge_partitions(layout.tag_partition(df, "before"), 3)).collect()
    assert len({r["pid"] for r in merged}) <= 3
    by_before = {}
    for r in merged:
        by_before.setdefault(r["before"], set()).add(r["pid"])
    assert all(len(p) == 1 for p in by_before.values())


def test_unordered_limit_returns_distinct_rows(spark, small):
    from logloom.plans import students
    rows = students.students(spark, small)
    n_rows = rows.count()
    for n in (1, 20, n_rows + 5):
        got = students.students_limit(rows, n).collect()
        assert len(got) == min(n, n_rows) and len({r["line_id"] for r in got}) == len(got)


def test_positions_within_groups_split_a_hot_group(spark):
    # Made-up rows: one group holds most rows and spans several partitions.
    rows = [(i, "hot" if i % 4 else f"g{i % 7}", (i * 31) % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, grp string, t bigint").repartition(6)
    out = ranking.positions_within_groups(df, ["grp"], [F.col("t"), F.col("id")], "pos")
    assert out.count() == 3000
    want = {}
    for grp in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == grp), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert {r["id"]: r["pos"] for r in out.collect()} == want


def test_sample_exact_with_many_draws(spark):
    df = spark.range(40).withColumnRenamed("id", "line_id").withColumn("v", F.col("line_id") * 2)
    draws = relational.sample_exact(df, 500, 11, "line_id").collect()
    assert sorted(r["draw"] for r in draws) == list(range(1, 501))
    assert all(r["v"] == 2 * r["line_id"] for r in draws)
    assert len({r["line_id"] for r in draws}) > 30  # draws spread over the rows
    again = relational.sample_exact(df.repartition(3), 500, 11, "line_id").collect()
    assert sorted(map(tuple, draws)) == sorted(map(tuple, again))
    assert relational.sample_exact(df.limit(0), 500, 11, "line_id").count() == 0


def test_registered_aggregate_has_a_partial_step(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 0.0), ("b", 4.0), ("c", None)], "dept string, salary double")
    register_aggregate(spark, "salary_avg_t", "avg")
    df.createOrReplaceTempView("aggregate_rows")
    by_dept = spark.sql("SELECT dept, salary_avg_t(salary) AS m FROM aggregate_rows GROUP BY dept")
    assert {r["dept"]: r["m"] for r in by_dept.collect()} == {"a": 1.0, "b": 2.0, "c": None}
    assert "partial_avg" in by_dept._jdf.queryExecution().toString()


def test_long_allow_list_keeps_the_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (5000, "c")], "n bigint, city string")
    short, long = [{"city": ["b", "c"]}, {"city": ["b", "c", *map(str, range(1001))]}]
    for allowed in (short, long):
        kept = relational.allow_list_filter(df, allowed, spark)
        assert kept.columns == ["n", "city"] and sorted(r["n"] for r in kept.collect()) == [2, 5000]


def test_large_fraction_is_not_capped(spark):
    df = spark.range(1000).withColumnRenamed("id", "line_id")
    n = relational.sample_with_replacement(df, 100.0, 3, "line_id").count()
    assert abs(n - 100_000) < 5 * 100_000 ** 0.5


def test_more_exact_draws_start_with_the_same_ones(spark):
    df = spark.range(300).withColumnRenamed("id", "line_id")
    for replace in (True, False):
        few, more = [{r["draw"]: r["line_id"] for r in relational.sample_exact(df, n, 7, "line_id", replace).collect()} for n in (100, 101)]
        assert len(few) == 100 and len(more) == 101 and few.items() <= more.items()
