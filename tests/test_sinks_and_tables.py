"""Sinks, catalog tables, wide-column cells and small-report edge cases."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from logloom.plans import cells, products, students, visits
from logloom.plans import words as W
from logloom.session import checkpoint_root, scratch_database
from logloom.sources import catalog


def test_cells_to_rows_against_brute_force(spark):
    # Made-up cells: versions, a missing field, a comma, a bad byte, another family.
    rows = [("r1", "info", "name", 1, b"Ann, B"), ("r1", "info", "name", 5, b"Ann C"),
            ("r1", "info", "age", 3, b"30"), ("r2", "info", "city", 2, b"x\xffy"),
            ("r2", "other", "name", 9, b"no"), ("r3", "other", "age", 1, b"7"),
            ("r1", "info", "extra", 9, b"ignored")]
    df = spark.createDataFrame([(a, b, c, d, bytearray(e)) for a, b, c, d, e in rows],
                               "row_key string, family string, qualifier string, ts bigint, value binary")
    out, seen = cells.cells_to_rows_counted(df)
    got = {r["row_key"]: (r["age"], r["city"], r["name"]) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        vals = []
        for q in ("age", "city", "name"):
            cand = [r for r in rows if r[0] == key and r[1] == "info" and r[2] == q]
            vals.append(max(cand, key=lambda r: r[3])[4].decode("utf-8", "replace") if cand else None)
        want[key] = tuple(vals)
    assert got == want
    assert seen.get["rows"] == 3


def test_text_sinks(spark, tmp_dir):
    counts = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("ünï", 3)], "word string, count bigint")
    back = W.sink_text_pairs(spark, counts, f"{tmp_dir}/pairs")
    assert sorted(r[0] for r in back.collect()) == ["((x),1)", "(a,b,2)", "(ünï,3)"]
    with pytest.raises(Exception):
        W.sink_text_pairs(spark, counts, f"{tmp_dir}/pairs")
    import datetime as dt
    t = dt.datetime(2026, 3, 4, 5, 6, 7)
    W.sink_text_compacted(spark, counts, f"{tmp_dir}/runs", n_files=2, run_time=t)
    files = [f for f in os.listdir(f"{tmp_dir}/runs/20260304050607") if f.startswith("part-")]
    assert len(files) == 2
    wc = W.write_word_counts(spark, counts, f"{tmp_dir}/wc")
    assert sorted(map(tuple, wc.collect())) == sorted(map(tuple, counts.collect()))


def test_category_top_products_appends(spark, tmp_dir):
    path = f"{tmp_dir}/counts.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ip1,c,p1,5\nip2,c,p2, 9\nip3,c,p3,7\nip0,c,p4,7\nip4,c,p5,n/a\nip5,d,q,\n")
    db = scratch_database(spark, "t_products")
    top = products.category_top_products(spark, db, path).collect()
    assert sorted((r["category"], r["rank"], r["ipaddress"]) for r in top) == [
        ("c", 1, "ip0"), ("c", 2, "ip3"), ("c", 3, "ip1"), ("d", 1, "ip5")]
    products.category_top_products(spark, db, path)
    assert spark.table(f"`{db}`.`top3_result`").count() == 8


def test_insert_by_position_needs_existing_table(spark):
    df = spark.createDataFrame([(1, "a", 2)], "line_id bigint, name string, age int")
    with pytest.raises(ValueError):
        catalog.insert_by_position(df, "no_such_table_anywhere")


def test_conform_schema_fails_on_missing_column(spark):
    df = spark.createDataFrame([("a", 1)], "name string, age bigint")
    with pytest.raises(ValueError):
        students.conform_schema(df, students.STUDENT_RECORD_TYPE)


def test_daily_top_pages_edge_cases(spark):
    # Made-up visits: a day with two pages, a tie at third place, city case.
    rows = [(1, "a", "d1", "p1", "riverton"), (2, "b", "d1", "p2", "riverton"),
            (3, "a", "d2", "x", "riverton"), (4, "b", "d2", "y", "riverton"), (5, "c", "d2", "z", "riverton"),
            (6, "d", "d2", "w", "riverton"), (7, "e", "d2", "x", "riverton"), (8, "f", "d2", "x", "Riverton")]
    v = spark.createDataFrame(rows, "line_id bigint, ip string, date string, page string, city string")
    got = [(r["date"], r["page"], r["uv"], r["rank"], r["day_total"]) for r in visits.daily_top_pages(v).collect()]
    assert got == [("d2", "x", 2, 1, 4), ("d2", "w", 1, 2, 4), ("d2", "y", 1, 3, 4),
                   ("d1", "p1", 1, 1, 2), ("d1", "p2", 1, 2, 2)]
    assert visits.daily_top_pages(v, []).count() == 0


def test_daily_top_pages_are_not_saved_over_an_existing_table(spark):
    database = scratch_database(spark, "top_pages")
    report = spark.createDataFrame([("d1", "p1", 2, 1, 2)], "date string, page string, uv bigint, rank int, day_total bigint")
    assert visits.save_daily_top_pages(spark, report, f"{database}.top").count() == 1
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        visits.save_daily_top_pages(spark, report.limit(0), f"{database}.top")
    assert spark.table(f"{database}.top").count() == 1


def test_a_cluster_needs_a_named_shared_folder():
    # A stand-in for a session on a cluster without a checkpoint folder.
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_str_len_and_age_next(spark):
    df = spark.createDataFrame([(1, " a😀 ", 3), (2, None, None), (3, "", 9)], "line_id bigint, name string, age bigint")
    lens = dict(students.student_name_lengths(spark, df).collect())
    assert lens == {1: 4, 2: 0, 3: 0}
    nxt = {r["line_id"]: r["age_next"] for r in students.students_age_next(df.repartition(3)).collect()}
    assert nxt == {1: 4, 2: None, 3: 10}


def test_delimited_tables_keep_empty_text_and_carriage_returns(spark, tmp_dir):
    from logloom.session import scratch_database
    from logloom.sources.catalog import reload_delimited_table
    lines = [",4", "a\rb,5", '"q",6', "\\N2,7", " s ,8", "x"]
    with open(f"{tmp_dir}/people.txt", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    back = reload_delimited_table(spark, scratch_database(spark, "delimited"), "people", f"{tmp_dir}/people.txt",
                                  [("name", "string"), ("age", "int")])
    assert {tuple(r) for r in back.collect()} == {("", 4), ("a\rb", 5), ('"q"', 6), ("\\N2", 7), (" s ", 8), ("x", None)}


def test_compacted_sink_writes_exactly_the_files_asked_for(spark, tmp_dir):
    import glob
    from logloom.plans import words
    counts = spark.createDataFrame([(f"w{i}", i) for i in range(9)], "word string, count bigint")
    assert words.sink_text_compacted(spark, counts, f"{tmp_dir}/out", n_files=8).count() == 9
    assert len(glob.glob(f"{tmp_dir}/out/*/part-*")) == 8
    with pytest.raises(ValueError, match="fewer lines"):
        words.sink_text_compacted(spark, counts.limit(2), f"{tmp_dir}/few", n_files=8)


def test_appending_to_an_orc_folder_keeps_earlier_rows(spark, tmp_dir):
    spark.range(3).write.orc(f"{tmp_dir}/orc")
    spark.range(3, 5).write.mode("append").orc(f"{tmp_dir}/orc")
    assert sorted(r["id"] for r in spark.read.orc(f"{tmp_dir}/orc").collect()) == [0, 1, 2, 3, 4]


def test_missing_output_is_empty_but_broken_output_is_an_error(spark, tmp_dir):
    from logloom.session import read_if_written
    assert read_if_written(spark, f"{tmp_dir}/nothing", "id bigint").count() == 0
    with open(f"{tmp_dir}/broken.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_if_written(spark, f"{tmp_dir}/broken.parquet", "id bigint").count()
