"""Column expressions for splitting, typing and decoding text."""

from pyspark.sql import functions as F

from logloom.functions import text as T


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_tab_split_drops_only_trailing_empty_tokens(spark):
    cases = {"a\tb": ["a", "b"], "a\t\t": ["a"], "\ta": ["", "a"], "a\t\tb": ["a", "", "b"],
             "\t\t": [], "": [""], "a b": ["a b"]}
    got = dict(one_col(spark, list(cases)).select("v", T.split_tabs("v").alias("s")).collect())
    assert got == cases


def test_whitespace_split_uses_runs_of_ascii_whitespace(spark):
    cases = {"a  b\t\tc": ["a", "b", "c"], " a": ["", "a"], "a \r\n": ["a"], " \t ": [], "": [""],
             "a\x0bb\x0cc": ["a", "b", "c"], "a b": ["a b"]}
    got = dict(one_col(spark, list(cases)).select("v", T.split_whitespace("v").alias("s")).collect())
    assert got == cases


def test_char_split_treats_separator_literally(spark):
    row = one_col(spark, ["a#b#", "a.b"]).select(T.split_char("v", "#").alias("h"),
                                                  T.split_char("v", ".").alias("d")).collect()
    assert row[0]["h"] == ["a", "b"] and row[1]["d"] == ["a", "b"]


def test_field_at_is_null_past_the_end(spark):
    row = one_col(spark, ["a,b"]).select(T.field_at(T.split_char("v", ","), 5).alias("x")).first()
    assert row["x"] is None


def test_strict_int_accepts_only_plain_digits(spark):
    cases = {"+200": 200, "-5": -5, "007": 7, "200\r": None, " 200": None, "2 00": None,
             "12.0": None, "99999999999": None, "": None, "n/a": None}
    got = dict(one_col(spark, list(cases)).select("v", T.strict_int("v", "int").alias("i")).collect())
    assert got == cases
    big = one_col(spark, ["99999999999"]).select(T.strict_int("v", "bigint").alias("i")).first()["i"]
    assert big == 99999999999


def test_trimmed_int_strips_spaces_tabs_and_controls(spark):
    cases = {" 17": 17, "\t017 ": 17, "17\r": 17, "1 7": None, "": None}
    got = dict(one_col(spark, list(cases)).select("v", T.trimmed_int("v").alias("i")).collect())
    assert got == cases
    spaces_only = one_col(spark, ["\t7", " 7 "]).select(T.trimmed_int("v", controls=False).alias("i"))
    assert [r["i"] for r in spaces_only.collect()] == [None, 7]


def test_decode_replaces_invalid_bytes_like_python(spark):
    # Made-up byte strings: a stray continuation byte, a cut-off sequence and
    # an invalid lead byte between valid text.
    samples = [b"ok", b"a\x80b", b"caf\xc3", b"x\xe2\x82y", b"\xff\xfe", "ünï😀".encode()]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "b binary")
    got = [r[0] for r in df.select(T.decode_utf8("b")).collect()]
    assert got == [b.decode("utf-8", errors="replace") for b in samples]


def test_code_points_count_emoji_once(spark):
    got = one_col(spark, ["a😀b", "", "ﬁ"]).select(T.code_points("v")).collect()
    assert [r[0] for r in got] == [3, 0, 1]


def test_null_text_and_row_map(spark):
    df = spark.createDataFrame([("Ann", None)], "name string, age int")
    row = df.select(T.null_text("age").alias("t"), T.row_map(["name", "age"]).alias("m")).first()
    assert row["t"] == "null"
    assert row["m"] == {"name": "Ann", "age": None}


def test_bucket_is_stable_and_in_range(spark):
    df = spark.range(1000).select(T.bucket(7, "id").alias("b"), F.col("id"))
    first = [r["b"] for r in df.orderBy("id").collect()]
    second = [r["b"] for r in df.repartition(5).orderBy("id").collect()]
    assert first == second and set(first) <= set(range(7)) and len(set(first)) == 7
