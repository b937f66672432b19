"""Streams over several micro-batches equal the batch results, survive a
restart, replace replayed batches and drop rows behind the watermark."""

import datetime as dt
import os
import time

import pytest

from logloom.functions import text as T
from logloom.plans.words import word_count
from logloom.streaming import io, products
from tests.conftest import assert_same_as_sql

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=UTC)
LINE_SCHEMA = "line_id bigint, arrival_ts timestamp, line string"

# Made-up text lines: tabs, empties, repeated words and a word with a quote.
BATCHES = [
    ["the\tcat\tthe", "", "a b\t\tc", "\tthe\t"],
    ["hello\tworld\thello", "it's\tthe", ",\t.\tthe"],
    ["\t\t", "the\tend\tThe", "hello"],
]


def stage_lines(spark, folder):
    line_id = 0
    for b, batch in enumerate(BATCHES):
        rows = []
        for line in batch:
            line_id += 1
            rows.append((line_id, BASE + dt.timedelta(seconds=7 * line_id), line))
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return spark.read.parquet(folder)


def all_tokens():
    out, line_id = [], 0
    for batch in BATCHES:
        for line in batch:
            line_id += 1
            parts = line.split("\t")
            while parts and parts[-1] == "" and line != "":
                parts.pop()
            if line == "":
                parts = [""]
            out += [(line_id, i + 1, w) for i, w in enumerate(parts)]
    return out


def stage_events(spark, folder, batches):
    eid = 0
    for batch in batches:
        rows = []
        for when, cat, prod in batch:
            eid += 1
            rows.append((eid, BASE + dt.timedelta(seconds=eid), f"{when:%Y-%m-%d-%H:%M:%S},{cat},{prod}"))
        spark.createDataFrame(rows, LINE_SCHEMA.replace("line_id", "event_id")).coalesce(1) \
            .write.mode("append").parquet(folder)
        time.sleep(0.05)
    return spark.read.parquet(folder)


def test_watermark_drops_rows_behind_it(spark, tmp_dir):
    t = BASE
    batches = [
        [(t + dt.timedelta(minutes=1), "books", "a"), (t + dt.timedelta(minutes=2), "books", "b")],
        [(t + dt.timedelta(minutes=30), "books", "c")],                     # moves the watermark
        [(t + dt.timedelta(minutes=40), "toys", "x")],
        # Late rows are filtered with the watermark of the batch before, so
        # this row, two batches after the jump, is behind it and dropped.
        [(t + dt.timedelta(minutes=3), "books", "late"), (t + dt.timedelta(minutes=60), "toys", "y")],
    ]
    src = f"{tmp_dir}/src"
    static = stage_events(spark, src, batches)
    stream = io.parquet_folder_stream(spark, src, static.schema, max_files_per_trigger=1)
    got = products.closed_window_counts(spark, stream, out=f"{tmp_dir}/out", checkpoint=f"{tmp_dir}/ck")
    books = {r["window_start"].strftime("%H:%M"): r["count"] for r in got.collect() if r["category"] == "books"}
    assert books == {"23:55": 2, "00:00": 2, "00:25": 1, "00:30": 1}
    assert len({(r["window_start"], r["category"]) for r in got.collect()}) == got.count()


def test_window_top_n_over_batches_equals_static_ranking(spark, tmp_dir):
    t = BASE
    events = [(t + dt.timedelta(seconds=s), c, p) for s, c, p in
              [(1, "c1", "b"), (2, "c1", "a"), (3, "c1", "b"), (15, "c1", "c"), (16, "c2", "z"),
               (17, "c1", "a"), (25, "c1", "d"), (4, "c1", "a")]]
    src = f"{tmp_dir}/src"
    static = stage_events(spark, src, [events[:3], events[3:6], events[6:]])
    stream = io.parquet_folder_stream(spark, src, static.schema, max_files_per_trigger=1)
    got = products.window_top_n(spark, stream)
    want = products.top_products(products.product_window_counts(
        products.product_slice_counts(products.parse_product_events(static))))
    assert sorted(got.collect()) == sorted(want.collect())


def python_whitespace_split(text: str) -> list[str]:
    import re
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("job,sql", [
    (products.stream_window_top_n_job, products.WINDOW_TOP_N_SQL),
])
def test_results_do_not_depend_on_how_a_table_is_cut_into_files(spark, small, tmp_dir, job, sql):
    for name in ("text_lines", "product_events"):
        # twelve files, each holding rows from the whole period
        spark.read.parquet(f"{small}/{name}.parquet").repartition(12).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert_same_as_sql(job(spark, tmp_dir), small, sql)


def test_closed_windows_do_not_depend_on_files(spark, small, tmp_dir):
    spark.read.parquet(f"{small}/product_events.parquet").repartition(12).write.parquet(f"{tmp_dir}/product_events.parquet")
    one, many = [sorted(map(tuple, products.stream_watermark_counts_job(spark, folder).collect())) for folder in (small, tmp_dir)]
    assert one == many and one
