"""Jobs over visitors, products and records in time order, against plain Python
on rows made up for the tests, with one address that dominates."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logloom.operators import ordered
from logloom.plans import cells, journeys, visits, words
from logloom.session import scratch_database
from logloom.sources import catalog
from logloom.sources.lines import parse_access_log
from logloom.streaming import io, requests

START = datetime(2026, 3, 1, tzinfo=UTC)


def log_line(seconds, ip="1.1.1.1", endpoint="/a", status=200, size=5, zone=8):
    local = START + timedelta(seconds=seconds, hours=zone)
    return f"{ip}#-#-#{local:%d/%b/%Y:%H:%M:%S} +{zone:02d}00#GET {endpoint} HTTP/1.1#{status}#{size}"


def timed(spark, lines, cols=("ip", "endpoint", "response_code", "content_size")):
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    return journeys.timed_requests(parse_access_log(raw.union(raw.where("line_id % 3 = 0"))), list(cols))


def test_sessions_of_a_dominant_address(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(0, 400_000), rng.choice(["9.9.9.9"] * 5 + ["a", "b", "c"])) for _ in range(600)]
    rows += [(0, "edge"), (1800, "edge"), (3601, "edge"), (3601, "edge")]  # exactly the pause, and a second more
    lines = [log_line(t, ip, f"/{i}", size=i) for i, (t, ip) in enumerate(rows)]
    by_ip, want = defaultdict(list), []
    for i, (t, ip) in enumerate(rows):
        by_ip[ip].append((t, i))
    for ip, seen in by_ip.items():
        seen.sort()
        cuts = [0] + [k for k in range(1, len(seen)) if seen[k][0] - seen[k - 1][0] > 1800] + [len(seen)]
        want += [(ip, seen[a][0], seen[b - 1][0], b - a, sum(i for _, i in seen[a:b]), f"/{seen[a][1]}", f"/{seen[b - 1][1]}") for a, b in zip(cuts, cuts[1:])]
    start = int(START.timestamp())
    got = journeys.visitor_sessions(timed(spark, lines)).withColumns(
        {c: F.unix_seconds(c) - start for c in ("session_start", "session_end")}).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_checkouts_are_credited_to_the_last_view_in_time(spark):
    day = 86400
    lines = [log_line(100, endpoint="/products/a?x=1"), log_line(100 + day, endpoint="/checkout?y"),  # exactly 24 hours
             log_line(100, "b", "/products/a"), log_line(101 + day, "b", "/checkout"),  # a second too late
             log_line(50, "c", "/checkout"), log_line(50, "c", "/products/p"), log_line(50, "c", "/products/q"),  # same second, later lines
             log_line(60, "c", "/Products/no"), log_line(70, "c", "/checkout"), log_line(7, "d", "/checkout")]
    got = {r["line_id"]: (r["product_path"], r["product_time"]) for r in journeys.checkout_attribution(timed(spark, lines)).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "/products/a", 3: None, 4: "/products/q", 8: "/products/q", 9: None}
    assert got[3][1] is None and len(got) == 5


def test_report_leaves_the_change_out_after_a_missing_day(spark):
    days = [0, 0, 0, 1, 3]
    report = {r["day"].day: r for r in journeys.daily_site_report(timed(spark, [log_line(d * 86400 + 5, size=i) for i, d in enumerate(days)])).collect()}
    assert {d: r["requests_change"] for d, r in report.items()} == {1: None, 2: -2, 4: None}
    assert (report[1]["median_size"], report[1]["p95_size"]) == (1, 2)


def test_report_reads_the_log_once(spark):
    report = journeys.daily_site_report(timed(spark, [log_line(5), log_line(90_000)]))
    assert "date_time" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.count() == 2


def test_report_counts_visitors_once(spark):
    schema = "at bigint, ip string, endpoint string, response_code int, content_size bigint"
    report = journeys.daily_site_report(spark.createDataFrame([(5, "1.1.1.1", "/a", 200, 3), (90_000, "1.1.1.1", "/a", 200, None)], schema))
    scans = [x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x and "ip#" in x]
    assert len(scans) == 1


def test_report_keeps_requests_without_address_or_endpoint(spark):
    schema = "at bigint, ip string, endpoint string, response_code int, content_size bigint"
    rows = [(5, None, "/a", 200, 3), (5, None, "/a", 200, 3), (6, "1.1.1.1", None, 500, 9), (86_400, "", "", None, 1), (None, "1.1.1.1", "/a", 200, 1)]
    report = journeys.daily_site_report(spark.createDataFrame(rows, schema)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(3, 2, 15, 1, 3, 9, "/a", None), (1, 1, 1, 0, 1, 1, "", -2)]
    assert journeys.daily_site_report(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("scale", [1, 10**6, 2**55])
def test_percentiles_are_values_that_occur(spark, scale):
    rng = random.Random(2)
    values = {g: [rng.randrange(-20, 120) * scale for _ in range(rng.randrange(1, 200))] for g in range(6)}
    counts = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v bigint").groupBy("g", "v").agg(F.count("*").alias("n"))
    got = ordered.exact_percentiles(counts, "g", "v", "n", {"p1": 1, "p50": 50, "p95": 95, "p100": 100}).collect()
    assert {tuple(r) for r in got} == {(g, *(sorted(vs)[math.ceil(len(vs) * p / 100) - 1] for p in (1, 50, 95, 100))) for g, vs in values.items()}


def test_person_history_has_no_gaps(spark):
    rng = random.Random(3)
    held = {(rng.choice(["p"] * 6 + ["q", "r"]), rng.choice(["age", "city", "name", "other"]), rng.randrange(40) * 900_000): rng.randrange(99) for _ in range(400)}
    frame = spark.createDataFrame([(k, "info", q, ts, bytearray(f"{v}é".encode())) for (k, q, ts), v in held.items()] + [("z", "else", "age", 5, bytearray(b"1"))],
                                  "row_key string, family string, qualifier string, ts bigint, value binary")
    want = []
    for key in "pqr":
        starts = sorted({ts for k, q, ts in held if k == key and q != "other"})
        for ts, after in zip(starts, [*starts[1:], None]):
            newest = [max(((t, v) for (k, n, t), v in held.items() if (k, n) == (key, q) and t <= ts), default=None) for q in ("age", "city", "name")]
            want.append((key, ts, after, *(n and f"{n[1]}é" for n in newest)))
    history = cells.person_history(frame)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(want, key=repr)
    now = {tuple(r) for r in history.where("valid_to IS NULL").drop("valid_from", "valid_to").collect()}
    assert now == {tuple(r) for r in cells.cells_to_rows(frame).where("row_key != 'z'").collect()}


def test_retention_and_cube_laws(spark, odd):
    seen = visits.visitor_retention_job(spark, odd).collect()
    first = [r for r in seen if r["day_offset"] == 0]
    assert {r["cohort_date"] for r in first} == {r["cohort_date"] for r in seen} and all(r["share"] == 1 and r["visitors"] == r["cohort_size"] for r in first)
    assert sum(r["cohort_size"] for r in first) == visits.visitor_days(visits.parse_visit_log(spark.read.parquet(f"{odd}/visit_log.parquet")).rows).select("ip").distinct().count()
    cube = visits.visit_cube_job(spark, odd)
    total = cube.where("date IS NULL AND city IS NULL AND page IS NULL").first()["visits"]
    for column, rest in (("date", "city IS NULL AND page IS NULL"), ("city", "date IS NULL AND page IS NULL"), ("page", "city IS NULL AND date IS NULL")):
        assert cube.where(f"{column} IS NOT NULL AND {rest}").agg(F.sum("visits")).first()[0] == total


def test_store_holds_each_request_once_whatever_the_batches(spark, tmp_dir):
    rng = random.Random(4)
    lines = [(i, log_line(rng.randrange(5 * 86400), rng.choice("ab"), rng.choice(["/x", "/y"]), rng.choice([200, 500]))) for i in range(60)]
    lines += [(70, "broken"), (71, lines[0][1].replace("Mar", "mar")), (72, "")]
    frame = lambda rows: spark.createDataFrame(rows, "line_id bigint, line string").coalesce(1)
    results = []
    for run, batches in enumerate(([lines], [lines[40:], lines[:45], lines[10:], lines[:1]])):
        store, quarantine, alerts, source = (f"{tmp_dir}/{run}/{name}" for name in ("store", "quarantine", "alerts", "source"))
        then = requests.refresh_alerts(store, alerts)
        for batch in batches:  # each is a new file and a restart of the stream
            frame(batch).write.mode("append").parquet(source)
            stream = spark.readStream.schema("line_id bigint, line string").parquet(source)
            io.run_available(requests.start_request_store(stream, store, quarantine, f"{tmp_dir}/{run}/checkpoint", then))
        requests.request_store_sink(store, quarantine, then)(frame(batches[-1]), len(batches) - 1)  # a batch that runs again
        rows = requests.read_store(spark, store)
        assert rows.count() == 60 and rows.where("day != CAST(request_time AS DATE)").count() == 0
        assert sorted(r["line_id"] for r in spark.read.parquet(quarantine).collect()) == [70, 71, 72]
        results.append((sorted(map(tuple, rows.collect())), sorted(map(str, spark.read.parquet(alerts).collect()))))
    assert results[0] == results[1]


def test_archive_keeps_every_line(spark, tmp_dir):
    lines = ["", " a\t", "a", "a", "é\r", "\\N"]
    for part in (lines[:4], lines[4:]):
        words.archive_lines(spark.createDataFrame([(x,) for x in part], "line string"), f"{tmp_dir}/archive")
    archive = spark.read.orc(f"{tmp_dir}/archive")
    assert archive.columns == ["message"] and sorted(r[0] for r in archive.collect()) == sorted(lines)


def test_delimited_tables_keep_any_field(spark, tmp_dir):
    lines = ["\\N,4", ",5", "null,x", '"q",7', "\\,8", "only", " s ,9"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{tmp_dir}/in")
    table = catalog.reload_delimited_table(spark, scratch_database(spark, "delimited"), "fields", f"{tmp_dir}/in", [("name", "string"), ("n", "int")])
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(
        [("\\N", 4), ("", 5), ("null", None), ('"q"', 7), ("\\", 8), ("only", None), (" s ", 9)], key=repr)

