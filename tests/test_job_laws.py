"""Jobs whose result SQL cannot state exactly, checked on the real tables
against brute-force computations or the laws their results must obey."""

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logloom.plans import cells, students, workers
from logloom.streaming import products


def table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def jvm_split(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_watermark_counts_lie_between_bounds(spark, folder):
    events, seen = [], set()
    for r in sorted(table_rows(folder, "product_events"), key=lambda r: (r["arrival_ts"], r["event_id"])):
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        f = jvm_split(r["line"], ",")
        if len(f) < 3:
            continue
        try:
            t = dt.datetime.strptime(f[0], "%Y-%m-%d-%H:%M:%S")
        except ValueError:
            continue
        events.append((t, f[1]))
    delay = dt.timedelta(seconds=20)
    upper, lower, prev_max = Counter(), Counter(), None
    for t, cat in events:
        epoch = int((t - dt.datetime(1970, 1, 1)).total_seconds())
        first = epoch - epoch % 300
        for start in (first, first - 300):
            key = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start), cat)
            upper[key] += 1
            if prev_max is None or t > prev_max - delay:
                lower[key] += 1
        prev_max = t if prev_max is None else max(prev_max, t)
    got = {(r["window_start"], r["category"]): r["count"]
           for r in products.stream_watermark_counts_job(spark, folder).collect()}
    assert all(lower[k] <= c <= upper[k] for k, c in got.items())
    closed_by = max(t for t, _ in events) - delay
    required = [k for k in lower if lower[k] > 0 and k[0] + dt.timedelta(minutes=10) <= closed_by]
    assert all(k in got for k in required)


def test_cells_to_rows_on_the_table(spark, folder):
    newest = {}
    for r in table_rows(folder, "person_cells"):
        newest.setdefault(r["row_key"], {})
        if r["family"] != "info" or r["qualifier"] not in ("age", "city", "name"):
            continue
        cur = newest[r["row_key"]].get(r["qualifier"])
        if cur is None or r["ts"] > cur[0]:
            newest[r["row_key"]][r["qualifier"]] = (r["ts"], r["value"].decode("utf-8", errors="replace"))
    want = {k: tuple(v.get(q, (None, None))[1] for q in ("age", "city", "name")) for k, v in newest.items()}
    got = {r["row_key"]: (r["age"], r["city"], r["name"]) for r in cells.cells_to_rows_job(spark, folder).collect()}
    assert got == want


def test_sampling_jobs(spark, folder):
    rows = students.students(spark, folder)
    n = rows.count()
    ids = {r["line_id"] for r in rows.select("line_id").collect()}
    sample = students.students_sample_fraction_job(spark, folder, 0.1, 5).collect()
    assert abs(len(sample) - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 1
    assert {r["line_id"] for r in sample} <= ids
    draws = students.students_sample_exact_job(spark, folder, 7, 5).collect()
    assert sorted(r["draw"] for r in draws) == list(range(1, 8)) and {r["line_id"] for r in draws} <= ids
    again = students.students_sample_exact_job(spark, folder, 7, 5).collect()
    assert sorted(map(tuple, draws)) == sorted(map(tuple, again))


def test_worker_layout_jobs(spark, folder):
    base = sorted(map(tuple, workers.workers(spark, folder).collect()))
    spread = workers.repartition_rows_job(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in spread) == base and {r["pid"] for r in spread} <= set(range(7))
    merged = workers.coalesce_rows_job(spark, folder)
    assert merged.rdd.getNumPartitions() <= 3 and sorted(tuple(r)[:4] for r in merged.collect()) == base
    tagged = workers.tag_partition_job(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in tagged) == base
    ranged = workers.workers_by_department_job(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in ranged) == base and {r["pid"] for r in ranged} <= set(range(4))
    order = [(r["pid"], r["dept"], r["worker_id"]) for r in sorted(ranged, key=lambda r: (r["dept"], r["worker_id"]))]
    assert order == sorted(order)
