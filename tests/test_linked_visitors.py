"""Visitors found through shared logins, and carts left behind, against plain
Python on requests made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from logloom.plans import journeys
from logloom.streaming import requests

START = datetime(2026, 3, 1, 22, tzinfo=UTC)


def test_linked_visitors(spark):
    rng = random.Random(3)
    rows = [(f"10.0.0.{rng.randrange(80)}", rng.choice(["-", "", f"u{rng.randrange(60)}"])) for _ in range(150)]
    rows += [("gateway", f"u{i}") for i in range(11)] + [("ten", f"only{i}") for i in range(10)]  # one login too many, and just few enough
    rows += [(f"chain{i // 2}", f"link{(i + 1) // 2}") for i in range(60)]  # a chain of 61 members
    rows += [("star" + str(i), "popular") for i in range(200)] + [("U1", "u1"), ("Ü", "-"), ("user:u1", "-")] + rows[:20]
    logins = defaultdict(set)
    for ip, user in rows:
        logins[f"ip:{ip}"] |= {f"user:{user}"} - {"user:-", "user:"}
    parent = {m: m for ip, users in logins.items() for m in (ip, *users)}

    def root(member):
        while parent[member] != member:
            member = parent[member]
        return member

    for ip, users in logins.items():
        for user in users if len(users) <= 10 else ():
            low, high = sorted([root(ip), root(user)], key=str.encode)
            parent[high] = low
    addresses, users = (Counter(root(m) for m in parent if m.startswith(kind)) for kind in ("ip:", "user:"))
    want = [(m, root(m), addresses[root(m)], users[root(m)]) for m in parent]
    got = journeys.linked_visitors(spark.createDataFrame(rows, "ip string, user_id string")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_visitors(spark):
    assert journeys.linked_visitors(spark.createDataFrame([], "ip string, user_id string")).count() == 0


def test_carts_in_any_order_of_batches(spark, tmp_dir):
    """A cart of the evening is settled by a checkout after midnight that arrives late."""
    steps = [(0, "a", "/cart?x=1"), (3600, "a", "/checkout"),  # exactly in time
             (0, "b", "/cart"), (3601, "b", "/checkout"),  # a second too late
             (7000, "c", "/cart"), (9000, "c", "/checkout"), (50, "d", "/cart"), (50, "d", "/cart"), (50, "e", "/checkout"),
             (50, "f", "/Cart"), (90_000, "g", "/cart"), (93_600, "h", "/a"), (89_999, "i", "/cart"), (89_999, "i", "/carts")]
    line = lambda at, ip, path: f"{ip}#-#-#{START + timedelta(seconds=at):%d/%b/%Y:%H:%M:%S} +0000#GET {path} HTTP/1.1#200#5"
    lines = [(i, line(*step)) for i, step in enumerate(steps)]
    for run, (order, early) in enumerate([(range(14), {2}), ([5, 11, 3, 4, 0, 2, 13, 12, 10, 9, 8, 7, 6, 1], {0})]):
        store, bad, carts = (f"{tmp_dir}/{run}/{kind}" for kind in ("store", "bad", "carts"))
        write = requests.request_store_sink(store, bad, requests.refresh_carts(store, carts))
        picked = [lines[i] for i in order]
        found = []
        for batch_id, batch in enumerate([picked[:5], picked[5:], picked[:3]]):  # the last one is sent again
            write(spark.createDataFrame(batch, "line_id bigint, line string"), batch_id)
            found.append({r["line_id"] for r in requests.abandoned_carts(spark, carts).collect()})
        assert found == [early, {2, 7, 12}, {2, 7, 12}]  # a late checkout takes back what was found early
