"""Keywords against a plain count, how many rows the search writes, and how many documents a task holds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logloom.plans import words

# Made-up texts: common words everywhere, rarer ones here and there.
TEXTS = [(i, " ".join(["the", "of", f"w{i % 3}", f"x{i % 7}", f"x{i % 7}", f"y{i % 31}"] + [f"z{i * j % 97}" for j in range(25)]))
         for i in range(120)]
ODD = [(7, "again the x0 x0"), (None, "the of nobody"), (None, "nobody\tz5"), (200, None), (201, ""), (202, " \n\x0b "), (203, "the")]


def counted(rows, k):
    found = defaultdict(Counter)
    for doc_id, text in rows:
        if (text or "").split():
            found[doc_id].update(text.split())
    held = Counter(word for counts in found.values() for word in counts)
    out = []
    for doc_id, counts in found.items():
        scores = sorted((-round(n * math.log(len(found) / held[w]), 6), w) for w, n in counts.items())
        out += [(doc_id, rank, w, -score) for rank, (score, w) in enumerate(scores[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("options", [{}, {"common_share": 0.002}, {"common_share": 0.02, "k": 3}, {"common_share": 1.0}, {"task_bytes": 500}])
def test_keywords_equal_a_plain_count(spark, options):
    docs = spark.createDataFrame(TEXTS + ODD, "doc_id bigint, text string")
    got = sorted((tuple(r) for r in words.document_keywords(docs, **options).collect()), key=repr)
    want = counted(TEXTS + ODD, options.get("k", 5))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1e-6)


def test_no_documents_give_no_keywords(spark):
    assert words.document_keywords(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_words_that_cannot_be_keywords_are_not_moved(spark, monkeypatch):
    written = []

    def recorded(df, label, write=words.materialize):
        back = write(df, label)
        written.append(back.count() if "doc_id" in back.columns else 0)
        return back

    monkeypatch.setattr(words, "materialize", recorded)
    words.document_keywords(spark.createDataFrame(TEXTS, "doc_id bigint, text string")).count()
    pairs = sum(len(set(text.split())) for _, text in TEXTS)
    assert max(written) < pairs / 2


def test_tasks_hold_few_documents_however_many_there_are(spark, monkeypatch):
    held = []

    def recorded(df, label, write=words.materialize):
        if "doc_id" in df.columns:
            tasks = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("doc_id").alias("documents"))
            held.append(tasks.agg(F.max("documents")).first()[0])
        return write(df, label)

    monkeypatch.setattr(words, "materialize", recorded)
    size = sum(len(text) for _, text in TEXTS)
    for times in (1, 4):
        rows = [(i + len(TEXTS) * n, text) for n in range(times) for i, text in TEXTS]
        words.document_keywords(spark.createDataFrame(rows, "doc_id bigint, text string"), task_bytes=size // 20).count()
    assert max(held) < len(TEXTS) / 4
