"""Inputs that are easily lost: short test items, short names, long white
space, and own texts under a repeated id.  All are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logloom.llm import decontamination, jobs, similar_sets, surrogates, token_counts


def test_short_items_and_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "so who wrote Hamlet? nobody"), (2, "wrote who hamlet"), (3, "one two three four five six seven"),
                                  (4, None), (None, "WHO wrote hamlet")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet"), (None, "two three four five six"), (8, "seven"), (9, "..."), (None, None)],
                                  "item_id bigint, text string")
    found = decontamination.find_items(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 7), (None, 7), (3, None), (3, 8)}


def test_every_short_name_gets_another(spark):
    for key in (b"k", jobs.SURROGATE_KEY.encode()):
        letters = "abcdefghijklmnopqrstuvwxyz"
        names = [a.upper() + b for a in letters for b in letters] + ["Oh", "Im", "Eva", "Bo", "Лев", "Öz"]
        new = [surrogates.person_name(n, key) for n in names]
        assert all(a != b for a, b in zip(names, new)) and len(set(new)) == len(set(names))
    text, _ = surrogates.replace_entities("Mr Al met Ms An. Al left.", b"k")
    assert "Al" not in text and "An" not in text


def test_very_long_white_space_has_the_same_tokens(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE), "rb") as file:
        encoding, _ = token_counts._encoder(file.read())
    assert len(token_counts._encode(encoding, " " * 1_500_000 + "x")) > 1
    monkeypatch.setattr(token_counts, "LONG_RUN", 3)
    monkeypatch.setattr(token_counts, "LONG_SPACE", token_counts.re.compile(r"\s{3,}"))
    for text in ["a    b", "a \n\n\n", "    ", "x\n\n\n\n  1", "it's   　  's", " \t\t\t!", "a   b    c   "]:
        assert token_counts._encode(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_only_near_copies_are_dropped(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(words[:-1] + ["end"]), " ".join(reversed(words))
    rows = [(1, text), (5, text), (5, other), (5, other), (7, " ".join(words[::2])), (7, " ".join(words[::2]) + " x"), (8, None), (8, ""), (None, near)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, text_key string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted([(r["doc_id"] or 0, (r["text"] or "")[:5]) for r in kept.collect()])
    assert got == [(0, "w0 w1"), (1, "w0 w1"), (5, "w59 w"), (7, "w0 w2"), (8, ""), (8, "")]


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Made-up texts with one passage in common, and a near copy of the last."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join(f"t{n}w{i}" for i in range(400)) + " " + passage for n in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " end"])), "doc_id bigint, text string")
    compared, write = [], similar_sets.materialize

    def counting(df, label):
        out = write(df, label)
        if label == "listed_sets":
            compared.append(out.count())
        return out

    monkeypatch.setattr(similar_sets, "materialize", counting)
    groups = similar_sets.similar_documents(docs, shingle_words=5, percent=80).collect()
    assert compared == [2]
    assert {r["doc_id"]: r["component_id"] for r in groups} == {**{i: i for i in range(60)}, 60: 59}


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_are_never_further_apart_than_their_sets(percent):
    rng = np.random.default_rng(4)
    sets = []
    for size in (5, 40, 700, 9000):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        sets += [base] + [np.unique(np.concatenate([base[rng.random(len(base)) < keep], rng.integers(0, 1 << 63, int(size * (1 - keep)), dtype=np.uint64)]))
                          for keep in (0.99, 0.95, 0.9, 0.88, 0.5)]
    sketches = [np.frombuffer(similar_sets.sketch(s), dtype=np.uint64) for s in sets]
    links = similar_sets.near_sketches(np.array([len(s) for s in sets]), sketches, percent)
    group = list(range(len(sets)))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert group[i] == group[j]


def test_mix_keeps_its_targets_with_one_source(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.lit("s").alias("source"))
    total = sum(i % 9 for i in range(400))
    rows = jobs.mixing.mix_sources(docs, [1.0]).collect()
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= 400 and all(r["taken"] <= 2 * r["size"] for r in rows)
