"""Term search, source comparison and SentencePiece tokens against brute force
and the library.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm import jobs, lexical_search, piece_tokens, source_divergence

DOC = "doc_id bigint, text string, lang string, source string, score string, ids string"  # the last two clash with results
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "aB3éß" for b in "xyzÉ日q"] + ["the"] * 20 + ["of"] * 10
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "-", "\n", "..", "\x00"]) for _ in range(n))
    rows = [(i, text(rng.choice([1, 5, 40, 200])), rng.choice(["en", "de"]), rng.choice("abc")) for i in range(300)]
    rows += [(900 + i, rows[7][1], "en", "a") for i in range(15)]  # ties
    rows += [(1000, None, None, None), (1001, "", "", ""), (1002, "?! ", "xx", "a"), (1003, "THE the", "xx", "b"),
             (1003, "THE the", "xx", "b"), (None, rows[7][1], "en", None)]
    return [(*r, "s", "i") for r in rows]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES_FILE)


def brute_search(docs, items, k):
    counts = [(d, Counter(TERM.findall(lower(t)))) for d, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in TERM.findall(lower(text)) if w in c)
            if score:
                scores.append((-score, d is None, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_search_equals_brute_force(spark, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    items = [(i, corpus[rng.randrange(300)][1][:40]) for i in range(90)]
    odd = [(200, None), (201, ""), (202, "unheard word"), (203, "the the THE"), (None, "of bx")]
    repeated = [items[0], (300, "ax"), (300, "the ay")]  # an equal row, and an item in two rows
    frame = spark.createDataFrame([(i, t, "x") for i, t in items + odd + repeated], "item_id bigint, text string, doc_id string")
    got = lexical_search.best_documents(spark.createDataFrame(corpus, DOC), frame, k=7).collect()
    want = brute_search([r[:2] for r in corpus], items + odd + [(300, "ax\nthe ay")], 7)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_search_of_empty_tables(spark, corpus):
    docs, items = spark.createDataFrame(corpus, DOC), spark.createDataFrame([(1, "the")], "item_id bigint, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_bounds_skip_most_pairs():
    rng = np.random.default_rng(3)
    topics = rng.integers(0, 40, 4096)
    codes = np.sort(rng.permuted(np.tile(np.arange(10), (4096, 1)), axis=1)[:, :4], axis=1) + 10 * topics[:, None]
    docs = lexical_search.Vectors(codes.ravel(), rng.integers(1, 1000, codes.size), np.arange(0, codes.size + 1, 4))
    docs = docs.take(np.argsort(topics, kind="stable"))
    items = docs.take(np.arange(0, 4096, 64))
    best = lexical_search.BestRows(len(items), 5)
    scored = lexical_search.search_batch(items, docs, np.arange(4096), np.zeros(4096, bool), best)
    dense = lambda v: np.stack([np.bincount(v.codes[a:b], v.values[a:b], 400) for a, b in zip(v.first[:-1], v.first[1:])])
    assert (best.scores == -np.sort(-(dense(items) @ dense(docs).T), axis=1)[:, :5]).all()
    assert scored < len(items) * len(docs) / 5


def brute_divergence(rows, least, top):
    counts, held, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = LETTERS.findall(lower(text))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def share(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], shares[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("cells", [2_000_000, 7])
def test_divergence_equals_brute_force(spark, corpus, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
    got = source_divergence.source_divergence(spark.createDataFrame(corpus, DOC), least_documents=4, top_terms=3)
    assert sorted(map(tuple, got.collect())) == brute_divergence([r[1:4] for r in corpus], 4, 3)
    assert source_divergence.source_divergence(spark.createDataFrame([], DOC)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts, total = [0, 7, 10**14, 3 * 10**15], 4 * 10**15 + 3
    assert source_divergence.shares(np.array(counts), np.array(total)).tolist() == [1 + 10**9 * (c + 2) // total for c in counts]


def test_piece_ids_equal_the_library(spark, corpus, model_file):
    from sentencepiece import SentencePieceProcessor

    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    texts = ["", " ", "  a  b ", "▁x", "a\0b", "<s> </s>", "é́ 🙂🙂 \U0010ffff", " " * 15 + "\n" + " " * 49, "12.50", "a" * 5000, " " * 200_000 + "x"]
    texts += ["".join(rng.choice(pieces).strip(rng.choice([" ", ""])) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [" " * k + end for k in range(40) for end in ("", "a", "\n", "日")]
    rows = [(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)] + [(None, None, None, None, None, None)]
    coded = piece_tokens.with_piece_ids(spark.createDataFrame(rows, DOC).repartition(3), model_file, out="ids")
    got = piece_tokens.with_decoded_text(coded, model_file, ids_col="ids", out="source").collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "lang", "source", "score", "ids"}
    for row in got:
        want = library.encode(row["text"] or "")
        assert row["ids"] == want and row["source"] == library.decode(want)


def test_decoding_any_ids(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(6)
    lists = [[rng.randrange(len(library) if rng.random() < 0.6 else 259) for _ in range(rng.randrange(9))] for _ in range(500)]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lists + [None, [264, None]])], "id int, piece_ids array<int>")
    got = {r["id"]: r["decoded"] for r in piece_tokens.with_decoded_text(frame, model_file).collect()}
    assert [got[i] for i in range(500)] == [library.decode(x) for x in lists]
    assert got[500] == "" and got[501] == "a"


def test_jobs_return_their_digests(spark, small):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = jobs.piece_round_trip(spark, small)
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    found = {r["doc_id"]: r for r in got.collect()}
    assert found.keys() == docs.keys()
    assert all(r["decoded_sha256"] == hashlib.sha256((docs[d] or "").replace("▁", " ").encode()).hexdigest() for d, r in found.items())
    assert jobs.documents_for_items(spark, small).columns == ["item_id", "rank", "doc_id", "score"]
    assert jobs.source_terms(spark, small).columns == ["lang", "source", "part", "item", "value", "rank"]
