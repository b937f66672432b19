"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, names, addresses, keys and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import decontamination, language_mix, line_quality, mixing, nearest_vectors, repeats, similar_sets, \
    surrogates, token_counts, toxic_spans, wordspans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id bigint, text string, lang string, source string, component_id string"  # the last one clashes with a result


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, "x") for i, t in texts], DOC)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \t\n\v\f\r "), (4, "one"), (4, "one"), (5, "É é\nTwo  words"), (None, "no id at all"), (6, " x")]


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    base = [prose(rng, rng.choice([3, 8, 30, 120, 400])) for _ in range(40)]
    texts = base + [rng.choice(base) for _ in range(20)] + [edited(rng, base[i], s) for i in range(12) for s in (0.01, 0.03, 0.06)]
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 80)} {passage}\n{prose(rng, 30)}" for _ in range(15)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10)) + ODD


def test_word_spans_equal_a_pattern():
    texts = ["a  bc\td\n", "", "É\x0bx", "last " + "y" * 9000, "last", "ab ba"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    words = wordspans.find_words(data, bounds)
    assert words.counts.tolist() == [len(WORD.findall(t)) for t in texts]
    hashes = wordspans.word_hashes(words)
    own = [w for t in texts for w in WORD.findall(t)]
    assert len(set(hashes.tolist())) == len(set(own)) and len({(w, h) for w, h in zip(own, hashes.tolist())}) == len(set(own))
    long = wordspans.window_hashes(np.array([5, 6, 7, 5, 6, 7] * 10, np.uint64), 12)
    assert len(set(long.tolist())) == 3 and long[0] == long[3]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 85)])
def test_near_copy_groups_equal_brute_force(spark, corpus, words, percent):
    def shingles(text):
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for _, t in corpus]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((corpus[i][0] for i in range(len(sets)) if group[i] == g and corpus[i][0] is not None), default=None) for g in group}
    want = sorted(((d, len(s), first[g]) for (d, _), s, g in zip(corpus, sets, group)), key=repr)
    got = similar_sets.similar_documents(documents(spark, corpus), shingle_words=words, percent=percent).collect()
    assert sorted(map(tuple, got), key=repr) == want
    assert similar_sets.similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_linked_sets_share_an_index_list(percent):
    rng = np.random.default_rng(1)
    for size in (9, 10, 19, 27, 60, 333, 1000):
        for _ in range(30):
            shared = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            fewest = -(-len(shared) * percent // 100)
            part = np.sort(rng.permutation(shared)[:fewest])
            assert np.intersect1d(similar_sets.part_signatures(shared, percent), similar_sets.part_signatures(part, percent)).size


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_derived_overlaps_and_skipped_blocks_find_every_group(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in (3, 40, 300):
        base = np.unique(rng.integers(0, 1 << 60, size, dtype=np.uint64))
        sets += [np.unique(np.concatenate([rng.permutation(base)[:size - size * k // 100], rng.integers(0, 1 << 60, size * (k % 7) // 100, dtype=np.uint64)]))
                 for k in rng.integers(0, 45, 40)]
    sets = [sets[i] for i in rng.permutation(len(sets))]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
    group, found = list(range(len(sets))), list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if near(sets[i], sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    for i, j in similar_sets.connecting_links(sets, percent):
        assert near(sets[i], sets[j]) and found[i] != found[j]
        found = [found[i] if g == found[j] else g for g in found]
    same = lambda g: {(i, j) for i in range(len(sets)) for j in range(i) if g[i] == g[j]}
    assert same(found) == same(group)


def test_repeats_equal_brute_force(spark, corpus):
    split = [(d, WORD.findall(t or "")) for d, t in corpus]
    first = {}
    for d, w in split:
        for s in range(len(w) - 49 if d is not None else 0):
            first[tuple(w[s:s + 50])] = min(first.get(tuple(w[s:s + 50]), d), d)
    want = []
    for d, w in split:
        gone = {k for s in range(len(w) - 49 if d is not None else 0) if first[tuple(w[s:s + 50])] < d for k in range(s, s + 50)}
        want.append((d, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.without_repeats(documents(spark, corpus)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr) and any(r["n_removed"] for r in got)
    assert repeats.without_repeats(documents(spark, [])).count() == 0


def test_mix_meets_its_targets_and_is_repeatable(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(1, 200)), "en", rng.choice(["a", "a", "a", "b", "c", "d", None]), "x") for i in range(300)]
    rows += [(900, None, "en", "a", "x"), (901, "", "en", "empty", "x"), (5, rows[5][1], "en", rows[5][3], "x")]
    docs = spark.createDataFrame(rows, DOC)
    mix = lambda df: sorted(map(tuple, mixing.mix_sources(df, [5.0, 2.0, 1.0]).collect()), key=repr)
    got = mix(docs)
    assert got == mix(docs.repartition(5)) and len(got) == len(rows)
    total = sum(r[2] for r in got)
    targets, taken = {r[1]: r[4] for r in got}, {}
    for _, source, size, _, _, words in got:
        assert 0 <= words <= 2 * size
        taken[source] = taken.get(source, 0) + words
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    assert mixing.mix_sources(docs.limit(0), [1.0]).count() == 0

    made, words, texts = mixing.mixed_documents(docs, [5.0, 2.0, 1.0]), {}, {}
    assert made.columns == [*docs.columns, "size", "taken", "copy"]
    for r in rows:
        texts.setdefault(r[0], r[1])
    for r in made.collect():
        n = len(WORD.findall(r["text"]))
        words[r["source"]] = words.get(r["source"], 0) + n
        assert r["text"] == texts[r["doc_id"]] or texts[r["doc_id"]].startswith(r["text"] + " ") and n < r["size"]
    assert words == {s: n for s, n in taken.items() if n}


def test_test_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, 20 + i)) for i in range(10)] + [(90, None), (91, "too short"), (3, None)]
    docs = [(i, f"{prose(rng, 500)} {items[i % 10][1].upper() if i % 2 else items[i % 10][1]}, {prose(rng, 300)}") for i in range(20)]
    half = " ".join(items[0][1].split()[:10])
    docs += [(50, prose(rng, 900)), (51, f"{prose(rng, 40)} {half} {prose(rng, 40)}"), *ODD, docs[0]]
    found = decontamination.find_items(documents(spark, docs), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i % 10) for i in range(20)}
    assert decontamination.find_items(documents(spark, []), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_surrogates_keep_format_distinctness_and_coreference(spark):
    rng = random.Random(9)
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    made = {"email": [f"user{i}.{d(2)}@mail{i % 9}.example.com" for i in range(300)],
            "phone": [f"+1 ({rng.randrange(200, 999)}) 555-{i:04d}" for i in range(300)],
            "ip": [f"{rng.randrange(11, 99)}.{i % 250}.{i}.7" for i in range(250)],
            "card": [f"4{d(11)}{i:04d}" for i in range(300)],
            "secret": [f"{i:04d}abcdef{d(10)}" for i in range(100)], "access_key": [f"AKIA{i:04d}ABCDEFGHIJKL" for i in range(100)]}
    shape = lambda s: re.sub(r"[a-z]", "a", re.sub(r"\d", "9", s))
    for kind, values in made.items():
        new = []
        for v in values:
            text = f"see {'password=' if kind == 'secret' else ''}{v}, or {'password=' if kind == 'secret' else ''}{v}."
            out, spans = surrogates.replace_entities(text, b"k")
            assert [s[0] for s in spans] == [kind, kind], (kind, out)
            one, two = (out[b:e] for _, b, e in spans)
            assert one == two and one != v
            assert kind in ("ip", "secret", "access_key") or shape(one) == shape(v)
            new.append(one)
        assert len(set(new)) == len(set(values))
    names = [surrogates.person_name(n, b"k") for n in surrogates.FEMALE_NAMES]
    assert sorted(names) == sorted(surrogates.FEMALE_NAMES)
    plain = [t for t in (prose(rng, 50), "In 2024 there were 12,345 of 3.5 kinds; version 1.2.3") if surrogates.replace_entities(t, b"k")[1]]
    assert not plain
    docs = documents(spark, [*ODD, (7, "Mail a.b@c.example.org now")]).withColumn("entities", F.lit(1))
    out = surrogates.with_surrogates(docs, "key")
    assert out.columns == docs.columns and out.count() == len(ODD) + 1
    assert sorted(map(repr, out.where("doc_id != 7 OR doc_id IS NULL").select("doc_id", "text").collect())) == \
        sorted(map(repr, docs.where("doc_id != 7 OR doc_id IS NULL").select("doc_id", "text").collect()))


def test_whole_names_and_their_later_mentions_are_replaced():
    # Made-up people.
    text = "Mr John Smith met Frau Anna von Bergen-Keller. Smith said that John knew SMITH's aunt Keller. The Smithsonian stayed."
    out, spans = surrogates.replace_entities(text, b"k")
    assert not re.search(r"\b(John|Smith|SMITH|Anna|Bergen|Keller)\b", out) and out.endswith("The Smithsonian stayed.")
    new = [out[b:e] for _, b, e in spans]
    assert len(new) == 9 and new[1] == new[5] == new[7].capitalize() and new[0] == new[6] and new[4] == new[8]


def test_secrets_are_replaced_in_texts_without_digits():
    # Made-up password and access key, and a made-up phone number in Arabic digits.
    for text, kind, private in (("login with password=correcthorsebattery", "secret", "correcthorsebattery"),
                                ("key ASIAABCDEFGHIJKLMNOP", "access_key", "ASIAABCDEFGHIJKLMNOP"), ("call ٢٠٢-٥٥٥-٠١٢٣", "phone", "٢٠٢-٥٥٥-٠١٢٣")):
        out, spans = surrogates.replace_entities(text, b"k")
        assert [s[0] for s in spans] == [kind] and private not in out


def test_sections_add_up_to_the_whole_encoding(spark, corpus):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, corpus + [(700, "a\n\n\n b\nÉé\n"), (701, "x" * 5000)])
    with open(ranks, "rb") as file:
        encoding, _ = token_counts._encoder(file.read())
    for fields, rule in ((["text"], "first"), (["source", "text"], "last")):
        rows = token_counts.section_tokens(docs, ranks, fields, rule).collect()
        assert len(rows) == docs.count()
        texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
        prefix = "s\n" if len(fields) == 2 else ""
        want = sorted((repr(d), len(encoding.encode_ordinary(prefix + (t or "")))) for d, t in texts)
        assert sorted({(repr(r["doc_id"]), r["n_tokens"]) for r in rows}) == sorted(set(want))
        assert all(sum(s["tokens"] for s in r["sections"]) == r["n_tokens"] for r in rows)
    assert token_counts.attribute_tokens(np.array([2, 3, 1]), np.array([0, 4]), "first").tolist() == [2, 1]
    assert token_counts.attribute_tokens(np.array([2, 3, 1]), np.array([0, 4]), "last").tolist() == [1, 2]


def test_hilbert_curve_visits_each_cell_once_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = nearest_vectors.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:140] = points[7]  # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0]), (None, [1.0] * 16), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 100 == 0, block=256).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert all(s == pytest.approx(distance[v], rel=1e-12) for v, s in found)
    assert hits >= 0.9 * 10 * len(got)
    assert [v for v, _ in got[100]] == [7, *range(101, 110)]
    few = nearest_vectors.nearest_vectors(vectors.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and nearest_vectors.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_recall_holds_where_short_blocks_cover_little_of_the_table(spark):
    rng = np.random.default_rng(3)
    loose = rng.normal(size=(6000, 24))
    grouped = rng.normal(size=(300, 24))[rng.integers(0, 300, 6000)] + 0.1 * rng.normal(size=(6000, 24))
    for points in (loose, grouped):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>")
        rows = nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, block=8).collect()
        found, hits = {(r["query_id"], r["vec_id"]) for r in rows}, 0
        for query in range(0, 6000, 20):
            distance = ((points - points[query]) ** 2).sum(1)
            distance[query] = np.inf
            hits += sum((query, int(i)) in found for i in np.argpartition(distance, 10)[:10])
        assert len(rows) == 3000 and hits >= 0.9 * 3000


def test_every_one_of_many_equal_vectors_has_its_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1000, 8))
    points[200:800] = points[200]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest_vectors(vectors, F.lit(True), k=3, block=16).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(found) == 1000 and all(len(near) == 3 for near in found.values())
    for i in range(200, 800):
        assert found[i] == [(j, 0.0) for j in range(200, 204) if j != i][:3]


def test_language_shares_of_mixed_texts(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ba", "da", "ka", "la"], "bb": ["ze", "ve", "ste", "che"], "cc": ["ño", "ro", "co", "lló"]}
    write = lambda lang, n: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, write(lang, 80), lang) for i, lang in enumerate(list(sounds) * 20)]
    rows += [(100, write("aa", 600) + " " + write("bb", 300), None), (101, write("cc", 12), None), (102, "123 !?", "aa"), (103, None, "aa"), (104, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("language", F.lit("clash"))
    found = {r["doc_id"]: r["language"] for r in language_mix.with_language(docs, F.col("doc_id") % 4 != 2).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows[:60]) and found[101]["lang"] == "cc"
    shares = {x["lang"]: x["share"] for x in found[100]["languages"]}
    assert set(shares) == {"aa", "bb"} and shares["aa"] > shares["bb"] > 0.2
    assert [(found[i]["lang"], found[i]["share"]) for i in (102, 103, 104)] == [("und", 0.0)] * 3
    assert language_mix.with_language(docs.limit(0)).count() == 0
    assert {r["language"]["lang"] for r in language_mix.with_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_quality_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(6)
    junk = [lambda: "BUY!! " * rng.randrange(5, 60), lambda: " ".join(f"{w}$$$" for w in prose(rng, 40).split())]
    good = lambda: "\n".join(prose(rng, rng.randrange(8, 30)).capitalize() + "." for _ in range(rng.randrange(1, 6)))
    rude = ["blorgh", "snarkle", "fumpet"]  # made-up insults
    letters = str.maketrans("0123456789", "abcdefghij")
    docs, labels = [], []
    for i in range(600):
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        words = (rng.choice(junk)() if bad else good()).translate(letters).split(" ")
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        docs.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    docs_df, labels_df = documents(spark, docs + [(901, None), (902, ""), (None, "x")]), spark.createDataFrame(
        labels + [(901, 1, None), (None, 1, 1), labels[0]], "doc_id bigint, quality int, toxic int")
    usable, held = F.col("doc_id") % 3 != 1, [r for r in labels if r[0] % 3 == 1]
    quality = {r["doc_id"]: r["score"] for r in line_quality.quality_scores(docs_df, labels_df, usable).collect()}
    assert sum((quality[i] >= 0.5) == q for i, q, _ in held) >= 0.97 * len(held) and len(quality) == 603
    rows = {r["doc_id"]: r for r in toxic_spans.toxicity(docs_df, labels_df, usable).collect()}
    assert sum((rows[i]["score"] >= 0.3) == t for i, _, t in held) >= 0.97 * len(held) and len(rows) == 603
    texts = dict(docs)
    tagged = {texts[i][s["begin"]:s["end"]].strip() for i, r in rows.items() if i in texts for s in r["spans"]}
    assert tagged and all(set(t.split()) <= set(rude) for t in tagged)
    assert all(0 <= s <= 1 for s in quality.values())
    for score in (line_quality.quality_scores, toxic_spans.toxicity):
        assert score(docs_df.limit(0), labels_df, usable).count() == 0
        assert score(docs_df, labels_df.limit(0), usable).count() == 603


def test_pipeline_stages_keep_clean_documents(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = []
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert all(0.85 * docs.count() <= n <= docs.count() for n in counts)
    final = pipeline.run(spark, small)
    assert {"doc_id", "text", "size", "taken"} <= set(final.columns) and 0 < final.select("doc_id").distinct().count() <= min(counts)
    held = final.groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("words"), F.max("taken").alias("taken"))
    assert held.where("words != taken").isEmpty() and final.where("copy = 2").count() > 0
    assert final.where("taken > 2 * size").isEmpty()


def test_copies_with_four_fifths_in_common_are_dropped(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    words = [f"w{i}" for i in range(100)]
    changed = [*words[:30], "x", *words[31:70], "y", *words[71:]]  # 86 of 106 shingles in common
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))])
    assert {r["doc_id"] for r in pipeline.one_of_each_group(spark, docs, small).collect()} == {1, 3}


def test_digest_of_kept_text_is_of_its_bytes(spark):
    row = repeats.without_repeats(documents(spark, [(1, "É  x")])).select(F.sha2("kept_text", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256("É x".encode()).hexdigest()
