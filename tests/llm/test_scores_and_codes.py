"""Suffix tree scores, vector codes and resampling against plain versions, on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialscope.llm import resampling, suffixtree, vectorcodes

DOCS = "doc_id long, text string, score string, weight string, held_out string"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    after = {w: rnd.choices("abcdefghijklmnop", k=3) for w in "abcdefghijklmnop"}
    out = [None, "", " \n\t", "A", "été ÉTÉ a1 b-2 漢字", "a b " * 40]
    for _ in range(60):
        word, text = "a", []
        for _ in range(rnd.randint(1, 60)):
            word = rnd.choice(after[word])
            text.append(word.upper() if rnd.random() < 0.2 else word)
        out.append(" ".join(text))
    return [*out, out[9], out[9], " ".join(rnd.choices("abcxyz", k=3000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    ids = [*range(len(texts) - 3), 8, None, (1 << 60) + 1]  # a repeated id, none, and one that a float can't hold
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in zip(ids, texts)], DOCS).repartition(3)


def plain_tree_scores(rows, depth, least, divergence):
    """The same tree with dictionaries: natural log probabilities of every text."""
    tokens = [((t or "").translate({i: i + 32 for i in range(65, 91)}).split() + ["<end>"], held) for t, held in rows]
    n = Counter(tuple(words[i - k:i + 1]) for words, held in tokens if not held
                for i in range(len(words)) for k in range(min(i, depth) + 1))
    total, different = sum(c for run, c in n.items() if len(run) == 1), sum(len(run) == 1 for run in n)
    followers = defaultdict(dict)
    for run, c in n.items():
        if len(run) > 1:
            followers[run[:-1]][run[-1]] = c
    kept = {}

    def p(context, word):
        if not context:
            return (n[(word,)] + 0.5) / (total + 0.5 * (different + 1))
        shorter = p(context[1:], word)
        if context not in kept:
            return shorter
        return (n[(*context, word)] + kept[context] * shorter) / (n[context] + kept[context])

    for size in range(1, depth + 1):
        new = {}
        for context, found in followers.items():
            if len(context) == size and n[context] >= least:
                gain = 0.0
                for word, c in found.items():
                    if c == 1:
                        gain += math.log(max(len(found) - 1, 1) / max(n[context] + len(found) - 2, 1))
                    else:
                        gain += c * math.log((c - 1) / p(context[1:], word) / (n[context] - 1 + len(found)))
                if gain >= divergence * n[context]:
                    new[context] = len(found)
        kept.update(new)
    return [sum(math.log10(p(tuple(words[max(0, i - depth):i]), words[i])) for i in range(len(words)))
            for words, _ in tokens], len(kept)


@pytest.mark.parametrize("depth", [1, 3])
def test_scores_match_a_tree_of_dictionaries(docs, texts, depth, monkeypatch):
    monkeypatch.setattr(suffixtree, "_CHUNK_TOKENS", 300)
    held = F.coalesce(F.length("text") % 4 == 1, F.lit(False))
    got = suffixtree.score_texts(docs, held, depth, 6, 0.05).collect()
    rows = [(t, t is not None and len(t) % 4 == 1) for t in texts]
    want, nodes = plain_tree_scores(rows, depth, 6, 0.05)
    assert nodes > 5 and len(got) == len(texts)
    assert sorted(r.score for r in got) == pytest.approx(sorted(want), rel=1e-5)
    by_id = {r.doc_id: r for r in got}
    assert by_id[(1 << 60) + 1].score == pytest.approx(want[-1], rel=1e-5)
    counts = Counter(w for t, h in rows if not h for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
    for i in (0, 1, 3, 5, 20):
        words = [*(texts[i] or "").lower().split(), "\n"]
        r = by_id[i]
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(words), total, rows[i][1])
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(base(words))


def test_scores_of_held_out_texts_beat_frequencies_alone(spark):
    rnd = random.Random(1)
    line = lambda: " ".join(rnd.choice(["red fox runs", "old owl sleeps", "wet dog barks"]) for _ in range(20))
    docs = spark.createDataFrame([(i, line()) for i in range(60)], "doc_id long, text string")
    got = suffixtree.score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert len(got) == 12 and all(r.score > r.base_score * 0.6 for r in got)


def test_a_context_counts_alike_in_a_large_corpus(spark):
    filler = spark.range(100).select("id", F.expr("repeat('a b c d ', 1000)").alias("text"))
    pairs = spark.range(100, 110).select("id", F.lit("rare pair").alias("text"))
    docs = filler.union(pairs).toDF("doc_id", "text")
    [row] = suffixtree.score_texts(docs, F.col("doc_id") == 109).where("held_out").collect()
    assert row.train_tokens > 400_000 and row.score > row.base_score + 4  # "rare" occurs 9 times in training


def test_the_tree_stores_few_bytes_for_each_token(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffixtree, "shared_folder", lambda *_: f"file:{tmp_path}")
    rnd = random.Random(2)
    words = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(200_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::100])) for i in range(100)], "doc_id long, text string")
    got = suffixtree.score_texts(docs.coalesce(1), F.col("doc_id") % 5 == 0).collect()
    size = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert size < 2 * sum(r.n_tokens for r in got)


def test_scores_of_an_empty_table_and_of_unknown_training_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert suffixtree.score_texts(empty, F.lit(False)).collect() == []
    one = spark.createDataFrame([(1, "a b", "", "", "")], DOCS)
    [row] = suffixtree.score_texts(one, F.lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.n_tokens) == (0, 0, 3) and row.score == pytest.approx(row.base_score)


def plain_codes(vectors, parts, entries, rounds):
    points = [[[math.floor(256 * x) for x in v[k:k + len(v) // parts]] for k in range(0, len(v), len(v) // parts)]
              for v in vectors]
    books = [[list(p[k]) for p in points[:entries]] for k in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, book: min(range(len(book)), key=lambda e: (apart(p, book[e]), e))
    for _ in range(rounds):
        for k, book in enumerate(books):
            own = defaultdict(list)
            for p in points:
                own[near(p[k], book)].append(p[k])
            for e, found in own.items():
                book[e] = [sum(x) // len(found) for x in zip(*found)]
    codes = [[near(p[k], books[k]) for k in range(parts)] for p in points]
    return codes, [sum(apart(p[k], books[k][e]) for k, e in enumerate(c)) for p, c in zip(points, codes)], books


def test_vector_codes_match_plain_clustering(spark):
    rnd = random.Random(2)
    centres = [[rnd.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    vectors = [[x + rnd.gauss(0, 0.1) for x in rnd.choice(centres)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 8, [300.0] * 8]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 5]
    rows = [(i + 10, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *((900 + i, v, 1, "x") for i, v in enumerate(odd))],
                                  "vec_id long, embedding array<float>, label int, error string").repartition(5)
    exact = [np.float32(v).tolist() for v in vectors]
    codes, errors, books = plain_codes(exact, 4, 16, 2)
    coded, found = vectorcodes.compress_vectors(table, 4, 16, 2)
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert got == {i + 10: ("".join(f"{e:02x}" for e in c), d) for i, (c, d) in enumerate(zip(codes, errors))}
    assert found.tolist() == books


def test_vector_codes_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vectorcodes.compress_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.size == 0
    few = spark.createDataFrame([(1, [0.5] * 18, None), (1, [0.5] * 18, None), (None, [0.25] * 18, 2)], schema)
    coded, books = vectorcodes.compress_vectors(few)
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0] and books.shape == (16, 3, 2)


def test_bounds_save_most_distances():
    rnd = np.random.default_rng(4)
    points = rnd.integers(-200, 200, (2000, 4))
    book = points[:64].copy()
    pivots = vectorcodes.choose_pivots(book, 4)
    entry, best, computed = vectorcodes.nearest_entries(points, vectorcodes.pivot_distances(points, pivots), book, pivots)
    apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
    assert computed < 0.3 * apart.size


def test_resampling_matches_plain_counts(spark, docs, texts):
    goal = [None, "a b c a b", "漢字 été", "q r s"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(goal)], "item_id long, text string")

    def features(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        return len(words), [zlib.crc32(f) % 10000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]

    corpus = Counter(b for t in texts for b in features(t)[1])
    wanted = Counter(b for t in goal for b in features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000))))
    want = []
    for r in docs.select("doc_id", "text").collect():
        n, found = features(r.text)
        weight = sum(map(gain, found)) // max(len(found), 1)
        seed = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        score = weight + math.floor(-1000 * math.log(-math.log((int(seed[:8], 16) + 0.5) / 4294967296)))
        want.append((n >= 20, r.doc_id, len(found), weight, score))
    long_enough = sorted((w for w in want if w[0]), key=lambda w: (-w[4], w[1] is None, w[1]))
    drawn = len(long_enough) * 25 // 100
    ranked = [(*w[1:], i + 1 if i < drawn else None) for i, w in enumerate(long_enough)]
    ranked += [(*w[1:], None) for w in want if not w[0]]
    order = lambda rows: sorted(rows, key=lambda r: [(x is None, x) for x in r])
    assert order(map(tuple, resampling.resample(docs, target).collect())) == order(ranked)


def test_frequent_features_change_no_bucket():
    words, pairs = {b"a": zlib.crc32(b"a")}, {(b"a", b"b"): zlib.crc32(b"a b")}
    for text in ("a b a c", "A-b", "", "x"):
        n, plain = resampling.feature_buckets(text, {}, {})
        assert (n, plain.tolist()) == (lambda f: (f[0], f[1].tolist()))(resampling.feature_buckets(text, words, pairs))


def test_texts_hashed_together_have_the_buckets_of_each():
    long = "\u4e00" * 40  # more bytes than a word that is hashed with others
    texts = ["A b-a  c", None, "", "x", f"a {long} b", long, "..", "\u00e9t\u00e9 " + "y" * 64, "a b"] * 2
    for buckets in (resampling.BUCKETS, 1 << 20):
        for text, (n, found) in zip(texts, resampling.text_buckets(texts, buckets), strict=True):
            words, plain = resampling.feature_buckets(text, {}, {}, buckets)
            assert (n, sorted(found.tolist())) == (words, sorted(plain.tolist()))


def test_resampling_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).collect() == []
