"""Pruned n-gram counts equal full ones. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from trialscope.operators import text as T


def _texts(spark):
    rnd = random.Random(4)
    phrases = ["change from baseline in HbA1c", "number of patients with an adverse event", "time to first event"]
    rows = [(i % 2, " ".join([rnd.choice(phrases), *rnd.choices("abcdefghijkl", k=rnd.randint(0, 12)), rnd.choice(phrases)]))
            for i in range(120)] + [(0, ""), (1, "one"), (0, "x x x x x x x x x x x x x x"), (1, None)]
    return spark.createDataFrame(rows, "g int, text string").where("text is not null").repartition(3)


def test_pruned_counts_and_shares_match_full_ones(spark):
    texts = _texts(spark)
    for by, sizes in (((), range(1, 9)), (("g",), (2, 3, 5)), ((), (4,))):
        want = T.ngram_counts(texts, "text", tuple(sizes), by).where("n > 10")
        got = T.frequent_ngram_counts(texts, "text", tuple(sizes), 10, by).select(*want.columns)
        assert want.count() > 5
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_only_ngrams_of_frequent_pairs_are_made(spark):
    row = spark.createDataFrame([(list("abcdef"), [1, 2, 4])], "words array<string>, places array<int>")
    assert {tuple(r) for r in T.candidate_ngrams(row, (3, 4)).collect()} == {(3, "a b c")}
    everything = T.word_ngrams(_texts(spark), "text", (3, 4, 5)).count()
    kept = T.frequent_ngram_counts(_texts(spark), "text", (3, 4, 5), 10).agg(F.sum("n")).first()[0]
    assert kept < everything
