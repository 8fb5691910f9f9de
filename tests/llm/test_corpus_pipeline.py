"""Pipeline stages on tables with repeated rows and rows without an id. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rnd):
    return " ".join("".join(rnd.choices("abcdefghiklmnoprstuw", k=rnd.randint(3, 9))) for _ in range(60))


def test_one_row_of_each_group_of_near_duplicates_is_kept(spark):
    rnd = random.Random(1)
    a, b, c = (_text(rnd) for _ in range(3))
    rows = [(1, a), (1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (None, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA).repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, a), (None, b), (3, c)])


def test_no_row_is_mixed_in_more_often_than_allowed(spark):
    rnd = random.Random(2)
    rows = [(1, _text(rnd), "en", "a", 0)] * 4 + [(None, _text(rnd), "en", "b", 0) for _ in range(4)]
    rows += [(i, _text(rnd), "en", "ab"[i % 2], 0) for i in range(2, 10)]
    held = Counter(r[1] for r in rows)
    got = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    taken = Counter(r.text for r in got)
    assert all(n <= 3 * held[text] for text, n in taken.items())
    assert abs(len(got) - len(rows)) <= 2
    assert any(r.doc_id is None for r in got)


def test_rows_without_an_id_that_hold_a_benchmark_item_are_dropped(spark, scratch):
    rnd = random.Random(3)
    item, clean = _text(rnd), _text(rnd)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item, "en", "s", 0), (None, clean, "en", "s", 0)], SCHEMA)
    assert [r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()] == [clean]
