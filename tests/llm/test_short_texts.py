"""N-gram hashes of very short inputs."""

from collections import Counter

import numpy as np
import pytest

from trialscope.llm import quality


@pytest.mark.parametrize("length", range(1, 9))
def test_short_inputs_hash_like_parts_of_longer_ones(length):
    codes = np.frombuffer("character".encode("utf-32-le"), np.uint32)
    for size, (short, whole) in enumerate(zip(quality._hashes(codes[:length]), quality._hashes(codes))):
        assert len(short) == length and (short == whole[:length]).all(), size


def test_whole_ngrams_hash_like_those_in_a_text():
    codes = np.frombuffer("characters of a text".encode("utf-32-le"), np.uint32)
    grams = np.lib.stride_tricks.sliding_window_view(codes, quality._ORDER)
    assert (quality._gram_hashes(grams) == quality._hashes(codes)[quality._ORDER][quality._ORDER - 1:]).all()


def test_ngrams_travel_packed_and_add_up_over_tasks(spark):
    # Texts made up for the test.
    texts = ["one text of many words"] * 3 + ["another text of words", "один текст", "", None]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    counts = quality.count_ngrams(docs.repartition(4))
    expected = Counter((" " * 5 + (t or "") + " ")[i:i + 6] for t in texts for i in range(len(t or "") + 1))
    got = counts.groupBy("gram").agg({"n": "sum"}).collect()
    assert {r[0]: r[1] for r in got} == expected
    assert counts.count() == counts.select("half", "gram").distinct().count()
    assert "grams" in counts._jdf.queryExecution().analyzed().toString()
