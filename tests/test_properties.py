"""Column helpers against plain-Python statements of the same rules, on generated text."""

import re

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.functions import display_label, last_number
from trialscope.operators.text import words
from trialscope.presets import SMALL_WORDS

TEXT = st.text(alphabet="Wek 0123456789,;-()", max_size=30)
LABEL = st.text(alphabet="abcAB_ or", max_size=25)
PROSE = st.text(alphabet="aBcé Ü1,.-%ñçz\t", max_size=40)


def last_number_py(text, legacy):
    if text is None:
        return None
    runs = re.findall(r"[0-9]+", text)
    if not runs:
        return None
    run = runs[-1]
    if legacy:
        run = run.rstrip("0") or "0"
    value = int(run)
    return value if value < 2 ** 31 else None


def display_label_py(text):
    out = []
    for i, w in enumerate(text.replace("_", " ").split(" ")):
        out.append(w if i > 0 and w in SMALL_WORDS else w[:1].upper() + w[1:])
    return " ".join(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_last_number_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(last_number("t").alias("l"), last_number("t", legacy=False).alias("c")).collect()
    assert [(r.l, r.c) for r in got] == [(last_number_py(t, True), last_number_py(t, False)) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(LABEL, min_size=1, max_size=30))
def test_display_label_matches_rule(spark, labels):
    df = spark.createDataFrame([(t,) for t in labels], "t string")
    assert [r.d for r in df.select(display_label("t").alias("d")).collect()] == [display_label_py(t) for t in labels]


@settings(max_examples=5, deadline=None)
@given(st.lists(PROSE, min_size=1, max_size=30))
def test_words_are_unicode_letter_digit_runs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r.w) for r in df.select(words("t").alias("w")).collect()]
    assert got == [regex.findall(r"[\p{L}\p{Nd}]+", t.lower()) for t in texts]


def test_words_of_null_text_is_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(words("t").alias("w")).first().w is None
    assert df.select(F.size(words("t")).alias("n")).first().n in (-1, None)
