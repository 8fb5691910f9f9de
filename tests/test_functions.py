"""Null and rounding rules of the column and aggregate helpers, on hand-built rows."""

from pyspark.sql import functions as F

from trialscope.functions import (all_true, any_true, count_true, display_label, if_else, is_in,
                                  last_number, n_distinct, norm_text, not_in, paste, percent,
                                  recode, strict_mean, strict_sum, truncating_divide)


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_not_in_keeps_null(spark):
    df = rows(spark, [("No",), ("Portal",), (None,)], "p string")
    kept = sorted(df.where(not_in("p", ["No"])).collect(), key=lambda r: (r.p is None, r.p))
    assert [r.p for r in kept] == ["Portal", None]


def test_is_in_never_null_and_empty_set(spark):
    df = rows(spark, [("a",), (None,)], "v string")
    got = df.select(is_in("v", ["a"]).alias("x")).collect()
    assert sorted(r.x for r in got) == [False, True]
    assert df.where(is_in("v", [])).count() == 0
    assert df.where(is_in("v", None)).count() == 2


def test_if_else_null_condition(spark):
    df = rows(spark, [(None,)], "c boolean")
    assert df.select(if_else(F.col("c"), F.lit("x"), F.lit("y")).alias("r")).first().r is None


def test_strict_sum_and_mean(spark):
    df = rows(spark, [(1.0,), (None,)], "v double")
    r = df.agg(strict_sum("v").alias("s"), strict_mean("v").alias("m"), F.avg("v").alias("skip")).first()
    assert r.s is None and r.m is None and r.skip == 1.0
    empty = rows(spark, [], "v double")
    assert empty.agg(strict_sum("v").alias("s")).first().s == 0


def test_n_distinct_counts_null(spark):
    df = rows(spark, [("a",), ("a",), (None,)], "v string")
    assert df.agg(n_distinct("v").alias("n")).first().n == 2


def test_three_valued_any_and_all(spark):
    df = rows(spark, [(1, False), (1, None), (2, True), (2, None), (3, False)], "g int, b boolean")
    got = {r.g: (r.a, r.l) for r in df.groupBy("g").agg(any_true("b").alias("a"), all_true("b").alias("l")).collect()}
    assert got[1] == (None, False)
    assert got[2] == (True, None)
    assert got[3] == (False, False)


def test_count_true_strict(spark):
    df = rows(spark, [(True,), (None,)], "b boolean")
    r = df.agg(count_true("b").alias("s"), count_true("b", strict=False).alias("n")).first()
    assert r.s is None and r.n == 1


def test_percent_rounds_half_to_even(spark):
    df = rows(spark, [(1, 8), (3, 8), (1, 0)], "n int, t int")
    got = [r.p for r in df.select(percent("n", "t").alias("p")).collect()]
    assert got == [12.0, 38.0, None]


def test_truncating_divide(spark):
    df = rows(spark, [(7, 2), (7, 0), (None, 2)], "a int, b int")
    assert [r.q for r in df.select(truncating_divide("a", "b").alias("q")).collect()] == [3, None, None]


def test_last_number_legacy_and_corrected(spark):
    texts = ["Week 24", "Week 30", "Week 100", "Week 104", "none", None, "Week 0"]
    df = rows(spark, [(t,) for t in texts], "t string")
    got = df.select(last_number("t").alias("l"), last_number("t", legacy=False).alias("c")).collect()
    assert [r.l for r in got] == [24, 3, 1, 104, None, None, 0]
    assert [r.c for r in got] == [24, 30, 100, 104, None, None, 0]


def test_display_label(spark):
    df = rows(spark, [("black_or_african_american",), ("or_else",), ("Unknown, unable to collapse or other",)],
              "c string")
    got = [r.d for r in df.select(display_label("c").alias("d")).collect()]
    assert got == ["Black or African American", "Or Else", "Unknown, Unable to Collapse or Other"]


def test_paste_writes_na(spark):
    df = rows(spark, [("A10BH", None)], "a string, b string")
    assert df.select(paste("a", "b", sep="-").alias("p")).first().p == "A10BH-NA"


def test_recode_default(spark):
    df = rows(spark, [("plac_stnd",), ("other",), (None,)], "c string")
    got = [r.s for r in df.select(recode("c", [("plac_stnd", "star")], "diamond").alias("s")).collect()]
    assert got == ["star", "diamond", "diamond"]


def test_norm_text(spark):
    df = rows(spark, [("  Placebo \t  Tablets ",)], "a string")
    assert df.select(norm_text("a").alias("n")).first().n == "placebo tablets"
