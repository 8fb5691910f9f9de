"""Small helpers for joins, counts, reshaping and codes, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from trialscope.functions import code_length, code_prefix, first_number
from trialscope.operators.relational import count_by, lookup_first, pivot_wide, prefix_join, union_distinct, unpivot_long
from trialscope.plans import network, sponsors


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([(2, "A10B", "late"), (1, "A10B", "early"), (3, "C09", "other")],
                                 "line_no int, code string, name string")


def test_lookups_take_the_first_label_and_never_repeat_rows(spark, codes):
    df = spark.createDataFrame([("A10BA", 1), ("A10BA", 1), ("X01AA", 2), (None, 3)], "atc string, v int")
    got = prefix_join(df, "atc", 4, codes, "code", "name", ["line_no"], "atc_4", "label").collect()
    assert [(r.atc_4, r.label) for r in got] == [("A10B", "early")] * 2
    got = lookup_first(df.withColumn("c", F.substring("atc", 1, 4)), codes, ("c", "code"), "name", ["line_no"]).collect()
    assert sorted((r.v, r["name"]) for r in got if r["name"]) == [(1, "early")] * 2 and len(got) == 4


def test_counts_reshaping_and_unions(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3), (None, "x", 4)], "k string, c string, v int")
    assert [tuple(r) for r in count_by(df, ["k"], sort=True).collect()] == [("a", 2), ("b", 1), (None, 1)]
    assert {r.k for r in count_by(df, ["k"], drop_null=True).collect()} == {"a", "b"}
    wide = pivot_wide(df, ["k"], "c", "v", ["y", "x"])
    assert wide.columns == ["k", "x", "y"] and {tuple(r) for r in wide.collect()} == {
        ("a", 1, 2), ("b", 3, None), (None, 4, None)}
    assert unpivot_long(wide, ["k"], ["x", "y"], "c", "v").count() == 6
    assert union_distinct(df, df.select("v", "c", "k")).count() == 4


def test_code_and_number_helpers(spark):
    row = spark.createDataFrame([("A10BA02", "week 12 to 24", "none")], "atc string, t string, n string").select(
        code_prefix("atc", 4).alias("p"), code_length("atc").alias("l"), first_number("t").alias("a"),
        first_number("n").alias("b")).first()
    assert (row.p, row.l, int(row.a), row.b) == ("A10B", 7, 12, None)


def test_default_conditions_are_the_first_or_all(spark):
    options = spark.createDataFrame([("Asthma", 1), ("Gout", 2)], "condition string, rank int")
    assert [r.condition for r in network.default_conditions(options).collect()] == ["Asthma"]
    assert network.default_conditions(options, select_all=True).count() == 2


def test_trials_in_repository_keep_every_row_of_held_trials(spark):
    rows = spark.createDataFrame([("T1", "s1"), ("T1", "s2"), ("T2", "s1"), ("T3", "s1")], "nct_id string, name string")
    held = spark.createDataFrame([("T1", "yoda"), ("T1", "yoda"), ("T2", "csdr")], "nct_id string, repository string")
    assert sorted(map(tuple, sponsors.trials_in_repository(rows, held).collect())) == [("T1", "s1"), ("T1", "s2")]


def test_two_policies_of_a_sponsor_go_to_the_earlier_review(spark):
    trials = spark.createDataFrame([("T1", "A10", "A10BA")], "nct_id string, atc_3 string, atc_5 string")
    sponsor = spark.createDataFrame([("T1", 1, "Acme")], "nct_id string, id long, name string")
    log = spark.createDataFrame([(5, "sponsor_policy", "Acme", "On request"), (3, "sponsor_policy", "Acme", "Portal"),
                                 (9, "sponsor_policy", "Acme", None)],
                                "review_id long, kind string, subject string, decision string")
    assert [tuple(r) for r in sponsors.sponsor_policy_matrix(sponsor, trials, log).collect()] == [
        ("Portal", "Acme", "A10BA", 1)]
