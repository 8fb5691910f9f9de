"""General operators: numbering, joins, shares, distributions, n-grams and graph rounds."""

import random
from collections import deque

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.operators.graph import connected_components, hop_distance
from trialscope.operators.relational import (dense_index, distinct_first, flag_membership, natural_join,
                                             share_of_group, share_of_total, union_tagged)
from trialscope.operators.stats import box_stats, describe_distribution, exact_quantiles, histogram
from trialscope.operators.text import ngram_counts, word_ngrams


def test_dense_index_is_gap_free_and_ordered(spark):
    values = [random.Random(7).randint(0, 50) for _ in range(300)] + [None] * 5
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    out = dense_index(df, [F.asc_nulls_last("v"), F.asc("i")], "x", num_partitions=5).collect()
    xs = sorted(r.x for r in out)
    assert xs == list(range(1, len(values) + 1))
    by_x = [r for r in sorted(out, key=lambda r: r.x)]
    keys = [(r.v is None, r.v if r.v is not None else 0, r.i) for r in by_x]
    assert keys == sorted(keys)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=0, max_size=40), st.integers(1, 6))
def test_dense_index_ignores_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    out = dense_index(df, ["v", "i"], "x", num_partitions=parts).collect()
    assert sorted(r.x for r in out) == list(range(1, len(values) + 1))
    ranked = [(r.v, r.i) for r in sorted(out, key=lambda r: r.x)]
    assert ranked == sorted((v, i) for i, v in enumerate(values))


def test_natural_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, l int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, r int")
    got = sorted((r.l, r.r) for r in natural_join(left, right).collect())
    assert got == [(1, 10), (2, 20)]


def test_semi_plus_anti_is_the_input(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, v int")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "k int")
    semi, anti = df.join(ids, "k", "left_semi"), df.join(ids, "k", "left_anti")
    assert semi.count() + anti.count() == df.count()
    flagged = flag_membership(df, "k", ids, "hit")
    assert flagged.count() == df.count() and flagged.where("hit").count() == semi.count()


def test_distinct_first_uses_order(spark):
    df = spark.createDataFrame([("t", 24, 2), ("t", None, 1), ("t", 24, 1), ("u", 12, 5)], "k string, w int, id int")
    got = {r.k: (r.w, r.id) for r in distinct_first(df, ["k"], [F.desc_nulls_last("w"), F.asc("id")]).collect()}
    assert got == {"t": (24, 1), "u": (12, 5)}


def test_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("c", 1.0), ("c", None)], "g string, v double")
    got = share_of_group(df, ["g"], "v", "s").collect()
    sums = {}
    for r in got:
        if r.s is not None:
            sums[r.g] = sums.get(r.g, 0) + r.s
    assert sums == {"a": 1.0, "b": 1.0}
    assert all(r.s is None for r in got if r.g == "c")
    total = share_of_total(df.where("v is not null"), "v", "t", 12.5).agg(F.sum("t")).first()[0]
    assert abs(total - 12.5) < 1e-9


def test_union_tagged_skips_absent(spark):
    a = spark.createDataFrame([(1,)], "x int")
    out = union_tagged({"a": a, "b": None, "c": a.withColumn("y", F.lit(2))}, "src")
    assert sorted((r.src, r.y) for r in out.collect()) == [("a", None), ("c", 2)]


def test_describe_distribution(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = describe_distribution(df, "v").first()
    assert (r.n, r.n_null, r.mean) == (4, 0, 3.75)
    assert abs(r.sd - 3.0957) < 1e-4
    assert [round(x, 6) for x in (r.q00, r.q10, r.q25, r.q50, r.q75, r.q90, r.q100)] == [1, 1.3, 1.75, 3, 5, 6.8, 8]
    with_null = describe_distribution(df.unionByName(spark.createDataFrame([(None,)], "v double")), "v").first()
    assert with_null.n_null == 1 and with_null.n == 4
    empty = describe_distribution(spark.createDataFrame([(None,)], "v double"), "v").first()
    assert empty.n == 0 and empty.mean is None and empty.q50 is None and empty.sd is None


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.lower, r.upper, r.outliers, r.rows) == (1.0, 8.0, 1, 9)


def test_histogram(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    assert sorted(tuple(r) for r in histogram(df, "v").collect()) == [(1, 1), (2, 2)]


def test_word_ngrams_short_and_unicode(spark):
    df = spark.createDataFrame([("HbA1c 7.0% change",), ("Qualité de vie",), ("one",)], "t string")
    grams = {(r.ngrams, r.mygram) for r in word_ngrams(df, "t", (2, 3)).collect()}
    assert (2, "hba1c 7") in grams and (3, "7 0 change") in grams
    assert (2, "qualité de") in grams
    assert not any("one" in g for _, g in grams)


def test_ngram_shares_before_threshold(spark):
    texts = [(f"alpha beta text{i}",) for i in range(11)]
    counts = ngram_counts(spark.createDataFrame(texts, "t string"), "t", (2,)).collect()
    top = [r for r in counts if r.mygram == "alpha beta"][0]
    assert top.n == 11 and abs(top.m - 0.5) < 1e-12


def _components_brute(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp = {}
    for n in adj:
        if n in comp:
            continue
        seen, q = {n}, deque([n])
        while q:
            for m in adj[q.popleft()]:
                if m not in seen:
                    seen.add(m)
                    q.append(m)
        root = min(seen)
        for m in seen:
            comp[m] = (root, len(seen))
    return comp


def test_connected_components_match_brute_force(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 30)}", f"n{rnd.randint(0, 30)}") for _ in range(25)] + [("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    expected = _components_brute(edges)
    assert got == expected


def test_hop_distance_matches_bfs(spark):
    edges = [("placebo", "a"), ("a", "b"), ("b", "c"), ("x", "y"), ("placebo", "c")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.hops for r in hop_distance(df, "placebo").collect()}
    assert got == {"placebo": 0, "a": 1, "c": 1, "b": 2, "x": None, "y": None}
    none = hop_distance(spark.createDataFrame([("x", "y")], "src string, dst string"), "placebo").collect()
    assert all(r.hops is None for r in none)


def test_sort_rows_nulls_last(spark):
    from trialscope.operators.relational import sort_rows
    df = spark.createDataFrame([(None, 1), (12, 2), (24, 3)], "w int, i int")
    assert [r.w for r in sort_rows(df, ("w", "desc"), "i").collect()] == [24, 12, None]


def test_group_flag_and_label(spark):
    from trialscope.operators.relational import group_flag, group_label
    df = spark.createDataFrame([("g", "b", False), ("g", "a", None), ("h", "c", True)], "k string, v string, f boolean")
    flags = {r.v: r.any_f for r in group_flag(df, ["k"], F.col("f"), "any_f").collect()}
    assert flags == {"b": None, "a": None, "c": True}
    labels = {r.v: r.lab for r in group_label(df, ["k"], "v", "lab").collect()}
    assert labels == {"b": "a, b", "a": "a, b", "c": "c"}


def test_ngram_counts_per_group(spark):
    df = spark.createDataFrame([("g", "a b c"), ("g", "a b"), ("h", "a b")], "k string, t string")
    got = {(r.k, r.mygram): (r.n, r.m) for r in ngram_counts(df, "t", (2,), by=("k",)).collect()}
    assert got == {("g", "a b"): (2, 2 / 3), ("g", "b c"): (1, 1 / 3), ("h", "a b"): (1, 1.0)}


@settings(max_examples=3, deadline=None)
@given(st.integers(1, 7), st.integers(0, 1000))
def test_cohort_ignores_partitioning_and_order(spark, data_dir, parts, seed):
    from trialscope.plans import cohort as C
    from trialscope.sources.tables import RegistryTables
    t = RegistryTables(spark, f"{data_dir}/sf0.001")
    base = sorted(map(tuple, C.class_summary(C.sized_cohort(t)).collect()), key=repr)
    shuffled = t.trials.orderBy(F.rand(seed)).repartition(parts)
    cohort = C.select_cohort(shuffled, t.conditions_lkp.repartition(parts), distinct=False)
    simplified = C.simplify_conditions(cohort)
    resolved = C.resolve_comparators(simplified, C.comparator_decisions(t.review_log))
    sized = C.size_arms(C.attach_arms(resolved, t.studies, t.review_log), t.atc_names)
    assert sorted(map(tuple, C.class_summary(sized).collect()), key=repr) == base


def test_a_bound_on_graph_rounds_raises_instead_of_stopping_early(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    assert {r.component for r in connected_components(chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        hop_distance(chain, 0, max_rounds=3)


def test_exact_quantiles_when_most_rows_share_a_value(spark):
    values = [7.0] * 600 + [float(i) for i in range(400)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_quantiles(df, "v", (0.0, 0.1, 0.5, 0.9, 1.0), ("g",)).first()
    assert [round(x, 6) for x in got[1:]] == [round(float(x), 6) for x in np.quantile(values, (0.0, 0.1, 0.5, 0.9, 1.0))]
