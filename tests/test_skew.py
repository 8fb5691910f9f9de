"""Whole results when one key holds a third of the rows, and no window keyed by it.

The trials and sponsors are made up for the tests.
"""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialscope.plans import cohort as C
from trialscope.plans import evidence as E
from trialscope.plans import sponsors as SP
from trialscope.schemas import SCHEMAS


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        drug = f"drug{rnd.randint(0, 40)}"
        comparator = "placebo" if i % 3 == 0 else (None if i % 7 == 0 else f"Drug{rnd.randint(0, 40)} ")
        rows.append({"nct_id": f"NCT{i // 2:08d}", "a": comparator, "b": drug, "atc_3": "A10", "atc_4": "A10B",
                     "atc_5": "A10BH", "atc_7": f"A10BH{rnd.randint(1, 9):02d}", "wider_grouping": "G",
                     "comparator": "plac_stnd", "enrollment": rnd.choice([None, 50, 120, 300]),
                     "first_received_date": None, "nct_id_link": "l"})
    schema = SCHEMAS["trials"]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return df, pd.DataFrame(rows)


def test_comparison_pairs_whole_under_skew(spark, skewed):
    df, pdf = skewed
    got = {(r.b, r.comparator): (r.trials, r.participants) for r in E.drug_comparison_pairs(df).collect()}
    p = pdf[pdf["a"].notna()].copy()
    p["comparator"] = p["a"].str.lower().str.strip()
    per = p.groupby(["b", "comparator", "nct_id"], as_index=False)["enrollment"].max()
    exp = {}
    for (b, c), g in per.groupby(["b", "comparator"]):
        s = g["enrollment"].dropna()
        exp[(b, c)] = (len(g), int(s.sum()) if len(s) else None)
    assert got == exp
    assert sum(t for (b, c), (t, _) in got.items() if c == "placebo") == per[per["comparator"] == "placebo"].shape[0]


def test_sponsor_counts_whole_under_skew(spark, skewed):
    trials, _ = skewed
    ids = sorted({r.nct_id for r in trials.select("nct_id").distinct().collect()})
    sponsors = spark.createDataFrame(
        [(i, n, None, "lead", "Big Pharma" if i % 3 == 0 else f"Sponsor {i % 50}") for i, n in enumerate(ids)],
        SCHEMAS["sponsors"])
    listings = spark.createDataFrame([], SCHEMAS["repo_listings"])
    got = {r.name: r.n_tot for r in SP.sponsor_requests(sponsors, trials, listings).collect()}
    assert sum(got.values()) == len(ids)
    assert got["Big Pharma"] == len([i for i in range(len(ids)) if i % 3 == 0])


def test_no_window_keyed_by_comparator(spark, skewed):
    df, _ = skewed
    split = df.select("nct_id", "a", "b", "atc_7").withColumn("atc_7_a", df["atc_7"]) \
        .withColumn("comparator", F.lit("drug_class_not_compared"))
    plan = C.classify_comparator(split)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
