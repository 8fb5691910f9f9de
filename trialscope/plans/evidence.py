"""The drug comparison network: who was compared with whom, its connected
groups, and each treatment's distance to placebo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions import norm_text
from trialscope.operators.graph import connected_components, hop_distance
from trialscope.sources.tables import RegistryTables


def comparison_edges(trials: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of normalised studied drug and named comparator.

    Distinct pairs are far fewer than trial rows, so the iterative graph
    rounds run on a small table even when one comparator (placebo) appears
    in a large share of the rows.
    """
    return (trials.where(F.col("a").isNotNull())
            .select(norm_text("b").alias("src"), norm_text("a").alias("dst")).distinct())


def drug_comparison_pairs(trials: DataFrame) -> DataFrame:
    """Per studied drug and normalised comparator: distinct trials and their participants.

    Each trial counts once per pair; its enrollment is the largest recorded
    on its rows (nulls skipped), and a pair whose trials all lack it is null.
    """
    rows = trials.where(F.col("a").isNotNull()).select("b", norm_text("a").alias("comparator"), "nct_id",
                                                       "enrollment")
    per_trial = rows.groupBy("b", "comparator", "nct_id").agg(F.max("enrollment").alias("enrollment"))
    return per_trial.groupBy("b", "comparator").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("enrollment").cast("long").alias("participants"))


def comparison_network_components(trials: DataFrame) -> DataFrame:
    return connected_components(comparison_edges(trials), "src", "dst")


def placebo_distance(trials: DataFrame, placebo: str = "placebo") -> DataFrame:
    return hop_distance(comparison_edges(trials), placebo, "src", "dst")


def drug_comparison_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return drug_comparison_pairs(RegistryTables(spark, root).trials)


def comparison_network_components_job(spark: SparkSession, root: str) -> DataFrame:
    return comparison_network_components(RegistryTables(spark, root).trials)


def placebo_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return placebo_distance(RegistryTables(spark, root).trials)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over a view named after the trials table.

DRUG_COMPARISON_PAIRS_SQL = r"""
WITH r AS (SELECT b, regexp_replace(regexp_replace(lower(a), '\s+', ' ', 'g'), '^ | $', '', 'g') AS comparator,
                  nct_id, max(enrollment) AS enrollment
           FROM trials WHERE a IS NOT NULL GROUP BY ALL)
SELECT b, comparator, count(*)::BIGINT AS trials, sum(enrollment)::BIGINT AS participants FROM r GROUP BY b, comparator"""
