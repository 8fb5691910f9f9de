"""Selection flow: how many rows and trials each step of the cohort selection leaves."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.relational import materialize
from trialscope.plans import cohort, sponsors
from trialscope.sources.tables import RegistryTables


def selection_flow(steps: Mapping[str, DataFrame]) -> DataFrame:
    """One row per step, in the given order, with its rows, its trials and the trials lost since the step before."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("rows"), F.count_distinct("nct_id").alias("trials"))
        .select(F.lit(i).alias("step"), F.lit(name).alias("name"), "rows", "trials")
        for i, (name, df) in enumerate(steps.items(), 1)])
    before = F.lag("trials").over(Window.orderBy("step"))  # one row for each step
    return counts.withColumn("lost", before - F.col("trials"))


def cohort_steps(t: RegistryTables) -> dict[str, DataFrame]:
    """The steps that lead to the sponsored diabetes cohort; each starts from the stored rows of an earlier one."""
    selected = materialize(cohort.select_cohort(t.trials, t.conditions_lkp))
    simplified = cohort.simplify_conditions(selected)
    resolved = materialize(cohort.resolve_comparators(simplified, cohort.comparator_decisions(t.review_log)))
    armed = cohort.attach_arms(resolved, t.studies, t.review_log)
    sized = materialize(cohort.size_arms(armed, t.atc_names))
    return {"trials": t.trials, "select_cohort": selected, "simplify_conditions": simplified,
            "resolve_comparators": resolved, "attach_arms": armed, "size_arms": sized,
            "sponsored_cohort": sponsors.sponsored_cohort(sized, t.sponsors)}


def cohort_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and trials left after each step of the placebo-controlled diabetes cohort."""
    return selection_flow(cohort_steps(RegistryTables(spark, root)))


# A DuckDB statement over views named after the registry tables.
COHORT_FLOW_SQL = cohort.COHORT_CTES + """
, sponsored AS (SELECT z.nct_id FROM sized z JOIN sponsors s ON s.nct_id = z.nct_id
                WHERE z.atc_5 IN ('A10BH', 'A10BJ', 'A10BK')),
steps AS (
""" + "\n  UNION ALL ".join(
    f"SELECT {i} AS step, '{name}' AS name, count(*)::BIGINT AS rows, count(DISTINCT nct_id)::BIGINT AS trials FROM {of}"
    for i, (name, of) in enumerate([
        ("trials", "trials"), ("select_cohort", "sel"), ("simplify_conditions", "simp"), ("resolve_comparators", "res"),
        ("attach_arms", "attached"), ("size_arms", "sized"), ("sponsored_cohort", "sponsored")], 1)) + """)
SELECT *, lag(trials) OVER (ORDER BY step) - trials AS lost FROM steps"""
