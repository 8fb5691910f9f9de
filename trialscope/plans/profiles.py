"""Trial profiles: one record per registered trial, gathered from seven tables.

The tables are first stored in buckets by trial. All rows of a trial then lie
in files of the same bucket number, so grouping by trial and joining the seven
results reads the buckets side by side and moves no row over the network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import run_folder
from trialscope.sources.files import load_buckets, save_buckets
from trialscope.sources.tables import RegistryTables

# Columns that profiles need of each table; the others are not stored again.
PROFILE_TABLES = {
    "studies": ("nct_id", "official_title", "brief_title", "enrollment"),
    "trials": ("nct_id", "b", "atc_5"),
    "conditions_lkp": ("nct_id", "condition_preferred"),
    "sponsors": ("nct_id", "name", "lead_or_collaborator"),
    "repo_listings": ("nct_id", "listing_id", "repository", "requests"),
    "outcomes": ("nct_id",),
    "design_outcomes": ("nct_id",),
}
LISTS = ("drugs", "classes", "conditions", "lead_sponsors", "repositories")
COUNTS = ("requests", "planned_outcomes", "reported_outcomes")


def _distinct(value: Column) -> Column:
    """Sorted distinct values of a group, nulls left out."""
    return F.array_sort(F.collect_set(value))


def trial_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ``studies`` row with the trial's drugs, conditions, sponsors, repositories and outcomes.

    Lists hold sorted distinct values and are empty where a trial has none.
    ``requests`` adds up each listing once. Every table is reduced to one row
    per trial before the join, so rows of one never multiply those of another.
    """
    listing = tables["repo_listings"].groupBy("nct_id", "listing_id").agg(
        F.max("requests").alias("requests"), F.collect_set("repository").alias("repository"))
    parts = [
        tables["trials"].groupBy("nct_id").agg(_distinct("b").alias("drugs"), _distinct("atc_5").alias("classes")),
        tables["conditions_lkp"].groupBy("nct_id").agg(_distinct("condition_preferred").alias("conditions")),
        tables["sponsors"].where(F.col("lead_or_collaborator") == "lead").groupBy("nct_id").agg(
            _distinct("name").alias("lead_sponsors")),
        listing.groupBy("nct_id").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("repository")))).alias("repositories"),
            F.sum("requests").alias("requests")),
        tables["design_outcomes"].groupBy("nct_id").agg(F.count("*").alias("planned_outcomes")),
        tables["outcomes"].groupBy("nct_id").agg(F.count("*").alias("reported_outcomes")),
    ]
    out = tables["studies"]
    for part in parts:
        out = out.join(part, "nct_id", "left")
    return out.select(
        "nct_id", F.coalesce("official_title", "brief_title").alias("title"), "enrollment",
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in LISTS],
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS])


def bucketed_tables(spark: SparkSession, root: str, folder: str | None = None,
                    buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the tables that profiles need in buckets by trial, and read them back.

    Later sessions open the same ``folder`` with ``load_buckets``.
    """
    folder = (folder or run_folder(spark, "trial_buckets")).rstrip("/")
    tables = RegistryTables(spark, root)
    picked = {name: tables[name].select(*columns) for name, columns in PROFILE_TABLES.items()}
    save_buckets(picked, folder, "nct_id", buckets)
    return load_buckets(spark, folder, tuple(picked))


def trial_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of all registered trials."""
    return trial_profiles(bucketed_tables(spark, root))


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the registry tables.

TRIAL_PROFILES_SQL = """
WITH t AS (SELECT nct_id, list_sort(list(DISTINCT b) FILTER (b IS NOT NULL)) AS drugs,
                  list_sort(list(DISTINCT atc_5) FILTER (atc_5 IS NOT NULL)) AS classes
           FROM trials GROUP BY nct_id),
c AS (SELECT nct_id, list_sort(list(DISTINCT condition_preferred) FILTER (condition_preferred IS NOT NULL)) AS conditions
      FROM conditions_lkp GROUP BY nct_id),
s AS (SELECT nct_id, list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)) AS lead_sponsors FROM sponsors
      WHERE lead_or_collaborator = 'lead' GROUP BY nct_id),
l AS (SELECT nct_id, list_sort(list(DISTINCT repository) FILTER (repository IS NOT NULL)) AS repositories FROM repo_listings GROUP BY nct_id),
r AS (SELECT nct_id, sum(requests) AS requests
      FROM (SELECT nct_id, listing_id, max(requests) AS requests FROM repo_listings GROUP BY ALL) GROUP BY nct_id),
p AS (SELECT nct_id, count(*) AS planned_outcomes FROM design_outcomes GROUP BY nct_id),
o AS (SELECT nct_id, count(*) AS reported_outcomes FROM outcomes GROUP BY nct_id)
SELECT nct_id, coalesce(official_title, brief_title) AS title, enrollment, coalesce(drugs, []) AS drugs,
       coalesce(classes, []) AS classes, coalesce(conditions, []) AS conditions,
       coalesce(lead_sponsors, []) AS lead_sponsors, coalesce(repositories, []) AS repositories,
       coalesce(requests, 0)::BIGINT AS requests, coalesce(planned_outcomes, 0)::BIGINT AS planned_outcomes,
       coalesce(reported_outcomes, 0)::BIGINT AS reported_outcomes
FROM studies LEFT JOIN t USING (nct_id) LEFT JOIN c USING (nct_id) LEFT JOIN s USING (nct_id)
LEFT JOIN l USING (nct_id) LEFT JOIN r USING (nct_id) LEFT JOIN p USING (nct_id) LEFT JOIN o USING (nct_id)
"""
