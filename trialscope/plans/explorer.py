"""Stored indexes behind the interactive graph: facets and node details without another scan of the trials.

Both are built once for a registry. Each later choice of filters or nodes then
reads only a small table, or the part of it that the choice needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import is_in
from trialscope.plans.network import NETWORK_CTES, select_network_rows
from trialscope.plans.sponsors import repository_membership
from trialscope.session import run_folder
from trialscope.sources.files import load_buckets, load_table, save_buckets, save_table
from trialscope.sources.tables import RegistryTables

DETAIL_COLUMNS = ("nct_id_link", "official_title", "enrollment", "conditions", "first_received_date")
NODE_LEVELS = ("nct_id", "b", "atc_3", "atc_4", "atc_5")


def facet_index(trials: DataFrame, conditions: DataFrame, listings: DataFrame) -> DataFrame:
    """Every combination of grouping, condition, comparator type and repository that some trial row has.

    A condition is available under a choice of filters if one trial row
    passes them all, that is, if one of these combinations does. Their number
    is bounded by the four vocabularies, not by the trials. The joined tables
    do grow with the trials, so they are merged by trial and never broadcast.
    """
    rows = trials.select("nct_id", "wider_grouping", "comparator").distinct()
    return (rows.join(repository_membership(trials, listings).hint("merge"), "nct_id")
            .join(conditions.select("nct_id", "condition_preferred").distinct().hint("merge"), "nct_id")
            .select("wider_grouping", "condition_preferred", "comparator", "repository").distinct())


def facets_from_index(index: DataFrame, types: tuple[str, ...] | None = P.ALL_COMPARATOR_TYPES,
                      repositories: tuple[str, ...] | None = P.ALL_REPOSITORY_CHOICES) -> DataFrame:
    """Sorted distinct conditions available per drug grouping under the filters, as ``condition_facets`` gives them."""
    rows = index.where(is_in("comparator", types) & is_in("repository", repositories))
    return rows.groupBy("wider_grouping").agg(F.array_sort(F.collect_set("condition_preferred")).alias("conditions"))


def node_index(selected: DataFrame) -> DataFrame:
    """Details of the trials below every node: ``node`` is a trial, a drug or a class of any level."""
    nodes = F.array_distinct(F.array(*NODE_LEVELS))
    return selected.select(F.explode(nodes).alias("node"), *DETAIL_COLUMNS).where(F.col("node").isNotNull()).distinct()


def details_from_index(index: DataFrame, node_ids: tuple[str, ...] = ("A10BH",)) -> DataFrame:
    """Details of the trials below any picked node, as ``node_details`` gives them."""
    return index.where(is_in("node", node_ids)).select(*DETAIL_COLUMNS).distinct()


def save_explorer(spark: SparkSession, root: str, selected: DataFrame, folder: str | None = None) -> str:
    """Store both indexes below ``folder``, node details in buckets by node, and return the folder."""
    folder = (folder or run_folder(spark, "explorer")).rstrip("/")
    t = RegistryTables(spark, root)
    save_table(facet_index(t.trials, t.conditions_lkp, t.repo_listings), f"{folder}/facets")
    save_buckets({"nodes": node_index(selected)}, folder, "node")
    return folder


def load_explorer(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The facet index and the node index. Picking a node reads only the buckets that can hold it."""
    return load_table(spark, f"{folder.rstrip('/')}/facets"), load_buckets(spark, folder, ("nodes",))["nodes"]


def facet_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return facet_index(t.trials, t.conditions_lkp, t.repo_listings)


def node_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Details below every node of the default selection."""
    t = RegistryTables(spark, root)
    return node_index(select_network_rows(t.trials, t.conditions_lkp, t.repo_listings, numbered=False))


# DuckDB statements over views named after the registry tables.
FACET_INDEX_SQL = NETWORK_CTES + """
SELECT DISTINCT t.wider_grouping, c.condition_preferred, t.comparator, m.repository
FROM trials t JOIN membership m USING (nct_id) JOIN conditions_lkp c USING (nct_id)"""
NODE_INDEX_SQL = NETWORK_CTES + """
SELECT DISTINCT unnest([nct_id, b, atc_3, atc_4, atc_5]) AS node, nct_id_link, official_title, enrollment, conditions,
       first_received_date FROM sel"""
