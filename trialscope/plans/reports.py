"""End-to-end reports: each writes its named outputs as a Parquet bundle.

A report materialises its shared intermediate (the sized cohort, the network
selection, the label totals) once as a stored table in the bundle, reads it
back, and derives every output from that table, so the outputs neither
recompute the selection nor carry its lineage. Outputs that do not depend on
each other are written together, from separate threads, so Spark schedules
their jobs concurrently. Each report returns one row per output with its row
count, observed while the output was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.plans import cohort as C
from trialscope.plans import demographics as DM
from trialscope.plans import network as N
from trialscope.plans import outcomes as O
from trialscope.plans import sponsors as SP
from trialscope.session import run_folder
from trialscope.sources.files import save_counted
from trialscope.sources.tables import RegistryTables


class Bundle:
    """Named outputs written below one folder, with the number of rows written to each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.rows = spark, root.rstrip("/"), {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        return self.save_all({name: df})[name]

    def save_all(self, outputs: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Write independent outputs concurrently; returns them read back, by name."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
            counts = pool.map(lambda item: save_counted(item[1], f"{self.root}/{item[0]}"), outputs.items())
            self.rows |= dict(zip(outputs, counts))
        return {n: self.spark.read.parquet(f"{self.root}/{n}") for n in outputs}

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(list(self.rows.items()), "output string, rows long")


def cohort_report(t: RegistryTables, bundle: Bundle, spec: P.CohortSpec) -> DataFrame:
    """Selection, review, arms, outcome statistics, class summaries, sponsors and endpoints."""
    decisions = C.comparator_decisions(t.review_log)
    select_rows = C.select_cohort(t.trials, t.conditions_lkp, spec.groupings, spec.comparators,
                                  spec.broad_conditions, distinct=False)
    simplified = bundle.save("simplified", C.simplify_conditions(select_rows, spec.simplify_rules,
                                                                 spec.simplify_exclude))
    first = bundle.save_all({
        "review_queue": C.review_queue(simplified),
        "split_reviewed": C.split_reviewed(simplified, decisions, t.atc_names),
        "resolved": C.resolve_comparators(simplified, decisions, spec.analysis_conditions,
                                          spec.placebo_only, spec.promote),
        "hba1c_flags": O.hba1c_outcome_flags(t.outcomes),
        "longest_followup": O.longest_followup(t.outcomes),
        "effect_summary": O.effect_summary(t.outcome_analyses, t.outcomes),
    })
    resolved = first["resolved"]
    second = {
        "comparator_similarity": C.classify_comparator(first["split_reviewed"]),
        "coverage_audit": C.coverage_audit(resolved, t.studies, t.review_log, t.design_outcomes),
        "results_coverage": C.results_coverage(resolved, t.outcomes),
        "sized": C.size_arms(C.attach_arms(resolved, t.studies, t.review_log), t.atc_names),
        "hba1c_crosstab": O.hba1c_flag_crosstab(first["hba1c_flags"]),
        "dispersion_summary": O.dispersion_summary(t.outcome_measurements, first["longest_followup"]),
    }
    if not spec.placebo_only:
        second["head_to_head_queue"] = C.review_queue(resolved, ("head to head", "poss_plac_stnd"),
                                                      C.RESOLVED_COLUMNS, distinct=False)
    sized = bundle.save_all(second)["sized"]
    established = sized.where(F.col("atc_5").isin(list(P.ESTABLISHED_CLASSES)))
    rows = O.outcome_rows(t.outcomes, t.design_outcomes, established)
    third = bundle.save_all({
        "class_summary": C.class_summary(sized),
        "design_counts": C.design_counts(sized, t.studies),
        "sponsored": SP.sponsored_cohort(sized, t.sponsors),
        "outcome_catalogue": O.outcome_catalogue(rows),
        "endpoint_tiers": O.endpoint_tiers(rows),
    })
    sponsored, tiers = third["sponsored"], third["endpoint_tiers"]
    bundle.save_all({
        "sponsored_studies": SP.sponsored_studies(sponsored, t.studies),
        "availability_gap": SP.availability_gap(sponsored, t.repo_listings),
        "endpoint_tier_totals": O.endpoint_tier_totals(tiers),
        "endpoint_summary": O.endpoint_summary(sized, t.sponsors, tiers),
    })
    return bundle.summary()


def placebo_cohort_report_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_report(RegistryTables(spark, root), Bundle(spark, run_folder(spark, "placebo_cohort_report")),
                         P.CohortSpec())


def active_cohort_report_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_report(RegistryTables(spark, root), Bundle(spark, run_folder(spark, "active_cohort_report")),
                         P.ACTIVE_COHORT)


def condition_cohort_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Rheumatology cohort, its review queue, coverage checks, arm histogram and detail tables."""
    t = RegistryTables(spark, root)
    b = Bundle(spark, run_folder(spark, "condition_cohort_extract"))
    expanded = b.save("cohort", C.expand_cohort_by_condition(t.trials, t.conditions_lkp))
    names = ("studies", "outcomes", "outcome_analyses", "design_outcomes")
    outputs = {
        "review_queue": C.review_queue(expanded, cols=C.EXPANDED_COLUMNS).join(
            t.trials.groupBy("nct_id").agg(F.min("official_title").alias("official_title"),
                                           F.min("nct_id_link").alias("nct_id_link")), "nct_id", "left"),
        "coverage_audit": C.coverage_audit(expanded, t.studies, t.review_log, t.design_outcomes),
        "results_coverage": C.results_coverage(expanded, t.outcomes),
        "arm_count_histogram": C.arm_count_histogram(expanded, t.studies),
    }
    outputs.update({f"extract_{n}": df for n, df in C.detail_extracts(expanded, {n: t[n] for n in names}).items()})
    b.save_all(outputs)
    return b.summary()


def explore_network_job(spark: SparkSession, root: str) -> DataFrame:
    """Facets, selection, nodes, edges, collapsed and reduced graphs, and node details."""
    t = RegistryTables(spark, root)
    spec = P.NetworkSpec()
    b = Bundle(spark, run_folder(spark, "explore_network"))
    first = b.save_all({
        "condition_facets": N.condition_facets(t.trials, t.conditions_lkp, t.repo_listings),
        "selection": N.select_network_rows(t.trials, t.conditions_lkp, t.repo_listings, spec),
        "membership": SP.repository_membership(t.trials, t.repo_listings),
    })
    facets, sel = first["condition_facets"], first["selection"]
    nodes = N.hierarchy_nodes(sel, t.atc_names, spec.shapes, keep_order=True)
    edges = N.hierarchy_edges(sel, spec.compact, len(spec.groupings), keep_order=True)
    dn, de = N.dedupe_graph(nodes, edges)
    second = b.save_all({
        "facet_options": N.facet_options(facets, spec.groupings),
        "default_groupings": N.default_groupings(facets),
        "nodes": nodes.drop("seq"), "edges": edges.drop("seq"),
        "graph_nodes": dn, "graph_edges": de, "node_details": N.node_details(sel),
    })
    dn, de = second["graph_nodes"], second["graph_edges"]
    numbered, indexed = N.index_graph(dn, de)
    b.save_all({
        "indexed_nodes": numbered, "indexed_edges": indexed,
        "pruned": N.graph_elements(*N.prune_levels(dn, de, True, spec.compact, len(spec.groupings))),
        "collapsed": N.graph_elements(*N.collapse_graph(dn, de, "drug")),
        "without_csdr": N.graph_elements(*N.remove_repository(dn, de, first["membership"], "csdr")),
    })
    return b.summary()


def demographics_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Column search, label totals, vocabulary, tags and queue, crosswalk, shares and box statistics."""
    t = RegistryTables(spark, root)
    b = Bundle(spark, run_folder(spark, "demographics_report"))
    from trialscope.schemas import TABLE_NAMES
    first = b.save_all({"race_columns": DM.find_columns({n: t[n] for n in TABLE_NAMES}),
                        "category_totals": DM.category_totals(t.baseline_measurements)})
    totals = first["category_totals"]
    tagged = b.save("tagged_labels", DM.tag_labels(DM.label_vocabulary(totals)))
    second = b.save_all({
        "label_review_queue": DM.review_queue(tagged),
        "crosswalk": DM.category_crosswalk(tagged.drop("x"), DM.reviewed_labels(t.review_log)),
    })
    shares = b.save("category_shares", DM.category_shares(totals, second["crosswalk"]))
    b.save("category_report", DM.category_report(shares, t.studies))
    return b.summary()


def sponsor_drug_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Sponsor requests, policy matrix and legend, drug availability and reviewed mechanisms."""
    t = RegistryTables(spark, root)
    b = Bundle(spark, run_folder(spark, "sponsor_drug_report"))
    first = b.save_all({
        "sponsor_requests": SP.sponsor_requests(t.sponsors, t.trials, t.repo_listings),
        "policy_matrix": SP.sponsor_policy_matrix(t.sponsors, t.trials, t.review_log),
        "drug_availability": SP.drug_availability(t.trials, t.repo_listings, t.sponsors, t.atc_names),
    })
    matrix, avail = first["policy_matrix"], first["drug_availability"]
    b.save_all({
        "policy_matrix_wide": SP.policy_matrix_wide(matrix),
        "code_legend": SP.code_legend(matrix, t.atc_names),
        "mechanism_queue": SP.mechanism_queue(avail),
        "mechanisms": SP.attach_mechanisms(avail, t.review_log),
    })
    return b.summary()
