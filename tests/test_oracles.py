"""Each job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

import datetime
import math
import os

import duckdb
import pytest

from trialscope.plans import (cohort, demographics, evidence, explorer, flow, network, outcomes, phrases, profiles,
                              registry, sponsors)
from trialscope.schemas import TABLE_NAMES
from trialscope.streaming import listings, reviews

CASES = [
    (cohort, ["select_cohort", "simplify_conditions", "comparator_review_export", "split_reviewed",
              "classify_comparator", "classify_comparator_per_trial", "resolve_comparators", "attach_arms",
              "size_arms", "class_summary", "class_level_summary", "coverage_audit", "results_coverage", "expand_cohort_by_condition",
              "arm_count_histogram", "design_counts", "cohort_detail_extract"]),
    (outcomes, ["hba1c_outcome_flags", "hba1c_flag_crosstab", "outcomes_without_hba1c", "longest_followup",
                "longest_followup_corrected", "dispersion_summary", "effect_summary", "pooled_effect_by_class", "outcome_followup_weeks", "outcome_catalogue",
                "endpoint_tiers", "endpoint_summary", "outcome_result_gaps"]),
    (phrases, ["frequent_ngrams", "approx_bigram_counts"]),
    (sponsors, ["repository_membership", "sponsor_requests", "sponsor_policy_matrix", "code_legend",
                "sponsored_cohort", "availability_gap", "drug_availability", "mechanism_review_export",
                "attach_mechanisms"]),
    (demographics, ["category_totals", "label_vocabulary", "tag_labels", "category_crosswalk", "category_shares",
                    "category_report"]),
    (network, ["network_selection", "facet_options", "default_groupings", "hierarchy_edges", "hierarchy_nodes",
               "dedupe_graph", "index_graph", "prune_levels", "collapse_graph", "remove_repository", "node_details",
               "broad_condition_network"]),
    (flow, ["cohort_flow"]),
    (explorer, ["facet_index", "node_index"]),
    (profiles, ["trial_profiles"]),
    (evidence, ["drug_comparison_pairs"]),
    (registry, ["condition_class_counts", "repository_coverage_by_class", "listing_lag_by_repository",
                "enrollment_by_class"]),
    (listings, ["listing_stream_counts", "request_totals_stream", "listing_ingest_dedup", "listing_requests_by_month"]),
    (reviews, ["review_decisions_current"]),
]
PARAMS = [(mod, name) for mod, names in CASES for name in names]
DUCK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean",
              "DATE": "date", "VARCHAR[]": "array<string>", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_job_matches_reference_sql(spark, tables, mod, name):
    root, con = tables
    df = getattr(mod, f"{name}_job")(spark, root)
    rel = con.sql(getattr(mod, f"{name.upper()}_SQL"))
    assert df.columns == list(rel.columns)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    assert _rows(df.collect()) == _rows(rel.fetchall())
