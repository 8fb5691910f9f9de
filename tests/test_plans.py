"""Physical plans: no Python evaluation, no Cartesian product, filters pushed into the scan."""

import pytest

from trialscope.plans import cohort, demographics, evidence, explorer, network, outcomes, phrases, registry, sponsors
from trialscope.sources import RegistryTables

JOBS = [
    (cohort, "size_arms"), (cohort, "class_summary"), (cohort, "coverage_audit"), (cohort, "classify_comparator"),
    (outcomes, "longest_followup"), (outcomes, "endpoint_summary"), (outcomes, "outcome_catalogue"),
    (phrases, "frequent_ngrams"), (sponsors, "sponsor_policy_matrix"), (sponsors, "drug_availability"),
    (demographics, "category_shares"), (demographics, "category_report"), (network, "hierarchy_nodes"),
    (network, "index_graph"), (evidence, "drug_comparison_pairs"), (registry, "enrollment_by_class"),
    (registry, "condition_class_counts"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_or_cartesian(spark, data_dir, mod, name):
    plan = _plan(getattr(mod, f"{name}_job")(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, f"{name} plan holds {bad}"


def test_cohort_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = cohort.select_cohort_job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [" in plan and "In(comparator" in plan and "In(wider_grouping" in plan
    assert "In(mesh_broad_label" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = registry.repository_coverage_by_class_job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    trials_schema = [line for line in plan.split("\n") if "trials.parquet" in line and "ReadSchema" in line]
    assert trials_schema and all("official_title" not in line for line in trials_schema)


@pytest.mark.parametrize("job", [network.condition_facets_job, explorer.facet_index_job])
def test_facets_never_hold_all_trials_in_one_task(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == 2


def test_a_table_without_a_declared_column_is_refused(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/trials.parquet").drop("comparator").write.parquet(f"{scratch}/trials.parquet")
    with pytest.raises(ValueError, match="comparator"):
        RegistryTables(spark, scratch).trials


def test_class_summary_of_an_empty_cohort_has_its_overall_row(spark, data_dir):
    sized = cohort.sized_cohort(RegistryTables(spark, f"{data_dir}/sf0.001")).limit(0)
    rows = cohort.class_summary(sized).collect()
    assert [(r.level, r.trials) for r in rows] == [("overall", 0)]


def test_primary_outcome_audit_tells_kept_from_changed_outcomes(spark):
    # Outcomes made up for the test.
    reported = spark.createDataFrame([("N1", "Primary", " HbA1c  change"), ("N1", "Secondary", "weight"),
                                      ("N1", "primary", "Pain"), ("N1", "Primary", "new")],
                                     "nct_id string, outcome_type string, title string")
    planned = spark.createDataFrame([("N1", "primary", "hba1c change"), ("N1", "primary", "Weight"), ("N1", None, "pain"),
                                     ("N1", "primary", "death"), ("N2", "primary", "x"), ("N1", "primary", None)],
                                    "nct_id string, outcome_type string, measure string")
    got = {(r.outcome, r.status) for r in outcomes.primary_outcome_audit(reported, planned).collect()}
    assert got == {("hba1c change", "kept"), ("weight", "demoted"), ("pain", "promoted"), ("death", "missing"),
                   ("new", "added")}
