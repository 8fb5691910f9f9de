"""Report bundles hold the same rows as the standalone jobs."""

from trialscope import presets as P
from trialscope.plans import cohort, network, outcomes, reports, sponsors
from trialscope.sources.tables import RegistryTables


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_cohort_report_outputs_match_jobs(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = RegistryTables(spark, root)
    bundle = reports.Bundle(spark, f"{scratch}/report")
    summary = {r.output: r.rows for r in reports.cohort_report(t, bundle, P.CohortSpec()).collect()}
    assert "head_to_head_queue" not in summary and len(summary) == 22

    def read(name):
        return spark.read.parquet(f"{scratch}/report/{name}")

    assert _same(read("class_summary"), cohort.class_summary_job(spark, root))
    assert _same(read("endpoint_summary"), outcomes.endpoint_summary_job(spark, root))
    assert _same(read("availability_gap"), sponsors.availability_gap_job(spark, root))
    assert summary["sized"] == cohort.size_arms_job(spark, root).count()


def test_active_report_keeps_head_to_head_queue(spark, data_dir, scratch):
    t = RegistryTables(spark, f"{data_dir}/sf0.001")
    summary = {r.output for r in reports.cohort_report(t, reports.Bundle(spark, scratch), P.ACTIVE_COHORT).collect()}
    assert "head_to_head_queue" in summary


def test_network_report_matches_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = {r.output: r.rows for r in reports.explore_network_job(spark, root).collect()}
    assert rows["indexed_edges"] == network.index_graph_job(spark, root).count()
    assert rows["without_csdr"] == network.remove_repository_job(spark, root).count()
