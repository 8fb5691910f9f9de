"""Stored facet and node indexes give what a scan of the trials gives, for any choice."""

import itertools

import pytest

from trialscope import presets as P
from trialscope.plans import explorer, network
from trialscope.sources.tables import RegistryTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def explored(request, spark, data_dir, tmp_path_factory):
    t = RegistryTables(spark, f"{data_dir}/{request.param}")
    selected = network.select_network_rows(t.trials, t.conditions_lkp, t.repo_listings, numbered=False)
    folder = explorer.save_explorer(spark, t.root, selected, f"{tmp_path_factory.mktemp('explorer')}/index")
    return t, selected, *explorer.load_explorer(spark, folder)


def test_facets_match_a_scan_for_any_filters(explored):
    t, _, facets, _ = explored
    types = [P.ALL_COMPARATOR_TYPES, ("plac_stnd",), ("same_4", "undefined"), ()]
    repositories = [P.ALL_REPOSITORY_CHOICES, ("yoda",), ("other", "csdr")]
    seen = set()
    for chosen, held in itertools.product(types, repositories):
        want = network.condition_facets(t.trials, t.conditions_lkp, t.repo_listings, chosen, held).collect()
        assert sorted(explorer.facets_from_index(facets, chosen, held).collect()) == sorted(want)
        seen.add(len(want))
    assert len(seen) > 1


def test_node_details_match_a_scan_at_every_level(explored):
    _, selected, _, nodes = explored
    row = selected.orderBy("nct_id").first()
    for picked in [(row[level],) for level in explorer.NODE_LEVELS] + [(row.atc_5, row.nct_id), ("none",), ()]:
        want = network.node_details(selected, picked)
        got = explorer.details_from_index(nodes, picked)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_picking_a_node_reads_one_bucket(spark, explored):
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # plans name the buckets only without it
    spark.conf.set(setting, False)
    try:
        picked = explorer.details_from_index(explored[3], ("A10BH",))
        assert "SelectedBucketsCount: 1 out of" in picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
