"""Queries without reference SQL: checked against brute-force answers and error bounds."""

import math
import re
from collections import deque

import duckdb
import pyarrow.parquet as pq
import pytest

from trialscope.plans import demographics, evidence, network, phrases, registry
from trialscope.schemas import TABLE_NAMES


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _norm(s):
    return re.sub(r"^ | $", "", re.sub(r"\s+", " ", s.lower()))


def _graph(root):
    t = pq.read_table(f"{root}/trials.parquet", columns=["a", "b"]).to_pylist()
    adj = {}
    for r in t:
        if r["a"] is None:
            continue
        u, v = _norm(r["b"]), _norm(r["a"])
        adj.setdefault(u, set())
        adj.setdefault(v, set())
        if u != v:
            adj[u].add(v)
            adj[v].add(u)
    return adj


def _bfs(adj, start):
    dist, q = {start: 0}, deque([start])
    while q:
        n = q.popleft()
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                q.append(m)
    return dist


def test_components_match_brute_force(spark, root):
    adj = _graph(root)
    expected = {}
    for n in adj:
        if n not in expected:
            comp = _bfs(adj, n)
            for m in comp:
                expected[m] = (min(comp), len(comp))
    got = {r.node: (r.component, r.size) for r in evidence.comparison_network_components_job(spark, root).collect()}
    assert got == expected


def test_placebo_distance_matches_bfs(spark, root):
    adj = _graph(root)
    dist = _bfs(adj, "placebo") if "placebo" in adj else {}
    got = {r.node: r.hops for r in evidence.placebo_distance_job(spark, root).collect()}
    assert got == {n: dist.get(n) for n in adj}


def _con(root):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_approx_trials_per_class_within_bounds(spark, root):
    exact = dict(_con(root).sql("SELECT atc_5, count(DISTINCT nct_id) FROM trials GROUP BY atc_5").fetchall())
    got = {r.atc_5: r.trials for r in registry.approx_trials_per_class_job(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_approx_enrollment_quantiles_within_rank_bounds(spark, root):
    rows = _con(root).sql("SELECT DISTINCT atc_3, nct_id, enrollment FROM trials WHERE enrollment IS NOT NULL").fetchall()
    values = {}
    for atc_3, _, e in rows:
        values.setdefault(atc_3, []).append(e)
    got = {r.atc_3: r for r in registry.approx_enrollment_quantiles_job(spark, root).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n, tol = len(vs), math.ceil(0.01 * len(vs))
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == getattr(got[k], name)]
            assert any(abs(r - target) <= tol for r in ranks)


def test_approx_bigrams_meet_error_bounds(spark, root):
    from trialscope.operators.text import ngram_counts
    from trialscope.plans.phrases import distinct_texts
    from trialscope.sources.tables import RegistryTables
    exact = {r.mygram: r.n for r in ngram_counts(distinct_texts(RegistryTables(spark, root).design_outcomes, "measure"),
                                                 "text", (2,)).collect()}
    total = sum(exact.values())
    got = {r.mygram: r.n_est for r in phrases.approx_bigram_counts_job(spark, root).collect()}
    assert all(g in got for g, n in exact.items() if n >= 0.001 * total)
    assert all(abs(n - exact[g]) <= 0.0005 * total for g, n in got.items())
    assert all(exact[g] >= 0.0005 * total for g in got)


def test_race_column_search_matches_brute_force(spark, root):
    pattern = re.compile("^race|Race")
    expected = set()
    for t in TABLE_NAMES:
        table = pq.read_table(f"{root}/{t}.parquet")
        con = duckdb.connect()
        con.register("x", table)
        for c in table.column_names:
            vals = [v for (v,) in con.sql(f'SELECT DISTINCT CAST("{c}" AS VARCHAR) FROM x WHERE "{c}" IS NOT NULL').fetchall()]
            if any(pattern.search(v) for v in vals):
                expected.add((t, c))
    got = {(r.table_name, r.column_name) for r in demographics.race_column_search_job(spark, root).collect()}
    assert got == expected


def test_condition_facets_match_sql(spark, root):
    sql = network.NETWORK_CTES + """
SELECT t.wider_grouping, list_sort(list(DISTINCT c.condition_preferred)) AS conditions
FROM trials t JOIN conditions_lkp c ON c.nct_id = t.nct_id
WHERE t.comparator IN ('plac_stnd', 'poss_plac_stnd', 'diff_class', 'same_4', 'same_5', 'undefined')
  AND t.nct_id IN (SELECT nct_id FROM membership)
GROUP BY t.wider_grouping"""
    exp = {g: list(c) for g, c in _con(root).sql(sql).fetchall()}
    got = {r.wider_grouping: list(r.conditions) for r in network.condition_facets_job(spark, root).collect()}
    assert got == exp
