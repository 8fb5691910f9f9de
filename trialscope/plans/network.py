"""Drug-hierarchy graph: facets, trial selection, nodes, edges and graph edits.

The graph has five layers (3-, 4- and 5-character classes, drugs, trials)
and is two DataFrames derived from the same selected rows. Node and edge
tables keep their layer rank and the selection order of the first row that
makes them, so de-duplication and numbering follow a declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import is_in, recode
from trialscope.operators.relational import dense_index, materialize, share_of_total
from trialscope.plans.sponsors import repository_membership
from trialscope.sources.tables import RegistryTables

SELECTION_ORDER = ("wider_grouping", "atc_3", "atc_4", "atc_5", "nct_id", "b", "a")
SELECTION_TIES = ("atc_7", "comparator", "enrollment", "conditions", "official_title", "nct_id_link",
                  "first_received_date")
SELECTED_COLUMNS = ("nct_id", "a", "b", "atc_3", "atc_4", "atc_5", "atc_7", "wider_grouping", "comparator",
                    "enrollment", "conditions", "official_title", "nct_id_link", "first_received_date")
EDGE_PRIORITY = (("trial", 0), ("drug", 1), ("e4_5", 2), ("e3_4", 3))
LEVEL_RANK = (("NA", 0), ("atc_3", 2), ("atc_4", 3), ("atc_5", 4))


def membership_ids(trials: DataFrame, listings: DataFrame, repositories: tuple[str, ...]) -> DataFrame:
    """Trials with a repository-membership row in one of ``repositories`` (``other`` allowed)."""
    m = repository_membership(trials, listings)
    return m.where(is_in("repository", repositories)).select("nct_id")


def select_network_rows(trials: DataFrame, conditions: DataFrame, listings: DataFrame,
                        spec: P.NetworkSpec = P.NetworkSpec(), numbered: bool = True) -> DataFrame:
    """Trial rows in the chosen groupings, conditions, comparator types and repositories.

    Repeated rows are kept. Each row gets ``seq``, its position in selection
    order (grouping, class levels, trial, drug, comparator, then the other
    columns as tie-breaks), numbered without a single-task window. Outputs
    that do not depend on the order (node ids, edge types) pass
    ``numbered=False`` and skip the numbering; ``seq`` is then null.
    """
    rows = trials.where(is_in("wider_grouping", spec.groupings) & is_in("comparator", spec.types))
    cond = conditions.where(is_in("condition_preferred", spec.conditions)).select("nct_id")
    rows = rows.join(cond, "nct_id", "left_semi")
    # Every trial is in one of the repositories or in none, so choosing all of them filters nothing.
    if spec.repositories is not None and not set(P.ALL_REPOSITORY_CHOICES) <= set(spec.repositories):
        rows = rows.join(membership_ids(trials, listings, spec.repositories), "nct_id", "left_semi")
    if not numbered:
        return rows.select(F.lit(None).cast("int").alias("seq"), *SELECTED_COLUMNS)
    order = [F.asc_nulls_last(c) for c in SELECTION_ORDER + SELECTION_TIES]
    return dense_index(rows.select(*SELECTED_COLUMNS), order, "seq").select("seq", *SELECTED_COLUMNS)


def select_broad_condition_rows(trials: DataFrame, conditions: DataFrame,
                                spec: P.BroadNetworkSpec = P.BroadNetworkSpec()) -> DataFrame:
    """Distinct trial rows of trials with a broad condition, numbered in selection order like ``select_network_rows``."""
    rows = trials.where(is_in("wider_grouping", spec.groupings) & is_in("comparator", spec.types))
    cond = conditions.where(is_in("mesh_broad_label", spec.broad_conditions)).select("nct_id")
    rows = rows.join(cond, "nct_id", "left_semi").select(*SELECTED_COLUMNS).distinct()
    return dense_index(rows, [F.asc_nulls_last(c) for c in SELECTION_ORDER + SELECTION_TIES], "seq")


def broad_condition_network(selected: DataFrame, atc_names: DataFrame) -> DataFrame:
    """Numbered nodes and edges of the selection's graph in one table, ready for drawing.

    ``element`` is ``node`` (with ``id`` and ``no``) or ``edge`` (with both
    ends and their node numbers); ``type`` is the class level or the edge type.
    """
    nodes, edges = index_graph(*dedupe_graph(hierarchy_nodes(selected, atc_names, keep_order=True),
                                             hierarchy_edges(selected, keep_order=True)))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
    return nodes.select(
        F.lit("node").alias("element"), "id", "no", F.col("atc_level").alias("type"), text.alias("from"),
        text.alias("to"), number.alias("from_no"), number.alias("to_no")).unionByName(edges.select(
            F.lit("edge").alias("element"), text.alias("id"), number.alias("no"), F.col("type_of_edge").alias("type"),
            "from", "to", "from_no", "to_no"))


def condition_facets(trials: DataFrame, conditions: DataFrame, listings: DataFrame,
                     types: tuple[str, ...] = P.ALL_COMPARATOR_TYPES,
                     repositories: tuple[str, ...] = P.ALL_REPOSITORY_CHOICES) -> DataFrame:
    """Sorted distinct conditions available per drug grouping under the filters.

    Both joined tables grow with the trials, so they are merged by trial and
    never broadcast, however small their files are.
    """
    rows = (trials.where(is_in("comparator", types)).select("nct_id", "wider_grouping")
            .join(membership_ids(trials, listings, repositories).hint("merge"), "nct_id", "left_semi"))
    j = rows.join(conditions.select("nct_id", "condition_preferred").hint("merge"), "nct_id")
    return j.groupBy("wider_grouping").agg(F.array_sort(F.collect_set("condition_preferred")).alias("conditions"))


def facet_options(facets: DataFrame, groupings: tuple[str, ...] = P.NetworkSpec().groupings) -> DataFrame:
    """The sorted union of conditions over the chosen groupings, ranked 1..N."""
    conds = (facets.where(is_in("wider_grouping", groupings))
             .select(F.explode("conditions").alias("condition")).distinct())
    return dense_index(conds, [F.asc("condition")], "rank").select("condition", "rank")


def default_groupings(facets: DataFrame, select_all: bool = False) -> DataFrame:
    """Groupings preselected in the picker: the first in sorted order, or all of them."""
    ranked = dense_index(facets.select("wider_grouping"), [F.asc("wider_grouping")], "rank")
    return ranked if select_all else ranked.where(F.col("rank") == 1)


def hierarchy_edges(selected: DataFrame, compact: bool = False, n_groupings: int | None = None,
                    keep_order: bool = False) -> DataFrame:
    """Typed edges: ``e3_4`` and ``e4_5`` between class levels, ``drug`` from
    class to drug, ``trial`` from drug to trial; distinct within each type.

    All four edge sets come out of one generator pass over the selected rows.
    With ``compact`` and a single grouping the top class level is left out.
    ``keep_order`` carries the first selection position of each edge.
    """
    def edge(kind: str, src: str, dst: str) -> F.Column:
        return F.struct(F.lit(kind).alias("type_of_edge"), F.col(src).alias("from"), F.col(dst).alias("to"))

    kinds = [edge("trial", "b", "nct_id"), edge("drug", "atc_5", "b"), edge("e4_5", "atc_4", "atc_5")]
    if not (compact and n_groupings == 1):
        kinds.append(edge("e3_4", "atc_3", "atc_4"))
    e = selected.select("seq", "atc_3", "atc_4", "wider_grouping", F.inline(F.array(*kinds)))
    keys = ["type_of_edge", "from", "to", "atc_3", "atc_4", "wider_grouping"]
    if keep_order:
        return e.groupBy(*keys).agg(F.min("seq").alias("seq"))
    return e.select(*keys).distinct()


def hierarchy_nodes(selected: DataFrame, atc_names: DataFrame,
                    shapes: tuple[tuple[str, str], ...] = P.COMPARATOR_SHAPES,
                    keep_order: bool = False) -> DataFrame:
    """Trial, drug and titled class nodes with size and shape.

    Trial nodes are sized ``12.5 * enrollment / total`` over all selected rows
    (a one-row total broadcast to the rows) and shaped by comparator type;
    drug nodes are rectangles and class nodes circles of size 1. Classes
    without a title give no node. ``keep_order`` carries the first selection
    position of each node.
    """
    from trialscope.plans.cohort import first_titles
    sized = share_of_total(selected, "enrollment", "__value", 12.5)
    shape = recode("comparator", shapes, P.DEFAULT_SHAPE)

    def node(id_col, title, level, value, shp) -> F.Column:
        return F.struct(F.col(id_col).alias("id"), title.alias("title"), F.col("wider_grouping").alias("wider_grouping"),
                        F.col("atc_5").alias("group"), F.col(id_col).alias("label"),
                        value.cast("double").alias("value"), shp.alias("shape"), level.alias("atc_level"))

    trial_drug = sized.select("seq", F.inline(F.array(
        node("nct_id", F.col("conditions"), F.lit("NA"), F.col("__value"), shape),
        node("b", F.lit(None).cast("string"), F.col("atc_7"), F.lit(1.0), F.lit("rectangle")))))
    classes = selected.select("seq", F.inline(F.array(*[
        node(level, F.lit(None).cast("string"), F.lit(level), F.lit(1.0), F.lit("circle"))
        for level in ("atc_3", "atc_4", "atc_5")])))
    titles = F.broadcast(first_titles(atc_names).withColumnRenamed("title", "__title"))
    classes = (classes.join(titles, classes["id"] == titles["code"])
               .withColumn("title", F.col("__title")).drop("code", "__title"))
    nodes = trial_drug.unionByName(classes)
    cols = ["id", "title", "wider_grouping", "group", "label", "value", "shape", "atc_level"]
    if keep_order:
        return nodes.groupBy(*cols).agg(F.min("seq").alias("seq"))
    return nodes.select(*cols).distinct()


def node_rank(level: str = "atc_level") -> F.Column:
    """Layer order of a node: trial 0, drug 1, then class levels 2-4."""
    return recode(level, LEVEL_RANK, 1)


def dedupe_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One node per id and one edge per endpoint pair.

    Nodes keep the first by layer (trial, drug, class) and then selection
    order; edges the first by type (trial, drug, e4_5, e3_4) and then
    selection order. Both picks are smallest-struct aggregates.
    """
    n = nodes.groupBy("id").agg(F.min(F.struct(node_rank().alias("rank"), "seq", "atc_level")).alias("k"))
    n = n.select("id", F.col("k.rank").alias("rank"), F.col("k.seq").alias("seq"),
                 F.col("k.atc_level").alias("atc_level"))
    prio = recode("type_of_edge", EDGE_PRIORITY, 9)
    e = edges.groupBy("from", "to").agg(F.min(F.struct(prio.alias("p"), "seq", "type_of_edge")).alias("k"))
    e = e.select("from", "to", F.col("k.type_of_edge").alias("type_of_edge"), F.col("k.seq").alias("seq"))
    return n, e


def graph_elements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges as one table: ``element`` is ``node`` (with ``id``) or ``edge``."""
    null = F.lit(None).cast("string")
    return (nodes.select(F.lit("node").alias("element"), "id", null.alias("from"), null.alias("to"),
                         null.alias("type_of_edge"))
            .unionByName(edges.select(F.lit("edge").alias("element"), null.alias("id"), "from", "to",
                                      "type_of_edge")))


def prune_levels(nodes: DataFrame, edges: DataFrame, drop_trials: bool = True, compact: bool = False,
                 n_groupings: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop the trial layer and, in compact mode with one grouping, the 3-character classes."""
    if drop_trials:
        nodes = nodes.where(F.col("atc_level") != "NA")
        edges = edges.where(F.col("type_of_edge") != "trial")
    if compact and n_groupings == 1:
        nodes = nodes.where(F.length("id") != 3)
        edges = edges.where(F.col("type_of_edge") != "e3_4")
    return nodes, edges


def collapse_graph(nodes: DataFrame, edges: DataFrame, level: str | None = "drug") -> tuple[DataFrame, DataFrame]:
    """Keep only classes (``class``), or classes and drugs (``drug``); ``None`` keeps all."""
    if level is None:
        return nodes, edges
    keep_edges = {"class": ["e3_4", "e4_5"], "drug": ["e3_4", "e4_5", "drug"]}[level]
    min_rank = 2 if level == "class" else 1
    return nodes.where(F.col("rank") >= min_rank), edges.where(is_in("type_of_edge", keep_edges))


def remove_repository(nodes: DataFrame, edges: DataFrame, membership: DataFrame,
                      repository: str = "csdr") -> tuple[DataFrame, DataFrame]:
    """Remove one repository's trial nodes and every edge touching them."""
    ids = (membership.where(F.col("repository") == repository).select(F.col("nct_id").alias("id"))
           .join(nodes.where(F.col("rank") == 0).select("id"), "id", "left_semi"))
    kept_nodes = nodes.join(ids, "id", "left_anti")
    kept_edges = (edges.join(ids.withColumnRenamed("id", "from"), "from", "left_anti")
                  .join(ids.withColumnRenamed("id", "to"), "to", "left_anti"))
    return kept_nodes, kept_edges


def index_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number nodes 1..N (layer, then first selection position) and rewrite edge ends.

    Returns ``(numbered_nodes, edges)``; an endpoint with no node (an untitled
    class) gets a null number.
    """
    numbered = dense_index(nodes, [F.asc("rank"), F.asc("seq"), F.asc("id")], "no")
    ids = numbered.select("id", "no")
    out = (edges.join(ids.select(F.col("id").alias("from"), F.col("no").alias("from_no")), "from", "left")
           .join(ids.select(F.col("id").alias("to"), F.col("no").alias("to_no")), "to", "left"))
    return numbered, out.select("type_of_edge", "from", "to", "from_no", "to_no")


def node_details(selected: DataFrame, node_ids: tuple[str, ...] = ("A10BH",)) -> DataFrame:
    """Details of trials whose id, drug or any class level is a picked node."""
    hit = (is_in("nct_id", node_ids) | is_in("b", node_ids) | is_in("atc_3", node_ids)
           | is_in("atc_4", node_ids) | is_in("atc_5", node_ids))
    return selected.where(hit).select("nct_id_link", "official_title", "enrollment", "conditions",
                                      "first_received_date").distinct()


# ---------------------------------------------------------------- jobs


def _selected(spark: SparkSession, root: str, spec: P.NetworkSpec = P.NetworkSpec(),
              numbered: bool = True) -> tuple[RegistryTables, DataFrame]:
    t = RegistryTables(spark, root)
    return t, select_network_rows(t.trials, t.conditions_lkp, t.repo_listings, spec, numbered)


def deduped_graph(spark: SparkSession, root: str, spec: P.NetworkSpec = P.NetworkSpec(), numbered: bool = False):
    """The de-duplicated graph; ``numbered`` keeps selection order for node numbering.

    The selection feeds both the node and the edge branch, so it is written
    once and both read it.
    """
    t, sel = _selected(spark, root, spec, numbered)
    sel = materialize(sel)
    nodes = hierarchy_nodes(sel, t.atc_names, spec.shapes, keep_order=True)
    edges = hierarchy_edges(sel, spec.compact, len(spec.groupings), keep_order=True)
    return t, dedupe_graph(nodes, edges)


def broad_condition_network_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return broad_condition_network(select_broad_condition_rows(t.trials, t.conditions_lkp), t.atc_names)


def network_selection_job(spark: SparkSession, root: str) -> DataFrame:
    return _selected(spark, root)[1]


def condition_facets_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return condition_facets(t.trials, t.conditions_lkp, t.repo_listings)


def facet_options_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_options(condition_facets_job(spark, root))


def default_groupings_job(spark: SparkSession, root: str) -> DataFrame:
    return default_groupings(condition_facets_job(spark, root))


def hierarchy_edges_job(spark: SparkSession, root: str) -> DataFrame:
    spec = P.NetworkSpec()
    return hierarchy_edges(_selected(spark, root, spec, numbered=False)[1], spec.compact, len(spec.groupings))


def hierarchy_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    t, sel = _selected(spark, root, numbered=False)
    return hierarchy_nodes(materialize(sel), t.atc_names)  # totals, trials and classes all read the selection


def dedupe_graph_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_elements(*deduped_graph(spark, root)[1])


def indexed_graph(spark: SparkSession, root: str, nodes_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Edges with node numbers, and the stored table of numbered nodes.

    The table goes to ``nodes_out``, by default a fresh folder below the
    shared checkpoint root; its ``inputFiles()`` say where it is.
    """
    from trialscope.session import run_folder
    from trialscope.sources.files import load_table, save_table
    numbered, edges = index_graph(*deduped_graph(spark, root, numbered=True)[1])
    return edges, load_table(spark, save_table(numbered, nodes_out or run_folder(spark, "index_graph_nodes")))


def index_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """Edges with node numbers; ``indexed_graph`` also returns the stored nodes."""
    return indexed_graph(spark, root)[0]


def prune_levels_job(spark: SparkSession, root: str) -> DataFrame:
    spec = P.NetworkSpec()
    n, e = deduped_graph(spark, root, spec)[1]
    return graph_elements(*prune_levels(n, e, True, spec.compact, len(spec.groupings)))


def collapse_graph_job(spark: SparkSession, root: str) -> DataFrame:
    n, e = deduped_graph(spark, root)[1]
    return graph_elements(*collapse_graph(n, e, "drug"))


def remove_repository_job(spark: SparkSession, root: str) -> DataFrame:
    t, (n, e) = deduped_graph(spark, root)
    return graph_elements(*remove_repository(n, e, repository_membership(t.trials, t.repo_listings), "csdr"))


def node_details_job(spark: SparkSession, root: str) -> DataFrame:
    return node_details(_selected(spark, root, numbered=False)[1])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables, for the
# default selection (A10B grouping, type 2 diabetes, every comparator type and
# repository choice).

NETWORK_CTES = """
WITH ids AS (SELECT DISTINCT nct_id FROM trials),
held AS (SELECT DISTINCT repository, nct_id FROM repo_listings
         WHERE repository IN ('csdr', 'yoda', 'biolincc') AND nct_id IN (SELECT nct_id FROM ids)),
membership AS (SELECT repository, nct_id FROM held
               UNION ALL SELECT 'other', nct_id FROM ids WHERE nct_id NOT IN (SELECT nct_id FROM held)),
sel AS (
  SELECT CAST(row_number() OVER (ORDER BY wider_grouping, atc_3, atc_4, atc_5, nct_id, b, a, atc_7, comparator,
                                 enrollment, conditions, official_title, nct_id_link, first_received_date
                                 NULLS LAST) AS INTEGER) AS seq,
         nct_id, a, b, atc_3, atc_4, atc_5, atc_7, wider_grouping, comparator, enrollment, conditions,
         official_title, nct_id_link, first_received_date
  FROM trials t
  WHERE wider_grouping IN ('A10B ORAL GLUCOSE REGULATORS')
    AND comparator IN ('plac_stnd', 'poss_plac_stnd', 'diff_class', 'same_4', 'same_5', 'undefined')
    AND nct_id IN (SELECT nct_id FROM conditions_lkp WHERE condition_preferred IN ('Diabetes Mellitus, Type 2'))
    AND nct_id IN (SELECT nct_id FROM membership WHERE repository IN ('csdr', 'yoda', 'biolincc', 'other'))),
titles AS (SELECT code, arg_min(name, line_no) AS title FROM atc_names WHERE kind = 'title' GROUP BY code),
total AS (SELECT CASE WHEN count(enrollment) = count(*) THEN coalesce(sum(enrollment), 0) END AS total FROM sel),
edges_all AS (
  SELECT 'trial' AS type_of_edge, b AS "from", nct_id AS "to", atc_3, atc_4, wider_grouping, 0 AS prio, seq FROM sel
  UNION ALL SELECT 'drug', atc_5, b, atc_3, atc_4, wider_grouping, 1, seq FROM sel
  UNION ALL SELECT 'e4_5', atc_4, atc_5, atc_3, atc_4, wider_grouping, 2, seq FROM sel
  UNION ALL SELECT 'e3_4', atc_3, atc_4, atc_3, atc_4, wider_grouping, 3, seq FROM sel),
nodes_all AS (
  SELECT nct_id AS id, conditions AS title, wider_grouping, atc_5 AS "group", nct_id AS label,
         CAST(12.5 * enrollment / (SELECT total FROM total) AS DOUBLE) AS value,
         CASE comparator WHEN 'plac_stnd' THEN 'star' WHEN 'undefined' THEN 'dot' WHEN 'diff_class' THEN 'square'
              WHEN 'same_4' THEN 'triangle' WHEN 'same_5' THEN 'triangleDown' ELSE 'diamond' END AS shape,
         'NA' AS atc_level, 0 AS rank, seq FROM sel
  UNION ALL SELECT b, NULL, wider_grouping, atc_5, b, 1.0, 'rectangle', atc_7, 1, seq FROM sel
  UNION ALL SELECT s.atc_3, t.title, wider_grouping, atc_5, s.atc_3, 1.0, 'circle', 'atc_3', 2, seq
            FROM sel s JOIN titles t ON t.code = s.atc_3
  UNION ALL SELECT s.atc_4, t.title, wider_grouping, atc_5, s.atc_4, 1.0, 'circle', 'atc_4', 3, seq
            FROM sel s JOIN titles t ON t.code = s.atc_4
  UNION ALL SELECT s.atc_5, t.title, wider_grouping, atc_5, s.atc_5, 1.0, 'circle', 'atc_5', 4, seq
            FROM sel s JOIN titles t ON t.code = s.atc_5),
dn AS (SELECT id, min(rank) AS rank,
              arg_min(atc_level, (rank, seq)) AS atc_level, arg_min(seq, (rank, seq)) AS seq
       FROM nodes_all GROUP BY id),
de AS (SELECT "from", "to", arg_min(type_of_edge, (prio, seq)) AS type_of_edge FROM edges_all GROUP BY "from", "to"),
numbered AS (SELECT id, CAST(row_number() OVER (ORDER BY rank, seq, id) AS INTEGER) AS no FROM dn)
"""

ELEMENTS = """
SELECT 'node' AS element, id, NULL::VARCHAR AS "from", NULL::VARCHAR AS "to", NULL::VARCHAR AS type_of_edge FROM {nodes}
UNION ALL
SELECT 'edge', NULL, "from", "to", type_of_edge FROM {edges}
"""

BROAD_CONDITION_NETWORK_SQL = """
WITH sel AS (
  SELECT CAST(row_number() OVER (ORDER BY wider_grouping, atc_3, atc_4, atc_5, nct_id, b, a, atc_7, comparator,
                                 enrollment, conditions, official_title, nct_id_link, first_received_date
                                 NULLS LAST) AS INTEGER) AS seq, *
  FROM (SELECT DISTINCT nct_id, a, b, atc_3, atc_4, atc_5, atc_7, wider_grouping, comparator, enrollment, conditions,
               official_title, nct_id_link, first_received_date FROM trials
        WHERE wider_grouping IN ('A10A INSULIN PREPARATIONS', 'A10B ORAL GLUCOSE REGULATORS')
          AND comparator IN ('diff_class', 'plac_stnd', 'poss_plac_stnd', 'undefined')
          AND nct_id IN (SELECT nct_id FROM conditions_lkp WHERE mesh_broad_label = 'Diabetes Mellitus, Type 2'))),
titles AS""" + NETWORK_CTES.partition("titles AS")[2] + """
SELECT 'node' AS element, dn.id, no, atc_level AS type, NULL::VARCHAR AS "from", NULL::VARCHAR AS "to",
       NULL::INTEGER AS from_no, NULL::INTEGER AS to_no FROM dn JOIN numbered USING (id)
UNION ALL
SELECT 'edge', NULL, NULL, type_of_edge, e."from", e."to", f.no, t.no
FROM de e LEFT JOIN numbered f ON f.id = e."from" LEFT JOIN numbered t ON t.id = e."to" """
NETWORK_SELECTION_SQL = NETWORK_CTES + "SELECT * FROM sel"
HIERARCHY_EDGES_SQL = NETWORK_CTES + """
SELECT DISTINCT type_of_edge, "from", "to", atc_3, atc_4, wider_grouping FROM edges_all"""
HIERARCHY_NODES_SQL = NETWORK_CTES + """
SELECT DISTINCT id, title, wider_grouping, "group", label, value, shape, atc_level FROM nodes_all"""
DEDUPE_GRAPH_SQL = NETWORK_CTES + ELEMENTS.format(nodes="dn", edges="de")
INDEX_GRAPH_SQL = NETWORK_CTES + """
SELECT e.type_of_edge, e."from", e."to", f.no AS from_no, t.no AS to_no
FROM de e LEFT JOIN numbered f ON f.id = e."from" LEFT JOIN numbered t ON t.id = e."to" """
PRUNE_LEVELS_SQL = NETWORK_CTES + ELEMENTS.format(
    nodes="(SELECT * FROM dn WHERE atc_level <> 'NA')", edges="(SELECT * FROM de WHERE type_of_edge <> 'trial')")
COLLAPSE_GRAPH_SQL = NETWORK_CTES + ELEMENTS.format(
    nodes="(SELECT * FROM dn WHERE rank >= 1)", edges="(SELECT * FROM de WHERE type_of_edge IN ('e3_4', 'e4_5', 'drug'))")
REMOVE_REPOSITORY_SQL = NETWORK_CTES + """
, gone AS (SELECT id FROM dn WHERE rank = 0 AND id IN (SELECT nct_id FROM membership WHERE repository = 'csdr'))
""" + ELEMENTS.format(
    nodes="(SELECT * FROM dn WHERE id NOT IN (SELECT id FROM gone))",
    edges='(SELECT * FROM de WHERE "from" NOT IN (SELECT id FROM gone) AND "to" NOT IN (SELECT id FROM gone))')
NODE_DETAILS_SQL = NETWORK_CTES + """
SELECT DISTINCT nct_id_link, official_title, enrollment, conditions, first_received_date FROM sel
WHERE 'A10BH' IN (nct_id, b, atc_3, atc_4, atc_5)"""
FACET_OPTIONS_SQL = NETWORK_CTES + """
, conds AS (
  SELECT DISTINCT c.condition_preferred AS condition FROM trials t JOIN conditions_lkp c ON c.nct_id = t.nct_id
  WHERE t.wider_grouping = 'A10B ORAL GLUCOSE REGULATORS'
    AND t.comparator IN ('plac_stnd', 'poss_plac_stnd', 'diff_class', 'same_4', 'same_5', 'undefined')
    AND t.nct_id IN (SELECT nct_id FROM membership))
SELECT condition, CAST(row_number() OVER (ORDER BY condition) AS INTEGER) AS rank FROM conds"""
DEFAULT_GROUPINGS_SQL = NETWORK_CTES + """
SELECT wider_grouping, 1 AS rank FROM (
  SELECT min(t.wider_grouping) AS wider_grouping FROM trials t JOIN conditions_lkp c ON c.nct_id = t.nct_id
  WHERE t.comparator IN ('plac_stnd', 'poss_plac_stnd', 'diff_class', 'same_4', 'same_5', 'undefined')
    AND t.nct_id IN (SELECT nct_id FROM membership)) WHERE wider_grouping IS NOT NULL"""


def default_conditions(options: DataFrame, select_all: bool = False) -> DataFrame:
    """Conditions preselected in the picker: the first available one, or all with ``select_all``."""
    return options if select_all else options.where(F.col("rank") == 1)


def default_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    return default_conditions(facet_options_job(spark, root))
