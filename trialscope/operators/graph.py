"""Iterative graph algorithms over edge DataFrames: components and hop distances.

Each round is one distributed join and aggregation; the round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage and lets
a lost executor's work be re-read instead of recomputed from the first round.
Only a per-round count of changed rows reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import ensure_checkpoint_dir


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between distinct endpoints, each pair once."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(
        F.col("u") != F.col("v")).distinct()


def edge_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return (edges.select(F.col(src).alias("node"))
            .unionByName(edges.select(F.col(dst).alias("node"))).distinct())


def _check_rounds(done: int, max_rounds: int | None, what: str) -> None:
    if max_rounds is not None and done >= max_rounds:
        raise RuntimeError(f"{what} did not finish within max_rounds={max_rounds}")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int | None = None) -> DataFrame:
    """``(node, component, size)``: ``component`` is the smallest node of its component.

    Every node takes the smallest label among its own and its neighbours', then
    jumps to the label of that label, until nothing changes. Jumping shortens
    long chains, so the number of rounds stays far below the longest path. The
    loop runs to the end; a caller's ``max_rounds`` raises an error when it is
    reached first.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = undirected_edges(edges, src, dst).checkpoint(eager=True)
    alone = edge_nodes(edges, src, dst).join(e.select(F.col("u").alias("node")).distinct(), "node", "left_anti")
    labels = e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("u"), F.min("v")).alias("comp")).checkpoint(eager=True)
    rounds = 0
    while True:
        _check_rounds(rounds, max_rounds, "connected_components")
        rounds += 1
        offered = (e.join(labels, e["u"] == labels["node"]).groupBy("v").agg(F.min("comp").alias("offer")))
        near = labels.join(offered, F.col("node") == F.col("v")).select(
            "node", F.col("comp").alias("old"), F.least("comp", "offer").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("comp").alias("far"))
        new = near.join(further, "near").select(
            "node", "old", F.least("near", "far").alias("comp")).checkpoint(eager=True)
        labels = new.select("node", "comp")
        if new.where(F.col("comp") != F.col("old")).isEmpty():
            break
    labels = labels.unionByName(alone.select("node", F.col("node").alias("comp")))
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "comp")
            .select("node", F.col("comp").alias("component"), "size"))


def hop_distance(edges: DataFrame, source: str, src: str = "src", dst: str = "dst",
                 max_rounds: int | None = None) -> DataFrame:
    """``(node, hops)``: fewest edges from ``source``; null when unreachable or absent.

    Breadth-first search by frontier: each round joins the newest frontier to
    the edges and keeps neighbours not reached before, until there are none. A
    caller's ``max_rounds`` raises an error when it is reached first.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = undirected_edges(edges, src, dst).checkpoint(eager=True)
    nodes = edge_nodes(edges, src, dst)
    reached = nodes.where(F.col("node") == F.lit(source)).select(
        "node", F.lit(0).alias("hops")).checkpoint(eager=True)
    frontier, depth = reached, 0
    while not frontier.isEmpty():
        _check_rounds(depth, max_rounds, "hop_distance")
        depth += 1
        frontier = (frontier.join(e, frontier["node"] == e["u"]).select(F.col("v").alias("node"))
                    .distinct().join(reached, "node", "left_anti")
                    .withColumn("hops", F.lit(depth)).checkpoint(eager=True))
        reached = reached.unionByName(frontier).checkpoint(eager=True)
    return nodes.join(reached, "node", "left").select("node", F.col("hops").cast("int"))
