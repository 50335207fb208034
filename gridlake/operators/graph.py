"""Graph algorithms implemented as iterative joins and aggregations.

Nodes and edges stay distributed, and neighbourhoods are reduced by partial aggregation, so a
high-degree node never overloads one task. Intermediate results are materialized every few
iterations to truncate lineage and limit recomputation after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.operators.summaries import union_all
from gridlake.storage import materialize, drop_materialized

HOPS_PER_PASS = 4
PAGE_RANK_STEPS_PER_PASS = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, omitting that minimum node itself.

    `input_edges` has columns `a` and `b`. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so the number of passes
    grows with the logarithm of a component's size rather than with its diameter. Edges are never
    broadcast, since they can be far larger in memory than on disk.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(_small_star(_large_star(edges))), edges
        drop_materialized(previous_edges)
    return edges.selectExpr("high AS node", "low AS component")


def shortest_path_lengths(source: int, memberships: DataFrame) -> DataFrame:
    """Return each reachable `node` with its shortest distance from `source`, in `hops`.

    `memberships` has a `node` column and a string `clique` column. Nodes that share a clique are
    one hop apart. The breadth-first search joins through cliques to avoid enumerating node pairs.
    """
    # A zero-cost self-loop on each node preserves its distance as the frontier expands.
    edges = materialize(
        memberships.selectExpr(
            "node",
            "stack(2, concat('+', clique), 1, concat('=', node), 0) AS (clique, cost)",
        ).distinct()
    )
    node_type = memberships.schema["node"].dataType
    frontier = memberships.sparkSession.range(1, numPartitions=1).select(
        F.lit(source).cast(node_type).alias("node"), F.expr("0 AS hops")
    )
    min_hops = F.expr("min(hops) AS hops")
    pass_results, depth = [frontier], 0
    while True:
        for _ in range(HOPS_PER_PASS):
            clique_hops = (
                join_groups(edges, frontier, ["node"]).groupBy("clique").agg(min_hops)
            )
            neighbours = join_groups(edges, clique_hops, ["clique"])
            frontier = neighbours.groupBy("node").agg(
                F.expr("min(hops + cost) AS hops")
            )
        reached = materialize(frontier)
        pass_results.append(reached.filter(f"hops > {depth}"))
        depth += HOPS_PER_PASS
        frontier = reached.filter(f"hops = {depth}")
        if frontier.isEmpty():
            drop_materialized(edges)
            return union_all(pass_results)
        # Prune the edges of fully explored nodes, so later passes are cheaper and never revisit them.
        remaining_edges = edges.join(
            reached.filter(f"hops < {depth}"), "node", "left_anti"
        )
        edges, previous_edges = materialize(remaining_edges), edges
        drop_materialized(previous_edges)


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run exactly `iterations` PageRank steps and return each `node` with its `links_in` and `score`.

    `edges` has the columns `node` and `target`. Duplicate edges add weight, and a null target only
    declares the node. A dangling node distributes its score evenly over all nodes.

    The evenly distributed score is held in a virtual node with a null id. Its transition weights
    are the average over all nodes, so each step is one join and one sum, with no total to collect.
    """
    edge_counts = materialize(
        edges.groupBy("node", "target").agg(F.expr("count(target) AS links"))
    )
    endpoints_expr = (
        "stack(2, node, links, 0L, target, 0L, links) AS (node, links_out, links_in)"
    )
    nodes = materialize(
        edge_counts.selectExpr(endpoints_expr)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("sum(links_out) AS links_out"), F.expr("sum(links_in) AS links_in"))
    )
    num_nodes = max(nodes.count(), 1)
    out_edges = edge_counts.filter("links > 0").join(nodes, "node")
    transitions = out_edges.selectExpr(
        "node", "target", f"{damping}D * links / links_out AS share"
    ).union(nodes.selectExpr("node", "NULL", f"IF(links_out > 0, 1 - {damping}D, 1)"))
    transitions = materialize(
        transitions.selectExpr(
            "target",
            f"stack(2, node, share, NULL, share / {num_nodes}) AS (node, share)",
        )
        .groupBy("node", "target")
        .agg(F.expr("sum(share) AS share"))
    )
    drop_materialized(edge_counts)

    scores = transitions.filter("node IS NULL AND target IS NULL").selectExpr(
        "node", "1D AS score"
    )
    checkpoint = scores
    for iteration in range(1, iterations + 1):
        contributions = join_groups(transitions, scores, ["node"])
        scores = contributions.groupBy(F.expr("target AS node")).agg(
            F.expr("sum(share * score) AS score")
        )
        if iteration % PAGE_RANK_STEPS_PER_PASS == 0 or iteration == iterations:
            scores = materialize(scores)
            drop_materialized(checkpoint)
            checkpoint = scores
    teleport_mass = scores.filter("node IS NULL").select("score").scalar()
    return nodes.join(scores, "node", "left").select(
        "node",
        "links_in",
        (F.expr("coalesce(score, 0)") + teleport_mass / num_nodes).alias("score"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.expr("high AS low")).agg(
        F.expr("min(low) AS lowest")
    )
    joined = join_groups(edges, min_neighbours.hint("merge"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    joined = join_groups(edges, min_neighbours.hint("merge"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = _symmetrize_edges(edges).groupBy("node")
    node_stats = node_stats.agg(
        F.expr("count(*) AS degree"), F.expr("min(neighbour) AS lowest")
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()
