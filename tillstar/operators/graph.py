"""Connected components, and score propagation over a bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_unique, joined_often
from tillstar.session import run_concurrently
from tillstar.sources.scratch import stage

# Scores are staged after this many iterations to keep query plans short and recovery cheap.
ITERATIONS_PER_STAGE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative node as its ``component``.

    Each iteration contracts every node into the minimum of itself and its neighbours. Nodes start
    in their natural order, which is randomised after every two iterations, the number needed to
    contract a star. A constant fraction of the nodes is removed each time, so even a long chain
    takes O(log n) iterations, and the edge count never grows (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = stage(edges.select("a", "b"))
    while not (mappings and edges.isEmpty()):
        mappings.append(stage(_find_min_neighbours(edges, seed=len(mappings) // 2)))
        edges = stage(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = stage(
            join_unique(mapping, final_labels, ["component"]).selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = {
        endpoint: f"xxhash64({endpoint}, {seed})" if seed else "0" for endpoint in "ab"
    }
    a, b = (
        f"struct({sort_key} AS place, {endpoint} AS node)"
        for endpoint, sort_key in sort_keys.items()
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"least({a}, {b}) AS first")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        endpoint_mapping = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        relabelled = join_unique(
            relabelled, endpoint_mapping, [endpoint], keys_like=edges
        )
    cross_edges = relabelled.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def propagate_scores(
    edges: DataFrame, iterations: int, base_weight: float
) -> DataFrame:
    """Propagate scores between the nodes of a bipartite graph through their shared hubs.

    ``edges`` are distinct pairs of ``node`` and ``hub``, each with a ``value``. A node's ``base``
    is the mean value of its edges and is its initial ``score``. Each iteration sets a hub's score
    to the mean of its nodes, then a node's score to a weighted average of its base, weighted by
    ``base_weight``, and the mean of its hubs.
    """
    nodes, graph = _index_graph(stage(edges))
    base_score = F.sum("value") / F.sum("links")
    mean_hub_score = F.sum(F.col("links") * F.col("score")) / F.sum("links")
    next_score = (base_weight * base_score + (1 - base_weight) * mean_hub_score).alias(
        "score"
    )
    scores = nodes.selectExpr("node_id", "base AS score")
    with (
        joined_often(graph.select("node_id", "hub_id"), ["node_id"]) as join_on_node,
        joined_often(graph, ["hub_id"]) as join_on_hub,
    ):
        for remaining in reversed(range(iterations)):
            hub_scores = (
                join_on_node(scores)
                .groupBy("hub_id")
                .agg(F.avg("score").alias("score"))
            )
            scores = join_on_hub(hub_scores).groupBy("node_id").agg(next_score)
            if remaining % ITERATIONS_PER_STAGE == 0:
                scores = stage(scores)
    return nodes.join(scores, "node_id").drop("node_id")


def _index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a ``node_id`` and edges keyed by integer IDs, which are cheap to shuffle.

    A hub of degree one only returns its node's own score. All such hubs of a node are therefore
    merged into one synthetic hub, with the number of merged edges as the weight ``links``.
    """
    id_expr = F.monotonically_increasing_id()
    node_stats = edges.groupBy("node").agg(
        F.count("*").alias("links"), F.avg("value").alias("base")
    )
    shared_hubs = edges.groupBy("hub").count().filter("count > 1")
    nodes, hubs = run_concurrently(
        edges.sparkSession,
        lambda: stage(node_stats.withColumn("node_id", id_expr)),
        lambda: stage(shared_hubs.select("hub", id_expr.alias("hub_id"))),
    )
    with_hub_ids = join_unique(edges, hubs, ["hub"])
    indexed_edges = join_unique(
        with_hub_ids, nodes.select("node", "node_id"), ["node"], keys_like=edges
    )
    grouped_edges = indexed_edges.groupBy(
        "node_id", F.expr("coalesce(hub_id, -1 - node_id) AS hub_id")
    )
    return nodes, stage(
        grouped_edges.agg(F.count("*").alias("links"), F.sum("value").alias("value"))
    )
