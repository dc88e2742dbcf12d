"""Connected components using hooking and shortcutting, based on Liu and Tarjan (2019).

In each iteration, a node keeps only the edge to its smallest neighbour, shortcuts it to that
neighbour's own smallest neighbour, and transfers its other edges to the first neighbour. An
iteration is one aggregation and two joins, so the neighbours of a high-degree node are never
collected in a single task. The edges are materialized after every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab.storage import materialize


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``id``, its smallest target (``least``) and a root-or-leaf flag (``settled``)."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (id, target)")
    role_count = F.count("target") + F.max(F.isnull("target").cast("int"))
    min_target = F.coalesce(F.min("target"), "id").alias("least")
    return endpoints.groupBy("id").agg(min_target, (role_count == 1).alias("settled"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.select(*endpoints)


def _materialize_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    return edges, materialize(_summarize_nodes(edges))


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for key in ("node", "root"):
        edges = edges.join(
            nodes.selectExpr(f"id AS {key}", f"least AS least_of_{key}"), key
        )
    edge_exprs = (
        "if(root = least_of_node, node, least_of_node) AS node",
        "least_of_root AS root",
    )
    return _orient_edges(edges.selectExpr(*edge_exprs))


def find_roots(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, root)`` edges to one row per non-root node, pointing to its component root.

    If every edge points from a larger node to a smaller one, each root is its component's minimum.
    """
    edges, nodes = _materialize_graph(edges)
    while True:
        has_unresolved, needs_orienting = nodes.selectExpr(
            "any(NOT settled)", "any(least > id)"
        ).first()
        if not has_unresolved:
            return edges
        edges, nodes = _materialize_graph(
            _orient_edges(edges) if needs_orienting else _contract_edges(edges, nodes)
        )
