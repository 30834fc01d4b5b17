"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from taskfolio.operators.hierarchy import find_roots
from taskfolio.operators.joins import skew_join
from taskfolio.sources.scratch import materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node in ``edges(a, b)``.

    A component is identified by its minimum node. Each node points to its smallest neighbour, the
    resulting trees are contracted to their roots, and the algorithm recurses on the smaller graph.
    Every node is merged within two contractions, so the number of rounds is logarithmic in the
    node count, regardless of path length.
    """
    normalized_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, metrics = materialize_measured(normalized_edges.distinct(), edges=count("*"))
    if not metrics["edges"]:
        return edges.toDF("node", "component")

    endpoints = edges.selectExpr("stack(2, b, a, a, NULL) AS (node, lower)")
    links = endpoints.groupBy("node").agg(F.min("lower").alias("parent"))
    node_roots = find_roots(links).select("node", "root")

    contracted = skew_join(edges, node_roots.toDF("a", "root_a"), "a")
    contracted = skew_join(contracted, node_roots.toDF("b", "root_b"), "b")
    root_components = connected_components(
        contracted.selectExpr("root_a AS a", "root_b AS b")
    )
    return skew_join(
        node_roots, root_components.toDF("root", "component"), "root", "left"
    ).select("node", coalesce("component", "root").alias("component"))
