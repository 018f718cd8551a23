"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterbook.llm.lookup import Lookup, stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star, which takes only a few iterations even on long chains. A node's neighbours are only
    aggregated with ``min``, never collected into a list. Self-loops are ignored.
    """
    directed_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = stored(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(node, parent)) AS (is_parent, id)")
    role_counts = endpoints.groupBy("id").agg(
        expr("count_if(is_parent = 0) + max(is_parent) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    min_parent_lookup = Lookup(
        min_parents.withColumnRenamed("node", "parent"), "parent"
    )
    joined_edges = min_parent_lookup.join(edges, "left", spread_by="node")
    return stored(
        joined_edges.selectExpr("node", "coalesce(least, parent) AS parent").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    min_parent_lookup = Lookup(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    joined_edges = min_parent_lookup.join(edges, spread_by="parent")
    updated_edges = joined_edges.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
    return stored(updated_edges.distinct())
