"""Distributed connected components for graphs that do not fit on one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in a few iterations even on long chains.
"""

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.scratch import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(least_parent="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    with_grandparent = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return with_grandparent.selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    with_min_parent = lookup_join(edges, _min_parents(edges), ["node"], "inner")
    reparented = with_min_parent.selectExpr(
        "explode(array(node, parent)) AS end", "least_parent"
    ).toDF("node", "parent")
    return reparented.filter("node != parent").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and that parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (vertex, as_child)")
    degrees = endpoints.groupBy("vertex").agg(
        *aliased_columns(n_parents="sum(as_child)", n_edges="count(*)")
    )
    return degrees.filter("n_parents > 0 AND n_edges > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its component's minimum node (``parent``), omitting roots."""
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges
