"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve on every
iteration, and each step is a min aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    some,
)

from airloom.operators.keys import lookup_join
from airloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    while True:
        parent_edges = materialize(
            parent_edges.filter(col("node") != col("parent")).distinct()
        )
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "root")
        parent_edges = _small_star(_large_star(parent_edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    return lookup_join(edges, _min_parents(edges), ["node"]).select(
        explode(array("node", "parent")).alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        (some("has_parent") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
