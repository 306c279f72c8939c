"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step halves the length of long
paths, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwatch.operators.frames import allow_skew_join
from shelfwatch.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return allow_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = edges.join(_min_neighbours(edges), "node")
    return edges_with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, has_root)")
    degrees = endpoints.groupBy("name").agg(
        F.sum("has_root").alias("roots"), count("*").alias("degree")
    )
    return degrees.filter("roots > 0 AND degree > 1").isEmpty()
