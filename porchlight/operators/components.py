"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows and long chains converge in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.skew import join_lookup
from porchlight.sources.folders import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given ``(node, parent)`` edges with ``parent < node``.

    The result has the same two columns. Root nodes (the minimum of each component) have no row of their own.
    """
    edges = stage(input_edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "components")
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to that node's minimum parent."""
    joined = join_lookup(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(edges, _get_min_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()
