"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a ``node`` to a smaller ``parent``. Both steps flatten the graph while preserving connectivity and never
increase the edge count. After a logarithmic number of iterations, every component is a star rooted at its smallest node.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wheelsdown.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the output.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = _materialize_edges(edges.filter(col("node") != col("parent")))
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_with_min_parent(_large_star(edges))))
    return edges.select("node", col("parent").alias("root"))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return edges.distinct().withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(_with_min_parent(edges), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's minimum parent. Both join sides are plain scans, so Spark can split skewed keys."""
    min_parents = edges.filter(col("parent") == col("lowest")).select(
        col("node").alias("parent"), "lowest"
    )
    joined_df = edges.drop("lowest").join(min_parents, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and all its other parents, at its minimum parent."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.select(node.alias("node"), col("lowest").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("n_edges")
    )
    return degrees.filter((col("has_parent") == 1) & (col("n_edges") > 1)).isEmpty()
