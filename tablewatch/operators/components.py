"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, the number of edges never grows, and each step is a per-node
minimum followed by a join, so a high-degree node's neighbours are never collected in a single task.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.operators.skew import HotKeys, find_hot_keys, lookup_join
from tablewatch.workspace import write_scratch


def find_component_roots(
    input_edges: DataFrame,
    src_col: str,
    dst_col: str,
    materialize: Callable[[DataFrame], DataFrame] = write_scratch,
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component, omitting the roots themselves.

    Nodes are non-null values of any orderable type, including structs. ``materialize`` stores the edges after each
    step; callers can override it to clean up the intermediate results later.
    """
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_forest_of_stars(edges):
        hot_keys = find_hot_keys(_edge_endpoints(edges), ["node"])
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("root", "node")).alias("is_upper", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour. Larger endpoints are unchanged."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(
        edges, min_neighbours, ["root"], hot=replace(hot_keys, keys=["root"])
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], hot=hot_keys)
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _edge_endpoints(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.max("is_upper").alias("is_upper"))
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("degree") > 1)).isEmpty()
