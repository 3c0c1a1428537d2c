"""Connected components of a graph given as an edge list."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.joins import skew_aware_join
from leadloom.session import materialize

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a smaller `parent`, set each node's `parent` to the smallest node in its component.

    These root nodes get no row. Large-star and small-star steps alternate until every component is a star
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, a neighbourhood
    is only ever aggregated to its minimum, and every step starts from a materialized table. The partition count scales
    with the edge count, which is usually far below the document count that the session is sized for.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    while not _is_star_forest(edges := edges.coalesce(num_partitions)):
        edges = materialize(_small_star(_large_star(edges)).coalesce(num_partitions))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    minima = _min_neighbours(edges).withColumnRenamed("node", "parent")
    return skew_aware_join(edges, minima, "parent", spread="node").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_aware_join(edges, _min_neighbours(edges), "node", spread="parent")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("has_parent").alias("has_parent")
    )
    return degrees.filter("has_parent and degree > 1").count() == 0


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs of union-find sets in place, within one task. `roots[i]` is the smallest member of `i`'s set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
