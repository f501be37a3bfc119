"""Connected components, computed in memory within a task for small graphs or in Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import join_lookup
from loanbook.storage.scratch import materialize


def spanning_stars(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest, with one edge from each non-root node to its component's minimum node."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    leaves = np.flatnonzero(roots != np.arange(num_nodes))
    return leaves, roots[leaves]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node in the (``node``, ``other``) edge list with the minimum node of its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), converging in a logarithmic number of rounds.
    Each step is an aggregation and a join, so no task collects a node's adjacency list. Every round is materialized.
    """
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = materialize(_small_star(edges.where(F.col("node") != F.col("other"))))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    joined_df = join_lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "other"),
        "other",
        "left",
    )
    return joined_df.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined_df = join_lookup(edges, _min_neighbours(edges), "node")
    return joined_df.select(
        new_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return not degrees.where((F.col("is_upper") == 1) & (F.col("degree") > 1)).count()
