"""Distributed and in-memory connected components."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.frames import store
from stintworks.partitioning import prepare_for_skew_join


def connected_components(edge_list: DataFrame, folder: str) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. They never add
    edges, converge in a logarithmic number of iterations even on chains, and process the edges of high-degree nodes
    only through aggregations and joins. Each iteration is materialised under ``folder``.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    for iteration in count():
        edges = store(edges.distinct(), f"{folder}/edges-{iteration}")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return edges.join(_min_neighbours(edges, "root"), "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
