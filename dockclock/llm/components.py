"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage_with_metrics


class UnionFind:
    """Task-local disjoint-set forest. Accepts any number of edges without storing them."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self._place = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._place[left]
        right = self._place[right]
        root = self._root
        while (disjoint := root[left] != root[right]).any():
            left = root[left[disjoint]]
            right = root[right[disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root[:] = root[root]

    def roots(self) -> np.ndarray:
        """Return the smallest node in the component of each of ``nodes``."""
        return self.nodes[self._root]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    ``edges`` has two node columns. In each iteration, a node takes its smallest neighbour as its
    parent, shortcuts to its grandparent, and moves its other edges to the parent (Liu and Tarjan,
    2019). The edge count never grows, and each iteration halves the length of a long chain.
    """
    edges = _canonicalize_edges(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent = equi_join(edges, parents, ["node"])
        updated = equi_join(
            with_parent, parents.toDF("root", "onward"), ["root"], "left"
        ).selectExpr(
            "if(root = parent, node, parent) AS node",
            "coalesce(onward, root) AS root",
            "root != parent OR onward IS NOT NULL AS moved",
        )
        updated, metrics = stage_with_metrics(updated, n_moved=F.count_if("moved"))
        if not metrics["n_moved"]:
            return updated.drop("moved")
        edges = _canonicalize_edges(updated.drop("moved"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
