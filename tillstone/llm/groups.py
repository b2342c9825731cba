"""Cluster near-duplicate pairs into connected components without storing all pairs of a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.components import connected_components
from tillstone.operators.joins import lookup_join
from tillstone.scratch import materialize


class UnionFind:
    """Union-find over one task's rows. Reduces any number of edges to at most one per row."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-root rows and their roots."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]


def with_component_id(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum id reachable from ``class_id`` via ``edges`` (``a``, ``b``)."""
    components = materialize(connected_components(edges))
    component_ids = components.groupBy("component").agg(
        F.min("vertex").alias("component_id")
    )
    class_to_component = lookup_join(components, component_ids, "component").select(
        F.col("vertex").alias("class_id"), "component_id"
    )
    labelled = lookup_join(classes, class_to_component, "class_id")
    return labelled.withColumn("component_id", F.coalesce("component_id", "class_id"))
