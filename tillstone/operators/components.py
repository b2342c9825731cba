"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). Each iteration merges every vertex into its minimum-hash neighbour, which shrinks the
graph by a constant factor in expectation. A chain of any length converges in a logarithmic number
of iterations, and fully contracted components add no cost to later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the undirected graph given by ``edges`` (``a``, ``b``).

    Returns one row per ``vertex`` that has an edge to another vertex. Two vertices share a
    ``component`` if and only if a path connects them. The label is an arbitrary member vertex.
    """
    remaining_edges = _materialize_edges(edges)
    labels = remaining_edges.select(
        F.col("a").alias("vertex"), F.col("b").alias("component")
    ).limit(0)
    contractions = []
    while not remaining_edges.isEmpty():
        # Use each seed twice: one iteration leaves a star's centre with the minimum hash, so a
        # second with the same seed collapses the star.
        vertex_map = materialize(
            _choose_neighbours(remaining_edges, seed=len(contractions) // 2)
        )
        contractions.append(vertex_map)
        remaining_edges = _materialize_edges(
            _contract_edges(remaining_edges, vertex_map)
        )

    # Compose in reverse to join the smaller mappings first and the full vertex list only once.
    for vertex_map in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(vertex_map, final_labels, "component").select(
            "vertex", F.coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct())


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the minimum-hash vertex among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), c).alias("hash"), F.col(c).alias("id"))
        for c in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"), F.least(*endpoints).alias("end")
    )
    return candidates.groupBy("vertex").agg(F.min("end")["id"].alias("component"))


def _contract_edges(edges: DataFrame, vertex_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = lookup_join(edges, vertex_map.toDF(endpoint, "merged"), endpoint)
        edges = joined.withColumn(endpoint, F.col("merged")).drop("merged")
    return edges
