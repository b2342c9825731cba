import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import label_connected_components, with_conflicting_columns
from tillstone.llm.cells import CellPartitioner
from tillstone.llm.cosine_tiles import Vectors, prune_candidates
from tillstone.llm.embedding_dedup import find_near_duplicates
from tillstone.runtime import create_local_dataframe

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_near_duplicates(embeddings, threshold):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels = label_connected_components(
        range(len(embeddings)), lambda i, j: adjacency[i, j]
    )
    return sort_rows(
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in labels.items()
    )


@pytest.mark.parametrize(
    ("dimensions", "noise", "threshold", "block_rows", "miss_rate"),
    [(48, 0.25, 0.95, 600, 0), (3, 0.02, 0.999, 50, 0), (48, 0.25, 0.95, 300, 1e-7)],
)
def test_near_duplicates_match_brute_force(
    spark, dimensions, noise, threshold, block_rows, miss_rate
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(300, dimensions))
    # Skewed data: a third of the rows fall in one cluster, and 100 rows are exact duplicates.
    cluster_ids = np.concatenate([np.zeros(500, int), rng.integers(300, size=900)])
    embeddings = centroids[cluster_ids] + rng.normal(size=(1400, dimensions)) * noise
    embeddings = rng.permutation(
        np.concatenate([embeddings, embeddings[rng.integers(490, 510, size=100)]])
    )
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    actual_df = find_near_duplicates(
        vectors_df, threshold, miss_rate, block_values=block_rows * dimensions
    )
    assert collect_sorted_rows(actual_df) == brute_force_near_duplicates(
        embeddings, threshold
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pair():
    embeddings = np.random.default_rng(4).normal(size=(400, 64))
    embeddings[399] = embeddings[7] * 3 + 0.01
    vectors = Vectors(embeddings, np.eye(64))
    rows, columns = prune_candidates(
        vectors, np.arange(200), vectors, np.arange(200, 400), 0.95
    )
    assert (rows.tolist(), columns.tolist()) == ([7], [399])


@pytest.mark.parametrize("dimensions", [2, 16, 17, 64, 1536])
def test_rounding_error_does_not_prune_pairs_at_threshold(dimensions):
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(6).normal(size=(300, dimensions, 2))
    ).Q
    base_vectors, orthogonal_vectors = orthonormal_pairs.transpose(2, 0, 1)
    left = Vectors(base_vectors, np.eye(dimensions))
    right = Vectors(
        0.95 * base_vectors + (1 - 0.95**2) ** 0.5 * orthogonal_vectors,
        np.eye(dimensions),
    )
    for pair_index in np.arange(300).reshape(-1, 1):
        assert (
            prune_candidates(left, pair_index, right, pair_index, 0.95)[0].tolist()
            == pair_index.tolist()
        )


def test_cells_are_selective_and_respect_miss_rate():
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(5).normal(size=(5000, 64, 2))
    ).Q
    base_vectors, orthogonal_vectors = orthonormal_pairs.transpose(2, 0, 1)
    partitioner = CellPartitioner(length=64, count=10**9, cosine=0.95, miss_rate=0.01)

    def compute_collision_rate(other_vectors):
        return (
            (partitioner.of(base_vectors) == partitioner.of(other_vectors))
            .any(axis=1)
            .mean()
        )

    assert (
        compute_collision_rate(
            0.95 * base_vectors + (1 - 0.95**2) ** 0.5 * orthogonal_vectors
        )
        >= 0.98
    )
    assert compute_collision_rate(orthogonal_vectors) < 0.001


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [NAN, 1.0],
        [INFINITY, 1.0],
        [None, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, -0.0]),
        (12, [4.0, 3.0]),
        (13, [-1.0, 0.0]),
        (14, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    # The cosine similarity of (4, 3) and (1, 0) is exactly the threshold.
    assert collect_sorted_rows(
        find_near_duplicates(make_vectors_df(spark, rows), 0.8)
    ) == sort_rows(
        [
            *((n, 0, n, True) for n in [*range(len(invalid_vectors)), 13, 14]),
            *[(10, 3, 10, True)] * 2,
            (11, 3, 10, False),
            (12, 3, 10, False),
        ]
    )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_ignores_sign_of_zero_but_not_component_order(spark, precision):
    rows = enumerate([[1.0, -0.0], [1.0, 0.0], [0.0, 1.0], [1.0]])
    vectors_df = create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{precision}>"
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    assert collect_sorted_rows(find_near_duplicates(vectors_df)) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_vectors_df(spark, [])).isEmpty()
