"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated first. The rest are sorted along their leading principal axes and
split into blocks of bounded size, so a dense cluster of near-duplicates simply spans several
blocks. Two blocks are compared, using :mod:`tillstone.llm.cosine_tiles`, only if their bounding
boxes are close enough to contain a similar pair (a link). Each task returns link counts and a
spanning forest, never the full list of pairs.

The search is exact by default. Its cost is quadratic when vectors are spread uniformly in all
directions, since bounding boxes then prune little. Accepting a small, configurable miss rate makes
the cost nearly linear, because tiles are then compared only within LSH cells.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.cells import CellPartitioner
from tillstone.llm.cosine_tiles import Vectors, find_similar_pairs, rescale
from tillstone.llm.groups import UnionFind, with_component_id
from tillstone.llm.tasks import Batches, Columns, map_batches, map_groups
from tillstone.operators.joins import hide_partitioning, lookup_join
from tillstone.operators.ordering import with_rank
from tillstone.runtime import get_shuffle_partitions, union_all
from tillstone.scratch import materialize

_COMPARISON_SCHEMA = "number bigint, class_id bigint, links bigint, root bigint"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_BOUNDING_BOX_DIMS = 8
_MIN_BLOCK_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0,
    block_values: int = 2**21,
) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``) with cosine similarity >= ``threshold``.

    Each row gets ``n_links``, the number of other rows linked directly to it, ``component_id``, the
    smallest id in its connected component, and ``kept``, which is true if that id is its own. Each
    task holds two blocks of at most ``block_values`` values. ``miss_rate`` is the probability of
    missing a link exactly at the threshold; more similar pairs are missed far less often, and pairs
    below the threshold are never linked.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different lengths. The threshold is inclusive. Duplicate rows count as
    separate rows with the same vector, and rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError("The threshold must be in (0, 1], and the miss rate in [0, 1)")
    rows = vectors.filter(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    is_valid = _is_valid_vector(F.col("embedding"))
    distinct_vectors = materialize(
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    length_counts = (
        distinct_vectors.groupBy(F.size("embedding"))
        .count()
        .filter(F.col("count") > 1)
        .collect()
    )
    results = [
        _compare_vectors(distinct_vectors, *shape, threshold, miss_rate, block_values)
        for shape in length_counts
    ]
    empty_result = vectors.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)
    comparisons = materialize(union_all(results or [empty_result]))

    edges = comparisons.select(F.col("class_id").alias("a"), F.col("root").alias("b"))
    link_counts = comparisons.groupBy("number").agg(F.sum("links").alias("links"))
    # Use a 128-bit hash as the join key, so no embedding is shuffled from here on.
    hashes = {name: F.xxhash64(F.lit(name), "embedding") for name in _HASH_COLUMNS}
    hashed_rows, hashed_distinct = (
        df.withColumns(hashes).drop("embedding")
        for df in (rows.filter(is_valid), distinct_vectors)
    )
    components = with_component_id(
        hashed_distinct.join(link_counts, "number", "left"), edges
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    valid_rows = lookup_join(hashed_rows, components, _HASH_COLUMNS).select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = rows.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _compare_vectors(
    vectors: DataFrame,
    length: int,
    count: int,
    threshold: float,
    miss_rate: float,
    block_values: int,
) -> DataFrame:
    """Compare the ``count`` distinct vectors of the given ``length``."""
    spark = vectors.sparkSession
    vectors = vectors.filter(F.size("embedding") == length)
    partitioner = CellPartitioner(length, count, threshold, miss_rate)
    space = spark.sparkContext.broadcast(
        (_compute_principal_axes(vectors, length), partitioner)
    )
    # Maximum Euclidean distance between unit vectors that meet the threshold.
    radius = sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    rows_for_parallelism = ceil(
        count / isqrt(4 * spark.sparkContext.defaultParallelism)
    )
    block_rows = min(
        max(rows_for_parallelism, _MIN_BLOCK_ROWS), ceil(block_values / length)
    )
    blocked = materialize(_assign_blocks(vectors, space, radius, block_rows))

    block_pairs = _find_candidate_block_pairs(
        blocked, min(length, _BOUNDING_BOX_DIMS), radius
    )
    pairs_by_block = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    replicated = lookup_join(blocked.drop("axes"), pairs_by_block, "block", "inner")
    compare = partial(_compare_blocks, space, threshold)
    n_partitions = get_shuffle_partitions(spark)
    return map_groups(
        hide_partitioning(replicated),
        ["left", "right"],
        n_partitions,
        compare,
        _COMPARISON_SCHEMA,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    scaled = rescale(_to_matrix(vectors))
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Return an orthonormal PCA basis, with columns in descending eigenvalue order.

    The data is not centered, so that cosine similarities are preserved.
    """

    def compute_second_moments(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((length, length))
        for batch in filter(len, batches):
            unit_vectors = _normalize_rows(batch["embedding"])
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(total))
        yield {"cell": flat_indices, "moment": total.flat[flat_indices]}

    moments = map_batches(
        vectors.select("embedding"),
        compute_second_moments,
        "cell bigint, moment double",
    )
    summed = moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((length, length))
    lower_triangle.flat[summed["cell"].to_numpy()] = summed["moment"].to_numpy()
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


def _assign_blocks(
    vectors: DataFrame, space: Broadcast, radius: float, block_rows: int
) -> DataFrame:
    """Return one row per vector and ``cell``, with its leading ``axes`` and a ``block`` index."""

    def project(batches: Batches) -> Iterator[Columns]:
        basis, partitioner = space.value
        for batch in filter(len, batches):
            unit_vectors = _normalize_rows(batch["embedding"])
            new_columns = {
                "axes": list(unit_vectors @ basis[:, :_BOUNDING_BOX_DIMS]),
                "cell": list(partitioner.of(unit_vectors)),
            }
            yield dict(zip(batch.column_names, batch.columns)) | new_columns

    schema = f"{vectors.schema.toDDL()}, axes array<double>, cell array<bigint>"
    projected = map_batches(vectors, project, schema).withColumn(
        "cell", F.explode("cell")
    )
    # Sorting by grid coordinates keeps bounding boxes tight on as many axes as the data allows.
    grid = [F.floor(F.get("axes", axis) / radius) for axis in range(_BOUNDING_BOX_DIMS)]
    ranked = with_rank(projected, [F.col("cell"), *grid, F.col("number")], "rank")
    block = F.floor(F.col("rank") / block_rows).alias("block")
    return ranked.select(*projected.columns, block)


def _find_candidate_block_pairs(
    blocked: DataFrame, n_axes: int, radius: float
) -> DataFrame:
    """Return block pairs (``left`` <= ``right``) that share a cell and are within ``radius``."""
    coordinates = [F.col("axes")[axis] for axis in range(n_axes)]
    bounding_boxes = blocked.groupBy("block").agg(
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        # Only a block's first and last cells can be shared with other blocks.
        F.array_distinct(F.array(F.min("cell"), F.max("cell"))).alias("cells"),
    )
    # Nearby boxes overlap when padded by half the radius, so they share a band on the first axis.
    first_band = F.floor(F.col("low")[0] / radius - 0.5)
    last_band = F.floor(F.col("high")[0] / radius + 0.5)
    banded = bounding_boxes.withColumn("cell", F.explode("cells")).select(
        "cell",
        F.explode(F.sequence(first_band, last_band)),
        F.struct("block", "low", "high"),
    )
    join_keys = ["cell", "band"]
    joined = banded.toDF(*join_keys, "one").join(
        banded.toDF(*join_keys, "other"), join_keys
    )

    def axis_gap(axis: int) -> Column:
        above = F.col("one.low")[axis] - F.col("other.high")[axis]
        below = F.col("other.low")[axis] - F.col("one.high")[axis]
        return F.greatest(above, below, F.lit(0.0))

    is_close = sum(axis_gap(axis) ** 2 for axis in range(n_axes)) <= radius**2
    candidates = joined.filter((F.col("one.block") <= F.col("other.block")) & is_close)
    return (
        candidates.select("one.block", "other.block").toDF("left", "right").distinct()
    )


def _compare_blocks(space: Broadcast, threshold: float, meeting: pa.Table) -> Columns:
    meeting = meeting.sort_by([("block", "ascending"), ("cell", "ascending")])
    copies = meeting["copies"].to_numpy()
    link_counts = np.zeros(len(copies), np.int64)
    union_find = UnionFind(len(copies))
    for left_rows, right_rows in _iter_similar_pairs(*space.value, threshold, meeting):
        np.add.at(link_counts, left_rows, copies[right_rows])
        np.add.at(link_counts, right_rows, copies[left_rows])
        union_find.link(left_rows, right_rows)
    linked_rows = np.flatnonzero(link_counts)
    class_ids = meeting["class_id"].to_numpy()
    return {
        "number": meeting["number"].take(linked_rows),
        "class_id": class_ids[linked_rows],
        "links": link_counts[linked_rows],
        "root": class_ids[union_find.roots[linked_rows]],
    }


def _iter_similar_pairs(
    basis: np.ndarray, partitioner: CellPartitioner, threshold: float, meeting: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar pairs in each cell of one block, or across two blocks in their shared cell."""
    values = _to_matrix(meeting["embedding"])
    cell_ids = meeting["cell"].to_numpy()
    right_block_offset = np.searchsorted(
        meeting["block"].to_numpy(), meeting["right"][0].as_py()
    )
    for cell in (
        cell_ids[[right_block_offset]] if right_block_offset else np.unique(cell_ids)
    ):
        start, end = np.searchsorted(cell_ids, [cell, cell + 1])
        right_start = right_block_offset or start
        right = Vectors(values[right_start:end], basis)
        left = (
            Vectors(values[start:right_start], basis) if right_block_offset else right
        )
        for left_rows, right_rows in find_similar_pairs(left, right, threshold):
            left_rows = left_rows + start
            right_rows = right_rows + right_start
            is_new = partitioner.meet_first_in(cell, values, left_rows, right_rows)
            yield left_rows[is_new], right_rows[is_new]
