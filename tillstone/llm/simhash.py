"""SimHash near-duplicate detection using an inverted index on (position, byte).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index keeps a posting list of fingerprints for each (position, byte). Pairs that co-occur in at
least ``8 - d`` lists become candidates, and their Hamming distance is then verified.

A single global index would hold 1/256 of the corpus in every posting list, so it is sharded by bits
on which fingerprints already match. With the bits split into ``d + 2`` blocks, a near-duplicate
pair matches on at least two and shares the shard keyed by those two. Oversized shards are split
recursively by the same rule. No matches are lost, and per-task work does not grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstone.llm.documents import doc_id, unique_column_name
from tillstone.llm.groups import UnionFind, with_component_id
from tillstone.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    concat_ranges,
    slice_batches,
)
from tillstone.operators.joins import lookup_join
from tillstone.runtime import union_all
from tillstone.scratch import materialize

HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 65536
_MAX_SHARD_SIZE = 256
_INDEX_BATCH_SIZE = 4096


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint`` as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. A text shorter than a shingle
    counts as one shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            fingerprints = [
                _compute_fingerprint(text or b"", shingle_words) for text in texts
            ]
            yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    encoded_df = docs.select(doc_id(), F.col("text").cast("binary").alias("text"))
    return map_batches(
        encoded_df, fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated before the search, so any number of exact duplicates costs a single entry.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Shared bytes are guaranteed only for distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    )
    shards_df = _assign_shards(distinct_df, max_distance).repartition("mask", "shard")
    sorted_df = shards_df.sortWithinPartitions("mask", "shard")
    edges_df = map_batches(
        sorted_df, partial(_find_shard_edges, max_distance), "a bigint, b bigint"
    )
    labelled_df = lookup_join(
        fingerprints_df, with_component_id(distinct_df, edges_df), "fingerprint"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Compute ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are never truncated. Null and empty texts share fingerprint 0 and therefore a group.
    Duplicate rows are preserved, and rows with a null ID are dropped. Other columns are ignored,
    and empty input returns no rows.
    """
    valid_df = docs.filter(F.isnotnull("doc_id"))
    return group_fingerprints(
        compute_fingerprints(valid_df, shingle_words), max_distance
    )


def deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the minimum ID in each group, preserving all columns.

    If several rows share that ID, the one whose text sorts last is kept. Rows with a null ID belong
    to no group and are all kept.
    """
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    affected_df = materialize(id_stats_df.filter(~F.col("leads") | (F.col("rows") > 1)))
    temp_col = unique_column_name(docs, "key")
    join_condition = F.col("doc_id") == F.col(temp_col)
    join_key = F.col("doc_id").alias(temp_col)
    unaffected_df = lookup_join(
        docs, affected_df.select(join_key), join_condition, "left_anti"
    )
    duplicate_ids_df = affected_df.filter("leads").select(join_key)
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    ranked_df = lookup_join(
        docs, duplicate_ids_df, join_condition, "left_semi"
    ).withColumn(temp_col, rank)
    return unaffected_df.union(ranked_df.filter(F.col(temp_col) == 1).drop(temp_col))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    )
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE].ravel())
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])


def _assign_shards(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign fingerprints to bounded-size shards, where ``shard`` is ``fingerprint & mask``."""
    pending_df, masks, finished_dfs = (
        distinct_df.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refinements = F.lit([_refine_masks(mask, max_distance) for mask in masks])
        refined_masks = F.map_from_arrays(F.lit(masks), refinements)[
            F.col("mask")
        ].cast("array<bigint>")
        refined_df = pending_df.withColumn("finer", F.explode(refined_masks))
        shard = F.col("fingerprint").bitwiseAND(F.col("finer")).alias("shard")
        sharded_df = refined_df.select(
            F.col("finer").alias("mask"), shard, "fingerprint", "class_id"
        )
        if len(masks) > 1:
            # Deduplicate because different masks can be refined into the same mask.
            sharded_df = materialize(sharded_df.distinct())
        sizes_df = (
            sharded_df.groupBy("mask", "shard").count().filter(F.col("count") > 1)
        )
        candidates_df = materialize(
            lookup_join(sharded_df, sizes_df, ["mask", "shard"], "inner")
        )
        finished_dfs.append(
            candidates_df.filter(F.col("count") <= _MAX_SHARD_SIZE).drop("count")
        )
        pending_df = candidates_df.filter(F.col("count") > _MAX_SHARD_SIZE)
        masks = pending_df.agg(F.collect_set("mask")).first()[0]
    return union_all(finished_dfs)


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return wider masks such that near-duplicates matching under ``mask`` match under at least one."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    )
    blocks = np.array_split(free_bits.view(np.int64), max_distance + 2)
    return [
        mask | int(left.sum()) | int(right.sum())
        for left, right in combinations(blocks, 2)
    ]


def _find_shard_edges(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for mask, shards, fingerprints, ids in _rebatch_by_shard(batches):
        left, right = _find_pairs_sharing_bytes(
            mask, shards, fingerprints, _FINGERPRINT_BYTES - max_distance
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_find = UnionFind(len(ids))
        union_find.link(left[is_match], right[is_match])
        members, roots = union_find.edges()
        yield {"a": ids[members], "b": ids[roots]}


def _rebatch_by_shard(batches: Batches) -> Iterator[tuple]:
    """Regroup sorted rows into batches of complete shards that share a mask."""
    columns = ("mask", "shard", "fingerprint", "class_id")
    carryover = np.empty((len(columns), 0), np.int64)
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(_INDEX_BATCH_SIZE):
            rows = np.hstack([carryover, [chunk[name].to_numpy() for name in columns]])
            in_last_shard = (rows[:2] == rows[:2, -1:]).all(axis=0)
            carryover = rows[:, in_last_shard]
            for mask in np.unique(rows[0, ~in_last_shard]):
                yield int(mask), *rows[1:, ~in_last_shard & (rows[0] == mask)]
    if carryover.size:
        yield int(carryover[0, 0]), *carryover[1:]


def _find_pairs_sharing_bytes(
    mask: int, shards: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs in the same shard that match in at least ``min_matches`` byte positions."""
    shard_indices = np.unique(shards, return_inverse=True)[1]
    # Fully masked bytes are constant within a shard, so they count as matches without a lookup.
    fixed_positions = [
        pos for pos in range(_FINGERPRINT_BYTES) if mask >> 8 * pos & 0xFF == 0xFF
    ][: min_matches - 1]
    pairs_by_position = [
        _find_pairs_by_key(shard_indices << 8 | fingerprints >> 8 * pos & 0xFF)
        for pos in range(_FINGERPRINT_BYTES)
        if pos not in fixed_positions
    ]
    pairs, match_counts = np.unique(
        np.concatenate(pairs_by_position), return_counts=True
    )
    return np.divmod(
        pairs[match_counts + len(fixed_positions) >= min_matches], len(fingerprints)
    )


def _find_pairs_by_key(keys: np.ndarray) -> np.ndarray:
    """Return all pairs of row indices with equal ``keys``, encoded as ``first * n + second``."""
    postings = np.argsort(keys, kind="stable")
    next_indices = np.arange(1, len(keys) + 1)
    pair_counts = (
        np.searchsorted(keys[postings], keys[postings], "right") - next_indices
    )
    return (
        np.repeat(postings, pair_counts) * len(keys)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
