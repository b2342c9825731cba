"""NumPy routines for :mod:`tillstone.operators.cooccurrence` that run inside Spark tasks.

This module is pickled by value with each task and imports nothing else from the library.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def tally_arrays(
    count: int, min_shared: int, part_size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """For each item and part, count array co-occurrences and shared bits with each other item.

    If all of an item's arrays fit in one part, only its top ``count`` co-occurring items are emitted.
    """
    for code, groups, is_only_part in _parts(batches, part_size):
        _, item_bits, codes, bits = zip(*groups)
        all_codes = np.concatenate(codes)
        other_codes, first_indices, array_counts = np.unique(
            all_codes, return_index=True, return_counts=True
        )
        other_bits = np.concatenate(bits).reshape(len(all_codes), len(item_bits[0]))[
            first_indices
        ]
        bitset_counts = _count_shared_bits(item_bits[0], other_bits)
        indices = np.flatnonzero(other_codes != code)
        if is_only_part:
            indices = indices[
                _top_k_indices(
                    (array_counts + bitset_counts)[indices], count, min_shared
                )
            ]
        selected_codes = other_codes[indices].astype(np.int64)
        columns = [
            np.full(len(indices), code),
            selected_codes,
            array_counts[indices],
            bitset_counts[indices],
        ]
        yield pa.record_batch(columns, ["code", "other", "in_opened", "in_unopened"])


def match_bits(
    count: int, min_shared: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """For each item in a row's ``askers``, find the top ``count`` ``offers`` by shared bits."""
    for batch in batches:
        for queries, candidates in zip(batch["askers"], batch["offers"]):
            other_codes, other_bits = _unpack_codes_and_bits(candidates.values)
            matches = []
            for code, item_bits in zip(*_unpack_codes_and_bits(queries.values)):
                shared_counts = _count_shared_bits(item_bits, other_bits)
                indices = _top_k_indices(shared_counts, count, min_shared)
                matches.append(
                    [
                        np.full(len(indices), code),
                        other_codes[indices],
                        shared_counts[indices],
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(matches)), ["code", "other", "in_unopened"]
            )


def _parts(batches: Batches, part_size: int) -> Iterator[tuple[int, list[tuple], bool]]:
    """Yield each part's item code, its groups of rows, and whether it is the item's only part.

    Parts are planned from typical sizes, so any that exceeds ``part_size`` is split again here.
    """
    for (code, _, num_parts), groups in groupby(
        _iter_item_groups(batches), key=itemgetter(0)
    ):
        buffer = []
        buffer_size = 0
        is_only_part = num_parts <= 1
        for group in groups:
            *_, codes, bits = group
            if buffer and buffer_size + len(codes) + len(bits) > part_size:
                yield code, buffer, False
                buffer, buffer_size, is_only_part = [], 0, False
            buffer.append(group)
            buffer_size += len(codes) + len(bits)
        yield code, buffer, is_only_part


def _iter_item_groups(batches: Batches) -> Iterator[tuple]:
    """Group consecutive rows by item and part, yielding the key, bitset and concatenated arrays."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("code", "part", "parts")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        item_bits, codes, bits = (
            (batch[name].values.to_numpy(), batch[name].offsets.to_numpy())
            for name in ("bits", "others", "other_bits")
        )
        for start, end in pairwise([0, *starts, len(keys)]):
            flattened = (
                values[offsets[start] : offsets[end]]
                for values, offsets in (codes, bits)
            )
            yield tuple(keys[start].tolist()), item_bits[0][
                item_bits[1][start] : item_bits[1][start + 1]
            ], *flattened


def _unpack_codes_and_bits(items: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    bits = items.field("bits").flatten().to_numpy().reshape(len(items), -1)
    return items.field("code").to_numpy(), bits


def _count_shared_bits(item_bits: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count((other_bits & item_bits).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def _top_k_indices(
    shared_counts: np.ndarray, count: int, min_shared: int
) -> np.ndarray:
    indices = np.flatnonzero(shared_counts >= min_shared)
    return indices[np.argsort(-shared_counts[indices], kind="stable")[:count]]
