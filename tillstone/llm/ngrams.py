"""Hashed character n-grams of whole texts, weighted by TF-IDF."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.tasks import Batches, Columns, map_batches, slice_batches

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_ORDER = 3

_CHARS_PER_CHUNK = 1 << 18
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices and counts of the lowercased text's 1- to 3-grams."""
    padded = f" {text.lower()} "
    if len(padded) <= _CHARS_PER_CHUNK:
        return np.unique(_hash_chunk_ngrams(padded, 0), return_counts=True)
    counts = np.zeros(NUM_FEATURES, np.int64)
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        counts += np.bincount(_hash_chunk_ngrams(padded, start), minlength=NUM_FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF values, using sublinear TF."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


def inverse_document_frequencies(texts: DataFrame, num_documents: int) -> np.ndarray:
    """Compute each feature's smoothed IDF over all ``num_documents`` rows, or 0 if it is unseen."""

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                doc_freqs[count_ngrams(text)[0]] += 1
        seen_features = np.flatnonzero(doc_freqs)
        yield {"feature": seen_features, "holders": doc_freqs[seen_features]}

    partial_counts = map_batches(
        texts.select("text"), count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    idf = np.zeros(NUM_FEATURES, np.float32)
    inverse_freqs = (1 + num_documents) / (1 + totals["holders"].to_numpy())
    idf[totals["feature"].to_numpy()] = 1 + np.log(inverse_freqs)
    return idf


def _hash_chunk_ngrams(text: str, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the chunk at ``start``."""
    chunk = text[start : start + _CHARS_PER_CHUNK + MAX_ORDER - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    state, hashes = np.zeros_like(code_points), []
    for order in range(min(MAX_ORDER, len(code_points))):
        state = state[: len(code_points) - order]
        state = ((state ^ state >> 15) + code_points[order:]) * _GOLDEN_RATIO
        hashes.append(state[:_CHARS_PER_CHUNK])
    return np.concatenate(hashes) >> 32 - FEATURE_BITS
