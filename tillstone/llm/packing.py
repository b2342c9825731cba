"""Pack documents into training windows that each match the target source mixture.

Each source is a queue of tokens, with its documents in a seeded random order. Deficit round-robin
drains the queues at one window's worth of tokens per round, and the resulting stream is split into
windows. Only the last window needs padding, and each window matches every source's share to within
a few tokens.

The random order is divided into buckets. The first pass tokenizes the texts and counts each queue's
tokens per bucket. The second shuffles the token ids by bucket, preceded by header rows that carry
each queue's starting offset. From these offsets a task derives its initial deficits and places its
documents exactly where a sequential run would. Large sources are spread across all buckets like
any other, so they cause no skew.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.documents import doc_id, sanitized_text
from tillstone.llm.round_robin import DeficitRoundRobin
from tillstone.llm.tasks import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    split_bytes,
    slice_batches,
)
from tillstone.llm.tokenizing import encoder_for, broadcast_tokenizer
from tillstone.runtime import get_shuffle_partitions
from tillstone.scratch import materialize

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

_BUCKETS_PER_PARTITION = 16
_TEXT_SLICE_BYTES = 6 * 1024**2


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    *,
    end_id: int = 0,
    min_quantum: int = 1,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign each to a window.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` of those tokens beginning at ``start``, as little-endian 32-bit ``ids``, and is
    placed at ``offset`` in window ``sequence_id``. Every token is in exactly one piece, regardless
    of input partitioning.

    ``weights`` sets the sources' target proportions. When a source is exhausted its share is
    redistributed to the others, and sources without a weight come last. The default is the corpus's
    own proportions, the only mixture that can be sustained to the end. In that case every source
    with at least ``min_quantum`` tokens per window gets its own queue. Smaller sources share a
    queue, interleaved by document, and every window holds their combined share.

    A null or empty text is encoded as just ``end_id``, and a long one spans as many windows as it
    needs. A null source is treated like any other. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no pieces.
    """
    if window < 1 or min_quantum < 1:
        raise ValueError("A window and a quantum have at least one token")
    if any(not 0 <= weight < np.inf for weight in (weights or {}).values()):
        raise ValueError("Weights must be finite and not negative")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encoded = _tokenize_documents(docs, tokenizer, end_id, seed)
    token_counts = materialize(
        encoded.groupBy("bucket", "source").agg(F.sum("tokens").alias("tokens"))
    )

    if weights:
        sources = sorted(weights, key=lambda source: (-weights[source], source or ""))
    else:
        sources = _find_sources_with_min_share(token_counts, min_quantum / window)
    queue = _source_queue_index(sources).alias("queue")
    queue_counts = token_counts.groupBy("bucket", queue).agg(
        F.sum("tokens").alias("tokens")
    )
    totals = dict(token_counts.groupBy(queue).agg(F.sum("tokens")).collect())
    queue_sizes = [totals.get(index, 0) for index in range(len(sources) + 1)]
    queue_weights = (
        [*(weights[source] for source in sources), 0] if weights else queue_sizes
    )

    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("bucket"))
    header_rows = queue_counts.select(
        "bucket", "queue", (running_total - F.col("tokens")).alias("queued_before")
    )
    sorted_rows = (
        encoded.withColumn("queue", queue)
        .unionByName(header_rows, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions(
            "bucket", "queue", F.asc_nulls_first("place"), "doc_id", "source"
        )
        .drop("bucket", "place")
    )
    scheduler = DeficitRoundRobin(queue_sizes, queue_weights, window)
    return map_batches(
        sorted_rows, partial(_split_documents, scheduler, window), PIECES_SCHEMA
    )


def assemble_windows(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine the output of :func:`pack_documents` into one training row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` token ids and is padded to ``window``, unless ``n_tokens`` is already
    a power of two. ``pieces`` lists the document boundaries, for building attention masks.
    """
    fields = ["offset", "length", "doc_id", "start", "source"]
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda left, right: F.concat(left, right)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, seed: int
) -> DataFrame:
    """Materialize each document's token ids with a random sort key (``place``) and add its ``bucket``."""

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, _TEXT_SLICE_BYTES):
            encoder = encoder_for(tokenizer.value)
            ids, offsets = encoder.encode(batch["text"])
            downcast_ids = ids.astype(
                np.min_scalar_type(max(encoder.vocabulary_size, end_id))
            )
            doc_lengths = np.diff(offsets) + 1
            yield {name: batch[name] for name in ("doc_id", "source", "place")} | {
                "tokens": doc_lengths,
                "ids": split_bytes(
                    np.insert(downcast_ids, offsets[1:], end_id),
                    lengths_to_offsets(doc_lengths),
                ),
            }

    texts = docs.select(
        doc_id(), F.col("source").cast("string").alias("source"), sanitized_text()
    )
    with_sort_key = texts.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text"))
    schema = "doc_id bigint, source string, place bigint, tokens bigint, ids binary"
    encoded = materialize(
        map_batches(with_sort_key, encode, schema), compression="zstd"
    )
    bucket_bits = (
        get_shuffle_partitions(docs.sparkSession) * _BUCKETS_PER_PARTITION
    ).bit_length()
    return encoded.withColumn("bucket", F.shiftright("place", 64 - bucket_bits))


def _find_sources_with_min_share(
    token_counts: DataFrame, min_share: float
) -> list[str | None]:
    """Return the sources with at least ``min_share`` of all tokens, largest first.

    At most ``1 / min_share`` sources can qualify.
    """
    min_tokens = min_share * (token_counts.agg(F.sum("tokens")).first()[0] or 0)
    totals = token_counts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    top_sources = totals.orderBy(F.desc("tokens"), "source").take(ceil(1 / min_share))
    return [row.source for row in top_sources if row.tokens >= min_tokens]


def _source_queue_index(sources: list[str | None]) -> Column:
    """Return the index of ``source`` in ``sources``, or ``len(sources)`` if it is not listed."""
    position = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    null_index = [*sources, None].index(None)
    return (
        F.when(F.isnull("source"), null_index)
        .when(position > 0, position - 1)
        .otherwise(len(sources))
    )


def _split_documents(
    order: DeficitRoundRobin, window: int, batches: Batches
) -> Iterator[Columns]:
    queue_offset = 0
    for batch in slice_batches(batches, column="ids"):
        doc_offsets = []
        for header_offset, num_tokens in zip(
            batch["queued_before"].to_pylist(), batch["tokens"].to_pylist()
        ):
            if header_offset is None:
                doc_offsets.append(queue_offset)
                queue_offset += num_tokens
            else:
                queue_offset = header_offset
        if not doc_offsets:
            continue

        docs = batch.filter(batch["queued_before"].is_null())
        queues = docs["queue"].to_numpy()
        doc_lengths = docs["tokens"].to_numpy()
        id_bytes = b"".join(docs["ids"].to_pylist())
        ids = np.frombuffer(id_bytes, f"u{len(id_bytes) // doc_lengths.sum()}").astype(
            ID_TYPE
        )
        doc_idx, starts, lengths, positions = _assign_pieces_to_windows(
            order, window, queues, np.array(doc_offsets), doc_lengths
        )
        yield {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": positions // window,
            "offset": positions % window,
            "ids": split_bytes(ids, lengths_to_offsets(lengths)),
        }


def _assign_pieces_to_windows(
    order: DeficitRoundRobin,
    window: int,
    queues: np.ndarray,
    doc_offsets: np.ndarray,
    doc_lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Split documents at round-robin turn boundaries and window boundaries.

    ``doc_offsets`` gives each document's start within its queue. Returns, for each piece in token
    order: its document index, its start within that document, its length and its position in the
    global token stream.
    """
    first_rounds = order.round_of(queues, doc_offsets)
    num_rounds = (
        order.round_of(queues, doc_offsets + doc_lengths - 1) - first_rounds + 1
    )
    # A queue with a quantum below one token skips rounds, so step by token instead of by round.
    num_steps = np.minimum(num_rounds, doc_lengths)
    doc_idx = np.repeat(np.arange(len(doc_offsets)), num_steps)
    step = concat_ranges(np.zeros_like(num_steps), num_steps)
    queues = queues[doc_idx]
    doc_offsets = doc_offsets[doc_idx]
    rounds = first_rounds[doc_idx] + step
    skips_rounds = (num_rounds > doc_lengths)[doc_idx]
    rounds[skips_rounds] = order.round_of(
        queues[skips_rounds], (doc_offsets + step)[skips_rounds]
    )

    consumed = order.given_before(queues, rounds)
    turn_starts = np.where(
        skips_rounds, doc_offsets + step, np.maximum(consumed, doc_offsets)
    )
    turn_ends = np.minimum(
        order.given_before(queues, rounds + 1), doc_offsets + doc_lengths[doc_idx]
    )
    lengths = np.where(skips_rounds, 1, turn_ends - turn_starts)
    positions = order.position_of_turn(queues, rounds) + turn_starts - consumed

    num_windows = ((positions + lengths - 1) // window - positions // window + 1) * (
        lengths > 0
    )
    turn_idx = np.repeat(np.arange(len(lengths)), num_windows)
    window_starts = concat_ranges(positions // window, num_windows) * window
    lower = np.maximum(window_starts, positions[turn_idx])
    upper = np.minimum(window_starts + window, (positions + lengths)[turn_idx])
    return (
        doc_idx[turn_idx],
        (turn_starts - doc_offsets - positions)[turn_idx] + lower,
        upper - lower,
        lower,
    )
