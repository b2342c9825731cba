import tracemalloc
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents_df, read_table_rows
from tillstone.llm import jobs
from tillstone.llm.packing import ID_TYPE, assemble_windows, pack_documents
from tillstone.llm.round_robin import DeficitRoundRobin
from tillstone.runtime import session_settings


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, "source string")


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_token_sources(pieces, window_size):
    """Return the source of each token in window order, asserting that pieces are contiguous."""
    token_sources = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.sequence_id * window_size + piece.offset == len(token_sources)
        assert 0 < piece.length <= window_size - piece.offset
        token_sources += [piece.source] * piece.length
    return token_sources


def test_closed_form_matches_round_robin_simulation():
    sizes = [1000, 500, 97]
    weights = [5, 2, 1]
    round_tokens = 10
    scheduler = DeficitRoundRobin(sizes, weights, round_tokens)
    deficits = [Fraction(0)] * 3
    emitted = [0] * 3
    position = 0
    for round_index in range(77):
        for queue, weight in enumerate(weights):
            queue_and_round = np.array([queue]), np.array([round_index])
            assert scheduler.given_before(*queue_and_round) == emitted[queue]
            assert scheduler.position_of_turn(*queue_and_round) == position
            assert (
                scheduler.round_of(queue_and_round[0], np.array([emitted[queue]]))
                == round_index
            )
            n_tokens, deficits[queue] = divmod(
                deficits[queue] + Fraction(round_tokens * weight, 8), 1
            )
            emitted[queue] += n_tokens
            position += n_tokens


def test_packs_each_token_once_and_preserves_source_mixture_per_window(
    spark, small_dir, tokenizer
):
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    doc_rows = read_table_rows(small_dir, "documents")
    token_ids_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"]) for row in doc_rows
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        piece_token_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, ID_TYPE))
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

    token_sources = get_token_sources(pieces, 1024)
    target_counts = {
        source: 1024 * count / len(token_sources)
        for source, count in Counter(token_sources).items()
    }
    for start in range(0, len(token_sources) - 2048, 1024):
        source_counts = Counter(token_sources[start : start + 1024])
        assert all(
            abs(source_counts[source] - target) <= len(target_counts)
            for source, target in target_counts.items()
        )


def test_respects_weights_until_source_is_exhausted(spark):
    # Each document is four words plus the EOS token.
    sources = ["web"] * 40 + ["code"] * 8 + [None] * 2
    docs = make_documents_with_source(
        spark, [(n, "a b c d", source) for n, source in enumerate(sources)]
    )
    token_sources = get_token_sources(
        pack_documents(docs, 8, {"web": 3, "code": 1}).collect(), 8
    )
    assert (
        token_sources == (["web"] * 6 + ["code"] * 2) * 20 + ["web"] * 80 + [None] * 10
    )


def test_fractional_token_quota_carries_over_between_windows(spark):
    docs = make_documents_with_source(
        spark, [(1, " a" * 299, "web"), (2, " a" * 19, "rare")]
    )
    token_sources = get_token_sources(pack_documents(docs, 4).collect(), 4)
    assert token_sources == (["web"] * 15 + ["rare"]) * 20


def test_many_sources_each_get_their_quota_per_window(spark):
    rows = [(n, " a" * 19, f"s{n}") for n in range(200)] + [(200, " a" * 999, None)]
    token_sources = get_token_sources(
        pack_documents(make_documents_with_source(spark, rows), 500).collect(), 500
    )
    target_counts = {None: 100} | {f"s{n}": 2 for n in range(200)}
    assert [
        Counter(token_sources[start : start + 500]) for start in range(0, 5000, 500)
    ] == [target_counts] * 10


def test_small_sources_get_their_combined_quota_per_window(spark):
    rows = [(n, "a", f"s{n}") for n in range(50)] + [(50, " a" * 299, "web")]
    token_sources = get_token_sources(
        pack_documents(make_documents_with_source(spark, rows), 8).collect(), 8
    )
    assert [source == "web" for source in token_sources] == (
        [True] * 6 + [False] * 2
    ) * 50
    assert Counter(token_sources) == {"web": 300} | {f"s{n}": 2 for n in range(50)}


def test_peak_memory_does_not_scale_with_exhausted_queue_count():
    scheduler = DeficitRoundRobin(np.arange(1, 257) * 10**6, [1] * 256, 128)
    token_indices = np.arange(100_000)
    tracemalloc.start()
    rounds = scheduler.round_of(np.zeros_like(token_indices), token_indices)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(rounds, 2 * token_indices + 1)
        and peak_bytes < 20 * token_indices.nbytes
    )


def test_result_is_independent_of_partitioning(spark):
    docs = make_documents_with_source(
        spark, [(n, "word " * (n % 13), f"s{n % 5 and n % 3}") for n in range(120)]
    )
    expected = collect_sorted_rows(pack_documents(docs.coalesce(1), 16, min_quantum=5))
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, multi_partition_conf):
        assert (
            collect_sorted_rows(pack_documents(docs.repartition(3), 16, min_quantum=5))
            == expected
        )


def test_edge_case_rows_round_trip_through_windows(spark, tokenizer):
    long_text = "Ünïcode 語 text.\n" * 20_000
    rows = [(1, None, "a"), (2, "", None), (None, "no id", "a"), (3, long_text, "b")]
    rows += [(4, "said twice", "b")] * 2
    windows = assemble_windows(
        pack_documents(make_documents_with_source(spark, rows), 1000), 1000, pad_id=7
    ).collect()

    actual = defaultdict(list)
    for window in windows:
        token_ids = np.frombuffer(window.ids, ID_TYPE).tolist()
        assert token_ids[window.n_tokens :] == [7] * (1000 - window.n_tokens)
        for piece in window.pieces:
            piece_token_ids = token_ids[piece.offset : piece.offset + piece.length]
            actual[piece.doc_id] += enumerate(piece_token_ids, piece.start)
    expected = defaultdict(list)
    for doc_id, text, _ in rows:
        expected[doc_id] += enumerate(encode_with_eos(tokenizer, text))
    assert {k: sorted(v) for k, v in actual.items()} == {
        k: sorted(v) for k, v in expected.items()
    }
    assert sum(window.n_tokens < 1000 for window in windows) == 1


def test_window_with_power_of_two_length_is_not_padded(spark):
    window = assemble_windows(
        pack_documents(make_documents_with_source(spark, [(1, "a b c", "s")]))
    ).first()
    assert len(window.ids) == 4 * ID_TYPE.itemsize


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert pack_documents(make_documents_with_source(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(make_documents_with_source(spark, []), weights={"web": -1})
