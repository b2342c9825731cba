import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    read_table_rows,
    with_conflicting_columns,
)
from tillstone.llm import decontamination, jobs
from tillstone.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_matches,
    split_words,
)
from tillstone.runtime import create_local_dataframe

# Synthetic question, not taken from a real benchmark.
QUESTION = "Which river flows through the old town and under seven bridges?"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string")
    )


def reference_best_match(item, words):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (word != item_word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dp_reference(item, words):
    assert find_best_match(item, words) == reference_best_match(item, words)


def test_split_words_ignores_case_punctuation_and_whitespace():
    assert split_words("«STRASSE»,\n it\u2019s\xa0漢字!") == split_words(
        "straße it s 漢 字"
    )


@pytest.mark.parametrize("stock_phrase, block_bytes", [("", 400), ("vwxyz", 4000)])
def test_matches_equal_brute_force(spark, stock_phrase, block_bytes):
    rng = random.Random(8)
    items = [
        [*stock_phrase, *rng.choices("abcdef", k=rng.randint(5, 30))] for _ in range(20)
    ]
    texts = []
    for _ in range(150):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randint(0, 7)):
            position = rng.randrange(len(mutated_item) + 1)
            mutated_item[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdefg", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abcdefg", k=rng.randrange(20)) for _ in range(2))
        texts.append(prefix + mutated_item + suffix)
    expected = [
        (doc_id, item_id, distance, len(item), end)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance, end in [reference_best_match(item, words)]
        if distance <= len(item) // 5
    ]
    docs = make_documents_from_texts(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 50
    assert collect_sorted_rows(
        find_matches(docs, benchmark_df, block_bytes=block_bytes)
    ) == sort_rows(expected)


def test_prefix_shared_by_all_items_yields_no_candidates():
    common_prefix = "which of the following is true of"
    items = [
        (n, common_prefix + "".join(f" w{n}x{k}" for k in range(20)))
        for n in range(100)
    ]
    index = decontamination._PieceIndex(items, error_rate=0.2, min_words=5)
    assert not index._hits(split_words(f"They asked {common_prefix} rivers"))
    assert list(index._hits(split_words(items[7][1]))) == [7]


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark, [*[(1, QUESTION)] * 2, (2, None), (3, "?!"), (None, "Yes, indeed")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Yes indeed, which river flows through the old town?"),
    ]
    contaminated_rows = [
        (None, QUESTION),
        *[(4, "yes indeed")] * 2,
        (5, "la " * 400_000 + QUESTION.upper()),
    ]
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    matches_df = find_matches(docs, benchmark_df)
    expected = [(None, 1, 0, 11, 11), *[(4, None, 0, 2, 2)] * 2, (5, 1, 0, 11, 400_011)]
    assert collect_sorted_rows(matches_df) == sort_rows(expected)
    assert collect_sorted_rows(
        drop_contaminated(docs, matches_df)
    ) == collect_sorted_rows(make_documents_df(spark, clean_rows))
    assert find_matches(docs, make_benchmark_df(spark, [])).isEmpty()
    assert find_matches(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_flags_contaminated_documents_in_stored_corpus(spark, medium_dir):
    items = [row["text"].lower() for row in read_table_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(medium_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = jobs.benchmark_leaks(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    assert exact_match_ids and exact_match_ids == {
        row.doc_id for row in actual if row.word_edits == 0
    }
    assert sum(row.contaminated for row in actual) <= 1.2 * len(exact_match_ids)
