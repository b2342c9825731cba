import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    read_table_rows,
)
from tillstone.llm import jobs, personal_data
from tillstone.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    count_tokens,
    mask_matches,
)
from tillstone.llm.token_tree import TokenTree

FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "a",
    "the",
    "ing",
    "'s",
    "é",
    "12",
    ".",
    "🙂",
    "<",
]
UNSPACED_FRAGMENTS = [*"語言のカ。，\n,.a7'", "'s", "the", "\u3000", "<|endoftext|>"]


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


def collect_edited_rows(spark, rows):
    return apply_edits(
        make_documents_df(spark, rows, f"changes {EDITS_TYPE}"), F.col("changes")
    ).collect()


def test_overwriting_leaves_updates_tree_sums():
    tree = TokenTree.build(np.array([[4, 6, 5, 3, 2], [1, 2, 1, 1, 1]]))
    assert (tree.chars, tree.tokens, tree.leaf_at(10)) == (20, 6, (2, 10, 15))
    tree.overwrite(1, np.array([[0, 9], [0, 7]]))
    assert (tree.chars, tree.tokens) == (18, 10)
    assert (tree.leaf_at(4), tree.leaf_at(99)) == ((2, 4, 13), (4, 16, 18))


@pytest.mark.parametrize("fragments", [FRAGMENTS, UNSPACED_FRAGMENTS])
def test_counts_stay_exact_across_rounds_of_random_edits(spark, tokenizer, fragments):
    rng = random.Random(5)

    def generate_text(size):
        return "".join(rng.choices(fragments, k=size))

    texts = [generate_text(rng.randrange(400)) for _ in range(300)]
    current_by_id = {
        row.doc_id: row
        for row in count_tokens(make_documents_from_texts(spark, texts)).collect()
    }
    for _ in range(4):
        rows, expected = [], {}
        for doc_id, row in current_by_id.items():
            starts = sorted(
                rng.sample(range(0, len(row.text) + 1), min(5, len(row.text) + 1))
            )
            edits = [
                (
                    start,
                    min(limit, start + rng.choice([0, 1, 2, 300])),
                    generate_text(size),
                )
                for start, limit in zip(starts, [*starts[1:], len(row.text)])
                for size in rng.choices([0, 1, 3, 900], [5, 5, 5, 1])
            ]
            expected[doc_id] = row.text
            for start, end, replacement in reversed(edits):
                expected[doc_id] = (
                    expected[doc_id][:start] + replacement + expected[doc_id][end:]
                )
            rows.append((doc_id, row.text, row.token_tree, edits))
        docs_df = make_documents_df(spark, rows, f"tree binary, changes {EDITS_TYPE}")
        updated_by_id = {
            row.doc_id: row
            for row in apply_edits(docs_df, docs_df.changes, "tree").collect()
        }
        for doc_id, row in updated_by_id.items():
            assert (row.text, row.tokens_before) == (
                expected[doc_id],
                current_by_id[doc_id].n_tokens,
            )
            assert row.n_tokens == reference_token_count(tokenizer, row.text)
        current_by_id = updated_by_id


def test_edit_in_long_text_reencodes_only_nearby_chars(spark):
    (row,) = collect_edited_rows(
        spark, [(1, " word" * 300_000, [(700_001, 700_005, "two words")])]
    )
    assert (row.tokens_before, row.n_tokens) == (300_000, 300_001)
    assert row.chars_reencoded < 100


@pytest.mark.parametrize("clause", ["今天天气很好。", "17,open,3.50\n"])
def test_edit_in_text_without_spaces_reencodes_only_nearby_chars(
    spark, tokenizer, clause
):
    (row,) = collect_edited_rows(spark, [(1, clause * 5000, [(20_001, 20_003, "語")])])
    assert row.n_tokens == reference_token_count(tokenizer, row.text)
    assert row.chars_reencoded < 200


def test_handles_edge_case_rows_and_edits(spark):
    duplicate_row = (4, "abcdef", [(1, 3, "X"), (1, 3, "X"), (2, 4, "Y")])
    rows = [
        (1, None, [(5, 9, "new")]),
        (2, "", None),
        (None, "abc", [None, (None, 1, "x"), (-4, 1, None), (2, 0, "+")]),
        duplicate_row,
        duplicate_row,
    ]
    assert [
        (row.doc_id, row.text, row.n_edits) for row in collect_edited_rows(spark, rows)
    ] == [
        (1, "new", 1),
        (2, "", 0),
        (None, "b+c", 2),
        *[(4, "aXYef", 2)] * 2,
    ]
    assert collect_edited_rows(spark, []) == []


def test_rejects_stale_token_tree(spark):
    stale_df = count_tokens(make_documents_from_texts(spark, ["one two"])).withColumn(
        "text", F.lit("one")
    )
    with pytest.raises(PythonException, match="without its token tree"):
        mask_matches(stale_df, personal_data.RULES, "token_tree").collect()


def test_masks_email_address(spark, tokenizer):
    # The email address is synthetic.
    row = mask_matches(
        make_documents_from_texts(spark, ["Ask ann@example.com today"]),
        personal_data.RULES,
    ).first()
    assert (row.text, row.n_tokens) == (
        "Ask [EMAIL] today",
        reference_token_count(tokenizer, row.text),
    )


def test_corpus_token_counts_match_reference(spark, small_dir, tokenizer):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    result_rows = jobs.masked_token_counts(spark, small_dir).collect()
    assert {row.doc_id: row.n_tokens for row in result_rows} == {
        doc_id: reference_token_count(tokenizer, text) for doc_id, text in texts.items()
    }
    assert all(
        row.n_edits or row.n_tokens_masked == row.n_tokens for row in result_rows
    )
    assert (
        0
        < sum(row.chars_reencoded for row in result_rows)
        < sum(map(len, texts.values())) / 50
    )
