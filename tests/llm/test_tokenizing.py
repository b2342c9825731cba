import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import read_table_rows
from tillstone.llm.tokenizing import WordEncoder, broadcast_tokenizer

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000aZé7.<'語🙂",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


def assert_same_ids(encoder, tokenizer, texts):
    # Slice the Arrow array to verify that the encoder respects a non-zero offset.
    text_array = pa.array(["skipped", *texts], pa.string()).slice(1)
    token_ids, offsets = encoder.encode(text_array)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected
    assert encoder.count(text_array).tolist() == list(map(len, expected))
    assert encoder.measure(text_array).chars.sum() == sum(map(len, texts))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_splitting_into_words_preserves_token_ids(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS[1:], *",。のカ"]), min_size=1, max_size=9).map(
        "".join
    )
)
def test_splitting_long_runs_into_clauses_preserves_token_ids(
    encoder, tokenizer, segment
):
    assert_same_ids(encoder, tokenizer, [segment * 300, f"a b{segment * 300} c"])


def test_token_ids_match_reference_for_corpus_and_long_words(
    encoder, tokenizer, small_dir
):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    texts += ["x " + "ab" * 100_000, "x y" + " " * 100_000 + "z"]
    assert_same_ids(encoder, tokenizer, texts)


def test_rejects_tokenizer_that_normalizes_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
