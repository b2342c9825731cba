"""All keys and passwords in this file are synthetic test data."""

import random
import re
import string
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    read_table_rows,
)
from tillstone.llm import jobs, randomness
from tillstone.llm.secret_scan import BASE_KINDS, RULES, find_secrets, scan
from tillstone.llm.spans import apply_rules

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "TOKEN",
    "api_key",
    "\u017fecret",
    *"=:\"' é\n",
    "AKIA",
    "0123456",
    "abcdef",
    "XYZ",
]
KEY = "".join(random.Random(0).choices(string.ascii_letters + string.digits, k=32))


def reference_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, *match.span()) for kind, match in matches]


def random_token(rng, encoding, length):
    return "".join(rng.choices(list(encoding.value_of), k=length))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_rules_match_reference_implementation(text):
    assert apply_rules(RULES, pa.array([text])) == [reference_spans(text)]


def test_corpus_spans_match_reference(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    result_rows = jobs.secret_spans(spark, medium_dir).collect()
    assert len(result_rows) == len(texts) and any(row.n_assign for row in result_rows)
    for row in result_rows:
        base_spans = sorted(
            reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(BASE_KINDS)
        ] == serialized_spans
        assert ("random" in row.spans) == bool(
            re.search("(?i)[0-9a-f]{40}", texts[row.doc_id])
        )


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_random_string_scores_are_approximately_standard_normal(encoding):
    rng = random.Random(1)
    tokens = [random_token(rng, encoding, 40) for _ in range(2000)]
    scores = np.array(
        [randomness.run_randomness_tests(token, encoding) for token in tokens]
    )
    assert np.abs(scores[:, :3].mean(axis=0)).max() < 0.1
    assert np.abs(scores[:, :3].std(axis=0) - 1).max() < 0.1
    assert (scores[:, 3] ** 2).mean() == pytest.approx(
        len(encoding.shares) - 1, rel=0.1
    )


def test_each_randomness_test_detects_its_target_pattern():
    def score_token(token):
        return randomness.run_randomness_tests(token, randomness.infer_encoding(token))

    assert score_token("a1b1a2b1" * 5).uniformity > 4
    assert score_token("thequickbrownfoxjumps").class_balance > 4
    assert score_token("9274018365" * 2 + "dbfaec" * 3).runs < -4
    assert score_token("0123456789abcdef" + "fedcba9876543210").serial_correlation > 4


def test_benjamini_hochberg_separates_keys_from_identifiers(spark):
    rng = random.Random(2)
    words = "get user account manager factory request handler default table index order".split()
    identifiers = [
        "".join(word.title() for word in rng.sample(words, 5)) for _ in range(3000)
    ]
    keys = [
        random_token(
            rng, rng.choice(randomness.ENCODINGS), rng.choice([24, 32, 40, 64])
        )
        for _ in range(300)
    ]
    docs_df = make_documents_from_texts(
        spark, [f"use {token} here" for token in keys + identifiers]
    )
    flagged_df = find_secrets(docs_df).filter("array_contains(spans.kind, 'random')")
    flagged_ids = {row.doc_id for row in flagged_df.collect()}
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.9 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.05 * len(flagged_ids)

    length_buckets = defaultdict(list)
    for row in scan(docs_df).collect():
        for token in row.tokens:
            length_buckets[(token.end - token.start).bit_length()].append(
                (token.p_value, row.doc_id)
            )

    def select_discoveries(fdr):
        selected_ids = set()
        for bucket in map(sorted, length_buckets.values()):
            ranks = [
                rank
                for rank, (p, _) in enumerate(bucket, 1)
                if p <= fdr * rank / len(bucket)
            ]
            selected_ids.update(doc_id for _, doc_id in bucket[: max(ranks, default=0)])
        return selected_ids

    # The histogram rounds p-values up by at most an eighth.
    assert select_discoveries(0.044) <= flagged_ids <= select_discoveries(0.05)


def test_handles_edge_case_rows(spark):
    url = f"https://example.com/some/long/and/quite/ordinary/path/to/{KEY}"
    rows = [(1, None), (2, ""), (None, f"🙂 {KEY}"), *[(3, url)] * 2]
    rows.append((4, "z" * 1_000_000 + f" {KEY}"))
    assert sorted(find_secrets(make_documents_df(spark, rows)).collect(), key=str) == [
        (1, []),
        (2, []),
        *[(3, [("random", url.index(KEY), len(url))])] * 2,
        (4, [("random", 1_000_001, 1_000_033)]),
        (None, [("random", 2, 34)]),
    ]
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
