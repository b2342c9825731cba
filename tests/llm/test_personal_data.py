"""All addresses and numbers in this file are synthetic test data."""

import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    read_table_rows,
)
from tillstone.llm import jobs
from tillstone.llm.personal_data import BASE_KINDS, RULES, find_personal_data
from tillstone.llm.spans import apply_rules

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.-+ (_é1",
    "a@b.c",
    "1.2.3.4",
    "255.",
    "256.",
    "0001",
    "5550123",
    "+1 ",
    CARD,
]


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        doubled = [2 * n - 9 * (n > 4) for n in extract_digits(value)[-2::-2]]
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(doubled + extract_digits(value)[::-2]) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_discovered_values(spark, texts, **options):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in find_personal_data(
            make_documents_from_texts(spark, texts), **options
        ).collect()
        for span in row.spans
        if span.kind not in BASE_KINDS
    }


@settings(max_examples=800, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=20).map("".join))
def test_rules_match_reference_implementation(text):
    assert apply_rules(RULES, pa.array([text])) == [reference_spans(text)]


def test_corpus_spans_match_reference(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    result_rows = jobs.personal_data_spans(spark, medium_dir).collect()
    assert len(result_rows) == len(texts) and any(row.n_email for row in result_rows)
    for row in result_rows:
        base_spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_bootstrapping_uses_discovered_values_as_seeds_for_next_iteration(spark):
    local_numbers = [f"020 7946 01{n:02d}" for n in range(20)]
    texts = [f"Please call me on +1 202 555 01{n:02d} tonight" for n in range(100)]
    texts += [f"Do call me on {number}." for number in local_numbers]
    texts += [f"Telefon: {number}" for number in local_numbers]
    texts += [
        "Telefon: 030/5550199",
        "We sold 1234567 units",
        "Please call me on Monday",
    ]
    first_pass_values = {("likely_phone", number) for number in local_numbers}
    assert collect_discovered_values(spark, texts, iterations=1) == first_pass_values
    assert collect_discovered_values(spark, texts) == first_pass_values | {
        ("likely_phone", "030/5550199")
    }


def test_bootstrapping_ignores_ambiguous_contexts_and_duplicates(spark):
    texts = [f"see the user{n}@example.com" for n in range(30)]
    texts += [f"see the 192.0.2.{n}" for n in range(30)]
    texts += ["write to ann@example.com"] * 500
    assert not collect_discovered_values(
        spark, [*texts, "see the model_3000", "write to room_101"]
    )


def test_handles_edge_case_rows(spark):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + " @ 1.2.3.4"
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 a@example.com"),
        *[(3, CARD)] * 2,
        (4, long_text),
    ]
    assert sorted(
        find_personal_data(make_documents_df(spark, rows)).collect(), key=str
    ) == [
        (1, []),
        (2, []),
        *[(3, [("card", 0, 19)])] * 2,
        (4, [("ip", len(long_text) - 7, len(long_text))]),
        (None, [("email", 2, 15)]),
    ]
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
