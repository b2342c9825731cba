import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    read_table_rows,
)
from tillstone.llm import jobs, language_id
from tillstone.llm.ngrams import count_ngrams, inverse_document_frequencies
from tillstone.llm.softmax import Ftrl, fit_temperature, softmax

LABELLED_DOCS = [
    (1, "the weather is nice and the children are playing outside", "en"),
    (1, "the weather is nice and the children are playing outside", "en"),
    (2, "das Wetter ist schön und die Kinder spielen draußen", "de"),
    (None, "погода хорошая и дети играют на улице", "ru"),
    (4, "this row has no label", None),
    (5, None, "fr"),
    (6, "12345", "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(make_documents_df(spark, LABELLED_DOCS, "lang string"))


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.99
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.02


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("de", "en", "ru")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 !"),
        (None, "дети играют"),
        (4, "DIE KINDER SPIELEN"),
    ]
    rows += [rows[-1], (5, "!" * 600_000 + " the children are playing")]
    predictions = language_id.identify_languages(
        make_documents_df(spark, rows), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "ru",
        "de",
        "de",
        "en",
    ]
    assert [row.score > 0 for row in predictions] == [False] * 3 + [True] * 4
    assert language_id.identify_languages(
        make_documents_from_texts(spark, []), model
    ).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = make_documents_from_texts(
        spark, ["the children are outside", "die Kinder spielen", None, "語"]
    )
    assert language_id.filter_by_language(docs, model, 0.6).collect() == docs.take(2)
    assert (
        language_id.filter_by_language(docs, model, 0.6, ["de"]).collect()
        == docs.collect()[1:2]
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language_id.fit(make_documents_df(spark, [], "lang string"))
    assert language_id.identify_languages(
        make_documents_from_texts(spark, ["text"]), empty_model
    ).collect() == [(0, "und", 0.0)]
    assert language_id.filter_by_language(
        make_documents_from_texts(spark, ["text"]), empty_model
    ).isEmpty()


def test_counts_ngrams_across_chunk_boundaries():
    for text in ("", "Ab", "abcdé" * 120_000):
        padded = f" {text.lower()} "
        expected_counts = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(count_ngrams(text)[1]) == sorted(expected_counts.values())


def test_document_frequencies_cover_every_row(spark):
    idf = inverse_document_frequencies(
        make_documents_from_texts(spark, ["a", "a", "b"]), 3
    )
    # Document frequency is 3 for the space, 2 for four n-grams and 1 for the other four.
    expected = 1 + np.log(4 / np.array([4] + [3] * 4 + [2] * 4))
    assert np.sort(idf[idf > 0]) == pytest.approx(expected)


def test_ftrl_step_applies_elastic_net():
    optimiser = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2, 2))
    optimiser.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), label=0)
    # The gradients are 0.5 and 0.05, which L1 soft-thresholding shrinks to 0.4 and 0.
    assert optimiser.weights(state) == pytest.approx(np.array([[0.2, -0.2], [0, 0]]))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
