"""Tests for CRF forward-backward against brute force, and language ID on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from salesmart.llm.crf import forward_backward
from salesmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    with_language_spans,
)
from salesmart.llm.queries import document_languages, read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_rows, table
from tests.support import assert_same_rows, rows_of, sample_data_dir


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        read_table(spark, sample_data_dir("sf0.01")).where("doc_id >= 100")
    )


@pytest.fixture(scope="module")
def phrases():
    """Return a 40-word held-out passage for each language."""
    held_out_rows = (
        row
        for row in sample_rows("documents", "sf0.01")[:100]
        if len(row["text"]) > 1500
    )
    return {row["lang"]: " ".join(row["text"].split()[60:100]) for row in held_out_rows}


def test_marginals_and_transition_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 0, 1, 8, 8, 10, 16])
    scores = rng.normal(size=(16, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array([*product(range(3), repeat=end - start)])
        positions = np.arange(start, end)
        state_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[state_pairs].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), (weights / weights.sum())[:, None])
        np.add.at(transition_counts, state_pairs, (weights / weights.sum())[:, None])

    actual = forward_backward(scores, transitions, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_identifies_language_of_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in sample_rows("documents", "sf0.01")
    }
    predictions = document_languages(spark, sample_data_dir("sf0.01")).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_language_span_boundaries_are_accurate_to_a_few_words(spark, model, phrases):
    languages = ["fr", "en", "de", "es", "en"]
    docs_df = documents(
        spark, [(0, "..."), (1, " ".join(phrases[lang] for lang in languages))]
    )
    spans = dict(
        rows_of(with_language_spans(docs_df, model).select("doc_id", "lang_spans"))
    )
    assert spans[0] == [] and [span.lang for span in spans[1]] == languages
    expected_ends = np.cumsum([len(phrases[lang]) + 1 for lang in languages])
    assert [span.end for span in spans[1]] == pytest.approx(expected_ends, abs=25)
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_edge_case_rows_get_predictions_and_only_low_scores_are_dropped(
    spark, model, phrases
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, (phrases["de"] + " ") * 5000)]
    multilingual_rows = [
        (9, " ".join(phrases.values())),
        (10, f"{phrases['en']} {phrases['fr']}"),
    ]
    docs_df = documents(spark, rows + multilingual_rows)
    predictions_df = identify_language(docs_df, model).select(
        "doc_id", "lang_pred", "score"
    )
    actual = {row[0]: row[1:] for row in rows_of(predictions_df)}
    assert {doc_id for doc_id in actual if actual[doc_id] == ("und", 0.0)} == {
        0,
        1,
        2,
        4,
    }
    assert (
        actual[None][0] == "de"
        and actual[5][0] in model.languages
        and actual[6] == actual[7]
    )

    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and actual[9][1] < 0.4 < actual[10][1] < 0.6
    )
    assert_same_rows(
        rows_of(filtered_df.select("doc_id")),
        [(doc_id,) for doc_id in actual if actual[doc_id][1] >= 0.4],
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], ("und", 0.0)),
        ([(1, "words", None), (2, "123", "en"), (3, None, "en")], ("und", 0.0)),
        ([(None, "mots", "fr")] * 2, ("fr", 1.0)),
    ],
)
def test_fits_model_on_empty_or_minimal_training_data(spark, labelled, verdict):
    model = fit_language_model(
        table(spark, labelled, "doc_id long, text string, lang string")
    )
    docs_df = documents(spark, [(1, "text"), (2, "42")])
    assert (
        identify_language(docs_df, model).select("lang_pred", "score").first()
        == verdict
    )
    assert rows_of(filter_by_language_score(docs_df, model).select("doc_id")) == [(1,)]
    assert rows_of(identify_language(documents(spark, []), model)) == []
