"""Tests for the pairwise quality ranker on known preferences and held-out labels."""

import numpy as np
import pytest

from salesmart.llm.quality import fit_ranker, score_quality
from salesmart.llm.queries import held_out, quality_scores, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, sample_data_dir


def make_labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id long, quality int"))


def test_ranker_recovers_feature_effects_from_noisy_preferences():
    rng = np.random.default_rng(1)
    left, right = rng.random((2, 20_000, 2))
    left_wins = rng.random(20_000) < 1 / (1 + np.exp(-4 * (left - right)[:, 0]))
    preferred, rejected = (
        np.where(mask[:, None], left, right) for mask in (left_wins, ~left_wins)
    )
    (knots, informative_curve), (_, irrelevant_curve) = fit_ranker(
        preferred, rejected
    ).curves
    assert informative_curve == pytest.approx(4 * knots, abs=0.25)
    assert irrelevant_curve == pytest.approx(0, abs=0.25)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    scored_rows = rows_of(quality_scores(spark, data_dir))
    true_labels = {
        row["doc_id"]: row["quality"] for row in sample_rows("labels", "sf0.01")
    }
    for label in (0, 1):
        predictions = [
            pred
            for doc_id, is_held_out, _, pred in scored_rows
            if is_held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    assert all(
        0 <= score <= 1 and pred == (score >= 0.7) for _, _, score, pred in scored_rows
    )

    read_table(spark, data_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    read_table(spark, data_dir, "labels").where(~held_out()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(rows_of(quality_scores(spark, str(tmp_path))), scored_rows)


def test_threshold_is_requested_quantile_of_all_documents(spark):
    tables = (
        read_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(*tables, drop_share=0.4, max_examples=60)
    assert scored_df.where("predicted = 0").count() == pytest.approx(400, abs=5)


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    good = [(n, " ".join(random_words(50 + n, n)) + ".") for n in range(10)]
    bad = [(n, "BUY!! " * n) for n in range(10, 20)]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000], 20),
        good[0],
        (None, good[0][1]),
    ]
    labels = [(n, int(n < 10)) for n in range(20)] * 2 + [
        (1, 0),
        (2, None),
        (None, 1),
        (99, 0),
    ]
    scored_rows = score_quality(
        documents(spark, good + bad + edge_cases), make_labels(spark, labels)
    ).collect()

    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 31 and all(0 <= value <= 1 for value in scores.values())
    assert (
        min(scores[doc_id] for doc_id, _ in good)
        > 0.7
        > max(scores[doc_id] for doc_id, _ in bad)
    )
    assert (
        scores[None] == scores[0]
        and scores[20] == scores[21]
        and scores[26] == scores[27]
    )


def test_all_documents_tie_without_preference_pairs(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    single_class_df = make_labels(spark, [(1, 0)])
    assert_same_rows(
        rows_of(score_quality(docs_df, single_class_df)),
        [(1, 0.0, 0.7, 1), (2, 0.0, 0.7, 1)],
    )
    assert rows_of(score_quality(documents(spark, []), make_labels(spark, []))) == []
