"""Tests for piecewise hashing: batch independence and similarity of edited and unrelated texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import nullif

from salesmart.llm.fingerprints import (
    compare_fingerprints,
    edit_distance,
    fingerprint,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, sample_rows
from tests.support import assert_same_rows, rows_of


def of(text: str | None) -> str:
    return compute_fingerprints(pa.array([text], pa.string()))[0].as_py()


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_recursive_reference(left, right):
    @cache
    def distance(i, j):
        if not i or not j:
            return i + j
        if left[i - 1] == right[j - 1]:
            return distance(i - 1, j - 1)
        return 1 + min(distance(i - 1, j), distance(i, j - 1))

    assert edit_distance(left, right) == distance(len(left), len(right))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(max_size=300) | st.text("ab", max_size=9).map(lambda t: t * 99))
)
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    assert compute_fingerprints(pa.array(texts, pa.string())).to_pylist() == list(
        map(of, texts)
    )


def test_similarity_is_robust_to_insertions_and_block_size_change():
    text = " ".join(random_words(760, seed=1))
    assert compare_fingerprints(of(text), of("Inserted. " + text)) > 0.9
    longer = text + " ".join(random_words(100, seed=2))
    assert (of(text)[:3], of(longer)[:4]) == ("96:", "192:")
    assert (
        compare_fingerprints(of(text), of(longer))
        == compare_fingerprints(of(longer), of(text))
        > 0.7
    )
    assert compare_fingerprints(of(text), of(text[:1000])) == 0


@pytest.mark.parametrize(
    ("line", "seed", "block_size"),
    [("{words}\n", 27, "96"), ("{words} {number}\n", 79, "192")],
    ids=["cycle", "numbered"],
)
def test_signature_covers_text_after_prefix_with_many_chunks(line, seed, block_size):
    words = " ".join(random_words(4, seed))
    prefix = "".join(line.format(words=words, number=number) for number in range(110))
    text, other = (
        prefix + " ".join(random_words(250, suffix_seed)) for suffix_seed in (1, 2)
    )
    assert (
        compare_fingerprints(of(text), of(other))
        < 0.8
        < compare_fingerprints(of(text), of("Inserted. " + text))
    )

    size, *signatures = of(text).split(":")
    assert size == block_size and max(map(len, signatures)) <= 128
    texts = ["short", text, None, other, words]
    assert compute_fingerprints(pa.array(texts)).to_pylist() == list(map(of, texts))


def test_edited_sample_documents_are_more_similar_than_unrelated_ones():
    texts = [row["text"] for row in sample_rows("documents") if len(row["text"]) > 40]
    edited_scores, unrelated_scores = [], []
    for text, other in zip(texts, texts[1:]):
        quarter = len(text) // 4
        edited_scores.append(
            compare_fingerprints(of(text), of(text[:-quarter] + other[:quarter]))
        )
        unrelated_scores.append(compare_fingerprints(of(text), of(other)))
    assert np.mean(np.greater(edited_scores, unrelated_scores)) > 0.97
    assert np.median(edited_scores) > 0.7 and np.median(unrelated_scores) == 0


def test_edge_case_rows_have_bounded_fingerprint_length(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 2_000_000,
        " ".join(random_words(9, seed=3)) * 9_000,
    ]
    assert of(None) == of("") == "3::" and max(len(of(text)) for text in texts) < 270

    hashed_df = documents(spark, ((None, text) for text in texts)).select(
        fingerprint().alias("own")
    )
    similarity_df = hashed_df.select(
        "own",
        fingerprint_similarity("own", "own"),
        fingerprint_similarity("own", nullif("own", "own")),
    )
    assert_same_rows(rows_of(similarity_df), [(of(text), 1.0, None) for text in texts])
    assert rows_of(documents(spark, []).select(fingerprint())) == []
