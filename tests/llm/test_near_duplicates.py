"""Tests for SetSketch, and near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from salesmart.llm import near_duplicates
from salesmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from salesmart.llm.queries import near_duplicate_groups
from salesmart.llm.setsketch import JointEstimate, merge_sketches, build_sketches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    replace_words,
    sample_rows,
)
from tests.support import assert_same_rows, rows_of, sample_data_dir


def groups_by_brute_force(texts: dict[int, str | None], size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + size]) for start in starts}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in texts
    ]


def sketch_of(elements: np.ndarray) -> np.ndarray:
    return build_sketches(elements, np.array([0, len(elements)]))[0]


def random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_sketches_are_mergeable_and_independent_within_batch():
    elements = random_hashes(3000, seed=1)
    sketches = build_sketches(elements, np.array([0, 1, 1, 400, 3000]))
    assert not sketches[1].any()
    assert np.array_equal(sketches[2], sketch_of(elements[1:400]))
    assert np.array_equal(
        merge_sketches(merge_sketches(sketches[0], sketches[2]), sketches[3]),
        sketch_of(elements),
    )


@pytest.mark.parametrize("union", [10, 100, 5000])
def test_joint_estimate_is_accurate_and_keeps_pairs_at_threshold(union):
    estimates, match_rates = [], []
    for seed in range(40):
        elements = random_hashes(union, seed)
        exclusive_count = union // 10
        sets = [elements[exclusive_count:], elements[: union // 2]]
        sketch = sketch_of(elements[:-exclusive_count])
        other_sketches = np.array([*map(sketch_of, sets)])
        estimate = JointEstimate(
            sketch, union - exclusive_count, other_sketches, np.array([*map(len, sets)])
        )
        assert estimate.may_reach(0.8).tolist() == [True, False]
        estimates.append(estimate.jaccard[0])
        match_rates.append(np.mean(sketch == other_sketches[0]))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.02)


def test_groups_match_brute_force_on_skewed_buckets_chains_and_edge_cases(spark):
    base = random_words(200, 1)
    passage = random_words(100, 2)
    long_words = random_words(60_000, 3)
    word_lists = [
        *(replace_words(base, *range(0, 20 * step, 10)) for step in range(8)),
        *(replace_words(base, position, mark="copy") for position in range(40)),
        # A shared passage hashes these into the same buckets, although few are near-duplicates.
        *(passage + random_words(8 + seed % 30, 100 + seed) for seed in range(90)),
        *(random_words(length, 4) for length in (104, 84)),
        *(random_words(length, 5) for length in (104, 83)),
        long_words,
        replace_words(long_words, 59_999),
    ]
    edge_cases = [*EDGE_CASE_TEXTS, "SAME\fagain", "É", "é", "a\xa0b", "a b"]
    texts = dict(
        enumerate(
            [*map(" ".join, word_lists), *edge_cases, *["one of many copies"] * 80], -5
        )
    )
    rows = [*texts.items(), (None, "x"), (3, texts[3]), (4, None)]

    groups_df = group_near_duplicates(documents(spark, rows), block_shingles=2_000)
    assert_same_rows(rows_of(groups_df), groups_by_brute_force(texts, size=5))


def test_sample_groups_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    groups_df = near_duplicate_groups(spark, sample_data_dir("sf0.001"))
    assert [dtype for _, dtype in groups_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(rows_of(groups_df), groups_by_brute_force(texts, size=4))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "a b")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(deduplicated_df.select("doc_id", "text")), [rows[0], *rows[3:]]
    )


@pytest.mark.parametrize(("own_words", "linked"), [(20, True), (21, False)])
def test_clusters_are_compared_only_if_similarity_can_reach_threshold(
    spark, monkeypatch, own_words, linked
):
    """With 20 cluster-specific words, the clusters' last documents have Jaccard similarity 0.8."""
    passage, texts = random_words(164, seed=40), []
    for cluster_seed in (41, 42):
        words = passage + random_words(own_words, seed=cluster_seed)
        texts += [[*words, f"signature{n}"] for n in range(59)] + [words]

    compared_counts = []
    find_links = near_duplicates._links

    def links_spy(members, *args):
        compared_counts.append(members.select("doc_id").distinct().count())
        return find_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    group_sizes_df = (
        group_near_duplicates(docs_df, block_shingles=4_000)
        .groupBy("component_id")
        .count()
    )
    assert dict(rows_of(group_sizes_df)) == ({0: 120} if linked else {0: 60, 60: 60})
    assert compared_counts[-1] == (2 if linked else 0)
