"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import pytest
import regex

from salesmart.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from salesmart.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    replace_words,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, final_plan, rows_of, sample_data_dir

BENCHMARK_WORDS = random_words(13, seed=1)


def make_benchmark(spark, *rows):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
    assert [SpacedSeeds().tolerance(word_count) for word_count in (6, 7, 12, 13)] == [
        -1,
        0,
        1,
        2,
    ]


def test_overlap_tolerates_any_two_substitutions_but_not_three(spark):
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        " ".join(["intro", *replace_words(BENCHMARK_WORDS, *positions)])
        for positions in edits
    )
    benchmark_df = make_benchmark(spark, (9, " ".join(BENCHMARK_WORDS)))
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    actual = rows_of(overlaps_df.select("doc_id", "item_id", "matched_words"))
    assert_same_rows(
        actual,
        [
            (n, 9, 13 - len(positions))
            for n, positions in enumerate(edits)
            if len(positions) < 3
        ],
    )
    assert not regex.search("Python|Pandas|Arrow", final_plan(overlaps_df))


def test_overlaps_match_brute_force_without_broadcast(spark, as_if_large):
    rng = random.Random(5)
    docs, items = (
        [rng.choices("ab", k=length) for _ in range(12)] for length in (60, 20)
    )
    expected = {
        (doc_id, item_id, doc_start - item_start)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for doc_start in range(len(doc) - 12)
        for item_start in range(len(item) - 12)
        if sum(
            a != b for a, b in zip(doc[doc_start : doc_start + 13], item[item_start:])
        )
        <= 2
    }
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        make_benchmark(spark, *enumerate(map(" ".join, items))),
        max_broadcast_rows=0,
    )
    assert len(expected) > 100
    assert_same_rows(
        rows_of(overlaps_df.select("doc_id", "item_id")), [hit[:2] for hit in expected]
    )


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    short_text = " ".join(random_words(8, seed=2))
    uppercase_leak = (
        " ".join(random_words(100_000, seed=3))
        + "\n"
        + "!! ".join(BENCHMARK_WORDS).upper()
    )
    contaminated = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, uppercase_leak),
        (3, f"({short_text})"),
    ]
    clean = [
        (1, "same id"),
        (None, "no id"),
        (4, short_text[8:]),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = make_benchmark(
        spark,
        (1, leaked_text),
        (1, leaked_text),
        (None, short_text),
        (2, None),
        (3, "same again"),
    )

    expected = [
        (doc_id, True, 1, 8 if doc_id == 3 else 13) for doc_id, _ in contaminated
    ]
    expected += [(doc_id, False, 0, 0) for doc_id, _ in clean]
    assert_same_rows(rows_of(flag_contaminated(docs_df, benchmark_df)), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(rows_of(clean_df.select("doc_id", "text")), clean)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows_of(
            flag_contaminated(
                documents(spark, []), make_benchmark(spark, (1, "a " * 20))
            )
        )
        == []
    )
    unflagged_df = flag_contaminated(
        documents(spark, [(1, "a " * 20)]), make_benchmark(spark)
    )
    assert rows_of(unflagged_df) == [(1, False, 0, 0)]


def test_flags_sample_documents_containing_a_benchmark_item(spark):
    def normalize_text(row):
        return " ".join(regex.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in sample_rows("benchmark")]
    docs = {row["doc_id"]: normalize_text(row) for row in sample_rows("documents")}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    flagged_df = benchmark_contamination(spark, sample_data_dir("sf0.001"))
    assert dict(rows_of(flagged_df.select("doc_id", "contaminated"))) == expected
    assert any(expected.values())
