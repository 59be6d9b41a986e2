"""Tests for external suffix sorting and repeated-substring removal against brute force."""

import hashlib
import os
import random
from contextlib import closing
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.arrays import flatten
from salesmart.llm.queries import repeat_removals
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.spilling import PriorityQueue, SpillBuffer
from salesmart.llm.suffix_sorting import StringBatch, sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, sample_rows
from tests.support import assert_same_rows, rows_of, sample_data_dir


def removals_by_brute_force(
    texts: dict[int, str | None], window_size: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained)
        )
    return results


def collect_removals(df) -> list[tuple]:
    return sorted(
        (doc_id, size, [*map(tuple, spans)], retained)
        for doc_id, size, spans, retained in rows_of(df)
    )


def test_priority_queue_is_stable_and_bounds_block_size_when_spilling(tmp_path):
    records = np.zeros(20_000, [("key", "i8"), ("arrival", "i8")])
    records["key"] = np.random.default_rng(0).zipf(1.3, len(records)) % 100_000
    records["arrival"] = np.arange(len(records))
    with closing(SpillBuffer(str(tmp_path), 32_000)) as spill_buffer:
        queue = PriorityQueue(spill_buffer, (0, 100_000))
        blocks = []
        for batch in np.split(records, 200):
            queue.push(batch)
        assert os.listdir(tmp_path)
        while queue:
            blocks.append(queue.pop()[0])
    assert np.array_equal(np.concatenate(blocks), np.sort(records))
    assert max(map(len, blocks)) < 250
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize("memory_bytes", [40_000, 1 << 26])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"abc", b"etaoin ", bytes(range(255))], ids=len
)
def test_suffix_order_and_lcp_match_in_memory_sort(tmp_path, alphabet, memory_bytes):
    rng = random.Random(len(alphabet))

    def random_bytes(length_limit: int) -> bytes:
        return bytes(rng.choices(alphabet, k=rng.randrange(length_limit)))

    strings = [
        random_bytes(12) * rng.choice([1, 1, 6]) + random_bytes(40) for _ in range(150)
    ]
    strings += [text[: rng.randrange(20)] for text in strings[:50]]
    batches = (
        StringBatch(
            *flatten(pa.array(strings[n : n + 10])),
            n + np.arange(10),
            np.zeros(10, int),
        )
        for n in range(0, len(strings), 10)
    )
    with closing(SpillBuffer(str(tmp_path), memory_bytes)) as spill_buffer:
        actual = np.vstack(
            [
                np.column_stack(block)
                for block in sort_suffixes(batches, 20, spill_buffer)
            ]
        )

    suffixes = [
        (text[n:], string_id, n)
        for string_id, text in enumerate(strings)
        for n in range(len(text))
    ]
    expected, previous_suffix = [], b""
    for suffix, string_id, start in sorted(suffixes, reverse=True):
        expected.append(
            [
                string_id,
                start,
                len(os.path.commonprefix([previous_suffix, suffix[:20]])),
            ]
        )
        previous_suffix = suffix
    assert actual.tolist() == expected
    assert spill_buffer.spilled_bytes > 10 * memory_bytes or memory_bytes == 1 << 26


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_anchor_pieces": 5, "sort_memory_bytes": 300_000}],
    ids=["roomy", "tight"],
)
def test_removals_match_brute_force_on_edge_case_rows(spark, limits):
    passage = " ".join(random_words(40, 1))
    long_text = " ".join(random_words(160_000, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{n} {passage[n % 7 : 150 + n]} {n}é" for n in range(60)),
        *[passage] * 40,
        *(f"<{long_text[1000:][:length]}>" for length in (99, 100)),
        long_text[5000:5060],
        long_text[5060:5120],
        long_text + long_text[7:400],
        "a" * 100,
        "a" * 1000,
        "äb" * 400,
        "itself " * 16,
    ]
    texts = dict(enumerate(texts, -3))
    docs_df = documents(
        spark, [(None, passage), (70, texts[70]), (71, None), *texts.items()][::-1]
    )
    assert collect_removals(
        remove_repeats(docs_df, **limits)
    ) == removals_by_brute_force(texts, 100)


def test_short_windows_on_binary_alphabet_match_brute_force(spark):
    rng = random.Random(3)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(150))) for n in range(120)}
    result_df = remove_repeats(documents(spark, texts.items()), min_bytes=15)
    assert collect_removals(result_df) == removals_by_brute_force(texts, 15)


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "short"}], ids=["no rows", "no windows"]
)
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    result_df = remove_repeats(documents(spark, texts.items()))
    assert collect_removals(result_df) == removals_by_brute_force(texts, 100)


def test_sample_removals_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in removals_by_brute_force(texts, 100)
    ]
    assert_same_rows(
        rows_of(repeat_removals(spark, sample_data_dir("sf0.001"))), expected
    )
