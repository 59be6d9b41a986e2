"""Deduplicate substrings across a corpus using a sharded suffix sort.

In suffix order, all occurrences of a substring are adjacent and share a long common prefix. A
single task cannot sort the whole corpus, so texts are first split into pieces that can be sharded
while keeping all occurrences of a substring together:

1. A *window* is a substring of the minimum repeat length, and its *anchor* is its minimizer: the
   short substring with the smallest hash. Equal windows have equal anchors. A *piece* is a run of
   consecutive windows that share an anchor.
2. Pieces are shuffled by anchor as hashes, without their text. A piece with a unique anchor has no
   duplicates. Identical pieces are reduced to their first occurrence, so copies are never sorted.
3. Distinct pieces with the same anchor go to the same shard, whose suffixes are ordered by
   external-memory induced sorting (:mod:`salesmart.llm.suffix_sorting`).

The result is exact unless two different pieces collide on both a 64-bit anchor and a 64-bit hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from salesmart.llm.arrays import (
    changes,
    sliding_uint64,
    flatten,
    hash_spans,
    concat_arrays,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    unflatten,
)
from salesmart.llm.frames import (
    SLICE_BYTES,
    iter_slices,
    checkpoint_frame,
    deduplicate_texts_by_id,
)
from salesmart.llm.spilling import SpillBuffer
from salesmart.llm.suffix_sorting import StringBatch, sort_suffixes
from salesmart.operators.frames import union_by_name
from salesmart.operators.groups import split_by_group_size
from salesmart.sources.files import qualify_path
from salesmart.sources.scratch import shared_folder

_PIECE_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i2"),
    ]
    + [("is_copy", "?"), ("is_contested", "?")]
)
_TEXT_BYTES_PER_BUCKET = 8 << 20
_PIECES_PER_BATCH = 500_000
# Sorting needs about 130 bytes per input byte, so by default only much larger shards spill.
_SHARD_BYTES = 768 << 10
_HASH_BATCH_BYTES = 1 << 18


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    max_anchor_pieces: int = 20_000,
    sort_memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per document.

    A UTF-8 byte is removed if it is part of a ``min_bytes`` substring that also starts earlier: in
    a document with a smaller id, or at a lower offset in the same one. Substrings never cross
    documents and are matched against the original input. Spans are byte offsets, ``start`` and
    exclusive ``end``, and may split a multi-byte character.

    Each shard's sort keeps ``sort_memory_bytes`` in memory and spills the rest to the shared
    checkpoint directory. A skewed anchor with more than ``max_anchor_pieces`` distinct pieces would
    overload its shard, so its windows are distributed across all tasks and aggregated individually.
    Neither setting affects the result.

    Null text is treated as empty. Rows with a null id are dropped, and rows with the same id are
    deduplicated by keeping the maximum text.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("A repeat must be at least 8 and at most 10,000 bytes long.")
    texts = deduplicate_texts_by_id(docs)
    candidates = checkpoint_frame(_find_candidate_pieces(texts, min_bytes))
    pieces = checkpoint_frame(
        _deduplicate_pieces(texts, candidates.where("anchor IS NOT NULL"), min_bytes)
    )
    unskewed, skewed = split_by_group_size(pieces, ["anchor"], max_anchor_pieces)

    # Each candidate window gets a +1 vote for removal, which a -1 cancels for first occurrences.
    votes = [
        (candidates, 1),
        (unskewed, -1),
        (_find_repeated_runs(unskewed, min_bytes, sort_memory_bytes), 1),
    ]
    if skewed is not None:
        votes.append((_deduplicate_windows(skewed, min_bytes), -1))
    votes_by_doc = union_by_name(
        runs.withColumn("vote", lit(vote)) for runs, vote in votes
    ).groupBy("doc_id")
    marks = checkpoint_frame(
        votes_by_doc.agg(
            collect_list(struct("start", "windows", "vote")).alias("marks")
        )
    )
    return texts.join(marks, "doc_id", "left").mapInArrow(
        partial(_map_slices, partial(_remove_duplicate_spans, min_bytes)),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_candidate_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Return duplicate pieces (null ``anchor``) and pieces to suffix-sort (non-null ``anchor``)."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        _get_shuffle_partitions(texts), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    )

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_arrays(
            chunk for batch in batches for chunk in _split_by_anchor(window, batch)
        ):
            # Route one representative per anchor by key. The rest are resolved and can go anywhere.
            pieces = _flag_pieces(pieces)
            position_keys = mix64(pieces["doc_id"].view(np.uint64)) + pieces[
                "start"
            ].astype(np.uint64)
            partition_keys = np.where(
                changes(pieces["anchor"]), pieces["anchor"], position_keys
            )
            buckets = (mix64(partition_keys) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(changes(buckets[order]))
            byte_offsets = np.append(bucket_starts, len(order)) * _PIECE_DTYPE.itemsize
            packed = unflatten(pieces.take(order).view(np.uint8), byte_offsets).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {"bucket": buckets[order[bucket_starts]].astype(int), "pieces": packed}
            )

    def select_candidates(bucket: pa.Table) -> pa.Table:
        pieces = _flag_pieces(
            flatten(bucket["pieces"].combine_chunks())[0].view(_PIECE_DTYPE)
        )
        pieces = pieces.compress(pieces["is_copy"] | pieces["is_contested"])
        anchors = pa.array(
            pieces["anchor"].astype(np.int64), mask=pieces["is_copy"].copy()
        )
        positions = {name: pieces[name].copy() for name in ("doc_id", "start")}
        windows = pieces["windows"].astype(np.int32)
        return pa.table({**positions, "windows": windows, "anchor": anchors})

    buckets = texts.mapInArrow(partition_pieces, "bucket long, pieces binary").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(
        select_candidates, "doc_id long, start int, windows int, anchor long"
    )


def _deduplicate_pieces(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``bytes`` and first position of each distinct candidate piece."""

    def extract_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten(batch["text"])
        rows = batch["wanted"].value_parent_indices()
        spans = batch["wanted"].flatten()
        lengths = spans.field("windows").to_numpy() + window - 1
        starts = offsets[rows.to_numpy()] + spans.field("start").to_numpy()
        content = unflatten(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).cast(pa.binary())
        pieces = pa.RecordBatch.from_struct_array(spans).append_column("bytes", content)
        return pieces.append_column("doc_id", batch["doc_id"].take(rows))

    spans = collect_list(struct("anchor", "start", "windows")).alias("wanted")
    extracted = texts.join(
        candidates.groupBy("doc_id").agg(spans), "doc_id"
    ).mapInArrow(
        partial(_map_slices, extract_pieces),
        "anchor long, start int, windows int, bytes binary, doc_id long",
    )
    return _get_first_occurrences(extracted, "anchor", "windows", "bytes")


def _deduplicate_windows(pieces: DataFrame, window: int) -> DataFrame:
    """Return the first occurrence of each distinct window in the pieces."""
    shift = col("shift")
    exploded = pieces.withColumn("shift", explode(sequence(lit(0), col("windows") - 1)))
    window_columns = {
        "bytes": substring("bytes", shift + 1, window),
        "start": col("start") + shift,
    }
    return _get_first_occurrences(
        exploded.withColumns(window_columns), "bytes"
    ).withColumn("windows", lit(1))


def _get_first_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    first_position = F.min(struct("doc_id", "start")).alias("first")
    return occurrences.groupBy(*keys).agg(first_position).select(*keys, "first.*")


def _find_repeated_runs(pieces: DataFrame, window: int, memory_bytes: int) -> DataFrame:
    """Find runs of windows that also occur at an earlier position in the pieces."""
    spark = pieces.sparkSession
    spill_dir = qualify_path(spark, shared_folder(spark))
    total_bytes = pieces.agg(F.sum(col("windows") + window)).first()[0] or 1
    n_shards = math.ceil(total_bytes / _SHARD_BYTES)

    def to_string_batch(batch: pa.RecordBatch) -> StringBatch:
        positions = (batch[name].to_numpy() for name in ("doc_id", "start"))
        return StringBatch(*flatten(batch["bytes"]), *positions)

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(SpillBuffer(spill_dir, memory_bytes)) as spill_buffer:
            blocks = _map_slices(
                to_string_batch, batches, max(1, memory_bytes // (16 * window)), "bytes"
            )
            for positions in _rebatch_arrays(
                _find_duplicate_positions(
                    sort_suffixes(blocks, window, spill_buffer), window
                )
            ):
                yield _positions_to_runs(positions)

    # Repartition explicitly: sorting costs far more per byte than AQE assumes when coalescing.
    sharded = pieces.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    shards = sharded.repartition(
        min(n_shards, _get_shuffle_partitions(pieces)), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(sort_shard, "doc_id long, start int, windows int")


def _find_duplicate_positions(
    suffixes: Iterable[tuple[np.ndarray, ...]], window: int
) -> Iterator[np.ndarray]:
    """Yield (doc_id, start) rows for all but the earliest suffix in each run sharing a window."""
    earliest = np.empty((0, 2), np.int64)
    for doc_ids, starts, lcp in suffixes:
        # The last run may continue in the next block, so carry over its earliest position.
        is_run_start = np.append(np.ones(len(earliest), bool), lcp < window)
        may_repeat = ~(is_run_start & np.append(is_run_start[1:], False))
        positions = np.vstack([earliest, np.column_stack([doc_ids, starts])])[
            may_repeat
        ]
        run_ids = np.cumsum(is_run_start)[may_repeat]
        positions = positions[np.lexsort((positions[:, 1], positions[:, 0], run_ids))]
        is_earliest = changes(run_ids)
        earliest = positions[is_earliest][-1:]
        yield positions[~is_earliest]


def _positions_to_runs(positions: np.ndarray) -> pa.RecordBatch:
    doc_ids, starts = positions[np.lexsort((positions[:, 1], positions[:, 0]))].T
    run_starts = np.flatnonzero(
        changes(doc_ids) | changes(starts - np.arange(len(starts)))
    )
    spans = {
        "start": starts[run_starts],
        "windows": np.diff(run_starts, append=len(starts)),
    }
    int32_spans = {name: values.astype(np.int32) for name, values in spans.items()}
    return pa.record_batch({"doc_id": doc_ids[run_starts], **int32_spans})


def _split_by_anchor(window: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Split each text's windows into runs that share the same anchor substring.

    Equal windows have their anchor at the same offset, so a piece never contains duplicate windows.
    """
    text_bytes, text_offsets = flatten(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    for chunk_start in range(0, len(text_bytes) - window + 1, _HASH_BATCH_BYTES):
        data = text_bytes[chunk_start : chunk_start + _HASH_BATCH_BYTES + window - 1]
        hashes, anchor_positions = _compute_minimizers(data, window)
        offsets = text_offsets - chunk_start
        ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.append(changes(anchor_positions), True)
        is_boundary[np.append(offsets, ends).clip(0, len(anchor_positions))] = True

        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_within_doc = bounds[:-1] < ends[rows]
        starts, counts, rows = (
            x[is_within_doc] for x in (bounds[:-1], np.diff(bounds), rows)
        )

        pieces = np.zeros(len(starts), _PIECE_DTYPE)
        pieces["anchor"], pieces["windows"] = hashes[anchor_positions[starts]], counts
        pieces["hash"] = hash_spans(data, starts, starts + counts + window - 1)
        pieces["doc_id"], pieces["start"] = doc_ids[rows], starts - offsets[rows]
        yield pieces


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all half-window substring hashes and the index of each window's leftmost minimum."""
    hashes = mix64(sliding_uint64(data) + 1)
    length = 8
    while (step := min(length, window // 2 - length)) > 0:
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + length) + hashes[step:]
        length += step
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    while step := min(n_compared, window - length + 1 - n_compared):
        minima = np.minimum(minima[:-step], minima[step:])
        n_compared += step
    return hashes, minima[: len(data) - window + 1].astype(np.uint32)


def _flag_pieces(pieces: np.ndarray) -> np.ndarray:
    """Group pieces by anchor, flagging duplicates and anchors with multiple distinct pieces.

    Adding pieces never invalidates a flag, so this can run both before and after a shuffle.
    """
    order = np.argsort(pieces["anchor"].copy())
    is_first = changes(pieces["anchor"][order])
    has_shared_anchor = ~(is_first & np.roll(is_first, -1))

    shared = pieces.take(order[has_shared_anchor])
    group_ids = np.cumsum(is_first[has_shared_anchor])
    shared = shared.take(
        np.lexsort((shared["start"], shared["doc_id"], shared["hash"], group_ids))
    )
    is_group_start = changes(group_ids)
    is_new_hash = changes(shared["hash"])
    shared["is_copy"] |= ~is_group_start & ~is_new_hash
    has_conflict = ~is_group_start & is_new_hash | shared["is_contested"]
    shared["is_contested"] = np.bincount(group_ids, has_conflict)[group_ids] > 0
    return concat_arrays([pieces.take(order[~has_shared_anchor]), shared])


def _remove_duplicate_spans(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the bytes covered by each window with a positive vote total."""
    data, offsets = flatten(batch["text"])
    rows = batch["marks"].value_parent_indices().to_numpy()
    marks = batch["marks"].flatten()
    starts, counts, votes = (field.to_numpy() for field in marks.flatten())

    def build_coverage_mask(
        span_starts: np.ndarray, span_ends: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        endpoints = np.append(span_starts, span_ends)
        order = np.argsort(endpoints)
        running_totals = lengths_to_offsets(np.append(weights, -weights)[order])
        return np.repeat(
            running_totals > 0, np.diff(endpoints[order], prepend=0, append=len(data))
        )

    starts = offsets[rows] + starts
    run_starts, run_ends = find_runs(
        build_coverage_mask(starts, starts + counts, votes), offsets
    )
    is_removed = build_coverage_mask(
        run_starts, run_ends + window - 1, np.ones_like(run_starts)
    )
    run_starts, run_ends = find_runs(is_removed, offsets)

    span_offsets = np.searchsorted(run_starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [run_starts - doc_starts, run_ends - doc_starts], ["start", "end"]
    )
    retained_bytes = unflatten(
        data[~is_removed],
        offsets - lengths_to_offsets(run_ends - run_starts)[span_offsets],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": retained_bytes.cast(pa.binary()),
        }
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _map_slices(
    function: Callable,
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator:
    """Apply a function to size-limited slices of record batches."""
    return (
        function(batch[rows])
        for batch in batches
        for rows in iter_slices(batch[column], max_bytes)
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into non-empty batches of bounded length."""
    buffer, n_buffered = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _PIECES_PER_BATCH:
            yield concat_arrays(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield concat_arrays(buffer)
