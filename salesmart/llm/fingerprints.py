"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only moves nearby
boundaries. Each chunk contributes one signature character. The fingerprint format is
``block size:signature:signature at twice the block size``, where the block size is the mean
chunk length. It is derived from the text length and doubled until both signatures fit.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from salesmart.functions.columns import ColumnOrName
from salesmart.llm.arrays import (
    sliding_uint64,
    flatten,
    hash_spans,
    mix64,
    owners,
    concat_ranges,
    unflatten,
)
from salesmart.llm.frames import iter_slices, sanitize_text

_ROLLING_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_SIGNATURE_LENGTH = 64
_MAX_SIGNATURE_LENGTH = 128
_MAX_CHUNK_BLOCKS = 4
_MAX_REPEAT_LENGTH = 3
_MAX_CYCLE_LENGTH = 8
_MIN_COMMON_SUBSTRING_LENGTH = 4
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Compute a fingerprint from the UTF-8 bytes of the full text.

    Identical texts have identical fingerprints, and null or empty text yields ``3::``. Each
    signature covers the full text in at most 128 characters, regardless of text length.
    """

    # Spark can run multiple scalar UDFs in one Python worker, which is not true of iterator UDFs.
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_fingerprints(texts[rows]) for rows in iter_slices(texts, 1 << 18)]
        )

    return arrow_udf(fingerprint_batch, "string")(sanitize_text(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score similarity from 0 to 1 with :func:`compare_fingerprints`; null if either is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
            pa.float64(),
        )

    return arrow_udf(compare_batch, "double")(left, right)


def compute_fingerprints(texts: pa.Array, extra_doublings: int = 0) -> pa.Array:
    """Fingerprint each text, retrying with twice the block size if a signature is too long."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    doublings = np.ceil(
        np.log2(np.maximum(lengths / (_MIN_BLOCK_SIZE * _TARGET_SIGNATURE_LENGTH), 1))
    )
    block_sizes = np.uint64(_MIN_BLOCK_SIZE << extra_doublings) << doublings.astype(
        np.uint64
    )

    hashes = _rolling_hashes(data, offsets)
    thresholds = np.repeat(np.iinfo(np.uint64).max // block_sizes, lengths)
    fine_triggers = np.flatnonzero(hashes < thresholds)
    coarse_triggers = fine_triggers[
        hashes[fine_triggers] < thresholds[fine_triggers] // 2
    ]
    signatures = [
        _build_signatures(
            data,
            offsets,
            _find_chunk_boundaries(offsets, triggers + 1, factor * block_sizes),
        )
        for factor, triggers in ((1, fine_triggers), (2, coarse_triggers))
    ]
    digests = pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), *signatures, ":"
    )
    too_long = pc.greater(
        pc.max_element_wise(*map(pc.binary_length, signatures)), _MAX_SIGNATURE_LENGTH
    )
    if not too_long.true_count:
        return digests
    coarser_digests = compute_fingerprints(texts.filter(too_long), extra_doublings + 1)
    return pc.replace_with_mask(digests, too_long, coarser_digests)


def compare_fingerprints(left: str, right: str) -> float:
    """Return one minus the normalized edit distance between two fingerprints' signatures.

    Only signatures with the same block size are compared, and the highest score is returned.
    Identical fingerprints score 1. The score is 0 if the block sizes differ more than twofold, or
    if the signatures lack a long enough common substring and so only match by chance.
    """
    if left == right:
        return 1.0
    left_signatures = _parse_fingerprint(left)
    right_signatures = _parse_fingerprint(right)
    common_sizes = left_signatures.keys() & right_signatures.keys()
    return max(
        (
            _similarity(left_signatures[size], right_signatures[size])
            for size in common_sizes
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using Hyyrö's bit-parallel algorithm."""
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. Windows never extend into the previous text."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = sliding_uint64(padded)[: len(data)] >> 8 * (8 - _ROLLING_WINDOW_BYTES)
    for n_bytes in range(1, _ROLLING_WINDOW_BYTES):
        windows[offsets[:-1][np.diff(offsets) >= n_bytes] + n_bytes - 1] >>= 8 * (
            _ROLLING_WINDOW_BYTES - n_bytes
        )
    return mix64(windows + 1)


def _find_chunk_boundaries(
    offsets: np.ndarray, cut_points: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return hash-triggered boundaries, plus fixed ones that cap chunk size in repetitive text."""
    bounds = np.union1d(cut_points, offsets)
    max_lengths = (
        _MAX_CHUNK_BLOCKS
        * block_sizes.view(np.int64)[owners(np.searchsorted(bounds, offsets))]
    )
    n_chunks = -(-np.diff(bounds) // max_lengths)
    starts = np.repeat(bounds[:-1], n_chunks) + concat_ranges(0, n_chunks) * np.repeat(
        max_lengths, n_chunks
    )
    return np.append(starts, bounds[-1])


def _build_signatures(
    data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Emit one character per chunk, collapsing excess repeats of a chunk or of a short cycle."""
    hashes = hash_spans(data, bounds[:-1], bounds[1:])
    chunk_offsets = np.searchsorted(bounds, offsets)
    chunk_indices = np.arange(len(hashes))
    index_in_text = chunk_indices - chunk_offsets[owners(chunk_offsets)]

    emit_mask = np.ones(len(hashes), bool)
    for period in range(1, _MAX_CYCLE_LENGTH + 1):
        differs = index_in_text < period
        differs[period:] |= hashes[period:] != hashes[:-period]
        run_lengths = chunk_indices - np.maximum.accumulate(chunk_indices * differs)
        emit_mask &= run_lengths <= (_MAX_REPEAT_LENGTH - 1) * period
    emit_indices = np.flatnonzero(emit_mask)

    chars = np.frombuffer(_BASE64.encode(), np.uint8)[
        np.add.reduceat(hashes, emit_indices) >> 58
    ]
    return unflatten(chars, np.searchsorted(emit_indices, chunk_offsets)).cast(
        pa.string()
    )


def _parse_fingerprint(digest: str) -> dict[int, str]:
    block_size, fine, coarse = digest.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _similarity(left: str, right: str) -> float:
    min_match = max(
        1, min(_MIN_COMMON_SUBSTRING_LENGTH, max(len(left), len(right)) // 3)
    )
    if not any(
        left[start : start + min_match] in right
        for start in range(len(left) - min_match + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
