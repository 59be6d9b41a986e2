"""Vectorized NumPy helpers for batches of texts stored in one contiguous byte array."""

import numpy as np
import pyarrow as pa


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets, treating nulls as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays as raw bytes to avoid copying structured records field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive offsets, returning 0 for empty segments."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal true runs in ``mask``, split at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII character range."""
    return data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` that depends only on those bytes."""
    lengths = ends - starts
    n_chunks = (lengths >> 3) + 1
    offsets = lengths_to_offsets(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + 8 * chunk_idx]
    # A span's last chunk holds its trailing 0 to 7 bytes, followed by a sentinel bit.
    last_idx = offsets[1:] - 1
    sentinel_bit = (1 << 8 * (lengths & 7)).view(np.uint64)
    chunks[last_idx] = chunks[last_idx] & sentinel_bit - 1 | sentinel_bit
    prefix_sums = np.cumsum(mix64(mix64(chunks) + chunk_idx.view(np.uint64)))
    return np.diff(prefix_sums[last_idx], prepend=np.uint64(0))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return word hashes and per-text offsets."""
    starts, ends = find_runs(~is_whitespace(data), offsets)
    lowercased = data + between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))
    return hash_spans(lowercased, starts, ends), np.searchsorted(starts, offsets)


def build_shingle_sets(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each text's sorted, distinct ``size``-word shingle hashes and their offsets.

    A text with fewer words yields one hash of all its words, and a text with no words yields none.
    """
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    padded_offsets = offsets + size * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        hashes = mix64(hashes + padded[shift : shift - size])
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    bounds = lengths_to_offsets(counts)

    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct_mask = changes(hashes)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, bounds)
    )
