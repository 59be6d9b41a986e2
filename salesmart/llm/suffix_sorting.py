"""External-memory induced suffix sorting for large collections of short strings.

This follows Bingmann, Fischer and Osipov (2013). A suffix is *L-type* if the next suffix is
smaller and *S-type* otherwise. An S-type suffix that follows an L-type one is *LMS* (leftmost
S-type, called a "valley" in ``_BufferedText``). Once the LMS suffixes are sorted, an ascending pass
induces the order of the L-type suffixes and a descending pass that of the S-type ones. The LMS
suffixes are sorted by replacing the segments between them with lexicographic names (ranks) and
recursively sorting the suffixes of the reduced strings.

Each pass pops suffix tuples from a disk-backed priority queue and pushes their predecessors. A
tuple stores the symbols back to the previous LMS position, so the text is only read sequentially
and memory use does not grow with it. At the top recursion level, tuples also store the length of
the longest common prefix (LCP) with their neighbour, induced along with the order (Fischer, 2011).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmart.llm.arrays import (
    changes,
    concat_arrays,
    lengths_to_offsets,
    concat_ranges,
)
from salesmart.llm.spilling import PriorityQueue, SpillBuffer

_SENTINEL = 0
_ENTRY_DTYPE = np.dtype([("key", "i8"), ("value", "i8")])


class StringBatch(NamedTuple):
    """Strings of bytes below 255, each with an owner ID and a start offset within that owner."""

    data: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


def sort_suffixes(
    batches: Iterable[StringBatch], max_lcp: int, spill_buffer: SpillBuffer
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all suffixes in descending order, as blocks of (owner, position, LCP) arrays.

    The LCP is the number of leading bytes shared with the previous suffix, capped at ``max_lcp``.
    """
    text = _BufferedText(spill_buffer, map(_append_sentinels, batches), n_symbols=256)
    for tuples in _descending_suffixes(text, max_lcp):
        yield tuples["owner"], tuples["position"] + tuples["depth"], tuples["common"]


def _allocate_symbol_records(length: int, symbol_type: np.dtype) -> np.ndarray:
    return np.zeros(
        length, [("owner", "i8"), ("position", "i8"), ("symbol", symbol_type)]
    )


def _append_sentinels(strings: StringBatch) -> np.ndarray:
    lengths = np.diff(strings.offsets)
    records = _allocate_symbol_records(len(strings.data) + len(lengths), np.uint8)
    records["symbol"][concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = (
        strings.data + 1
    )
    records["owner"] = np.repeat(strings.owners, lengths + 1)
    records["position"] = concat_ranges(strings.starts, lengths + 1)
    return records


def _find_lms_segments(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each segment and the LMS position that ends it.

    A segment starts at the previous LMS position or the start of its string. Sentinels are LMS.
    """
    is_end = symbols == _SENTINEL
    run_ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True) | is_end)
    is_s_run = is_end[run_ends] | (
        symbols[run_ends] < symbols.take(run_ends + 1, mode="clip")
    )
    is_s_type = np.repeat(is_s_run, np.diff(run_ends, prepend=-1))
    lms_positions = np.flatnonzero(is_end | is_s_type & ~np.roll(is_s_type, 1))
    return np.append(0, (lms_positions + is_end[lms_positions])[:-1]), lms_positions


class _BufferedText:
    """Blocks of whole, sentinel-terminated strings in a spill buffer, with first-pass statistics."""

    def __init__(
        self, spill_buffer: SpillBuffer, blocks: Iterable[np.ndarray], n_symbols: int
    ) -> None:
        self.spool = spill_buffer
        self.n_symbols = n_symbols
        self.n_strings = 0
        self.chunks = []
        self.first_valleys = [0]
        width = 1
        for records in filter(len, blocks):
            starts, lms_positions = _find_lms_segments(records["symbol"])
            width = max(width, int((lms_positions - starts).max()) + 1)
            self.n_strings += np.count_nonzero(records["symbol"] == _SENTINEL)
            self.first_valleys.append(self.first_valleys[-1] + len(lms_positions))
            self.chunks.append(spill_buffer.put(records))
        self.n_valleys = self.first_valleys[-1]

        # A tuple represents the suffix at offset ``depth`` in a ``segment`` starting at
        # ``position``. ``run`` is the run length of its first symbol and ``common`` is its LCP.
        self.tuple_type = np.dtype(
            [(name, "i8") for name in ("key", "owner", "position")]
            + [(name, "i2") for name in ("depth", "common", "run")]
            + [("segment", np.min_scalar_type(n_symbols - 1), (width,))],
            align=True,
        )

    def valley_tuples(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's LMS suffix tuples and their positions within the block."""
        starts, lms_positions = _find_lms_segments(records["symbol"])
        tuples = np.zeros(len(lms_positions), self.tuple_type)
        tuples["owner"], tuples["position"] = (
            records["owner"][starts],
            records["position"][starts],
        )
        tuples["depth"] = lms_positions - starts
        width = tuples["segment"].shape[1]
        in_segment = np.arange(width, dtype=np.int16) <= tuples["depth"][:, None]
        tuples["segment"] = (
            _get_lookahead_symbols(records["symbol"], starts, width) * in_segment
        )
        return tuples, lms_positions

    def per_valley(self, entries: PriorityQueue) -> Iterator[np.ndarray]:
        """Yield, for each block, the queued value for each LMS index, defaulting to 0."""
        for start, end in zip(self.first_valleys, self.first_valleys[1:]):
            values = np.zeros(end - start, np.int64)
            for part in entries.pop_bucket(start):
                values[part["key"] - start] = part["value"]
            yield values


def _get_lookahead_symbols(
    symbols: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    return sliding_window_view(np.pad(symbols, (0, width)), width)[starts]


def _make_entries(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([keys, values]).view(_ENTRY_DTYPE).reshape(-1)


def _descending_suffixes(text: _BufferedText, max_lcp: int = 0) -> Iterator[np.ndarray]:
    """Return tuples for all non-empty suffixes, descending. Ties keep their strings' order."""
    ranks = PriorityQueue(text.spool, text.first_valleys)
    if text.n_valleys > text.n_strings:
        rank = text.n_valleys
        for tuples in _descending_suffixes(_build_reduced_text(text)):
            lms_indices = tuples["position"] + tuples["depth"]
            ranks.push(_make_entries(lms_indices, rank - np.arange(len(tuples))))
            rank -= len(tuples)
    return _induced_sort(text, _sort_lms_suffixes(text, ranks, max_lcp), max_lcp)


def _build_reduced_text(text: _BufferedText) -> _BufferedText:
    """Build a text with one symbol per LMS position: the rank of the segment starting there.

    Inducing from LMS suffixes in any order sorts exactly these segments. During this step, a
    tuple's ``position`` holds the LMS index of its segment's start, and ``owner`` holds the segment
    length, which distinguishes a sentinel from padding.
    """

    def iter_indexed_lms_tuples() -> Iterator[np.ndarray]:
        for chunk, offset in zip(text.chunks, text.first_valleys):
            records = text.spool.peek(chunk)
            tuples, lms_positions = text.valley_tuples(records)
            is_string_start = np.roll(records["symbol"][lms_positions] == _SENTINEL, 1)
            tuples["position"] = np.where(
                is_string_start, -1, offset + np.arange(len(tuples)) - 1
            )
            tuples["owner"] = tuples["depth"]
            yield tuples

    names = PriorityQueue(text.spool, text.first_valleys)
    n_names, prev_segment = 0, None
    for tuples in _induced_sort(text, iter_indexed_lms_tuples()):
        complete = tuples.compress((tuples["depth"] == 0) & (tuples["position"] >= 0))
        if len(complete):
            segments = np.column_stack(
                [complete["owner"].astype(np.uint16), complete["segment"]]
            )
            is_new = (segments != np.roll(segments, 1, axis=0)).any(axis=1)
            is_new[0] = not np.array_equal(segments[0], prev_segment)
            desc_ranks = n_names + np.cumsum(is_new)
            names.push(_make_entries(complete["position"], desc_ranks))
            n_names, prev_segment = int(desc_ranks[-1]), segments[-1]

    def iter_reduced_blocks() -> Iterator[np.ndarray]:
        for desc_ranks, offset in zip(text.per_valley(names), text.first_valleys):
            records = _allocate_symbol_records(
                len(desc_ranks), np.min_scalar_type(n_names)
            )
            records["symbol"] = np.where(
                desc_ranks, n_names + 1 - desc_ranks, _SENTINEL
            )
            records["position"] = offset + np.arange(len(records))
            yield records

    return _BufferedText(text.spool, iter_reduced_blocks(), n_names + 1)


def _sort_lms_suffixes(
    text: _BufferedText, ranks: PriorityQueue, max_lcp: int
) -> Iterator[np.ndarray]:
    """Yield LMS tuples in rank order, using lookahead symbols to compute LCPs and run lengths."""
    lookahead_type = text.tuple_type["segment"].base, (max_lcp + 1,)
    ranked_type = np.dtype(
        [("key", "i8"), ("tuple", text.tuple_type), ("ahead", *lookahead_type)]
    )
    queue = PriorityQueue(text.spool, (0, text.n_valleys + 1))
    for chunk, block_ranks in zip(text.chunks, text.per_valley(ranks), strict=True):
        records = text.spool.take(chunk)
        ranked = np.zeros(len(block_ranks), ranked_type)
        ranked["tuple"], lms_positions = text.valley_tuples(records)
        ranked["key"] = block_ranks
        ranked["ahead"][:, :-1] = _get_lookahead_symbols(
            records["symbol"], lms_positions, max_lcp
        )
        queue.push(ranked)

    last_lookahead = np.zeros(max_lcp + 1, lookahead_type[0])
    while queue:
        ranked, _ = queue.pop()
        tuples = ranked["tuple"].copy()
        lookahead = ranked["ahead"]
        prev_lookahead = np.vstack([last_lookahead, lookahead[:-1]])
        tuples["common"] = (
            (lookahead != prev_lookahead) | (lookahead == _SENTINEL)
        ).argmax(axis=1)
        tuples["run"] = (lookahead != lookahead[:, :1]).argmax(axis=1)
        last_lookahead = lookahead[-1]
        yield tuples


def _induced_sort(
    text: _BufferedText, lms_tuples: Iterable[np.ndarray], max_lcp: int = 0
) -> Iterator[np.ndarray]:
    """Induce the descending order of all suffix tuples from LMS tuples in ascending order."""
    ascending = _run_induction_pass(text, lms_tuples, 1, max_lcp)
    stack = [
        text.spool.put(tuples.compress(tuples["key"] & 1 == 0)) for tuples in ascending
    ]

    def iter_l_type_reversed() -> Iterator[np.ndarray]:
        lcp_with_next = 0
        for tuples in filter(len, map(text.spool.take, reversed(stack))):
            tuples = tuples.take(np.arange(len(tuples))[::-1])
            shifted = np.append(lcp_with_next, tuples["common"])
            tuples["common"], lcp_with_next = shifted[:-1], shifted[-1]
            yield tuples

    return _run_induction_pass(text, iter_l_type_reversed(), -1, max_lcp)


def _run_induction_pass(
    text: _BufferedText, seeds: Iterable[np.ndarray], direction: int, max_lcp: int
) -> Iterator[np.ndarray]:
    """Yield the seeds and all tuples they induce, ordered by ``symbol * direction``.

    A tuple's key is twice that product, plus 1 for a seed so that it sorts after the induced tuples
    with the same symbol. A tuple induces its predecessor unless the predecessor's key is smaller.
    """
    low, high = sorted((0, 2 * direction * text.n_symbols))
    bucket_per_key = text.n_symbols <= 256
    queue = PriorityQueue(
        text.spool, range(low, high + 3) if bucket_per_key else (low, high + 2)
    )
    for tuples in seeds:
        tuples["key"] = _compute_sort_keys(tuples, tuples["depth"], direction) + 1
        queue.push(tuples)

    lcp_inducer = _LcpInducer(text.n_symbols, max_lcp) if max_lcp else None
    while queue:
        tuples, bound = queue.pop()
        if tuples["key"][0] < bound:
            tuples = _induce_within_block(tuples, bound, direction)
        rows, keys = _find_inducing_rows(tuples, direction)
        rows = rows[keys >= bound]
        keys = keys[keys >= bound]
        induced = _induce_predecessors(tuples, rows, keys)
        if lcp_inducer:
            lcp_inducer.carry(tuples, rows, induced)
        queue.push(induced)
        yield tuples


def _compute_sort_keys(
    tuples: np.ndarray, depths: np.ndarray, direction: int
) -> np.ndarray:
    """Return the sort key of the symbol at the given depth in each tuple's segment."""
    segment_type, offset = tuples.dtype.fields["segment"]
    itemsize = segment_type.base.itemsize
    starts = np.arange(
        offset // itemsize, tuples.nbytes // itemsize, tuples.itemsize // itemsize
    )
    return tuples.view(segment_type.base).take(starts + depths) * np.int64(
        2 * direction
    )


def _find_inducing_rows(
    tuples: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows that induce a predecessor, and those predecessors' keys."""
    depths = tuples["depth"] - 1
    keys = _compute_sort_keys(tuples, depths, direction)
    rows = np.flatnonzero((depths >= 0) & (keys >= tuples["key"]))
    return rows, keys[rows]


def _induce_predecessors(
    tuples: np.ndarray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    induced = tuples.take(rows)
    induced["key"] = keys
    induced["depth"] -= 1
    return induced


def _induce_within_block(tuples: np.ndarray, bound: int, direction: int) -> np.ndarray:
    """Merge a multi-key block with all tuples that it induces within its own key range."""
    generations, parents, offset = [tuples], [], 0
    while len(frontier := generations[-1]):
        rows, keys = _find_inducing_rows(frontier, direction)
        generations.append(
            _induce_predecessors(frontier, rows[keys < bound], keys[keys < bound])
        )
        parents.append(offset + rows[keys < bound])
        offset += len(frontier)

    merged = concat_arrays(generations)
    ranks = np.empty(len(merged), np.int64)
    ranks[np.argsort(merged["key"], kind="stable")] = np.arange(len(merged))
    # Break ties between induced tuples by parent rank. This converges one generation at a time.
    new_keys = merged["key"][len(tuples) :]
    parents = np.concatenate(parents)
    slots = np.sort(ranks[len(tuples) :])
    for _ in generations:
        order = len(tuples) + np.lexsort((ranks[parents], new_keys))
        if np.array_equal(ranks[order], slots):
            break
        ranks[order] = slots
    return merged.take(np.argsort(ranks))


class _LcpInducer:
    """Induces LCP values during a pass in which each block contains a single key.

    The LCP of two adjacent suffixes with the same first symbol is one more than the LCP of the
    suffixes that induced them, which is the minimum LCP over all tuples popped between those two.
    """

    def __init__(self, n_symbols: int, max_lcp: int) -> None:
        self._limit = max_lcp
        self._least_since_inducing = np.zeros(n_symbols, np.int16)
        self._last_key, self._last_run = None, 0

    def carry(self, tuples: np.ndarray, rows: np.ndarray, induced: np.ndarray) -> None:
        """Finalize a popped block's LCPs and set LCPs and run lengths for its induced tuples."""
        key = tuples["key"][0]
        if key != self._last_key:
            # For L- and S-type suffixes with the same first symbol, the LCP is the shorter run.
            same_symbol = key % 2 and key - 1 == self._last_key
            tuples["common"][0] = (
                min(self._last_run, tuples["run"][0]) if same_symbol else 0
            )
        self._last_key, self._last_run = key, tuples["run"][-1]
        induced["run"] = np.minimum(
            induced["run"] * (induced["key"] == key) + 1, self._limit
        )

        symbols = (np.abs(induced["key"]) >> 1).astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        symbols, ends = symbols[order], rows[order] + 1
        is_first = changes(symbols)
        is_last = np.roll(is_first, -1)

        range_min = _RangeMinQuery(np.append(tuples["common"], np.int16(self._limit)))
        parent_lcps = range_min.of(np.where(is_first, 0, np.roll(ends, 1)), ends)
        running_min = self._least_since_inducing
        parent_lcps[is_first] = np.minimum(
            parent_lcps[is_first], running_min[symbols[is_first]]
        )
        induced["common"][order] = np.minimum(parent_lcps + 1, self._limit)
        np.minimum(running_min, tuples["common"].min(), out=running_min)
        running_min[symbols[is_last]] = range_min.of(ends[is_last], len(tuples) + 1)


class _RangeMinQuery:
    """Answers range minimum queries using a sparse table over ranges of power-of-two length."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level, (prev_row, row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def of(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )
