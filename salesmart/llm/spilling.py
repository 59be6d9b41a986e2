"""A priority queue of NumPy records that spills to disk when it exceeds a task's memory budget."""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from salesmart.llm.arrays import changes, concat_arrays

_REFINED_BUCKETS = 16


@dataclass(eq=False)
class Chunk:
    """A handle to an array in a :class:`SpillBuffer`: in memory, or at ``offset`` in ``path``."""

    dtype: np.dtype
    length: int
    path: str | None = None
    offset: int = 0


class SpillBuffer:
    """Buffers arrays in memory and spills them to files once they exceed ``memory_bytes``.

    Spill files go in ``folder``, which may be on any filesystem that Arrow supports. Each is
    written once, sequentially, and deleted when all its chunks are taken or the buffer is closed.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.spilled_bytes = 0
        self._folder = folder
        self._memory_bytes = memory_bytes
        self._held: dict[Chunk, np.ndarray] = {}
        self._held_bytes = 0
        self._unread_chunks: dict[str, int] = {}
        self._system: FileSystem | None = None

    def block_length(self, dtype: np.dtype) -> int:
        """Return the number of records to process per block."""
        return max(1, self._memory_bytes // 32 // dtype.itemsize)

    def put(self, records: np.ndarray) -> Chunk:
        """Take ownership of an array and return its handle."""
        chunk = Chunk(records.dtype, len(records))
        self._held[chunk] = records
        self._held_bytes += records.nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()
        return chunk

    def peek(self, chunk: Chunk) -> np.ndarray:
        """Return a chunk's array without removing it from the buffer."""
        if chunk.path is None:
            return self._held[chunk]
        records = np.empty(chunk.length, chunk.dtype)
        with self._system.open_input_file(chunk.path) as file:
            file.seek(chunk.offset)
            file.readinto(records.view(np.uint8))
        return records

    def take(self, chunk: Chunk) -> np.ndarray:
        """Remove a chunk from the buffer and return its array."""
        records = self.peek(chunk)
        if chunk.path is None:
            self._held_bytes -= self._held.pop(chunk).nbytes
        else:
            self._unread_chunks[chunk.path] -= 1
            if not self._unread_chunks[chunk.path]:
                self._remove(chunk.path)
        return records

    def close(self) -> None:
        """Delete any remaining spill files."""
        for path in list(self._unread_chunks):
            self._remove(path)

    def _spill(self) -> None:
        uri = quote(self._folder, safe=":/@").replace("s3a://", "s3://", 1)
        self._system, folder = FileSystem.from_uri(uri if ":/" in uri else self._folder)
        path = f"{folder}/spill-{uuid4().hex}"
        with self._system.open_output_stream(path) as file:
            self._unread_chunks[path] = len(self._held)
            for chunk, records in self._held.items():
                chunk.path, chunk.offset = path, file.tell()
                file.write(records.view(np.uint8))
        self.spilled_bytes += self._held_bytes
        self._held, self._held_bytes = {}, 0

    def _remove(self, path: str) -> None:
        del self._unread_chunks[path]
        self._system.delete_file(path)


class PriorityQueue:
    """Returns records by ascending integer ``key``, breaking ties by insertion order.

    This is a radix heap. Records are stored unsorted in buckets between consecutive ``bounds``,
    and a bucket that is too large to sort when popped is split into narrower ones. The queue is
    monotone: a pushed key must not be smaller than any key already popped.
    """

    def __init__(self, spill_buffer: SpillBuffer, bounds: Iterable[int]) -> None:
        self._spool = spill_buffer
        self._bounds = np.unique(np.fromiter(bounds, np.int64))
        self._buckets: dict[int, deque[Chunk]] = {}

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, records: np.ndarray) -> None:
        """Enqueue records in order, taking ownership of the array."""
        if self._bounds[-1] - self._bounds[0] < len(self._bounds):
            bucket_ids = records["key"] - self._bounds[0]
        else:
            bucket_ids = np.searchsorted(self._bounds, records["key"], "right") - 1
        bucket_ids = bucket_ids.astype(np.min_scalar_type(len(self._bounds)))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        starts = np.flatnonzero(changes(bucket_ids))
        lows = self._bounds[bucket_ids[starts]].tolist()
        offsets = [*starts.tolist(), len(order)]
        for low, start, end in zip(lows, offsets, offsets[1:]):
            part = records if len(lows) == 1 else records.take(order[start:end])
            self._buckets.setdefault(low, deque()).append(self._spool.put(part))

    def pop(self) -> tuple[np.ndarray, int]:
        """Dequeue the block with the smallest keys, along with a lower bound on remaining keys."""
        while True:
            low = min(self._buckets)
            high = int(self._bounds[np.searchsorted(self._bounds, low, "right")])
            chunks = self._buckets[low]
            capacity = self._spool.block_length(chunks[0].dtype)
            if high - low == 1:
                return self._take(low, capacity), low
            if sum(chunk.length for chunk in chunks) <= capacity:
                records = self._take(low, capacity)
                return records.take(np.argsort(records["key"], kind="stable")), high
            new_bounds = np.linspace(
                low, high, _REFINED_BUCKETS, endpoint=False, dtype=np.int64
            )
            self._bounds = np.union1d(new_bounds, self._bounds[self._bounds >= high])
            del self._buckets[low]
            for chunk in chunks:
                self.push(self._spool.take(chunk))

    def pop_bucket(self, low: int) -> list[np.ndarray]:
        """Dequeue all records, unsorted, from the bucket with lower bound ``low``."""
        return [self._spool.take(chunk) for chunk in self._buckets.pop(low, ())]

    def _take(self, low: int, capacity: int) -> np.ndarray:
        """Dequeue whole chunks until ``capacity`` records are reached or the bucket is empty."""
        chunks, arrays = self._buckets[low], []
        while chunks and capacity > 0:
            arrays.append(self._spool.take(chunks.popleft()))
            capacity -= len(arrays[-1])
        if not chunks:
            del self._buckets[low]
        return concat_arrays(arrays)
