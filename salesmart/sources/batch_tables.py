"""Parquet tables that are updated in sequentially numbered batches, starting at 0.

Each batch is written to its own directory and committed at most once. Replaying a batch is
therefore idempotent, and a partially written batch stays invisible until it is retried. Each table
supports a single writer at a time.

Keyed tables compact their batches into a hash-bucketed snapshot. A lookup reads at most one bucket
per key plus the few batches since the snapshot, regardless of the length of the history.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from salesmart.functions.ids import pack_ids, unpack_ids
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import skew_join, semi_join
from salesmart.operators.screening import has_few_keys, screen
from salesmart.sources import files, tables
from salesmart.sources.warehouse import MissingTableError

# Session config key for the target number of rows per bucket of a keyed table.
BUCKET_ROWS = "spark.salesmart.bucketRows"
_DEFAULT_BUCKET_ROWS = "500000"

_BATCH_COLUMN = "_batch"
_TOMBSTONE_COLUMN = "_cleared"
_BUCKET_COLUMN = "bucket"
_INITIAL_LOAD_BATCH_ID = -1


def bucket_rows(spark: SparkSession) -> int:
    """Return the target number of rows per bucket."""
    return int(spark.conf.get(BUCKET_ROWS, _DEFAULT_BUCKET_ROWS))


class BatchLog:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return tables.is_complete(self.spark, self.folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the number of committed batches, using binary search to avoid a full listing."""
        num_committed, step = 0, 1
        while self.has(step - 1):
            num_committed, step = step, 2 * step
        while step := step // 2:
            num_committed += step * self.has(num_committed + step - 1)
        return num_committed

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its committed rows."""
        if not self.has(batch_id):
            if batch_id and not self.has(batch_id - 1):
                raise MissingTableError(
                    f"{self.path} lacks the batch before number {batch_id}."
                )
            tables.write_table(df, self.folder(batch_id))
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = range(self.next_batch_id()) if batch_ids is None else batch_ids
        if not batch_ids:
            raise MissingTableError(f"No batch has been stored in {self.path} yet.")
        return tables.read_tables(self.spark, *map(self.folder, batch_ids))


@dataclass(frozen=True)
class _Snapshot:
    """Table state as of a batch. ``homes`` holds each bucket's version name, or None if empty."""

    batch_id: int
    schema: dict
    n_rows: int
    homes: list[str | None]


class KeyedLog:
    """An append-only table that supports null-safe lookups by key.

    Every ``snapshot_every`` batches, compaction rewrites the affected buckets. The whole table is
    rewritten into more buckets only when it has doubled in size. No files are ever deleted;
    :meth:`superseded` lists the directories that a retention job may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._changes = BatchLog(spark, f"{path}/changes")

    def load(self, df: DataFrame, estimated_rows: int | None = None) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if not self.is_started():
            num_buckets = self._buckets_for(
                df.count() if estimated_rows is None else estimated_rows
            )
            self._write_snapshot(
                _INITIAL_LOAD_BATCH_ID, df, [None] * num_buckets, untouched_rows=0
            )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its committed rows."""
        return self._store(batch_id, _with_batch_metadata(df, batch_id))

    def read(self) -> DataFrame:
        """Read the current rows."""
        df = self.before(self.next_batch_id())
        if df is None:
            raise MissingTableError(f"No batch has been stored in {self.path} yet.")
        return df

    def before(
        self, batch_id: int, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before a batch, or return None if it was not yet initialized.

        ``keys_of`` restricts the result to the keys in that DataFrame, which is evaluated twice.
        """
        snapshot, pending_ids = self._parts(batch_id)
        if not snapshot and not pending_ids:
            return None
        dfs = [self._changes.read(pending_ids)] if pending_ids else []
        if snapshot:
            dfs.append(self._read_buckets(snapshot, self._touched(snapshot, keys_of)))
        if keys_of is not None:
            dfs = [semi_join(df, keys_of, self.keys, null_safe=True) for df in dfs]
        needs_merge = len(pending_ids) + bool(snapshot) > 1
        return _drop_tombstones_and_metadata(
            self._standing(union_by_name(dfs), dfs[0]) if needs_merge else dfs[0]
        )

    def is_started(self, before: int = 1) -> bool:
        """Return whether an initial load or a batch with an ID below ``before`` is committed."""
        return (
            bool(self._snapshot_at(_INITIAL_LOAD_BATCH_ID))
            or before > 0
            and self._changes.has(0)
        )

    def next_batch_id(self) -> int:
        """Return the ID that follows the latest committed batch."""
        return self._changes.next_batch_id()

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return _drop_tombstones_and_metadata(self._changes.read([batch_id]))

    def superseded(self) -> list[str]:
        """List the data directories not needed for reads or for replaying the latest batch."""
        next_id = self.next_batch_id()
        retained_snapshot, latest_snapshot = (
            self._parts(batch_id)[0] for batch_id in (next_id - 1, next_id)
        )
        if not retained_snapshot:
            return []
        # Keep the commit markers, since they are used to count the batches.
        active_versions = {*retained_snapshot.homes, *latest_snapshot.homes}
        stale_paths = []
        for table_path in (
            f"{self.path}/buckets",
            *map(self._changes.folder, range(retained_snapshot.batch_id + 1)),
        ):
            versions = tables.version_names(self.spark, table_path)
            stale_paths += [
                f"{table_path}/{version}"
                for version in versions
                if version not in active_versions
            ]
        return stale_paths

    def _standing(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the rows, with batch metadata, not superseded by the pending changes in ``df``."""
        return df

    def _store(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        committed_df = self._changes.append(batch_id, changes_df)
        snapshot, pending_ids = self._parts(batch_id + 1)
        if len(pending_ids) >= self.snapshot_every:
            self._fold(snapshot, pending_ids)
        return _drop_tombstones_and_metadata(committed_df)

    def _fold(self, snapshot: _Snapshot | None, pending_ids: range) -> None:
        changes_df = self._changes.read(pending_ids)
        snapshot = snapshot or _Snapshot(
            _INITIAL_LOAD_BATCH_ID, changes_df.schema.jsonValue(), 0, [None]
        )
        required_buckets = self._buckets_for(snapshot.n_rows + changes_df.count())
        if required_buckets >= 2 * len(snapshot.homes):
            affected_buckets, bucket_versions = (
                self._touched(snapshot, None),
                [None] * required_buckets,
            )
        else:
            affected_buckets = self._touched(snapshot, changes_df)
            bucket_versions = [
                None if bucket in affected_buckets else version
                for bucket, version in enumerate(snapshot.homes)
            ]
        existing_df = self._read_buckets(snapshot, affected_buckets)
        merged_df = _drop_tombstones_and_metadata(
            self._standing(changes_df.unionByName(existing_df), changes_df)
        )
        self._write_snapshot(
            pending_ids[-1],
            merged_df,
            bucket_versions,
            snapshot.n_rows - existing_df.count(),
        )

    def _write_snapshot(
        self,
        batch_id: int,
        df: DataFrame,
        bucket_versions: list[str | None],
        untouched_rows: int,
    ) -> None:
        """Write rows to their buckets. Other buckets keep their entry in ``bucket_versions``."""
        with_metadata_df = _with_batch_metadata(df, batch_id)
        bucketed_df = with_metadata_df.withColumn(
            _BUCKET_COLUMN, self._bucket(len(bucket_versions))
        )
        # Rebalancing produces one file per bucket, but can split a skewed bucket across several.
        rebalanced_df = unpack_ids(
            pack_ids(bucketed_df).hint("rebalance", _BUCKET_COLUMN), bucketed_df
        )
        new_version = tables.write_table(
            rebalanced_df, f"{self.path}/buckets", partition_by=[_BUCKET_COLUMN]
        )
        row_counts = dict(
            new_version.read(self.spark).groupBy(_BUCKET_COLUMN).count().collect()
        )
        bucket_versions = [
            new_version.name if bucket in row_counts else version
            for bucket, version in enumerate(bucket_versions)
        ]
        num_rows = untouched_rows + sum(row_counts.values())
        snapshot = _Snapshot(
            batch_id, with_metadata_df.schema.jsonValue(), num_rows, bucket_versions
        )
        files.write_text(
            self.spark, self._snapshot_path(batch_id), json.dumps(asdict(snapshot))
        )

    def _read_buckets(self, snapshot: _Snapshot, buckets: set[int]) -> DataFrame:
        bucket_versions = snapshot.homes
        schema = StructType.fromJson(snapshot.schema)
        paths = (
            f"{self.path}/buckets/{bucket_versions[bucket]}/{_BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            if bucket_versions[bucket]
        )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _touched(self, snapshot: _Snapshot, keys_of: DataFrame | None) -> set[int]:
        """Return the buckets that the keys in ``keys_of`` hash to, or all buckets if it is None."""
        num_buckets = len(snapshot.homes)
        if keys_of is None or num_buckets == 1:
            return set(range(num_buckets))
        return {
            bucket
            for (bucket,) in keys_of.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        }

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))

    def _buckets_for(self, num_rows: int) -> int:
        return max(1, math.ceil(num_rows / bucket_rows(self.spark)))

    def _parts(self, before: int) -> tuple[_Snapshot | None, range]:
        """Return the latest snapshot before a batch, if any, and the batch IDs between the two."""
        for batch_id in range(before - 1, _INITIAL_LOAD_BATCH_ID - 1, -1):
            if snapshot := self._snapshot_at(batch_id):
                return snapshot, range(batch_id + 1, before)
        return None, range(before)

    def _snapshot_at(self, batch_id: int) -> _Snapshot | None:
        path = self._snapshot_path(batch_id)
        if not files.exists(self.spark, path):
            return None
        return _Snapshot(**json.loads(files.read_text(self.spark, path)))

    def _snapshot_path(self, batch_id: int) -> str:
        return f"{self.path}/snapshots/{batch_id}.json"


class KeyedTable(KeyedLog):
    """A table with upsert semantics: each batch replaces all rows for the keys it contains."""

    def replace(
        self, batch_id: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Replace all rows whose key is in ``df`` or ``clear`` with the rows of ``df``."""
        changes_df = _with_batch_metadata(df, batch_id)
        if clear is not None:
            tombstones_df = _with_batch_metadata(
                clear.select(*self.keys), batch_id, cleared=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store(batch_id, changes_df)

    def read(self) -> DataFrame:
        """Read the current rows. Snapshot rows are shuffled only if they may have changed."""
        snapshot, pending_ids = self._parts(self.next_batch_id())
        if (
            not snapshot
            or not pending_ids
            or has_few_keys(changes_df := self._changes.read(pending_ids))
        ):
            return super().read()
        existing_df = self._read_buckets(snapshot, self._touched(snapshot, None))
        candidates_df, unchanged_df = screen(existing_df, changes_df, self.keys)
        return _drop_tombstones_and_metadata(
            union_by_name(
                [
                    self._standing(
                        union_by_name([changes_df, candidates_df]), changes_df
                    ),
                    unchanged_df,
                ]
            )
        )

    def _standing(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_batch_df = changes_df.groupBy(*self.keys).agg(
            F.max(_BATCH_COLUMN).alias("_latest")
        )
        df = skew_join(df, latest_batch_df, self.keys, "left", null_safe=True)
        return df.where(col(_BATCH_COLUMN) == coalesce("_latest", _BATCH_COLUMN)).drop(
            "_latest"
        )


def _with_batch_metadata(
    df: DataFrame, batch_id: int, cleared: bool = False
) -> DataFrame:
    return df.withColumns(
        {_BATCH_COLUMN: lit(batch_id).cast("long"), _TOMBSTONE_COLUMN: lit(cleared)}
    )


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.where(~col(_TOMBSTONE_COLUMN)).drop(_BATCH_COLUMN, _TOMBSTONE_COLUMN)
