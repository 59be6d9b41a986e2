"""Shared support for streaming jobs: checkpoints, exactly-once batches and running totals.

These jobs do not set watermarks. Rows can arrive months late and must still be counted, so state
is never evicted. It is kept on disk, in RocksDB or in stored tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.frames import union_and_group
from salesmart.session import session_settings
from salesmart.sources.batch_tables import BatchLog, KeyedLog, KeyedTable
from salesmart.sources.lookups import StagedLookups
from salesmart.sources.scratch import materialize, scratch_scope
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

STREAMS_LAYER = "streams"

# Session config key for the number of state store partitions in a new streaming query.
STATE_PARTITIONS = "spark.salesmart.statePartitions"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must not start concurrently.
_start_lock = Lock()


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    Unless configured, this is the shuffle partition count, capped at one per core on a fixed-size
    cluster. Every store commits in every micro-batch and adaptive query execution cannot coalesce
    them, so the high partition counts that suit batch jobs would slow down even an idle stream.
    """
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        default = min(default, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(STATE_PARTITIONS, str(default)))


class StreamJob(ABC):
    """Base class for Structured Streaming queries that incrementally update stored tables.

    The job's checkpoint and tables share one warehouse directory, and restarting with that
    directory resumes the job. Spark replays an unfinished micro-batch with the same batch ID,
    and each table commits a batch ID only once, so no row is lost or counted twice.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.path(f"{STREAMS_LAYER}.{self.name}")

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming plan from the job's raw sources."""

    def receive(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize one micro-batch from :meth:`prepare` and return the stored rows.

        This evaluates a stateful plan exactly once. Reading the rows back through the job's own
        session restores adaptive query execution, including skew handling, which Spark disables
        inside a stateful query.
        """
        return materialize(batch, self.spark)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the rows from :meth:`receive`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with _start_lock:
            partition_conf = {
                "spark.sql.shuffle.partitions": str(state_partitions(self.spark))
            }
            with session_settings(self.spark, _ROCKSDB_STATE_SETTINGS | partition_conf):
                return writer.start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(*sources)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def log(self, name: str) -> BatchLog:
        """Return an append-only table for this job."""
        return BatchLog(self.spark, f"{self.folder}/{name}")

    def keyed_log(self, name: str, *keys: str) -> KeyedLog:
        """Return an append-only table for this job that later batches can query by key."""
        return KeyedLog(self.spark, f"{self.folder}/{name}", keys)

    def lookups(self, staging: Staging) -> StagedLookups:
        """Return the static lookup tables for this job."""
        return StagedLookups(staging, f"{self.folder}/lookups")

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return a table for this job that supports upserts by key."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(self.receive(batch, batch_id), batch_id)


def accumulate(
    totals: KeyedTable,
    batch_id: int,
    deltas: DataFrame,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Merge one row of deltas per key into the stored totals, rewriting only the affected keys.

    Columns are summed unless ``agg_funcs`` specifies another aggregate function for them.
    """
    if totals.is_started(before=batch_id):
        deltas = materialize(deltas)
        measures = [name for name in deltas.columns if name not in totals.keys]
        deltas = union_and_group(
            totals.keys, deltas, totals.before(batch_id, deltas)
        ).agg(*(agg_funcs.get(name, F.sum)(name).alias(name) for name in measures))
    totals.replace(batch_id, deltas)
