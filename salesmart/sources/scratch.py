"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives the planner accurate size statistics for
downstream joins.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart.session import session_settings
from salesmart.sources.files import OwnedFolder
from salesmart.sources.tables import compression

# The column that identifies a row's slice: a contiguous range of rows written by one task.
SLICE_COLUMN = "_stored_slice"
_SLICE_ROWS = 1 << 18

# Scratch tables get only a few full scans, so dictionary encoding and statistics are not worth it.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one, and is given a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="salesmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_scope_folder.get() or shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Results that depend on them must be consumed inside the block. Outside any scope, scratch
    tables remain until the cluster's retention policy cleans up the checkpoint directory.
    """
    scope_dir = OwnedFolder(spark, shared_folder(spark))
    token = _scope_folder.set(scope_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, sliced_rows: int | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if given.

    If ``sliced_rows`` (the estimated row count) is set, the table gains :data:`SLICE_COLUMN` and is
    bucketed by it without a shuffle.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    if sliced_rows is not None:
        return _write_slices(df, spark, path, sliced_rows)
    df.write.options(**_FAST_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _write_slices(
    df: DataFrame, spark: SparkSession, path: str, estimated_rows: int
) -> DataFrame:
    # Slices are hashed into buckets, so allocate extra buckets to reduce collisions.
    num_buckets = 2 * max(
        spark.sparkContext.defaultParallelism, estimated_rows // _SLICE_ROWS
    )
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    sliced_df = df.withColumn(
        SLICE_COLUMN, expr(f"monotonically_increasing_id() div {_SLICE_ROWS}")
    )
    table_name = f"scratch_{uuid4().hex}"
    # Concurrent output writers let a task skip sorting its rows by bucket.
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "12"}
    ):
        writer = sliced_df.write.bucketBy(num_buckets, SLICE_COLUMN)
        writer.saveAsTable(
            table_name, "parquet", path=path, compression=compression(spark)
        )
    # Bucket metadata exists only in the catalog. The DataFrame and its files survive the DROP.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
