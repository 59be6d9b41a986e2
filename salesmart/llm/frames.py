"""Shared Spark utilities for the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    xxhash64,
)

from salesmart.functions.columns import ColumnOrName
from salesmart.session import session_settings
from salesmart.sources.scratch import materialize

# Bytes of text a task processes at a time. Intermediate arrays use roughly 12x as much memory.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries. Each slice exceeds ``max_bytes`` by at most one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def sanitize_text(text_col: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a column in size-bounded slices of complete, non-null texts.

    Lowers the Arrow batch size to a few slices unless the session already sets it. Each running
    task holds several off-heap copies of a batch, which is costly at Spark's 64 MB default.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice]) for row_slice in iter_slices(texts, max_bytes)
            )
        # Release unused memory, since the Python worker is reused by other stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(sanitize_text(text_col))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated. Scans only the ID column."""
    id_counts_df = docs.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    return not id_counts_df.where("count > 1").isEmpty()


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one full ``text`` per non-null ``doc_id``, keeping the lexicographic maximum."""
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts_df = texts_df.where(col("doc_id").isNotNull())
    return (
        texts_df.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids(docs)
        else texts_df
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``max_rows``. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= max_rows else df


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> pa.Table:
    """Collect a roughly class-balanced training sample of at most ``max_rows`` rows.

    Rows are sampled by a hash of ``doc_id``, so the sample and its order are deterministic
    regardless of partitioning or retries. Rows with a null label are excluded.
    """
    labelled_df = df.where(col(label_col).isNotNull())
    label_counts = dict(labelled_df.groupBy(label_col).count().collect())
    if not label_counts:
        return labelled_df.limit(0).toArrow()
    count_map = create_map(
        *(lit(value) for entry in label_counts.items() for value in entry)
    )
    expected_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * count_map[col(label_col)]
    sampled_df = labelled_df.where(expected_rank <= max_rows / len(label_counts))
    return sampled_df.orderBy(expected_rank, *df.columns).limit(max_rows).toArrow()
