"""Deduplication of redelivered rows in a stream."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.operators.joins import null_safe_join
from salesmart.sources.batch_tables import KeyedLog


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row received for each key, however late its duplicates arrive.

    State holds one entry per key. Streaming deduplication has no map-side step and would shuffle
    all duplicates of a row to one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_locally(batches):
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        [key]
    )


def deduplicate_across_batches(
    batch: DataFrame, batch_id: int, seen_log: KeyedLog
) -> DataFrame:
    """Return the distinct rows of a batch that no earlier batch has written to ``seen_log``.

    For wide rows this is cheaper than streaming state, which would keep a copy of every row on
    the executors indefinitely.
    """
    rows = batch.distinct()
    history = seen_log.before(batch_id, keys_of=batch)
    return (
        rows
        if history is None
        else null_safe_join(rows, history, batch.columns, "left_anti")
    )
