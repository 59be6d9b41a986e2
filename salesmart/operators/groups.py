"""Splitting a DataFrame by group size to isolate skewed keys.

A plain window or an array per group is the fastest way to handle a group that fits in one task.
Operators use that approach for small groups, and apply a more expensive distributed method only
to the few oversized ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmart.functions.columns import row_count
from salesmart.operators.joins import skew_join
from salesmart.sources.scratch import materialize

# Session config key for the maximum number of rows of one group that a single task may process.
MAX_GROUP_ROWS_KEY = "spark.salesmart.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "250000"


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``max_rows`` rows and groups with more.

    The second DataFrame is None if no group is oversized. Counts are exact, null keys form a
    group, and with no keys the whole table is one group. ``df`` is read several times, so pass
    a materialized table.
    """
    max_rows = max_rows or int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, _DEFAULT_MAX_GROUP_ROWS)
    )
    if not keys:
        return (df, None) if df.count() <= max_rows else (df.limit(0), df)

    sizes = df.groupBy(*keys).agg(row_count().alias("_rows"))
    # Materializing gives Spark size statistics, so it can broadcast the keys if they are small.
    oversized_keys = materialize(sizes.where(col("_rows") > max_rows).drop("_rows"))
    if oversized_keys.isEmpty():
        return df, None
    return (
        skew_join(df, oversized_keys, keys, "left_anti", null_safe=True),
        skew_join(df, oversized_keys, keys, "left_semi", null_safe=True),
    )
