"""Exact percentiles of groups of any size.

Spark's ``percentile`` holds all of a group's values in the memory of one task. Here groups are
counted first, and only small ones are sorted in a single task. The values of larger groups are
ranked slice by slice, so no task ever holds an entire large group.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    sort_array,
    when,
)

from salesmart.functions.columns import row_count
from salesmart.operators.groups import split_by_group_size
from salesmart.operators.joins import null_safe_join
from salesmart.operators.ordered import OrderedGroups, group_sum, running_sum
from salesmart.sources.scratch import materialize


class Percentile(NamedTuple):
    """The value at rank ``fraction * (n - 1)`` among a double column's n non-null values.

    Ranks are zero-based, and fractional ranks are interpolated linearly.
    """

    column: str
    fraction: float


def median(column: str) -> Percentile:
    """Return the specification of a column's 50th percentile."""
    return Percentile(column, 0.5)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, **percentiles: Percentile
) -> DataFrame:
    """Return each group's ``keys``, ``rows`` count, extra ``aggregates`` and ``percentiles``.

    The input is materialized, so select only the required columns first.
    """
    aggregates = (row_count().alias("rows"), *aggregates)
    small_groups, large_groups = split_by_group_size(materialize(df), keys)
    # Map-side aggregation does not shrink collected lists, so shuffle the raw rows.
    groups = small_groups.repartition(*keys).groupBy(*keys)
    result = groups.agg(
        *aggregates,
        *(
            _small_group_percentile(*percentiles[name]).alias(name)
            for name in percentiles
        )
    )
    if large_groups is None:
        return result
    totals = large_groups.groupBy(*keys).agg(*aggregates)
    large_percentiles = _large_group_percentiles(large_groups, keys, percentiles)
    return result.unionByName(null_safe_join(totals, large_percentiles, keys, "left"))


def _interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    weight = rank - floor(rank)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _small_group_percentile(column: str, fraction: float) -> Column:
    """Build an aggregate expression for a percentile of a group that fits in one task."""
    values = sort_array(collect_list(column))
    rank = (count(column) - 1) * float(fraction)
    lower, upper = (
        get(values, round_fn(rank).cast("int")) for round_fn in (floor, ceil)
    )
    return _interpolate(lower, upper, rank)


def _large_group_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, Percentile]
) -> DataFrame:
    """Compute percentiles of large groups from the cumulative counts of their distinct values."""
    columns = sorted({percentile.column for percentile in percentiles.values()})
    values = df.unpivot(list(keys), columns, "_column", "_value").where(
        "_value IS NOT NULL"
    )
    counts = values.groupBy(*values.columns).agg(row_count().alias("_rows"))
    ranked = OrderedGroups.all_sliced(
        counts, [*keys, "_column"], ["_value"]
    ).with_columns(_through=running_sum("_rows"), _total=group_sum("_rows"))

    def compute_percentile(column: str, fraction: float) -> Column:
        rank = when(col("_column") == column, (col("_total") - 1) * float(fraction))
        lower, upper = (
            F.min(when(col("_through") > round_fn(rank), col("_value")))
            for round_fn in (floor, ceil)
        )
        return _interpolate(lower, upper, F.max(rank))

    groups = ranked.rows.groupBy(*keys)
    return groups.agg(
        *(compute_percentile(*percentiles[name]).alias(name) for name in percentiles)
    )
