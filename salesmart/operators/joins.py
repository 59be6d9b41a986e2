"""Joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
from a shuffle and no downstream operator relies on the join's partitioning. A join with a
deduplicated dimension or a per-order total fails the first condition, a join followed by an
aggregation on its key fails the second, and in both cases all rows of a hot key silently end up
in one task. :func:`skew_join` meets both conditions.

No broadcast hints are used. Spark broadcasts a side when its size, from file statistics or
measured at run time, is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
When both sides have one row per key, a plain ``join`` is safe and saves a shuffle.
Joins of large stored tables use :mod:`salesmart.operators.salting` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _reset_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hide any partitioning on ``keys`` from the planner, leaving the rows unchanged."""
    # greatest(key, key) equals the key, and unlike an alias or a cast it is not optimized away.
    return df.withColumns({key: greatest(key, key) for key in keys})


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, keeping the keys from ``rows``."""
    aliases = {key: f"_other_{key}" for key in _normalize_keys(keys)}
    conditions = [
        col(key).eqNullSafe(col(other_key)) for key, other_key in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns, allowing AQE to split skewed partitions of ``rows``.

    An inner join also handles skew in ``other``. This costs one extra shuffle of ``other`` if
    it was already partitioned by the join keys and is too large to broadcast.
    """
    keys = _normalize_keys(keys)
    other = _reset_partitioning(other, keys)
    joined = (
        null_safe_join(rows, other, keys, how)
        if null_safe
        else rows.join(other, keys, how)
    )
    return _reset_partitioning(joined, keys)


def lookup_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Left join ``columns`` from a dimension table that may contain exact duplicates.

    No row is dropped or duplicated; an unmatched or null key gives nulls.
    """
    return skew_join(rows, dimension.select(key, *columns).distinct(), key, "left")


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    other_keys = other.select(*_normalize_keys(keys)).distinct()
    return skew_join(rows, other_keys, keys, "left_semi", null_safe=null_safe).select(
        *rows.columns
    )
