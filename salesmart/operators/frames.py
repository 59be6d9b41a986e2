"""DataFrame helpers for unions, deduplication, literal rows and small reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, first, inline, lit, struct

from salesmart.functions.columns import row_count


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_group(keys: str | Sequence[str], *dfs: DataFrame) -> GroupedData:
    """Union DataFrames and group the result by their common keys.

    Aggregating the result replaces one aggregation per DataFrame and the joins between them.
    It shuffles once, after map-side partial aggregation, so hot keys do not cause skew.
    """
    return union_by_name(dfs).groupBy([keys] if isinstance(keys, str) else list(keys))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` and add a ``copies`` count. Rows sharing a key must be identical.

    Unlike ``distinct``, this allows column pruning and leaves the rows partitioned by the key
    for a downstream join.
    """
    first_values = (first(name).alias(name) for name in df.columns if name != key)
    return df.groupBy(key).agg(*first_values, row_count().alias("copies"))


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame of literals, such as test or bin names, without a Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in any DataFrame."""
    return df.agg(aggregate).scalar()


def sort_small_report(report: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a finished report whose size does not grow with the data, such as one row per month.

    A single task runs the final aggregation and the sort, which avoids the sampling job and
    the shuffle of ``orderBy``.
    """
    return report.coalesce(1).sortWithinPartitions(*sort_cols)
