"""Salted joins for hot keys detected in advance.

Adaptive query execution detects skew by compressed size, so it misses large numbers of identical
rows, and the plans that it can split need extra shuffles. For a materialized table it is better to
sample the join key: hot keys are then salted, and a regular join is used if there are none.
"""

import json
import math
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from salesmart.functions.ids import unpack_id

# Maps each hot value of a string key to its salt count: the number of tasks that share its rows.
HotKeys = Mapping[str | None, int]

_SAMPLED_ROWS_PER_PARTITION = 200
# Salt buckets hash to arbitrary partitions, so each must be a small fraction of a partition.
_SALTS_PER_PARTITION = 16


def find_hot_keys(
    df: DataFrame, key: str, about_rows: int, num_partitions: int | None = None
) -> HotKeys:
    """Return salt counts for the keys that would each fill more than half a partition.

    ``num_partitions`` defaults to the number of shuffle partitions. There are fewer than
    ``2 * num_partitions`` hot keys, regardless of table size. ``about_rows`` only sizes the
    sample, and sampling error affects performance but never correctness.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_PARTITION * num_partitions / max(about_rows, 1)
    )
    counts = df.select(key).sample(fraction, seed=0).rollup(key).count()
    # The rollup's grand total sorts first: it has the highest count, and its null key breaks ties.
    top_counts = counts.orderBy(desc("count"), key).take(2 * num_partitions + 1)
    partition_shares = {
        value: count / top_counts[0]["count"] * num_partitions
        for value, count in top_counts[1:]
    }
    hot_shares = {
        value: share for value, share in partition_shares.items() if share > 0.5
    }
    return {
        value: math.ceil(_SALTS_PER_PARTITION * share)
        for value, share in hot_shares.items()
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join by salting the rows of each hot key and replicating their matches on the other side.

    ``right_hot_keys`` requires an inner join, since it replicates rows of ``left``. The join key
    is a string, or a packed id on both sides.
    """
    if right_hot_keys and how != "inner":
        raise ValueError(f"A {how} join cannot spread the hot keys of its right side.")
    string_key = unpack_id(key) if (key, "binary") in left.dtypes else col(key)
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("_salt")
        left, right = _add_salt_columns(
            left, right, "_salt", _salt_count(string_key, left_hot_keys)
        )
    if right_hot_keys:
        salt_columns.append("_other_salt")
        right, left = _add_salt_columns(
            right, left, "_other_salt", _salt_count(string_key, right_hot_keys)
        )
    return left.join(right, [key, *salt_columns], how).drop(*salt_columns)


def _salt_count(key: Column, hot_keys: HotKeys) -> Column:
    non_null_keys = {
        value: count for value, count in hot_keys.items() if value is not None
    }
    num_salts = from_json(lit(json.dumps(non_null_keys)), "map<string, int>")[key]
    return (
        when(key.isNull(), hot_keys.get(None, 1))
        .when(key.isin(list(non_null_keys)), num_salts)
        .otherwise(1)
    )


def _add_salt_columns(
    skewed_df: DataFrame, replicated_df: DataFrame, salt_column: str, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    return (
        skewed_df.withColumn(
            salt_column, pmod(_stable_row_hash(skewed_df), num_salts).cast("int")
        ),
        replicated_df.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1))),
    )


def _stable_row_hash(df: DataFrame) -> Column:
    """Return a hash that distinguishes duplicate rows and is stable across task retries.

    The hash uses the Parquet file path and row index. Rows without file metadata have already
    been distributed by a shuffle, so they fall back to their partition id.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return spark_partition_id()
    return xxhash64(metadata["file_path"], metadata["row_index"])
