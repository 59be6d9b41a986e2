"""Lookups against several large dimensions without shuffling a wide table for each one.

The table is materialized in slices of bounded size. Each slice's distinct ids are joined to the
dimension, and the matching rows are sent to the task that reads the slice. Only ids and dimension
rows are shuffled, and a hot id at most once per slice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from salesmart.functions.ids import pack_id
from salesmart.operators.joins import skew_join
from salesmart.sources.scratch import SLICE_COLUMN

# Lets a join on slice and id avoid shuffling the table. Affects performance only, not results.
COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def sliced_lookup(df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left-join each dimension on the string id column named by its keyword.

    ``df`` must come from ``materialize`` with ``sliced_rows``. An unmatched or null id gives nulls.
    Evaluate the result with :data:`COPARTITION_SETTINGS` applied.
    """
    joined = df
    for key, dimension in dimensions.items():
        slices_by_id = df.groupBy(pack_id(key).alias(key)).agg(
            collect_set(SLICE_COLUMN).alias(SLICE_COLUMN)
        )
        matched = skew_join(slices_by_id, dimension.withColumn(key, pack_id(key)), key)
        lookup_df = matched.withColumn(
            SLICE_COLUMN, explode(SLICE_COLUMN)
        ).withColumnRenamed(key, "_packed")
        joined = (
            joined.withColumn("_packed", pack_id(key))
            .join(lookup_df.hint("shuffle_hash"), [SLICE_COLUMN, "_packed"], "left")
            .drop("_packed")
        )
    return joined.drop(SLICE_COLUMN)
