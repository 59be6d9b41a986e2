"""Gap filling for daily time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, least, when

from salesmart.functions.dates import explode_date_range


def fill_missing_dates(
    daily: DataFrame, key: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per key for every ``date_key`` from ``start_date`` to ``end_date``.

    ``daily`` must have at most one row per key and day, and none before ``start_date``. Its other
    columns are measures, which are zero-filled on the added days. Each row is exploded over the
    gap after it, so the input is computed once and no cross join with a calendar is needed.
    """
    measures = [name for name in daily.columns if name not in (key, "date_key")]
    window = Window.partitionBy(key).orderBy("date_key")
    is_first = lag("date_key").over(window).isNull()
    bounded = daily.withColumns({"_first": start_date, "_last": end_date})
    date_ranges = bounded.withColumns(
        {
            "_from": when(is_first, col("_first")).otherwise(col("date_key")),
            "_to": least(lead("date_key").over(window) - 1, "_last"),
        }
    )
    is_observed = col("_day") == col("date_key")
    return date_ranges.withColumn("_day", explode_date_range("_from", "_to")).select(
        key,
        col("_day").alias("date_key"),
        *(when(is_observed, col(name)).otherwise(0).alias(name) for name in measures),
    )
