"""Staging layer: load the nine CSV exports into Parquet tables with all columns as strings."""

import math
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.profile import count_rows, measure_text, profile_columns
from salesmart.session import run_concurrently
from salesmart.sources import files
from salesmart.sources.csv_exports import CsvExport
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import STAGING_LAYER, Staging
from salesmart.sources.tables import Buckets
from salesmart.sources.warehouse import Warehouse

_FREE_TEXT_TABLES = {"order_reviews"}
_ORDER_TABLES = ("orders", "order_items", "order_payments", "order_reviews")

# Session config key for the maximum input bytes per bucket, summed over the four order exports.
MAX_BUCKET_BYTES = "spark.salesmart.maxBucketBytes"
_DEFAULT_MAX_BUCKET_BYTES = str(64 << 20)
# Maximum factor by which the bucket size is reduced to make use of idle cores.
_MAX_BUCKET_CUTS = 8
# Each task writes one file per bucket. Above this limit, small files cost more than a shuffle.
_MAX_BUCKETS = 256


def stage_exports(
    warehouse: Warehouse, csv_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the staging tables with the exports in ``csv_dir`` and return them by name.

    Each table is read from ``<table>.csv`` unless overridden in ``file_names``. All files and
    headers are validated before any table is overwritten, and a table keeps its existing rows if
    its export later fails to parse. Large exports of orders, items, payments and reviews are
    co-bucketed by ``order_id``, the join key used to build the fact table.
    """
    table_files = {table: f"{table}.csv" for table in EXPORTS} | dict(file_names or {})
    if unknown := table_files.keys() - EXPORTS.keys():
        raise ValueError(
            f"Unknown exports {sorted(unknown)}; expected some of {list(EXPORTS)}."
        )
    readers = [
        partial(
            CsvExport,
            warehouse.spark,
            f"{csv_dir}/{table_files[table]}",
            export.raw_names,
        )
        for table, export in EXPORTS.items()
    ]
    exports = run_concurrently(warehouse.spark, readers)
    order_paths = (f"{csv_dir}/{table_files[table]}" for table in _ORDER_TABLES)
    buckets = dict.fromkeys(_ORDER_TABLES, _order_buckets(warehouse.spark, order_paths))
    loaders = [
        partial(
            export.load,
            partial(
                warehouse.write, f"{STAGING_LAYER}.{table}", buckets=buckets.get(table)
            ),
            expect_line_breaks=table in _FREE_TEXT_TABLES,
        )
        for table, export in zip(EXPORTS, exports, strict=True)
    ]
    return dict(zip(EXPORTS, run_concurrently(warehouse.spark, loaders), strict=True))


def _order_buckets(spark: SparkSession, paths: Iterable[str]) -> Buckets | None:
    """Return the exports' bucket spec, or None if they are too small or too large to benefit."""
    max_bytes = int(spark.conf.get(MAX_BUCKET_BYTES, _DEFAULT_MAX_BUCKET_BYTES))
    size_in_buckets = sum(files.size(spark, path) for path in paths) / max_bytes
    parallelism = min(
        spark.sparkContext.defaultParallelism, int(size_in_buckets * _MAX_BUCKET_CUTS)
    )
    num_buckets = max(math.ceil(size_in_buckets), parallelism)
    return Buckets("order_id", num_buckets) if 1 < num_buckets <= _MAX_BUCKETS else None


def load_staging(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports and return row, null and character counts for the staged tables."""
    return measure_text(stage_exports(Warehouse.at(spark, out_dir), csv_dir))


def staged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the nine staged tables as a quick check for truncated exports."""
    return count_rows(Staging(spark, data_dir).raw_exports())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column for nulls, blanks, cardinality, length and most common value."""
    return profile_columns(Staging(spark, data_dir).raw_exports())
