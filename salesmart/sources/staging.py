"""Access to the raw staging tables that every report reads from."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.joins import skew_join
from salesmart.operators.salting import HotKeys, find_hot_keys, salted_join
from salesmart.sources import files
from salesmart.sources.schemas import EXPORTS, RAW_SCHEMAS
from salesmart.sources.tables import Version
from salesmart.sources.warehouse import MissingTableError, Warehouse

STAGING_LAYER = "stg"

# Session config key for the minimum table size, in bytes, at which join keys are sampled for skew.
# Defaults to Spark's broadcast threshold, since broadcast joins are not affected by skew.
MIN_SAMPLED_BYTES = "spark.salesmart.minSampledBytes"
# Overestimates the stored row size, so that a sample sized from it is never too small.
_BYTES_PER_ROW = 128


class Staging:
    """Reader for the staged tables in a data directory.

    The directory is either a warehouse that the CSV exports were loaded into, or it contains one
    ``raw_<table>.parquet`` file or directory per table. Feeds always use the second layout.
    Schemas are explicit, so opening a table runs no Spark job. An instance pins each table's
    version on first access, so a reload never changes the input of a running job.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._warehouse = Warehouse(spark, data_dir)
        self.is_warehouse = files.exists(spark, self._warehouse.path(STAGING_LAYER))
        self._stored = cache(self._find_stored)
        self._rows = cache(lambda name: self.raw(name).count())
        self._hot_keys = cache(self._find_hot_keys)
        self._bytes = cache(lambda name: files.size(spark, self.path(name)))

    def path(self, name: str) -> str:
        """Return the path to a table's data files."""
        if self.is_warehouse and name in EXPORTS:
            return self._stored(name).folder
        path = f"{self._warehouse.root}/raw_{name}.parquet"
        if not files.exists(self.spark, path):
            raise MissingTableError(
                f"The {name} table is neither loaded nor at {path}."
            )
        return path

    def version(self, name: str) -> str:
        """Return an export's version identifier, which changes when the export is replaced."""
        if self.is_warehouse:
            return self._stored(name).name
        return f"files-{self._bytes(name)}-{files.modified_at(self.spark, self.path(name))}"

    def versions(self) -> dict[str, str]:
        """Return the versions of all loaded exports, to record as a derived table's lineage."""
        return {name: self.version(name) for name in EXPORTS if self.is_warehouse}

    def row_count(self, name: str) -> int:
        """Return a table's row count, which Parquet metadata provides without a data scan."""
        return self._rows(name)

    def raw(self, name: str) -> DataFrame:
        """Read an export or feed exactly as it was staged."""
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def typed(self, name: str) -> DataFrame:
        """Read an export, casting timestamps and numbers. Unused columns are never read or cast."""
        return EXPORTS[name].typed(self.raw(name))

    def raw_exports(self) -> dict[str, DataFrame]:
        """Return all nine raw exports, keyed by name."""
        return {name: self.raw(name) for name in EXPORTS}

    def are_large(self, *names: str) -> bool:
        """Return whether all of the named tables are too large to broadcast."""
        broadcast_threshold = self.spark._jconf.autoBroadcastJoinThreshold()
        min_bytes = int(
            self.spark.conf.get(MIN_SAMPLED_BYTES, str(broadcast_threshold))
        )
        return min(map(self._bytes, names)) >= min_bytes

    def bucketed(self, key: str, *names: str) -> list[DataFrame] | None:
        """Read the named exports as typed, bucketed tables for shuffle-free joins on ``key``.

        Return None unless they share a bucket spec on that key. Each bucket is processed by one
        task, so also return None for any hot key other than null, which a join filters out on read.
        """
        if not self.is_warehouse:
            return None
        bucket_spec, *other_specs = {self._stored(name).buckets for name in names}
        if other_specs or not bucket_spec or bucket_spec.key != key:
            return None
        hot_keys = (
            value
            for name in names
            for value in self._hot_keys(name, key, bucket_spec.number)
        )
        if any(value is not None for value in hot_keys):
            return None
        return [
            EXPORTS[name].typed(self._stored(name).read_bucketed(self.spark))
            for name in names
        ]

    def join(
        self,
        rows: DataFrame,
        right_df: DataFrame,
        key: str,
        how: str = "inner",
        *,
        sources: tuple[str, str],
    ) -> DataFrame:
        """Join DataFrames derived from the two ``sources`` tables, salting those tables' hot keys.

        For non-inner joins, ``right_df`` must be unique on the join key. If one side is small
        enough to broadcast, no shuffle or sampling is needed.
        """
        if not self.are_large(*(sources if how == "inner" else sources[1:])):
            return skew_join(rows, right_df, key, how)
        right_hot_keys = self._hot_keys(sources[1], key) if how == "inner" else None
        return salted_join(
            rows, right_df, key, how, self._hot_keys(sources[0], key), right_hot_keys
        )

    def built(self, table: str) -> DataFrame | None:
        """Return a warehouse table if it was built from these exact export versions, else None."""
        version = self._warehouse.version(table) if self.is_warehouse else None
        return (
            version.read(self.spark)
            if version and version.inputs == self.versions()
            else None
        )

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a table as a stream of incoming Parquet files, oldest first.

        Each micro-batch reads whole files up to ``max_batch_bytes``, and always at least one file.
        """
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        # The file source accepts a single file only as a glob pattern, so wrap the name in braces.
        parent_dir, _, basename = self.path(name).rpartition("/")
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            f"{parent_dir}/{{{basename}}}"
        )

    def _find_stored(self, name: str) -> Version:
        self._warehouse.require(f"{STAGING_LAYER}.{name}")
        return self._warehouse.version(f"{STAGING_LAYER}.{name}")

    def _find_hot_keys(
        self, name: str, key: str, num_partitions: int | None = None
    ) -> HotKeys:
        return find_hot_keys(
            self.raw(name), key, self._bytes(name) // _BYTES_PER_ROW, num_partitions
        )
