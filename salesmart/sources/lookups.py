"""Look up the staged rows needed by a merge or streaming batch without a full table scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count

from salesmart.operators.joins import semi_join
from salesmart.operators.screening import has_few_keys, screen
from salesmart.sources import tables
from salesmart.sources.batch_tables import KeyedLog, bucket_rows
from salesmart.sources.staging import Staging

# A batch with this fraction of a table's rows, such as an initial load, needs most of it anyway.
_LARGE_BATCH_SHARE = 0.1
# With this many keys per bucket, a batch would read 95% of the buckets.
_KEYS_PER_BUCKET_THRESHOLD = 3


class StagedLookups:
    """Copies of staged tables, bucketed by lookup key and stored in ``folder``.

    Each copy is built when a small batch first needs it, and rebuilt after its source is reloaded.
    """

    def __init__(self, staging: Staging, folder: str) -> None:
        self._staging = staging
        self._folder = folder

    def matching(self, name: str, key: str, batch_df: DataFrame) -> DataFrame:
        """Return a superset of an export's typed rows whose key is in a materialized batch."""
        spark = self._staging.spark
        table_rows = self._staging.row_count(name)
        typed_df = self._staging.typed(name)
        num_buckets = table_rows / bucket_rows(spark)
        if num_buckets <= 1:
            return typed_df
        batch_rows, num_keys = batch_df.agg(
            count("*"), approx_count_distinct(key)
        ).first()
        if (
            batch_rows >= _LARGE_BATCH_SHARE * table_rows
            or num_keys >= _KEYS_PER_BUCKET_THRESHOLD * num_buckets
        ):
            if has_few_keys(batch_df):
                return semi_join(typed_df, batch_df, key, null_safe=True)
            return screen(typed_df, batch_df, [key])[0]
        lookup_table = KeyedLog(spark, self._path(f"{name}_by_{key}", name), [key])
        lookup_table.load(typed_df, table_rows)
        return lookup_table.before(0, keys_of=batch_df)

    def derived(
        self, name: str, source: str, build: Callable[[Staging], DataFrame]
    ) -> DataFrame:
        """Return a small derived table, built once per version of the export ``source``."""
        spark = self._staging.spark
        path = self._path(name, source)
        existing_version = tables.current_version(spark, path)
        return (
            existing_version or tables.write_table(build(self._staging), path)
        ).read(spark)

    def _path(self, name: str, source: str) -> str:
        return f"{self._folder}/{name}/{self._staging.version(source)}"
