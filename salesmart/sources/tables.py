"""Versioned Parquet tables with atomic overwrites.

Each write goes to a new version directory under the table's path. It is committed by a single
rename of a marker file that records its schema, run ID and inputs. Until then, or if the write
fails, readers see the previous version. A path without a commit marker contains no table.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.sources import files

COMMIT_MARKER = "_COMPLETE"


class Buckets(NamedTuple):
    """A bucket spec: each file contains rows from one of ``number`` hash buckets of ``key``."""

    key: str
    number: int


@dataclass(frozen=True)
class Version:
    """A committed table version. ``inputs`` records the source versions it was built from."""

    name: str
    folder: str
    schema: StructType
    partition_by: Sequence[str]
    run_id: str | None
    inputs: Mapping[str, str]
    buckets: Buckets | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version, which is unaffected by later writes."""
        return spark.read.schema(self.schema).parquet(self.folder)

    def read_bucketed(self, spark: SparkSession) -> DataFrame:
        """Read a version that has ``buckets``, to join or group by its key without a shuffle."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.buckets.key}) INTO {self.buckets.number} BUCKETS "
                f"LOCATION {sql_string(files.qualify_path(spark, self.folder))}"
            )
            return spark.table(table_name)


def sql_string(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compression(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd, which unlike Snappy halves hex IDs in size."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
    options: Mapping[str, str] | None = None,
    run_id: str | None = None,
    inputs: Mapping[str, str] | None = None,
) -> Version:
    """Write a DataFrame and commit it as the table's current version.

    Setting ``buckets`` does not cause a shuffle: each task writes one file per bucket.
    """
    spark = df.sparkSession
    partition_cols = [*partition_by] or None
    version_dir = files.OwnedFolder(spark, path, prefix="version")
    try:
        writer = df.write.mode("append").option("compression", compression(spark))
        writer = writer.options(**(options or {}))
        if buckets:
            writer = writer.option("path", files.qualify_path(spark, version_dir.path))
            writer = writer.bucketBy(buckets.number, buckets.key)
            with _temporary_table_name(spark) as table_name:
                writer.saveAsTable(table_name, "parquet", partitionBy=partition_cols)
        else:
            writer.parquet(version_dir.path, partitionBy=partition_cols)
    except BaseException:
        version_dir.remove()
        raise
    marker = {
        "name": version_dir.path.rpartition("/")[2],
        "schema": df.schema.jsonValue(),
        "partition_by": list(partition_by),
        "run_id": run_id,
        "inputs": dict(inputs or {}),
        "buckets": buckets,
    }
    files.write_text(spark, f"{path}/{COMMIT_MARKER}", json.dumps(marker))
    return _version_from_marker(path, marker)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at the path."""
    return files.exists(spark, f"{path}/{COMMIT_MARKER}")


def current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the current version, or None if no write has been committed."""
    if not is_complete(spark, path):
        return None
    return _version_from_marker(
        path, json.loads(files.read_text(spark, f"{path}/{COMMIT_MARKER}"))
    )


def read_tables(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more committed tables that share a schema."""
    versions = [current_version(spark, path) for path in paths]
    return spark.read.schema(versions[0].schema).parquet(
        *(version.folder for version in versions)
    )


def version_names(spark: SparkSession, path: str) -> list[str]:
    """List a table's version directory names, whether current, superseded or uncommitted."""
    return [
        version_dir.rpartition("/")[2]
        for version_dir in files.matching(spark, f"{path}/version-*")
    ]


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List non-current version directories, which may be deleted while no job uses the table."""
    current = current_version(spark, path)
    version_dirs = (f"{path}/{name}" for name in version_names(spark, path))
    return [
        version_dir
        for version_dir in version_dirs
        if not current or version_dir != current.folder
    ]


def _version_from_marker(path: str, marker: dict) -> Version:
    schema = StructType.fromJson(marker["schema"])
    buckets = Buckets(*marker["buckets"]) if marker.get("buckets") else None
    version_dir = f"{path}/{marker['name']}"
    return Version(
        **marker | {"folder": version_dir, "schema": schema, "buckets": buckets}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since bucketing requires a catalog entry.

    The table is dropped on exit, but its files remain.
    """
    table_name = f"scratch_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
