"""Storage for the mart's layers: Parquet tables registered in the Spark catalog."""

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.session import run_concurrently
from salesmart.sources import files, tables
from salesmart.sources.scratch import scratch_path


class MissingTableError(LookupError):
    """Raised when required tables are missing or were not fully written."""


class TableWriteError(RuntimeError):
    """Raised when a table overwrite fails. The existing data is left unchanged."""


class Warehouse:
    """Manages tables named ``layer.name`` and stored at ``<root>/<layer>/<name>``.

    Each layer is a catalog namespace, so stored tables can be queried with ``spark.sql``.
    ``prefix`` is prepended to namespace names so that several warehouses can share a catalog.
    With a ``run_id``, writes are idempotent: a table that this run has already committed from
    the same inputs is not rewritten, so a restarted job skips completed work.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.prefix = prefix
        self.run_id = run_id
        self._catalog_lock = Lock()
        self._known_layers: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, or by default a scratch one with unique namespaces."""
        if root is not None:
            return cls(spark, root)
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            prefix=f"scratch_{uuid4().hex[:12]}_",
        )

    def path(self, table: str) -> str:
        """Return the storage path of a table or layer."""
        return f"{self.root}/{table.replace('.', '/')}"

    def catalog_name(self, table: str) -> str:
        """Return the catalog identifier of a table, view or layer."""
        return self.prefix + table

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        buckets: tables.Buckets | None = None,
        options: Mapping[str, str] | None = None,
        inputs: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Atomically overwrite a table, record its ``inputs``, and return the stored rows."""
        path = self.path(table)
        lineage = {"run_id": self.run_id, "inputs": inputs or {}}
        version = tables.current_version(self.spark, path) if self.run_id else None
        if (
            not version
            or {"run_id": version.run_id, "inputs": version.inputs} != lineage
        ):
            layout = {
                "partition_by": partition_by,
                "buckets": buckets,
                "options": options,
            }
            try:
                version = tables.write_table(df, path, **layout, **lineage)
            except Exception as error:
                raise TableWriteError(f"Could not replace {table}: {error}") from error
        stored_df = version.read(self.spark)
        self.register(table, version.folder, stored_df.schema, partition_by)
        return stored_df

    def write_all(
        self,
        layer: str,
        dfs: Mapping[str, DataFrame],
        inputs: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables in one layer concurrently."""
        write = partial(self.write, inputs=inputs)
        write_tasks = [
            partial(write, f"{layer}.{name}", df) for name, df in dfs.items()
        ]
        return dict(zip(dfs, run_concurrently(self.spark, write_tasks), strict=True))

    def version(self, table: str) -> tables.Version | None:
        """Return the current version of a table. Any Parquet reader can open its ``folder``."""
        return tables.current_version(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a stored table by path, with no catalog access or side effects."""
        self.require(table)
        return tables.read_tables(self.spark, self.path(table))

    def require(self, *names: str) -> None:
        """Raise ``MissingTableError`` listing any given tables that are missing or incomplete."""
        missing = [
            name
            for name in names
            if not tables.is_complete(self.spark, self.path(name))
        ]
        if missing:
            raise MissingTableError(
                f"{self.root} lacks {', '.join(missing)}. "
                f"Build it first: python -m salesmart refresh <csv folder> {self.root}"
            )

    def register(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register Parquet files as an external table without copying or modifying them."""
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        location = f"LOCATION {tables.sql_string(files.qualify_path(self.spark, path))}"
        with self._catalog_lock:
            self._create_namespace(table)
            if catalog.tableExists(name):
                # Dropping a managed table would delete data that this library did not write.
                if catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is not a table of this mart; choose another prefix."
                    )
                if not partition_by and self._is_plain_table_of(name, schema):
                    self.spark.sql(f"ALTER TABLE {name} SET {location}")
                    return
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partitioning} {location}"
            )
            if partition_by:
                catalog.recoverPartitions(name)

    def register_stored(self) -> None:
        """Register all stored tables, for a session whose catalog does not contain them yet."""
        for marker in files.matching(
            self.spark, f"{self.root}/*/*/{tables.COMMIT_MARKER}"
        ):
            table = ".".join(marker.split("/")[-3:-1])
            version = self.version(table)
            self.register(
                table, version.folder, self.read(table).schema, version.partition_by
            )

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a catalog view and return it."""
        with self._catalog_lock:
            self._create_namespace(view)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}"
            )
        return self.spark.table(self.catalog_name(view))

    def _is_plain_table_of(self, name: str, schema: StructType) -> bool:
        """Return whether a catalog table is unpartitioned and matches ``schema``.

        Such a table's location can be changed without dropping it, so it stays queryable.
        """
        # DESCRIBE TABLE returns extra rows for a partitioned table, so it never matches.
        describe_rows = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        return [
            (row.col_name, row.data_type) for row in describe_rows
        ] == expected_columns

    def _create_namespace(self, table: str) -> None:
        layer = table.partition(".")[0]
        if layer not in self._known_layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(layer)} "
                f"LOCATION {tables.sql_string(self.path(layer))}"
            )
            self._known_layers.add(layer)
