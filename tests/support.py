"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesmart.definitions import inline_dependencies, get_sql_definition
from salesmart.operators.groups import MAX_GROUP_ROWS_KEY
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.staging import MIN_SAMPLED_BYTES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force large-data query plans on small inputs: shuffle joins, many partitions,
# and skewed groups split across tasks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MAX_GROUP_ROWS_KEY: "10",
    MIN_SAMPLED_BYTES: "0",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Missing columns are null."""
    columns = (column.split() for column in RAW_SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def write_raw(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the raw tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            raw_table(name, tables.pop(name, [])), folder / f"raw_{name}.parquet"
        )
    assert not tables
    return str(folder)


def read_raw(data_dir: str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/raw_{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query on the raw tables in `data_dir`. It may reference the SQL definitions."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(data_dir) / f"raw_{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW raw_{name} AS FROM read_parquet('{source}')"
            )
        return connection.sql(inline_dependencies(query)).to_arrow_table()


def reference_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(data_dir, get_sql_definition(name)).to_pylist()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a SQL query's result."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (f.name, getattr(f.type, "value_type", None), f.type.id)
            for f in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert get_schema(actual) == get_schema(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total size in bytes of the new shuffle files still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(str(folder)).rglob("shuffle_*.data")
        }

    existing_files, n_bytes = list_shuffle_files(), 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += file.stat().st_size
    return n_bytes


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
