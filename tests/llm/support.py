"""Helpers for building small test corpora."""

import os
import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 34",
    "Ünï 漢字 🙂\0end",
    "same again",
    "same again",
]

# Names of the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "words at seed item doc shift text_hash component component_id kept digest row label score "
    "strength statistics lang_pred secrets notices licenses token_ids decoded n_tokens segments "
    "valid state marks start Bucket with.dot"
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    ).coalesce(2)


def sample_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_data_dir(scale)}/{name}.parquet").to_pylist()


def tokenizer_path(name: str = "word_bpe_49k") -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json")


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words with a negligible chance of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def replace_words(words: list[str], *indices: int, mark: str = "other") -> list[str]:
    """Return a copy of ``words`` with those at ``indices`` replaced by ``<mark><index>``."""
    return [
        f"{mark}{index}" if index in indices else word
        for index, word in enumerate(words)
    ]
