"""Compact binary encoding of string ids to reduce shuffle size.

Ids make up most of the mart's shuffle bytes, and Spark's shuffle compression cannot shrink random
hex digits. An id of 32 lowercase hex digits is therefore *packed* into the 16 bytes it encodes.
Any other string keeps its bytes, prefixed with a padding byte if it has 16 or more. The encoding
is lossless and preserves equality, but not sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    substring,
    unhex,
    when,
)

_PACKED_BYTES = 16


def pack_id(name: str) -> Column:
    """Encode a string id column as packed binary, preserving nulls."""
    id_col = col(name)
    return (
        when(id_col.rlike(rf"\A[0-9a-f]{{{2 * _PACKED_BYTES}}}\z"), unhex(id_col))
        .when(octet_length(id_col) < _PACKED_BYTES, id_col.cast("binary"))
        .otherwise(concat(lit(" "), id_col).cast("binary"))
    )


def unpack_id(name: str) -> Column:
    """Decode a packed id column to its original string."""
    packed, n_bytes = col(name), length(name)
    return (
        when(n_bytes == _PACKED_BYTES, lower(F.hex(packed)))
        .when(n_bytes < _PACKED_BYTES, packed.cast("string"))
        .otherwise(substring(packed, 2, n_bytes).cast("string"))
    )


def get_string_id_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns ending in ``_id``."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name.endswith("_id")
    ]


def pack_ids(df: DataFrame) -> DataFrame:
    """Pack every column returned by :func:`get_string_id_columns`."""
    return df.withColumns({name: pack_id(name) for name in get_string_id_columns(df)})


def unpack_ids(df: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Unpack the columns of ``df`` that :func:`pack_ids` packs in any of ``source_dfs``."""
    packed_cols = {
        name for source_df in source_dfs for name in get_string_id_columns(source_df)
    }
    return df.withColumns(
        {name: unpack_id(name) for name in df.columns if name in packed_cols}
    )
