"""Parse uploaded CSV files that arrive as rows of ``file_id`` and ``csv_text``.

Uploads come from many sources, so each file is validated independently. Columns are matched by
header name, and malformed files and records are quarantined instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salesmart.functions.csv_text import (
    field_value,
    leaves_quote_open,
    split_fields,
    split_records,
)
from salesmart.sources.scratch import materialize

ACCEPTED = "accepted"


def _parse_uploads(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each file's ``header``, its ``status`` and, if accepted, its data ``records``."""
    records = col("records")
    header = col("header")
    header_names = transform(split_fields(get(records, 0)), field_value)
    matched_names = F.filter(header, lambda name: name.isin(*columns))
    status = (
        when(header.isNull(), "empty")
        .when(sort_array(matched_names) == lit(sorted(columns)), ACCEPTED)
        .otherwise("bad_header")
    )
    data_records = when(col("status") == ACCEPTED, F.slice(records, 2, size(records)))
    return (
        uploads_df.withColumn("records", split_records(col("csv_text")))
        .withColumn("header", header_names)
        .withColumn("status", status)
        .withColumn("records", coalesce(data_records, array()))
    )


def _rejection_reason(record: Column, fields: Column) -> Column:
    """Return the reason a data record is rejected, or null if it is valid."""
    return when(leaves_quote_open(record), "open_quote").when(
        size(fields) != size("header"), "field_count"
    )


def audit_uploads(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's ``status``, ``missing_columns``, ``good_records`` and ``bad_records``."""
    invalid_records = F.filter(
        "records",
        lambda record: _rejection_reason(record, split_fields(record)).isNotNull(),
    )
    missing_columns = array_except(lit(sorted(columns)), coalesce("header", array()))
    validated_df = _parse_uploads(uploads_df, columns).withColumn(
        "bad_records", size(invalid_records).cast("long")
    )
    return validated_df.select(
        "file_id",
        "status",
        missing_columns.alias("missing_columns"),
        (size("records") - col("bad_records")).alias("good_records"),
        "bad_records",
    )


def split_uploads(
    uploads_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split uploads into valid records (``file_id`` and string columns) and quarantined records.

    Quarantined records have ``file_id``, ``record_number`` (1-based; null for a rejected file),
    ``reason`` and ``rejected_text``. Both DataFrames read from one materialized table, so each
    upload is parsed only once.
    """
    parsed_df = _parse_uploads(uploads_df, columns)
    is_accepted = col("status") == ACCEPTED
    # Split fields before exploding the records; otherwise a later filter would repeat the split.
    entries = transform(
        "records",
        lambda record, index: struct(
            (index + 1).alias("record_number"),
            record.alias("record"),
            split_fields(record).alias("fields"),
        ),
    )
    records_df = parsed_df.select(
        "file_id",
        "header",
        "status",
        when(~is_accepted, col("csv_text")).alias("rejected_file"),
        entries.alias("entries"),
    ).select("file_id", "header", "status", "rejected_file", inline_outer("entries"))
    reason = when(is_accepted, _rejection_reason(col("record"), col("fields")))
    is_header_only = is_accepted & col("record").isNull()
    validated_df = records_df.where(~is_header_only).withColumn(
        "reason", reason.otherwise(col("status"))
    )

    def extract_column(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return field_value(get("fields", position)).alias(name)

    is_valid = col("reason").isNull()
    rejected_text = when(~is_valid, coalesce("record", "rejected_file")).alias(
        "rejected_text"
    )
    audit_cols = ["file_id", "record_number", "reason"]
    materialized_df = materialize(
        validated_df.select(*audit_cols, rejected_text, *map(extract_column, columns))
    )
    return (
        materialized_df.where(is_valid).select("file_id", *columns),
        materialized_df.where(~is_valid).select(*audit_cols, "rejected_text"),
    )
