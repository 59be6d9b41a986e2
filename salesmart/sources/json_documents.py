"""Read and write small JSON documents for web pages, which need one named file, not part files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from salesmart.sources import files


def write_document(document_df: DataFrame, path: str) -> None:
    """Overwrite a file with a DataFrame's single value as JSON, including null fields."""
    json_col = to_json("content", {"ignoreNullFields": "false"})
    (json_text,) = document_df.toDF("content").select(json_col).first()
    files.write_text(document_df.sparkSession, path, json_text + "\n")


def read_scalars(
    spark: SparkSession, path: str, schema: DataType, unnamed: str
) -> DataFrame:
    """Flatten a JSON document with the given schema into one row per string, number or null.

    ``field`` is the nearest enclosing object key, or ``unnamed`` if there is none. ``outer_index``
    and ``inner_index`` are the positions in the two outermost enclosing arrays. The value is in
    ``text_value`` or ``number_value``.
    """

    def flatten_scalars(
        value: Column, data_type: DataType, field_name: str, indexes: list[Column]
    ) -> Column:
        if isinstance(data_type, StructType):
            field_scalars = [
                flatten_scalars(value[field.name], field.dataType, field.name, indexes)
                for field in data_type.fields
            ]
            return concat(*field_scalars)
        if isinstance(data_type, ArrayType):
            return flatten(
                transform(
                    value,
                    lambda element, index: flatten_scalars(
                        element, data_type.elementType, field_name, [*indexes, index]
                    ),
                )
            )
        outer_index, inner_index, *_ = *indexes, lit(0), lit(0)
        null = lit(None)
        text_value, number_value = (
            (value, null) if isinstance(data_type, StringType) else (null, value)
        )
        scalar = struct(
            lit(field_name).alias("field"),
            outer_index.alias("outer_index"),
            inner_index.alias("inner_index"),
            text_value.cast("string").alias("text_value"),
            number_value.cast("double").alias("number_value"),
        )
        return array(scalar)

    content = from_json("value", schema, {"mode": "FAILFAST"}).alias("content")
    document_df = spark.read.text(path, wholetext=True).select(content)
    return document_df.select(
        inline(flatten_scalars(col("content"), schema, unnamed, []))
    )
