"""Normalization of labels, codes and free-form text."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim, when

from salesmart.functions.columns import ColumnOrName, as_column

UNKNOWN = "unknown"


def normalize_label(text: ColumnOrName) -> Column:
    """Trim spaces and replace null or blank values with 'unknown'. Case is preserved."""
    trimmed = trim(as_column(text).cast("string"))
    return when(trimmed != "", trimmed).otherwise(UNKNOWN)


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a status or type code to a lowercase label."""
    return lower(normalize_label(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF.
    Apply this to distinct values rather than to every row.
    """

    @pandas_udf("string")
    def normalize_nfd(texts):
        return texts.str.normalize("NFD")

    unaccented = regexp_replace(normalize_nfd(text), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))
