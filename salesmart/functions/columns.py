"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, col, count, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def row_count() -> Column:
    """Return an aggregate expression that counts rows."""
    return count(lit(1))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def true_rate(condition: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of rows where a condition is true, ignoring nulls."""
    return avg(as_column(condition).cast("int"))
