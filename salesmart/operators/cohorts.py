"""Monthly cohort retention analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.dates import calendar_months_between, month_start
from salesmart.operators.frames import sort_small_report


def cohort_activity(
    events: DataFrame, member_col: str, date_col: str, max_offset: int, *measures: str
) -> DataFrame:
    """Return the exact count of ``active`` members per ``cohort_month`` and ``month_offset``.

    A member's cohort is the month of their first event. Events with a null member or date are
    ignored, and the columns in ``measures`` are summed. Events are pre-aggregated to one row per
    member and month, so the size of each window partition is bounded by the number of months.
    """

    def build_aggregates() -> list[Column]:
        return [
            row_count().alias("active"),
            *(F.sum(name).alias(name) for name in measures),
        ]

    valid_events = events.where(col(member_col).isNotNull() & col(date_col).isNotNull())
    monthly = valid_events.groupBy(
        member_col, month_start(date_col).alias("month")
    ).agg(*build_aggregates())
    return (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(member_col))
        )
        .withColumn("month_offset", calendar_months_between("cohort_month", "month"))
        .where(col("month_offset") <= max_offset)
        .groupBy("cohort_month", "month_offset")
        .agg(*build_aggregates())
    )


def pivot_cohort_activity(activity: DataFrame, max_offset: int) -> DataFrame:
    """Pivot to one row per cohort, with ``active`` as an array over offsets 0 to ``max_offset``."""
    active_counts = [
        zero_if_null(F.max(when(col("month_offset") == offset, col("active"))))
        for offset in range(max_offset + 1)
    ]
    pivoted = activity.groupBy("cohort_month").agg(
        array(*active_counts).alias("active")
    )
    return sort_small_report(pivoted, "cohort_month")
