"""Revenue over time.

The default measure sums ``payment_total`` over fact rows, so an order counts once per item.
:func:`revenue_fanout_audit` reports how much this fan-out overstates actual payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, month, try_divide

from salesmart.functions.columns import ColumnOrName, row_count
from salesmart.functions.dates import month_start, year_month
from salesmart.operators.frames import sort_small_report
from salesmart.plans.mart.facts import FACT_TABLE, fact_sums_by_order
from salesmart.sources.staging import Staging

_DATE_COLUMN = "purchase_date_key"


def roll_up_year(
    fact: DataFrame, year: int, row_count_expr: Column | None = None
) -> DataFrame:
    """Aggregate ``order_items`` and ``revenue`` by month for one year.

    The year filter is a date range, which is pushed down to the Parquet scan and avoids a join
    with the date dimension. For a pre-aggregated fact, pass ``row_count_expr`` to sum its row
    counts.
    """
    year_fact = fact.where(
        col(_DATE_COLUMN).between(date(year, 1, 1), date(year, 12, 31))
    )
    monthly_totals = year_fact.groupBy(
        lit(year).cast("long").alias("year"),
        month(_DATE_COLUMN).cast("long").alias("month"),
    ).agg(
        (row_count() if row_count_expr is None else row_count_expr).alias(
            "order_items"
        ),
        F.sum("payment_total").alias("revenue"),
    )
    return sort_small_report(monthly_totals, "month")


def revenue_by_month(
    fact: DataFrame, revenue_col: ColumnOrName = "payment_total"
) -> DataFrame:
    """Compute ``revenue`` per ``month_start`` and its three-row rolling mean, ``rev_roll3``.

    The window frame is row-based, so it skips months without sales. The window is unpartitioned,
    but its input has only one row per month.
    """
    monthly_totals = (
        fact.where(col(_DATE_COLUMN).isNotNull())
        .groupBy(month_start(_DATE_COLUMN).cast("timestamp_ntz").alias("month_start"))
        .agg(F.sum(revenue_col).alias("revenue"))
    )
    rolling_window = Window.orderBy("month_start").rowsBetween(-2, Window.currentRow)
    return monthly_totals.withColumn("rev_roll3", avg("revenue").over(rolling_window))


def year_month_rollup(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Roll up order items and revenue by month for one year."""
    staging = Staging(spark, data_dir)
    if (fact := staging.built(FACT_TABLE)) is not None:
        return roll_up_year(fact, year)
    return roll_up_year(fact_sums_by_order(staging, year), year, F.sum("fact_rows"))


def monthly_revenue(
    spark: SparkSession, data_dir: str, measure: str = "payment_total"
) -> DataFrame:
    """Compute monthly revenue, with a rolling mean that smooths promotion peaks.

    ``measure`` is one of ``payment_total``, ``order_payment``, ``item_gross`` or ``item_price``.
    """
    staging = Staging(spark, data_dir)
    fact = staging.built(FACT_TABLE)
    if fact is None or measure not in fact.columns:
        fact = fact_sums_by_order(staging)
    return revenue_by_month(fact, measure)


def revenue_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue across all measures.

    ``overstatement`` is the ratio of payments summed at item grain to the same payments
    counted once per order.
    """
    orders = fact_sums_by_order(Staging(spark, data_dir)).where(
        col(_DATE_COLUMN).isNotNull()
    )
    monthly_totals = orders.groupBy(year_month(_DATE_COLUMN).alias("year_month")).agg(
        F.sum("fact_rows").alias("order_items"),
        row_count().alias("orders"),
        F.sum("payment_total").alias("item_grain_payment"),
        *(
            F.sum(name).alias(name)
            for name in ("order_payment", "item_gross", "item_price")
        ),
    )
    return monthly_totals.withColumn(
        "overstatement", try_divide("item_grain_payment", "order_payment")
    )
