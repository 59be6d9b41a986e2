"""Revenue by period and payment type. Each payment is counted once, in integer cents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    datediff,
    lag,
    trunc,
    try_divide,
    when,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.dates import year_month
from salesmart.functions.money import cents
from salesmart.functions.text import normalize_code
from salesmart.operators.calendar import fill_missing_dates
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.dimensions import calendar_span, with_customer
from salesmart.plans.mart.orders import unique_orders, with_paid_cents
from salesmart.sources.staging import Staging


def with_to_date_totals(daily_revenue: DataFrame, key: str) -> DataFrame:
    """Add MTD, YTD and prior-year YTD totals of ``revenue_cents`` to a gap-free daily series.

    Window partitions have one row per day, regardless of how many orders a key has.
    """

    def sum_period_to_date(period: str) -> Column:
        period_window = Window.partitionBy(key, trunc("date_key", period)).orderBy(
            "date_key"
        )
        return F.sum("revenue_cents").over(period_window)

    window = Window.partitionBy(key).orderBy("date_key")
    spans_leap_day = datediff("date_key", add_months("date_key", -12)) == 366
    prior_ytd = when(spans_leap_day, lag("ytd_cents", 366).over(window)).otherwise(
        lag("ytd_cents", 365).over(window)
    )
    totals = daily_revenue.withColumns(
        {
            "mtd_cents": sum_period_to_date("month"),
            "ytd_cents": sum_period_to_date("year"),
        }
    )
    return totals.withColumn("prior_ytd_cents", prior_ytd)


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by state for every calendar day, with MTD, YTD and prior-year YTD totals."""
    staging = Staging(spark, data_dir)
    orders = with_paid_cents(unique_orders(staging), staging)
    daily_revenue = (
        with_customer(orders, staging, "customer_state")
        .where("customer_state IS NOT NULL AND purchase_date_key IS NOT NULL")
        .groupBy("customer_state", col("purchase_date_key").alias("date_key"))
        .agg(F.sum("paid_cents").alias("revenue_cents"))
    )
    gap_filled = fill_missing_dates(
        daily_revenue, "customer_state", *calendar_span(staging)
    )
    return with_to_date_totals(gap_filled, "customer_state")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by purchase month and type, with mean installments and share of value."""
    staging = Staging(spark, data_dir)
    order_months = unique_orders(staging).select(
        "order_id", year_month("purchase_date_key").alias("year_month")
    )
    payments = skew_join(
        staging.typed("order_payments"),
        order_months.where("year_month IS NOT NULL"),
        "order_id",
    )
    mix = payments.groupBy(
        "year_month", normalize_code("payment_type").alias("payment_type")
    ).agg(
        row_count().alias("payments"),
        count_distinct("order_id").alias("orders"),
        zero_if_null(F.sum(cents("payment_value"))).alias("value_cents"),
        avg("payment_installments").alias("mean_installments"),
    )
    month_total = F.sum("value_cents").over(Window.partitionBy("year_month"))
    return mix.select(
        "year_month",
        "payment_type",
        "payments",
        "orders",
        "value_cents",
        try_divide("value_cents", month_total).alias("value_share"),
        "mean_installments",
    )
