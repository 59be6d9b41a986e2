"""Order fulfilment funnel, open order backlog and review scores by delivery delay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from salesmart.functions.columns import row_count, true_rate
from salesmart.functions.dates import date_of, hours_between, year_month
from salesmart.functions.text import normalize_code
from salesmart.operators.calendar import fill_missing_dates
from salesmart.operators.percentiles import exact_percentiles, median
from salesmart.plans.mart.dimensions import calendar_span, with_customer
from salesmart.plans.mart.orders import summarize_by_order, unique_orders
from salesmart.sources.staging import Staging

# Funnel stages after the purchase, as (stage name, duration column, timestamp column).
_STAGES = (
    ("approved", "approval_hours", "order_approved_ts"),
    ("shipped", "handling_hours", "order_delivered_carrier_ts"),
    ("delivered", "transit_hours", "order_delivered_customer_ts"),
)


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's order count and exact median duration in hours for each funnel stage.

    An order reaches a stage only if it reached the previous one and its timestamps are in
    chronological order, so the counts never increase along the funnel.
    """
    durations = []
    reached = lit(True)
    start_col = "order_purchase_ts"
    for _, duration_col, end_col in _STAGES:
        reached = reached & (col(end_col) >= col(start_col))
        durations.append(
            when(reached, hours_between(start_col, end_col)).alias(duration_col)
        )
        start_col = end_col

    orders = unique_orders(Staging(spark, data_dir)).where(
        "purchase_date_key IS NOT NULL"
    )
    order_durations = orders.select(
        year_month("purchase_date_key").alias("year_month"),
        (normalize_code("order_status") == "canceled").alias("is_canceled"),
        *durations,
    )
    monthly_funnel = exact_percentiles(
        order_durations,
        ["year_month"],
        *(count(duration_col).alias(stage) for stage, duration_col, _ in _STAGES),
        count_if("is_canceled").alias("canceled"),
        **{duration_col: median(duration_col) for _, duration_col, _ in _STAGES},
    )
    return monthly_funnel.withColumnRenamed("rows", "purchased")


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's open and overdue orders at the end of every day.

    An order is open from its purchase date until it is delivered, and overdue once its estimated
    delivery date is reached; canceled and unavailable orders are excluded. Each order emits +1 at
    the start of such an interval and -1 at its end, so the cost does not depend on how long orders
    stay open.
    """
    staging = Staging(spark, data_dir)
    eligible_orders = unique_orders(staging).where(
        ~normalize_code("order_status").isin("canceled", "unavailable")
    )
    orders = with_customer(eligible_orders, staging, "customer_state").where(
        "customer_state IS NOT NULL AND purchase_date_key IS NOT NULL"
    )

    def clamp_date(date: Column, min_date: Column) -> Column:
        return when(date >= min_date, date).when(date < min_date, min_date)

    def build_delta(date: Column, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            date.alias("date_key"),
            lit(open_delta).alias("open_orders"),
            lit(overdue_delta).alias("overdue_orders"),
        )

    purchase_date = col("purchase_date_key")
    delivery_date = date_of("order_delivered_customer_ts")
    due_date = clamp_date(date_of("order_estimated_delivery_ts"), purchase_date)
    deltas = array(
        build_delta(purchase_date, 1, 0),
        build_delta(clamp_date(delivery_date, purchase_date), -1, 0),
        build_delta(due_date, 0, 1),
        build_delta(clamp_date(delivery_date, due_date), 0, -1),
    )
    measures = ("open_orders", "overdue_orders")
    daily_deltas = (
        orders.select("customer_state", inline(deltas))
        .where("date_key IS NOT NULL")
        .groupBy("customer_state", "date_key")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    state_window = Window.partitionBy("customer_state").orderBy("date_key")
    filled_deltas = fill_missing_dates(
        daily_deltas, "customer_state", *calendar_span(staging)
    )
    return filled_deltas.withColumns(
        {name: F.sum(name).over(state_window) for name in measures}
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the number of days between estimated and actual delivery."""
    staging = Staging(spark, data_dir)
    score = col("review_score_avg")
    delay = datediff(
        date_of("order_delivered_customer_ts"), date_of("order_estimated_delivery_ts")
    )
    delays = unique_orders(staging).select("order_id", delay.alias("delay_days"))
    return (
        delays.where("delay_days IS NOT NULL")
        .join(
            summarize_by_order(staging, "order_reviews").where(score.between(1, 5)),
            "order_id",
        )
        .groupBy("delay_days")
        .agg(
            row_count().alias("orders"),
            avg(score).alias("mean_score"),
            true_rate(score <= 2).alias("low_score_rate"),
        )
    )
