"""Anomaly detection for values that are well formed but implausible."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    isnull,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from salesmart.functions.columns import zero_if_null
from salesmart.functions.dates import hours_between
from salesmart.operators.frames import sort_small_report
from salesmart.operators.joins import skew_join, semi_join
from salesmart.operators.percentiles import exact_percentiles, median
from salesmart.plans.mart.dimensions import build_dim_date
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.staging import Staging

# Order lifecycle steps in their expected sequence, mapped to their timestamp columns.
_ORDER_STEP_TIMESTAMPS = {
    "purchase": "order_purchase_ts",
    "approved": "order_approved_ts",
    "carrier": "order_delivered_carrier_ts",
    "delivered": "order_delivered_customer_ts",
}


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair of an order's steps, adjacent or not, with out-of-order timestamps."""
    comparisons = [
        struct(
            lit(earlier).alias("earlier_step"),
            lit(later).alias("later_step"),
            hours_between(
                _ORDER_STEP_TIMESTAMPS[later], _ORDER_STEP_TIMESTAMPS[earlier]
            ).alias("hours_reversed"),
        )
        for earlier, later in combinations(_ORDER_STEP_TIMESTAMPS, 2)
    ]
    orders = Staging(spark, data_dir).typed("orders")
    # Deduplicate after filtering so that only violations are shuffled.
    step_pairs = orders.select("order_id", inline(array(*comparisons)))
    return step_pairs.where("hours_reversed > 0").distinct()


def find_price_outliers(items: DataFrame, factor: float, min_sales: int) -> DataFrame:
    """Return typed items priced more than ``factor`` times above or below their product's median.

    Only positive prices are considered, and only products with at least ``min_sales`` of them.
    A product whose maximum price is within ``factor`` times its minimum has no outliers, so a
    cheap min/max prefilter avoids computing the exact median for most products.
    """
    price = col("price")
    median_price = col("median_price")
    sales = items.where(col("product_id").isNotNull() & (price > 0)).select(
        "order_id", "order_item_id", "product_id", price
    )
    price_ranges = sales.groupBy("product_id").agg(
        count(price).alias("sales"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    candidates = price_ranges.where(
        (col("sales") >= min_sales) & (col("high") > col("low") * factor)
    )
    prices = semi_join(sales.select("product_id", price), candidates, "product_id")
    medians = exact_percentiles(prices, ["product_id"], median_price=median("price"))
    return (
        skew_join(sales, medians, "product_id")
        .where((price > median_price * factor) | (price * factor < median_price))
        .select(*sales.columns, median_price, (price / median_price).alias("ratio"))
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5.0, min_sales: int = 5
) -> DataFrame:
    """Find item prices far from their product's median, such as misplaced decimal points."""
    return find_price_outliers(
        Staging(spark, data_dir).typed("order_items"), factor, min_sales
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 8, min_change: float = 0.5
) -> DataFrame:
    """Find days with abnormally high or low order volume, such as a gap in the exports.

    Key and range tests cannot detect missing rows. A day's baseline is the median order count
    over the last ``weeks`` occurrences of the same weekday that had orders, however far back, so
    a gap of any length is reported in full. Near the start of the calendar, later weeks fill the
    window. A day is flagged if it deviates from the baseline by more than both the fraction
    ``min_change`` and three Poisson standard deviations, which allows for random variation.
    """
    staging = Staging(spark, data_dir)
    counts = (
        unique_orders(staging)
        .groupBy(col("purchase_date_key").alias("date_key"))
        .count()
    )
    days = build_dim_date(staging).join(counts, "date_key", "left")

    weekday_window = Window.partitionBy("day_of_week").orderBy("date_key")
    full_window = weekday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_preceding = count("count").over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.withColumns(
        {"filled": collect_list("count").over(full_window), "place": n_preceding}
    )

    other_counts = F.filter(
        "filled", lambda _, index: (index != col("place")) | isnull("count")
    )
    start_index = greatest(col("place") - weeks, lit(0)).cast("int")
    days = days.withColumn(
        "compared", sort_array(F.slice(other_counts, start_index + 1, weeks))
    )
    middle_values = (
        get("compared", shiftright(size("compared") - n, 1)) for n in (0, 1)
    )
    baseline = sum(middle_values) / 2
    actual = col("orders")
    expected = col("expected_orders")
    tolerance = greatest(3 * sqrt(expected + 1), expected * min_change)
    anomalies = (
        days.select(
            "date_key",
            zero_if_null("count").alias("orders"),
            baseline.alias("expected_orders"),
        )
        .where(F.abs(actual - expected) > tolerance)
        .withColumn("verdict", when(actual > expected, "spike").otherwise("drop"))
    )
    return sort_small_report(anomalies, "date_key")
