"""Order-grain datasets, the basis for every report that must not double-count orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from salesmart.functions.columns import zero_if_null
from salesmart.functions.dates import date_of, days_between
from salesmart.functions.money import cents
from salesmart.operators.frames import deduplicate_by_key
from salesmart.plans.mart.dimensions import unique_customers, with_customer
from salesmart.sources.staging import Staging

PERSON_KEY = "customer_unique_id"

_PAYMENT_TOTAL = "sum(payment_value) AS payment_total"
_REVIEW_SCORE_AVG = "avg(review_score) AS review_score_avg"
# Expressions that aggregate a typed table to one row per order, shared by DataFrames and views.
ORDER_SUMMARIES = {
    "order_payments": (_PAYMENT_TOTAL, "count(1) AS payment_rows"),
    "order_reviews": (
        _REVIEW_SCORE_AVG,
        "min(review_creation_ts) AS first_review_created_ts",
    ),
}


def unique_orders(staging: Staging) -> DataFrame:
    """Deduplicate typed orders and add the measures shared across reports.

    ``copies`` counts the order's identical rows in the export; each of its items appears that
    many times in the fact. ``delivery_days`` is the fractional days from purchase to delivery,
    and ``is_late`` flags orders delivered after the estimated delivery date.
    """
    delivered_column = "order_delivered_customer_ts"
    return deduplicate_by_key(staging.typed("orders"), "order_id").withColumns(
        {
            "purchase_date_key": date_of("order_purchase_ts"),
            "delivery_days": days_between("order_purchase_ts", delivered_column),
            "is_late": date_of(delivered_column)
            > date_of("order_estimated_delivery_ts"),
        }
    )


def with_paid_cents(orders: DataFrame, staging: Staging) -> DataFrame:
    """Add ``paid_cents``, each order's payment total (0 if none), to an order-grain DataFrame."""
    payments = staging.typed("order_payments")
    totals = payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("paid_cents")
    )
    return orders.join(totals, "order_id", "left").withColumn(
        "paid_cents", zero_if_null("paid_cents")
    )


def join_known_persons(
    orders: DataFrame, staging: Staging, *customer_columns: str
) -> DataFrame:
    """Join customer attributes and drop orders with a null person key or purchase date."""
    purchases = with_customer(orders, staging, PERSON_KEY, *customer_columns)
    return purchases.where(
        col(PERSON_KEY).isNotNull() & col("purchase_date_key").isNotNull()
    )


def purchase_days(staging: Staging) -> DataFrame:
    """Return each person's purchase dates, with one row per customer record and date.

    Dates are deduplicated before the join, so even a hot customer key contributes few rows.
    """
    purchase_date = date_of("order_purchase_ts").alias("purchase_date_key")
    customer_dates = (
        staging.typed("orders").select("customer_id", purchase_date).distinct()
    )
    purchases = customer_dates.join(
        unique_customers(staging, PERSON_KEY), "customer_id"
    )
    return purchases.select(PERSON_KEY, "purchase_date_key").dropna()


def payment_total() -> Column:
    """Return an aggregate that sums an order's payments, or is null if no amount is parseable."""
    return expr(_PAYMENT_TOTAL)


def review_score_avg() -> Column:
    """Return an aggregate that averages an order's review scores, including out-of-range ones."""
    return expr(_REVIEW_SCORE_AVG)


def summarize_by_order(staging: Staging, table: str) -> DataFrame:
    """Aggregate a table by order id using its expressions in :data:`ORDER_SUMMARIES`."""
    return (
        staging.typed(table).groupBy("order_id").agg(*map(expr, ORDER_SUMMARIES[table]))
    )


def order_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by order id, including ids with no matching order."""
    return summarize_by_order(Staging(spark, data_dir), "order_payments")


def order_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and earliest review timestamp for each order id."""
    return summarize_by_order(Staging(spark, data_dir), "order_reviews")
