"""Predicting low review scores, so that support can contact the buyer proactively."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.functions.columns import zero_if_null
from salesmart.functions.dates import days_between
from salesmart.functions.text import normalize_code
from salesmart.models import DEFAULT_CUTOFF
from salesmart.models.linear import LinearModel, log_scale
from salesmart.plans.mart.facts import order_totals
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


def low_review_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the probability that each reviewed order from ``cutoff`` onward scores 2 or less.

    A logistic regression is trained on the delivery, status, item and payment features of
    earlier orders. Reviews are used only for the label.
    """
    staging = Staging(spark, data_dir)
    days_late = days_between(
        "order_estimated_delivery_ts", "order_delivered_customer_ts"
    )
    features = {
        "delivery_time": log_scale("delivery_days"),
        "lateness": log_scale(days_late),
        "was_late": col("is_late").cast("int"),
        "undelivered": col("delivery_days").isNull().cast("int"),
        "called_off": normalize_code("order_status")
        .isin("canceled", "unavailable")
        .cast("int"),
        "items": log_scale("item_rows"),
        "parcels": log_scale("sellers"),
        "freight": log_scale("freight_total"),
        "paid": log_scale(zero_if_null("payment_total")),
    }
    reviewed = order_totals(staging).where("review_score_avg IS NOT NULL")
    orders = materialize(
        unique_orders(staging)
        .join(reviewed, "order_id")
        .withColumns({"is_low": col("review_score_avg") <= 2, **features})
        .select("order_id", "purchase_date_key", "is_low", *features)
    )
    is_train = col("purchase_date_key") < cutoff
    model = LinearModel.fit(
        orders.where(is_train), list(features), col("is_low"), logistic=True
    )
    return orders.where(~is_train).select(
        "order_id", "is_low", model.prediction().alias("low_probability")
    )
