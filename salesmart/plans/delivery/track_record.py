"""Point-in-time seller features for each sale.

Unlike the all-time scorecard, these features do not leak future data, so they can be used to
train or evaluate a model that is applied at purchase time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from salesmart.functions.columns import row_count
from salesmart.operators.frames import union_and_group, union_by_name
from salesmart.operators.groups import split_by_group_size
from salesmart.operators.history import totals_before
from salesmart.operators.joins import skew_join, semi_join
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging

_SELLER_TIME_KEY = ["seller_id", "time"]


def seller_track_record(
    spark: SparkSession, data_dir: str, max_copied_answers: int = 100
) -> DataFrame:
    """Compute the seller's order, delivery and review metrics from strictly before each sale.

    A sale is an (order, seller) pair with a purchase timestamp. A delivery counts from when the
    customer received it, and a review with a parseable score from when it was answered. Events
    timestamped before their own order's purchase are ignored.

    An order's reviews are replicated to each of its sellers. Hot orders, with more than
    ``max_copied_answers`` distinct answer timestamps, use an as-of lookup instead, which gives
    the same result.
    """
    staging = Staging(spark, data_dir)
    orders = materialize(
        unique_orders(staging)
        .where("order_purchase_ts IS NOT NULL")
        .select(
            "order_id", "order_purchase_ts", "order_delivered_customer_ts", "is_late"
        )
    )
    sellers = (
        staging.raw("order_items").select("order_id", "seller_id").dropna().distinct()
    )
    sales = materialize(skew_join(sellers, orders, "order_id"))
    sale_keys = sales.select("order_id", "seller_id")

    purchases = sales.selectExpr(
        "seller_id", "order_purchase_ts AS time", "1 AS prior_orders"
    )
    deliveries = sales.where(
        "order_delivered_customer_ts >= order_purchase_ts"
    ).selectExpr(
        "seller_id",
        "order_delivered_customer_ts AS time",
        "1 AS prior_deliveries",
        "int(is_late) AS late",
        "int(is_late IS NOT NULL) AS promised",
    )
    regular_reviews, hot_reviews = split_by_group_size(
        _aggregate_review_scores(staging, orders), ["order_id"], max_copied_answers
    )
    reviews = skew_join(sale_keys, regular_reviews, "order_id").drop("order_id")
    history = totals_before(
        purchases, union_by_name([purchases, deliveries, reviews]), *_SELLER_TIME_KEY
    )
    if hot_reviews is not None:
        history = _with_hot_order_reviews(materialize(history), sale_keys, hot_reviews)

    timestamped_sales = sales.withColumn("time", col("order_purchase_ts"))
    return skew_join(timestamped_sales, history, _SELLER_TIME_KEY).select(
        "order_id",
        "seller_id",
        "order_purchase_ts",
        "prior_orders",
        "prior_deliveries",
        try_divide("late", "promised").alias("late_rate"),
        "prior_reviews",
        try_divide("score_sum", "prior_reviews").alias("review_score"),
    )


def _aggregate_review_scores(staging: Staging, orders: DataFrame) -> DataFrame:
    """Materialize the count and sum of review scores per order and answer ``time``."""
    scored_reviews = staging.typed("order_reviews").where("review_score IS NOT NULL")
    review_totals = scored_reviews.groupBy(
        "order_id", col("review_answer_ts").alias("time")
    ).agg(row_count().alias("prior_reviews"), F.sum("review_score").alias("score_sum"))
    valid_totals = skew_join(review_totals, orders, "order_id").where(
        "time >= order_purchase_ts"
    )
    return materialize(valid_totals.select(*review_totals.columns))


def _with_hot_order_reviews(
    history: DataFrame, sale_keys: DataFrame, hot_reviews: DataFrame
) -> DataFrame:
    """Add the review totals of each seller's hot orders from before each history row's ``time``."""
    hot_sale_keys = semi_join(sale_keys, hot_reviews, "order_id")
    lookups = materialize(
        skew_join(history.select(*_SELLER_TIME_KEY), hot_sale_keys, "seller_id")
    )
    order_review_totals = totals_before(lookups, hot_reviews, "order_id", "time")
    seller_review_totals = skew_join(lookups, order_review_totals, ["order_id", "time"])
    sums = (
        F.sum(name).alias(name)
        for name in history.columns
        if name not in _SELLER_TIME_KEY
    )
    return union_and_group(_SELLER_TIME_KEY, history, seller_review_totals).agg(*sums)
