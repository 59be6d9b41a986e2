"""Sales and delivery performance metrics per seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, try_divide, when

from salesmart.functions.columns import zero_if_null, row_count, true_rate
from salesmart.operators.effects import fit_two_way_effects
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.dimensions import with_customer
from salesmart.plans.mart.orders import PERSON_KEY, summarize_by_order, unique_orders
from salesmart.sources.staging import Staging


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's sales, buyer count, late handover and delivery rates, and review score.

    Sales and handovers are measured over fact rows. Late deliveries and reviews are order-level
    metrics, and an order counts once for each of its sellers. Rows are aggregated per seller and
    order, then per person, then per seller, so no single task processes all of the largest
    seller's rows.
    """
    staging = Staging(spark, data_dir)
    reviews = summarize_by_order(staging, "order_reviews")
    orders_with_reviews = unique_orders(staging).join(reviews, "order_id", "left")
    orders = with_customer(orders_with_reviews, staging, PERSON_KEY)
    order_items = skew_join(staging.typed("order_items"), orders, "order_id")

    copies = col("copies")
    is_late_handover = col("order_delivered_carrier_ts") > col("shipping_limit_ts")
    per_order = order_items.groupBy(
        "seller_id", "order_id", PERSON_KEY, "is_late", "review_score_avg"
    ).agg(
        F.sum(copies).alias("order_items"),
        F.sum(copies * col("price")).alias("item_revenue"),
        F.sum(copies * is_late_handover.cast("int")).alias("late_handovers"),
        F.sum(when(is_late_handover.isNotNull(), copies)).alias("handovers"),
    )
    seller_metrics = per_order.groupBy("seller_id").agg(
        F.sum("order_items").alias("order_items"),
        F.sum("item_revenue").alias("item_revenue"),
        count_distinct(PERSON_KEY).alias("persons"),
        try_divide(F.sum("late_handovers"), F.sum("handovers")).alias(
            "late_handover_rate"
        ),
        row_count().alias("orders"),
        true_rate("is_late").alias("late_delivery_rate"),
        avg("review_score_avg").alias("review_score"),
    )
    sellers = staging.typed("sellers").select("seller_id", "seller_state").distinct()
    return sellers.join(seller_metrics, "seller_id", "left").withColumns(
        {name: zero_if_null(name) for name in ("order_items", "persons", "orders")}
    )


def seller_delay_effects(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 10.0,
    tolerance_days: float = 0.04,
) -> DataFrame:
    """Estimate seller and destination effects on delivery time.

    A simple average is biased against sellers who ship to remote destinations. Delivery days are
    instead modelled as the overall mean plus a seller effect and a customer zip prefix effect.
    ``penalty`` shrinks effects with few observations towards 0.
    """
    staging = Staging(spark, data_dir)
    delivered_orders = unique_orders(staging).where("delivery_days >= 0")
    orders = with_customer(
        delivered_orders, staging, "customer_zip_code_prefix"
    ).selectExpr("order_id", "customer_zip_code_prefix AS destination", "delivery_days")
    sellers = (
        staging.raw("order_items")
        .selectExpr("order_id", "seller_id AS seller")
        .distinct()
    )
    observations = skew_join(sellers, orders, "order_id").where(
        "seller IS NOT NULL AND destination IS NOT NULL"
    )
    effects = fit_two_way_effects(
        observations,
        "seller",
        "destination",
        "delivery_days",
        penalty=penalty,
        tolerance=tolerance_days,
    )
    return effects.toDF("kind", "entity_id", "observations", "effect_days")
