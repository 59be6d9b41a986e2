"""Delivery time and freight cost metrics by route and distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    grouping,
    percentile_approx,
    when,
)

from salesmart.functions.columns import row_count, true_rate
from salesmart.functions.dates import days_between
from salesmart.functions.geo import distance_km
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import skew_join
from salesmart.operators.percentiles import Percentile, exact_percentiles, median
from salesmart.plans.delivery.places import build_zip_centroids, with_position
from salesmart.plans.mart.dimensions import with_customer, with_seller
from salesmart.plans.mart.facts import ITEMS_WITH_ORDERS
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


def _delivered_orders(staging: Staging) -> DataFrame:
    """Return orders delivered at or after their purchase time, with ``customer_state`` added."""
    delivered_orders = unique_orders(staging).where("delivery_days >= 0")
    return with_customer(delivered_orders, staging, "customer_state")


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery time statistics and the late delivery rate per shipping lane.

    A lane is a (seller state, customer state) pair. An order counts once for each distinct lane
    among its items.
    """
    staging = Staging(spark, data_dir)
    lane_keys = ["seller_state", "customer_state"]
    items = with_seller(staging.raw("order_items"), staging, "seller_state")
    origins = (
        items.where("seller_state IS NOT NULL")
        .select("order_id", "seller_state")
        .distinct()
    )
    orders = _delivered_orders(staging).where("customer_state IS NOT NULL")
    lane_stats = exact_percentiles(
        skew_join(origins, orders, "order_id").select(
            *lane_keys, "delivery_days", "is_late"
        ),
        lane_keys,
        avg("delivery_days").alias("mean_days"),
        true_rate("is_late").alias("late_rate"),
        median_days=median("delivery_days"),
        p90_days=Percentile("delivery_days", 0.9),
    )
    return lane_stats.select(
        *lane_keys,
        col("rows").alias("orders"),
        "mean_days",
        "median_days",
        "p90_days",
        "late_rate",
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state and overall.

    Each task emits one bounded quantile sketch per state, which avoids a sort. An estimate's
    rank error is at most ``rank_error`` times the group's order count. The overall row is
    always returned, with null percentiles if there are no deliveries.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    accuracy = round(1 / rank_error)
    estimates = percentile_approx("delivery_days", list(quantiles.values()), accuracy)
    placeholder_row = spark.range(1, numPartitions=1)
    padded_orders = union_by_name(
        [_delivered_orders(Staging(spark, data_dir)), placeholder_row]
    )
    summary = padded_orders.rollup("customer_state").agg(
        when(grouping("customer_state") == 1, "all").otherwise("state").alias("level"),
        count("delivery_days").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
    report = summary.where("orders > 0 OR level = 'all'")
    return report.select("level", "customer_state", "orders", *quantiles)


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Compute mean freight and delivery time of fact rows per seller-customer distance band.

    Distance is measured between zip prefix centroids. Rows missing either centroid go into a
    null band, so the band counts add up to the fact table's row count.
    """
    staging = Staging(spark, data_dir)
    centroids = materialize(build_zip_centroids(staging))
    items = with_seller(staging.typed("order_items"), staging, "seller_zip_code_prefix")
    orders = with_customer(staging.typed("orders"), staging, "customer_zip_code_prefix")
    orders = orders.withColumn(
        "delivery_days",
        days_between("order_purchase_ts", "order_delivered_customer_ts"),
    )
    shipments = staging.join(
        with_position(items, centroids, "seller"),
        with_position(orders, centroids, "customer"),
        "order_id",
        sources=ITEMS_WITH_ORDERS,
    ).withColumn("km", distance_km("seller_position", "customer_position"))

    band_start = (floor(col("km") / band_km) * band_km).cast("int")
    return shipments.groupBy(band_start.alias("band_start_km")).agg(
        row_count().alias("order_items"),
        avg("km").alias("mean_km"),
        avg("freight_value").alias("mean_freight"),
        avg("delivery_days").alias("mean_delivery_days"),
    )
