"""Market basket analysis. A basket is the set of distinct items in an order, with no size limit."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
    try_divide,
)

from salesmart.functions.columns import row_count
from salesmart.functions.text import UNKNOWN
from salesmart.operators.components import connected_components
from salesmart.operators.frames import global_aggregate
from salesmart.operators.joins import skew_join
from salesmart.operators.pairs import find_connectivity_pairs, find_frequent_pairs
from salesmart.plans.mart.dimensions import with_category
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


def _basket_members(staging: Staging) -> DataFrame:
    """Materialize the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    items = staging.raw("order_items").where(
        "order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return materialize(
        items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift.

    ``confidence`` is the fraction of baskets with ``product_a`` that also contain ``product_b``.
    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    basket_items = _basket_members(Staging(spark, data_dir))
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    baskets_per_product = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        counts = baskets_per_product.toDF(f"product_{side}", f"orders_{side}")
        pairs = skew_join(pairs, counts, f"product_{side}")

    confidence = col("pair_orders") / col("orders_a")
    basket_count = global_aggregate(basket_items, count_distinct("basket"))
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * basket_count / col("orders_b")).alias("lift"),
    )


def copurchase_groups(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products share an edge if at least ``min_orders`` baskets contain both. The group id is
    the component's smallest product id. Isolated products form singleton groups.
    """
    basket_items = _basket_members(Staging(spark, data_dir))
    components = connected_components(find_connectivity_pairs(basket_items, min_orders))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), row_count().alias("group_size")
    )
    product_groups = skew_join(components, groups, "component")
    products = basket_items.select(col("item").alias("node")).distinct()
    return products.join(product_groups, "node", "left").select(
        col("node").alias("product_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def category_itemsets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, one_basket_in: int = 1000
) -> DataFrame:
    """Find frequent category itemsets of any size using FP-growth.

    An itemset is frequent if it occurs in at least ``min_orders`` baskets and its support is at
    least ``1 / one_basket_in``. Items with an unknown category are excluded. Basket size is bounded
    by the number of categories in the translation table, so arrays stay small even for bulk orders.
    """
    staging = Staging(spark, data_dir)
    items = with_category(
        staging.raw("order_items").where("order_id IS NOT NULL"), staging
    )
    items_by_order = items.where(col("category") != UNKNOWN).groupBy("order_id")
    baskets = materialize(
        items_by_order.agg(collect_set("category").alias("items")).drop("order_id")
    )

    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count / one_basket_in))
    if basket_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    else:
        # FP-growth uses ceil(minSupport * basket_count); subtract 0.5 to get exactly min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
