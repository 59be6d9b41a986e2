"""Product rankings, ABC analysis, and heavy hitters among products and sellers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from salesmart.functions.columns import row_count
from salesmart.functions.money import cents
from salesmart.operators.frames import global_aggregate, union_by_name
from salesmart.operators.ordered import OrderedGroups, group_sum, running_sum
from salesmart.plans.mart.dimensions import with_category
from salesmart.plans.mart.facts import read_fact
from salesmart.sources.staging import Staging

_SKETCH_GROUPS = 256


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top products by item revenue for each year and category.

    Spark applies the rank limit before the shuffle, so each task shuffles at most ``top``
    products per year and category, regardless of category size.
    """
    staging = Staging(spark, data_dir)
    sales = read_fact(staging, payments=False, reviews=False).where(
        "product_id IS NOT NULL AND item_price IS NOT NULL AND purchase_date_key IS NOT NULL"
    )
    year = F.year("purchase_date_key").cast("long").alias("year")
    yearly_sales = sales.groupBy(year, "product_id").agg(
        F.sum(cents("item_price")).alias("revenue_cents"),
        row_count().alias("order_items"),
    )
    window = Window.partitionBy("year", "category").orderBy(
        desc("revenue_cents"), "product_id"
    )
    return (
        with_category(yearly_sales, staging)
        .withColumn("product_rank", row_number().over(window))
        .where(col("product_rank") <= top)
        .select(
            "year",
            "category",
            "product_rank",
            "product_id",
            "revenue_cents",
            "order_items",
        )
    )


def classify_abc(
    revenues: DataFrame, key: str, a_percent: int, b_percent: int
) -> DataFrame:
    """Rank keys by ``revenue_cents`` and classify by the cumulative share of higher-ranked keys.

    The ranking is global, but each task processes only a range of the keys.
    """
    with_sort_key = revenues.withColumn("falling", -col("revenue_cents"))
    ranked = OrderedGroups.all_sliced(with_sort_key, [], ["falling", key]).with_columns(
        rank=running_sum(lit(1)),
        through=running_sum("revenue_cents"),
        total=group_sum("revenue_cents"),
    )
    # Use exact integer arithmetic to avoid rounding errors at class boundaries.
    scaled_preceding = (col("through") - col("revenue_cents")).cast(
        "decimal(20,0)"
    ) * 100
    total = col("total").cast("decimal(20,0)")
    abc_class = (
        when(scaled_preceding < total * a_percent, "A")
        .when(scaled_preceding < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        key,
        "revenue_cents",
        "rank",
        try_divide("through", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_revenue_pareto(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share."""
    fact = read_fact(Staging(spark, data_dir), payments=False, reviews=False)
    has_valid_price = (col("item_price") >= 0.01) & (col("item_price") < math.inf)
    sales = fact.where(col("product_id").isNotNull() & has_valid_price)
    revenues = sales.groupBy("product_id").agg(
        F.sum(cents("item_price")).alias("revenue_cents")
    )
    classified = classify_abc(revenues, "product_id", a_percent, b_percent)
    return classified.withColumnRenamed("rank", "product_rank")


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find ids with at least ``min_share`` of the non-null rows, using frequent-items sketches.

    Each task shuffles a fixed-size sketch instead of raw ids. Sketches are merged in several
    groups to avoid a single-task bottleneck, and the per-group estimates are summed.
    The error in ``units`` is less than ``0.1 * min_share`` of the rows, so the threshold of
    ``0.75 * min_share`` includes every id at or above ``min_share`` and none below half of it.
    """
    max_items_tracked = lit(math.ceil(40 / min_share))
    sketch = call_function(
        "approx_top_k", col(column), max_items_tracked, max_items_tracked
    )
    groups = df.where(col(column).isNotNull()).groupBy(
        spark_partition_id() % _SKETCH_GROUPS
    )
    estimates = groups.agg(sketch.alias("top")).select(
        inline("top").alias("entity_id", "units")
    )
    return (
        estimates.groupBy("entity_id")
        .agg(F.sum("units").alias("units"))
        .withColumn("total_units", global_aggregate(df, count(column)))
        .where(col("units") >= col("total_units") * (0.75 * min_share))
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the products and sellers that account for a large share of all units sold."""
    items = Staging(spark, data_dir).raw("order_items")
    return union_by_name(
        find_heavy_hitters(items, f"{kind}_id", min_share).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in ("product", "seller")
    )
