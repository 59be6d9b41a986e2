"""Product category rankings by revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from salesmart.functions.columns import ColumnOrName
from salesmart.functions.money import format_currency
from salesmart.functions.text import normalize_label
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.dimensions import build_dim_product
from salesmart.plans.mart.facts import read_fact
from salesmart.sources.staging import Staging


def rank_categories(
    fact: DataFrame,
    products: DataFrame,
    top: int,
    revenue_col: ColumnOrName = "payment_total",
    category_col: ColumnOrName = "category_en",
) -> DataFrame:
    """Return the ``top`` categories by total ``revenue_col``, with a 1-based ``revenue_rank``.

    A fact row counts once per matching product dimension row. Revenue is pre-aggregated per
    product before the join. Categories are ordered by revenue rounded to the cent, then by name,
    so that floating-point summation order cannot change the ranking.
    """
    product_revenue = fact.groupBy("product_id").agg(
        F.sum(revenue_col).alias("revenue")
    )
    labels = products.select(
        "product_id", normalize_label(category_col).alias("category")
    )
    categorized_revenue = skew_join(labels, product_revenue, "product_id")
    totals = categorized_revenue.groupBy("category").agg(
        F.sum("revenue").alias("revenue")
    )

    sort_keys = [F.round("revenue", 2).desc_nulls_last(), "category"]
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("revenue_rank")
    return totals.orderBy(*sort_keys).limit(top).select("category", rank, "revenue")


def top_categories(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the top categories by revenue, each with a short currency label for charts."""
    staging = Staging(spark, data_dir)
    ranked = rank_categories(
        read_fact(staging, reviews=False), build_dim_product(staging), top
    )
    return ranked.withColumn("revenue_label", format_currency("revenue"))


def top_category_names(
    spark: SparkSession, data_dir: str, top: int = 20, measure: str = "item_price"
) -> DataFrame:
    """Return the top category names for the dashboard filter, ranked by a fact ``measure``."""
    staging = Staging(spark, data_dir)
    fact = read_fact(staging, payments=measure == "payment_total", reviews=False)
    ranked = rank_categories(fact, build_dim_product(staging), top, measure)
    return ranked.select(col("revenue_rank").alias("category_rank"), "category")
