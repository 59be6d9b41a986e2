"""Builders and lookup joins for the star schema's five dimension tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import day, dayofweek, month, year

from salesmart.functions.dates import date_of, explode_date_range, year_month
from salesmart.functions.text import normalize_label
from salesmart.operators.frames import global_aggregate
from salesmart.operators.joins import skew_join
from salesmart.sources.staging import Staging

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
)


def with_category_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Rename the Portuguese category to ``category_pt`` and add ``category_en`` by exact match."""
    return skew_join(
        products, translation, "product_category_name", "left"
    ).withColumnsRenamed(
        {
            "product_category_name": "category_pt",
            "product_category_name_english": "category_en",
        }
    )


def build_dim_category(staging: Staging) -> DataFrame:
    """Return the distinct product categories, including null, with their English names."""
    categories = staging.typed("products").select("product_category_name").distinct()
    return with_category_translation(categories, staging.typed("category_translation"))


def build_dim_product(staging: Staging) -> DataFrame:
    """Return each product row with its translated category, weight, size and photo count."""
    products = with_category_translation(
        staging.typed("products"), staging.typed("category_translation")
    )
    return products.select(
        "product_id", "category_pt", "category_en", *PRODUCT_MEASURES
    )


def build_dim_customer(staging: Staging) -> DataFrame:
    """Return all customer records. One person (``customer_unique_id``) may have several."""
    return staging.typed("customers").select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    )


def build_dim_seller(staging: Staging) -> DataFrame:
    """Return each seller row with its city, state and zip prefix."""
    return staging.typed("sellers").select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"
    )


def build_dim_date(staging: Staging) -> DataFrame:
    """Generate one row per day from the first to the last purchase. ``day_of_week`` 0 is Sunday."""
    date_range = staging.typed("orders").agg(
        date_of(F.min("order_purchase_ts")).alias("first"),
        date_of(F.max("order_purchase_ts")).alias("last"),
    )
    return date_range.select(
        explode_date_range("first", "last").alias("date_key")
    ).select(
        "date_key",
        year("date_key").cast("long").alias("year"),
        month("date_key").cast("long").alias("month"),
        day("date_key").cast("long").alias("day"),
        (dayofweek("date_key") - 1).cast("long").alias("day_of_week"),
        year_month("date_key").alias("year_month"),
    )


def calendar_span(staging: Staging) -> tuple[Column, Column]:
    """Return the first and last dates of the date dimension as scalar subqueries."""
    orders = staging.typed("orders")
    return (
        global_aggregate(orders, date_of(F.min("order_purchase_ts"))),
        global_aggregate(orders, date_of(F.max("order_purchase_ts"))),
    )


def unique_customers(staging: Staging, *columns: str) -> DataFrame:
    """Select ``customer_id`` and the given customer columns, dropping duplicate rows."""
    return staging.typed("customers").select("customer_id", *columns).distinct()


def with_customer(df: DataFrame, staging: Staging, *columns: str) -> DataFrame:
    """Left join the given customer columns on ``customer_id``; null for unknown customers."""
    customers = unique_customers(staging, *columns)
    return staging.join(
        df, customers, "customer_id", "left", sources=("orders", "customers")
    )


def with_seller(df: DataFrame, staging: Staging, *columns: str) -> DataFrame:
    """Left join the given seller columns on ``seller_id``; null for unknown sellers."""
    sellers = staging.typed("sellers").select("seller_id", *columns).distinct()
    return staging.join(
        df, sellers, "seller_id", "left", sources=("order_items", "sellers")
    )


def with_category(df: DataFrame, staging: Staging) -> DataFrame:
    """Add ``category``: the product's English category label, or 'unknown' if missing."""
    categories = (
        build_dim_product(staging).select("product_id", "category_en").distinct()
    )
    joined = staging.join(
        df, categories, "product_id", "left", sources=("order_items", "products")
    )
    return joined.withColumn("category", normalize_label("category_en")).drop(
        "category_en"
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: each product category with its English name."""
    return build_dim_category(Staging(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with translated category, weight, size and photo count."""
    return build_dim_product(Staging(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each customer record with its person ID and location."""
    return build_dim_customer(Staging(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension: each seller with its location."""
    return build_dim_seller(Staging(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with no gaps from the first to the last purchase date."""
    return build_dim_date(Staging(spark, data_dir))
