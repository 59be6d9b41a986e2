"""Year-over-year revenue bridge by category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from salesmart.functions.columns import zero_if_null
from salesmart.functions.money import cents
from salesmart.plans.mart.dimensions import with_category
from salesmart.plans.mart.facts import read_fact
from salesmart.sources.staging import Staging


def revenue_bridge(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Split each category's change in item revenue into volume, price, new and dropped products.

    For a product sold in both years, the volume effect is the change in units times the prior-year
    average price, truncated to integer cents. The price effect is the remainder, so
    ``revenue = prior + volume + price + new_product - dropped_product`` holds exactly.
    """
    staging = Staging(spark, data_dir)
    purchase_year = F.year("purchase_date_key")
    price = col("price_cents")
    sales = read_fact(staging, payments=False, reviews=False).where(
        col("product_id").isNotNull() & purchase_year.between(year - 1, year)
    )
    prior_price = when(purchase_year < year, price)
    current_price = when(purchase_year == year, price)
    products = (
        sales.withColumn("price_cents", cents("item_price"))
        .groupBy("product_id")
        .agg(
            F.sum(prior_price).alias("prior"),
            F.sum(current_price).alias("revenue"),
            count(prior_price).alias("prior_units"),
            (count(current_price) - count(prior_price)).alias("more_units"),
        )
    )
    prior_revenue = col("prior")
    revenue = col("revenue")
    volume_effect = when(
        prior_revenue.isNotNull() & revenue.isNotNull(),
        expr("CAST(prior AS DECIMAL(20, 0)) * more_units DIV prior_units"),
    )

    def sum_cents(amount: Column, name: str) -> Column:
        return zero_if_null(F.sum(amount)).alias(f"{name}_cents")

    priced_products = products.where(prior_revenue.isNotNull() | revenue.isNotNull())
    return (
        with_category(priced_products, staging)
        .groupBy("category")
        .agg(
            sum_cents(prior_revenue, "prior"),
            sum_cents(volume_effect, "volume"),
            sum_cents(revenue - prior_revenue - volume_effect, "price"),
            sum_cents(when(prior_revenue.isNull(), revenue), "new_product"),
            sum_cents(when(revenue.isNull(), prior_revenue), "dropped_product"),
            sum_cents(revenue, "revenue"),
        )
    )
