"""A small, referentially consistent sample of the mart for report development."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, xxhash64

from salesmart.functions.columns import row_count
from salesmart.operators.joins import lookup_dimension, semi_join
from salesmart.plans.mart.facts import FACT, join_fact
from salesmart.plans.mart.orders import PERSON_KEY
from salesmart.plans.mart.star import Mart, build_dimensions
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

SAMPLE_LAYER = "mart_sample"

_HASH_RANGE = 1 << 32


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a deterministic sampling predicate based on a hash of the person key and seed."""
    scaled_hash = pmod(xxhash64(lit(seed), PERSON_KEY), lit(_HASH_RANGE)) / _HASH_RANGE
    return col(PERSON_KEY).isNotNull() & (scaled_hash < fraction)


def write_sample(
    staging: Staging, warehouse: Warehouse, fraction: float, seed: int
) -> Mart:
    """Write all fact rows for the sampled persons and every dimension row they reference.

    Sampling happens before the fact joins, so the full fact is never built. The date dimension
    is not filtered, since reports rely on it having no gaps.
    """
    sampled_customers = staging.typed("customers").where(is_sampled(fraction, seed))
    sampled_fact = join_fact(
        staging.typed("order_items"),
        semi_join(staging.typed("orders"), sampled_customers, "customer_id"),
        staging.typed("order_payments"),
        staging.typed("order_reviews"),
    )
    fact = warehouse.write(f"{SAMPLE_LAYER}.{FACT}", sampled_fact)

    dimensions = build_dimensions(staging)
    for entity in ("customer", "product", "seller"):
        name = f"dim_{entity}"
        dimensions[name] = semi_join(dimensions[name], fact, f"{entity}_id")
    categories = dimensions["dim_product"].select("category_pt", "category_en")
    dimensions["dim_category"] = categories.distinct()
    return {FACT: fact} | warehouse.write_all(SAMPLE_LAYER, dimensions)


def sample_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a mart for a reproducible sample of persons and return purchase totals per person."""
    sample = write_sample(
        Staging(spark, data_dir), Warehouse.at(spark, out_dir), fraction, seed
    )
    purchases = lookup_dimension(
        sample[FACT], sample["dim_customer"], "customer_id", PERSON_KEY
    )
    return purchases.groupBy(PERSON_KEY).agg(
        row_count().alias("order_items"),
        count_distinct("order_id").alias("orders"),
        F.sum("item_price").alias("item_revenue"),
    )
