"""Write and read the star schema, and reconcile it against staging."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from salesmart.operators.frames import union_by_name
from salesmart.plans.mart import dimensions
from salesmart.plans.mart.facts import FACT, MART_LAYER, build_fact
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

DIMENSIONS = {
    "dim_category": dimensions.build_dim_category,
    "dim_product": dimensions.build_dim_product,
    "dim_seller": dimensions.build_dim_seller,
    "dim_customer": dimensions.build_dim_customer,
    "dim_date": dimensions.build_dim_date,
}
_FACT_KEYS = ("order_id", "customer_id", "product_id", "seller_id")

Mart = Mapping[str, DataFrame]


def build_dimensions(staging: Staging) -> dict[str, DataFrame]:
    """Build the five dimensions, keyed by name, without writing them."""
    return {name: build(staging) for name, build in DIMENSIONS.items()}


def open_mart(warehouse: Warehouse, *names: str, layer: str = MART_LAYER) -> Mart:
    """Read the named tables (all six by default). Raises with a build hint if any is missing."""
    names = names or (*DIMENSIONS, FACT)
    warehouse.require(*(f"{layer}.{name}" for name in names))
    return {name: warehouse.read(f"{layer}.{name}") for name in names}


def reconcile_mart(mart: Mart, staged_items: DataFrame) -> DataFrame:
    """Return one row with counts of staged items, fact rows, null fact keys and dimension rows.

    Items without an order reduce the fact row count and duplicate orders inflate it. Mismatches
    are reported without raising an error.
    """
    tables = {name: mart[name].select() for name in DIMENSIONS}
    tables |= {"staged": staged_items.select(), FACT: mart[FACT].select(*_FACT_KEYS)}
    combined = union_by_name(
        table.withColumn("source", lit(name)) for name, table in tables.items()
    )

    source = col("source")
    return combined.agg(
        count_if(source == "staged").alias("stg_order_items"),
        count_if(source == FACT).alias("fact_order_items"),
        *(
            F.sum(when(source == FACT, col(key).isNull().cast("long"))).alias(
                f"null_{key}"
            )
            for key in _FACT_KEYS
        ),
        *(count_if(source == name).alias(f"{name}_rows") for name in DIMENSIONS),
    )


def build_star_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five dimensions and the item fact, then reconcile them against staging."""
    staging = Staging(spark, data_dir)
    tables = {FACT: build_fact(staging)} | build_dimensions(staging)
    mart = Warehouse.at(spark, out_dir).write_all(
        MART_LAYER, tables, staging.versions()
    )
    return reconcile_mart(mart, staging.raw("order_items"))
