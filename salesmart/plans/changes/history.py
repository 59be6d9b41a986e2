"""Type 2 slowly changing dimensions (SCD) for order status and customer address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from salesmart.functions.text import normalize_code
from salesmart.operators.history import versions
from salesmart.plans.changes.upsert import CHANGE_ORDER
from salesmart.plans.mart.facts import MART_LAYER
from salesmart.plans.mart.orders import PERSON_KEY, join_known_persons, unique_orders
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse


def status_changes(updates: DataFrame) -> DataFrame:
    """Select each raw change's order id, ordering columns and ``status`` (a code or 'deleted')."""
    status = when(col("is_deleted"), "deleted").otherwise(
        normalize_code("order_status")
    )
    return updates.select("order_id", *CHANGE_ORDER, status.alias("status"))


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each order's status history as contiguous, non-overlapping intervals."""
    changes = status_changes(Staging(spark, data_dir).raw("order_updates")).distinct()
    history = versions(changes, "order_id", CHANGE_ORDER, ["status"]).drop("events")
    history = history.withColumn("is_current", col("valid_to").isNull())
    return Warehouse.at(spark, out_dir).write(
        f"{MART_LAYER}.order_status_history", history
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a person dimension with a new version for each address change.

    An address is a zip prefix and state; city spellings are too inconsistent to detect a change.
    """
    staging = Staging(spark, data_dir)
    address_columns = ["customer_zip_code_prefix", "customer_state"]
    orders = join_known_persons(unique_orders(staging), staging, *address_columns)
    history = versions(
        orders, PERSON_KEY, ["order_purchase_ts", "order_id"], address_columns
    )
    return Warehouse.at(spark, out_dir).write(
        f"{MART_LAYER}.dim_person", history.withColumnRenamed("events", "orders")
    )
