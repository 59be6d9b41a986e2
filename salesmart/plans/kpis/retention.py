"""Monthly customer retention by first-purchase cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.functions.dates import year_month
from salesmart.operators.cohorts import pivot_cohort_activity, cohort_activity
from salesmart.operators.frames import sort_small_report
from salesmart.plans.mart.orders import PERSON_KEY, purchase_days
from salesmart.sources.staging import Staging

MAX_OFFSET = 12


def _customer_activity(staging: Staging, max_offset: int) -> DataFrame:
    """Compute cohort activity by ``customer_id`` for the orders in the fact table.

    A semi join is enough, because an order only needs to have at least one item.
    """
    order_ids_with_items = staging.raw("order_items").select("order_id").distinct()
    purchases = staging.typed("orders").select(
        "order_id", "customer_id", "order_purchase_ts"
    )
    sources = ("orders", "order_items")
    orders = staging.join(
        purchases, order_ids_with_items, "order_id", "left_semi", sources=sources
    )
    return cohort_activity(orders, "customer_id", "order_purchase_ts", max_offset)


def cohort_offsets(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Count active customers per cohort and month, up to ``max_offset``, omitting empty months."""
    activity = _customer_activity(Staging(spark, data_dir), max_offset)
    return sort_small_report(activity, "cohort_month", "month_offset").select(
        year_month("cohort_month").alias("cohort_ym"),
        "month_offset",
        col("active").alias("active_customers"),
    )


def cohort_matrix(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Pivot active customer counts to one row per cohort and a zero-filled column per month."""
    matrix = pivot_cohort_activity(
        _customer_activity(Staging(spark, data_dir), max_offset), max_offset
    )
    return matrix.select(
        year_month("cohort_month").alias("cohort_ym"),
        *(
            col("active")[offset].alias(f"m{offset}")
            for offset in range(max_offset + 1)
        ),
    )


def cohort_matrix_person(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Build the person-level retention matrix from all orders, including those without items.

    A returning buyer often gets a new customer record, so grouping by ``customer_id``
    undercounts retention.
    """
    purchases = purchase_days(Staging(spark, data_dir))
    activity = cohort_activity(purchases, PERSON_KEY, "purchase_date_key", max_offset)
    return pivot_cohort_activity(activity, max_offset).withColumnRenamed(
        "active", "active_customers"
    )
