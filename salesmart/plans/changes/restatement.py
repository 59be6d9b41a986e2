"""Reconciliation of published monthly revenue with the revenue after order changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    when,
)

from salesmart.functions.columns import zero_if_null
from salesmart.functions.dates import month_start, year_month
from salesmart.functions.money import cents
from salesmart.operators.frames import union_and_group
from salesmart.operators.history import latest_events
from salesmart.plans.changes.upsert import CHANGE_ORDER
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import Staging


def _order_month_changes(staging: Staging) -> DataFrame:
    """Return each order's ``amount`` and month, if any, ``before`` and ``after`` the changes."""
    month = month_start("order_purchase_ts")
    updates = EXPORTS["orders"].typed(
        staging.raw("order_updates"), *CHANGE_ORDER, "is_deleted"
    )
    changes = updates.select(
        "order_id", *CHANGE_ORDER, when(~col("is_deleted"), month).alias("after")
    )
    is_changed = count("update_id") > 0
    return union_and_group(
        "order_id",
        staging.typed("orders").select("order_id", month.alias("before")),
        latest_events(changes, "order_id", CHANGE_ORDER),
        staging.typed("order_payments"),
    ).agg(
        F.max("before").alias("before"),
        when(is_changed, F.max("after")).otherwise(F.max("before")).alias("after"),
        F.sum(cents("payment_value")).alias("amount"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's revenue before and after the changes.

    An order whose purchase month changed is removed from one month and added to another, so that
    ``after_cents = before_cents + added_cents - removed_cents``.
    """
    months = array_distinct(array("before", "after"))
    entries = _order_month_changes(Staging(spark, data_dir)).withColumn(
        "month", explode(months)
    )
    was_in_month, is_in_month = (
        col("month").eqNullSafe(col(name)) for name in ("before", "after")
    )

    def sum_amount_if(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("amount"))))

    return (
        entries.where("month IS NOT NULL")
        .groupBy(year_month("month").alias("year_month"))
        .agg(
            count_if(was_in_month).alias("orders_before"),
            count_if(is_in_month).alias("orders_after"),
            sum_amount_if(was_in_month).alias("before_cents"),
            sum_amount_if(~was_in_month).alias("added_cents"),
            sum_amount_if(~is_in_month).alias("removed_cents"),
            sum_amount_if(is_in_month).alias("after_cents"),
        )
    )
