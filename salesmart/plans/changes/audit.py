"""Column-level audit of the change feed's effect on the exported orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from salesmart.functions.columns import row_count
from salesmart.operators.history import latest_events
from salesmart.plans.changes.upsert import CHANGE_ORDER
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import Staging


def order_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: count the orders it would insert or delete, and the values it would update.

    A value is ``filled`` if it was null, ``cleared`` if it becomes null and ``replaced``
    otherwise. Change records contain full rows, so a column missing from the feed shows up here as
    a spike in cleared values before the merge overwrites the target table.
    """
    staging = Staging(spark, data_dir)
    export = EXPORTS["orders"]
    columns = [field.name for field in export.fields if field.name != "order_id"]
    latest_updates = latest_events(
        staging.raw("order_updates"), "order_id", CHANGE_ORDER
    )
    after = export.typed(latest_updates, "is_deleted").select(
        "order_id", when(~col("is_deleted"), struct(*columns)).alias("new")
    )
    before = unique_orders(staging).select("order_id", struct(*columns).alias("old"))
    old, new = col("old"), col("new")

    def build_entry(column: str | None, change: Column) -> Column:
        return struct(
            lit(column).cast("string").alias("column_name"), change.alias("change")
        )

    def classify_change(name: str) -> Column:
        is_changed = (
            old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name])
        )
        change_type = when(old[name].isNull(), "filled").when(
            new[name].isNull(), "cleared"
        )
        return when(is_changed, change_type.otherwise("replaced"))

    row_change = when(old.isNull() & new.isNotNull(), "added").when(
        old.isNotNull() & new.isNull(), "removed"
    )
    entries = [
        build_entry(None, row_change),
        *(build_entry(name, classify_change(name)) for name in columns),
    ]
    return (
        after.join(before, "order_id", "left")
        .select(inline(array(*entries)))
        .where("change IS NOT NULL")
        .groupBy("column_name", "change")
        .agg(row_count().alias("orders"))
    )
