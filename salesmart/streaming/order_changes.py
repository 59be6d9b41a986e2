"""Streaming jobs for order change events: current order state and stalled order alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, struct

from salesmart.functions.columns import row_count
from salesmart.operators.frames import global_aggregate
from salesmart.operators.ordered import OrderedGroups, following
from salesmart.plans.changes.history import status_changes
from salesmart.plans.changes.upsert import CHANGE_ORDER
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.arrivals import deduplicate_by_key
from salesmart.streaming.job import StreamJob

# Non-terminal order statuses that still require action.
OPEN_STATUSES = ("created", "approved", "shipped")


class OrderStateJob(StreamJob):
    """Maintains one row per order with its latest change, even if events arrive out of order."""

    name = "order_state"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.states = self.keyed_table("states", "order_id")

    def prepare(self, updates: DataFrame) -> DataFrame:
        """Deduplicate and aggregate updates. The aggregation state is one small row per order."""
        fields = (*CHANGE_ORDER, "order_status", "is_deleted")
        latest = F.max(struct(*fields))
        orders = deduplicate_by_key(
            updates.select("order_id", *fields), "update_id"
        ).groupBy("order_id")
        return orders.agg(
            latest["order_status"].alias("order_status"),
            latest["is_deleted"].alias("is_deleted"),
            latest["update_id"].alias("last_update_id"),
            latest["changed_at"].alias("last_changed_at"),
            F.min("changed_at").alias("first_changed_at"),
            row_count().alias("updates"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the orders whose state has changed."""
        self.states.replace(batch_id, batch)

    def result(self) -> DataFrame:
        """Return the current state of every order, including deleted orders."""
        return self.states.read()


class StalledOrdersJob(StreamJob):
    """Maintains an alert for each open status with no subsequent change within ``timeout_days``.

    The clock is event time (the maximum ``changed_at`` seen), stored as a single row. A late
    event can close a gap anywhere in an order's history and retract its alert, so all events are
    retained in ``changes``. If an order's latest status is open, it is stored as a pending alert
    that becomes active after its deadline, so advancing the clock alone rewrites no alerts.
    """

    name = "stalled_orders"

    def __init__(self, warehouse: Warehouse, timeout_days: int = 7) -> None:
        super().__init__(warehouse)
        self.patience_days = timeout_days
        self.changes = self.keyed_log("changes", "order_id")
        self.clock = self.log("clock")
        self.alerts = self.keyed_table("alerts", "order_id")

    def prepare(self, updates: DataFrame) -> DataFrame:
        """Select each change's order, timestamp and status, and deduplicate by ``update_id``."""
        return deduplicate_by_key(status_changes(updates), "update_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute alerts for the changed orders, then advance the event-time clock."""
        history = self.changes.append(batch_id, batch)
        event_times = batch.select("changed_at")
        if batch_id:
            history = history.unionByName(self.changes.before(batch_id, keys_of=batch))
            event_times = event_times.union(self.clock.read([batch_id - 1]))

        sorted_changes = OrderedGroups.of(history, ["order_id"], CHANGE_ORDER)
        gaps = sorted_changes.with_columns(
            resolved_at=following("changed_at")
        ).rows.selectExpr(
            "update_id",
            "order_id",
            "status",
            "changed_at AS stalled_since",
            "resolved_at",
        )
        may_stall = col("resolved_at").isNull() | (
            col("resolved_at") > self._deadline()
        )
        alerts = gaps.where(col("status").isin(*OPEN_STATUSES) & may_stall)
        self.alerts.replace(
            batch_id, alerts, clear=self.alerts.before(batch_id, keys_of=batch)
        )
        self.clock.append(batch_id, event_times.agg(F.max("changed_at").alias("now")))

    def result(self) -> DataFrame:
        """Return the triggered alerts. ``resolved_at`` is null while the order is still stalled."""
        now = global_aggregate(
            self.clock.read(range(self.clock.next_batch_id())[-1:]), F.max("now")
        )
        return self.alerts.read().where(coalesce("resolved_at", now) > self._deadline())

    def _deadline(self) -> Column:
        return col("stalled_since") + make_dt_interval(lit(self.patience_days))


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the current status of each order from an out-of-order change stream."""
    updates = Staging(spark, data_dir).stream("order_updates")
    return OrderStateJob(Warehouse.at(spark, out_dir)).catch_up(updates)


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an open order has no updates for more than seven days."""
    updates = Staging(spark, data_dir).stream("order_updates")
    return StalledOrdersJob(Warehouse.at(spark, out_dir)).catch_up(updates)
