"""Running totals per customer state, computed from the payment and order streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.functions.columns import row_count
from salesmart.functions.dates import date_of, year_month
from salesmart.operators.joins import lookup_dimension
from salesmart.sources.lookups import StagedLookups
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.arrivals import deduplicate_by_key
from salesmart.streaming.job import StreamJob, accumulate


def _with_customer_state(orders: DataFrame, lookups: StagedLookups) -> DataFrame:
    """Add ``customer_state`` to a materialized batch of orders."""
    customers = lookups.matching("customers", "customer_id", orders)
    return lookup_dimension(orders, customers, "customer_id", "customer_state")


class StateRevenueJob(StreamJob):
    """Maintains running payment totals by order purchase month and customer state."""

    name = "state_revenue"

    def __init__(self, warehouse: Warehouse, staging: Staging) -> None:
        super().__init__(warehouse)
        self.static = self.lookups(staging)
        self.totals = self.keyed_table("totals", "year_month", "customer_state")

    def prepare(self, payments: DataFrame) -> DataFrame:
        """Cast the payments to their schema and select the order ID and amount."""
        return (
            EXPORTS["order_payments"]
            .typed(payments)
            .select("order_id", "payment_value")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Sum payments per order, look up each order's month and state, and update the totals."""
        order_totals = batch.groupBy("order_id").agg(
            row_count().alias("payments"), F.sum("payment_value").alias("revenue")
        )
        orders = self.static.matching("orders", "order_id", batch).select(
            "order_id",
            "customer_id",
            year_month("order_purchase_ts").alias("year_month"),
        )
        joined = order_totals.join(orders.distinct(), "order_id").where(
            "year_month IS NOT NULL"
        )
        deltas = (
            _with_customer_state(materialize(joined), self.static)
            .groupBy(*self.totals.keys)
            .agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
        )
        accumulate(self.totals, batch_id, deltas)

    def result(self) -> DataFrame:
        """Return the payment count and revenue per month and customer state."""
        return self.totals.read()


class OrderWindowsJob(StreamJob):
    """Counts orders per customer state in midnight-aligned windows that slide by one day."""

    name = "order_windows"

    def __init__(
        self, warehouse: Warehouse, staging: Staging, window_days: int = 7
    ) -> None:
        super().__init__(warehouse)
        self.static = self.lookups(staging)
        self.window_days = window_days
        self.counts = self.keyed_table(
            "counts", "window_start", "window_end", "customer_state"
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Drop orders with no purchase timestamp and deduplicate by ``order_id``."""
        valid_orders = (
            EXPORTS["orders"].typed(orders).where("order_purchase_ts IS NOT NULL")
        )
        purchases = valid_orders.select("order_id", "customer_id", "order_purchase_ts")
        return deduplicate_by_key(purchases, "order_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update window counts, pre-aggregating by day to avoid exploding individual orders."""
        midnight = date_of("order_purchase_ts").cast("timestamp_ntz").alias("midnight")
        daily = (
            _with_customer_state(batch, self.static)
            .groupBy(midnight, "customer_state")
            .count()
        )
        window = F.window("midnight", f"{self.window_days} days", "1 day")
        windowed_counts = daily.withColumn("window", window)
        deltas = windowed_counts.groupBy(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "customer_state",
        ).agg(F.sum("count").alias("orders"))
        accumulate(self.counts, batch_id, deltas)

    def result(self) -> DataFrame:
        """Return the order count per window and customer state, including open windows."""
        return self.counts.read()


def stream_state_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue per customer state from the payment stream."""
    staging = Staging(spark, data_dir)
    job = StateRevenueJob(Warehouse.at(spark, out_dir), staging)
    return job.catch_up(staging.stream("order_payments"))


def stream_order_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count incoming orders per customer state in seven-day windows that slide daily."""
    staging = Staging(spark, data_dir)
    return OrderWindowsJob(Warehouse.at(spark, out_dir), staging).catch_up(
        staging.stream("orders")
    )
