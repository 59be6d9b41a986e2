"""Pre-aggregated sales cube over month, customer state and category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, lit, row_number

from salesmart.functions.dates import year_month
from salesmart.plans.mart.dimensions import with_category, with_customer
from salesmart.plans.mart.facts import item_sums, with_order
from salesmart.plans.mart.orders import PERSON_KEY, unique_orders
from salesmart.sources.staging import Staging

_DIMENSIONS = ("year_month", "customer_state", "category")
_ADDITIVE_MEASURES = ("order_items", "orders", "item_revenue")
# Distinct person count column -> the dimensions it is grouped by in addition to category.
_DISTINCT_COUNT_LEVELS = {
    "per_cell": ("year_month", "customer_state"),
    "per_month": ("year_month",),
    "per_state": ("customer_state",),
    "overall": (),
}


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, distinct orders, distinct persons and revenue for all eight grouping sets.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4 = month, 2 = state, 1 = category)
    that distinguishes subtotal rows from null dimension values.

    A naive cube with two distinct counts would expand each fact row 24 times. Since an order has
    only one month and state, orders are deduplicated at just two grains, with and without
    category, before the join. Only persons need to be deduplicated at every level.
    """
    staging = Staging(spark, data_dir)
    items = with_category(staging.typed("order_items"), staging)
    grouped_items = items.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    )
    orders = with_customer(
        unique_orders(staging), staging, PERSON_KEY, "customer_state"
    )
    orders = orders.withColumn("year_month", year_month("purchase_date_key"))
    sales = with_order(
        grouped_items.agg(*item_sums()), orders, "order_items", "item_revenue"
    )

    base_totals = _aggregate_base_grain(sales.withColumn("orders", lit(1)))
    month, state, category = _DIMENSIONS
    grouping_sets = [_DIMENSIONS, [month, category], [state, category], [category]]
    grouping_id = grouping(month) * 2 + grouping(state)
    # Actual categories are never null, so null identifies a rollup across all categories.
    rolled_up = grouping_id * 2 + col(category).isNull().cast("int")
    cube = base_totals.groupingSets(grouping_sets, *_DIMENSIONS).agg(
        rolled_up.alias("rolled_up"),
        *_sums(*_ADDITIVE_MEASURES),
        array(*map(F.sum, _DISTINCT_COUNT_LEVELS))[grouping_id].alias("persons"),
    )
    return cube.select(
        "rolled_up", *_DIMENSIONS, "order_items", "orders", "persons", "item_revenue"
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_base_grain(sales: DataFrame) -> DataFrame:
    """Aggregate by month, state and category, with an additive person count per rollup level.

    For each coarser level, a person is counted only on their first row within the rollup group.
    Window partitions have at most one row per month and state, regardless of order volume.
    """
    person_totals = sales.groupBy(PERSON_KEY, *_DIMENSIONS).agg(
        *_sums(*_ADDITIVE_MEASURES)
    )

    def flag_first_occurrence(group_dims: tuple[str, ...]) -> Column:
        is_counted = col(PERSON_KEY).isNotNull()
        if rollup_dims := [
            name
            for name in _DISTINCT_COUNT_LEVELS["per_cell"]
            if name not in group_dims
        ]:
            window = Window.partitionBy(PERSON_KEY, "category", *group_dims).orderBy(
                *rollup_dims
            )
            is_counted &= row_number().over(window) == 1
        return is_counted.cast("int")

    # Repartition up front so that all three windows share a single shuffle.
    flagged = person_totals.repartition(PERSON_KEY, "category").withColumns(
        {
            name: flag_first_occurrence(dims)
            for name, dims in _DISTINCT_COUNT_LEVELS.items()
        }
    )
    return flagged.groupBy(*_DIMENSIONS).agg(
        *_sums(*_ADDITIVE_MEASURES, *_DISTINCT_COUNT_LEVELS)
    )
