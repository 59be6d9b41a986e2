"""Fact tables at order-item and order grain, plus a denormalized extract for reporting tools.

The item fact mirrors the source exports. It retains duplicate rows, orphan keys and negative
amounts so that the data tests can detect them, and drops only items without a matching order.
An order's full ``payment_total`` is repeated on each of its rows, so summing it over the fact
counts an order once per item; the order fact and the wide extract count every payment once.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    try_divide,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.dates import date_of, year_month
from salesmart.functions.ids import pack_ids, unpack_ids
from salesmart.operators.frames import union_and_group
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.dimensions import with_category, with_customer, with_seller
from salesmart.plans.mart.orders import (
    PERSON_KEY,
    payment_total,
    review_score_avg,
    unique_orders,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

MART_LAYER = "mart"
FACT = "fact_order_item"
FACT_TABLE = f"{MART_LAYER}.{FACT}"

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "purchase_date_key",
    "order_status",
    "shipping_limit_ts",
    "order_approved_ts",
    "order_delivered_carrier_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
    "item_price",
    "freight_value",
    "payment_total",
    "review_score_avg",
)

# Staged source tables for the fact's two joins. Totals have roughly the same row count as orders.
ITEMS_WITH_ORDERS = ("order_items", "orders")
_ORDERS_WITH_TOTALS = ("orders", "orders")


def join_fact(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame | None = None,
    reviews: DataFrame | None = None,
    join_totals: Callable[..., DataFrame] = skew_join,
    join_items: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Join typed items to their orders to produce the order-item fact.

    If payments or reviews are omitted, so is the corresponding measure. Measures are joined to
    the orders first, so the items, the largest table, are shuffled only once. Callers that know
    the tables' hot keys can pass a custom function for each of the two joins.
    """
    order_headers = orders.withColumn("purchase_date_key", date_of("order_purchase_ts"))
    optional_inputs = [(payments, payment_total()), (reviews, review_score_avg())]
    if inputs := [
        (source, measure) for source, measure in optional_inputs if source is not None
    ]:
        sources, measures = zip(*inputs, strict=True)
        totals = union_and_group("order_id", *sources).agg(*measures)
        order_headers = join_totals(order_headers, totals, "order_id", "left")
    fact = join_items(
        items.withColumnRenamed("price", "item_price"), order_headers, "order_id"
    )
    available_columns = set(fact.columns)
    return fact.select(*(name for name in FACT_COLUMNS if name in available_columns))


def build_fact(
    staging: Staging, *, payments: bool = True, reviews: bool = True, pack: bool = True
) -> DataFrame:
    """Build the order-item fact from staging, optionally omitting payment or review measures.

    Bucketed tables use a bucketed join, unless an order is too large for one task. Other large
    tables have their ids packed before the shuffle. With ``pack=False``, those joins shuffle
    more data, but downstream id filters are pushed down to the scan and grouping by order needs
    no further shuffle.
    """
    sources = {"items": "order_items", "orders": "orders"}
    if payments:
        sources["payments"] = "order_payments"
    if reviews:
        sources["reviews"] = "order_reviews"
    if bucketed := staging.bucketed("order_id", *sources.values()):
        tables = dict(zip(sources, bucketed, strict=True))
        return join_fact(
            **tables, join_totals=_colocated_join, join_items=_colocated_join
        )

    tables = {arg_name: staging.typed(name) for arg_name, name in sources.items()}
    join = partial(
        join_fact,
        join_totals=partial(staging.join, sources=_ORDERS_WITH_TOTALS),
        join_items=partial(staging.join, sources=ITEMS_WITH_ORDERS),
    )
    if not pack or not staging.are_large(*ITEMS_WITH_ORDERS):
        return join(**tables)
    packed = {name: pack_ids(table) for name, table in tables.items()}
    return unpack_ids(join(**packed), *tables.values())


def _colocated_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join identically bucketed DataFrames, which is cheaper even than a broadcast."""
    return rows.join(other.hint("merge"), key, how)


def read_fact(
    staging: Staging, *, payments: bool = True, reviews: bool = True
) -> DataFrame:
    """Return the warehouse fact table if it is up to date, otherwise build it from staging."""
    stored_fact = staging.built(FACT_TABLE)
    if stored_fact is None:
        return build_fact(staging, payments=payments, reviews=reviews, pack=False)
    return stored_fact


def get_or_materialize_fact(
    staging: Staging, columns: Sequence[str] = FACT_COLUMNS, *, sliced: bool = False
) -> DataFrame:
    """Return a materialized fact for repeated reads: the warehouse table, else a scratch copy.

    If a copy is needed, ``sliced`` tells :func:`materialize` to write it in slices.
    """
    stored_fact = staging.built(FACT_TABLE)
    if stored_fact is None:
        estimated_rows = staging.row_count("order_items") if sliced else None
        return materialize(
            build_fact(staging).select(*columns), sliced_rows=estimated_rows
        )
    return stored_fact.select(*columns)


def fact_sums_by_order(staging: Staging, year: int | None = None) -> DataFrame:
    """Compute the fact's per-order totals without building the fact.

    ``fact_rows`` counts the order's fact rows; ``payment_total``, ``item_price`` and
    ``item_gross`` (price plus freight) are sums over them, and ``order_payment`` is the payment
    counted once. Requires one shuffle and no join. If ``year`` is given, orders purchased in
    other years are filtered out before the shuffle.
    """
    orders = staging.typed("orders")
    if year is not None:
        orders = orders.where(F.year("order_purchase_ts") == year)
    per_order = union_and_group(
        "order_id",
        orders.withColumn("order_row", lit(1)),
        staging.typed("order_items").withColumn("item_row", lit(1)),
        staging.typed("order_payments"),
    ).agg(
        count("order_row").alias("copies"),
        count("item_row").alias("items"),
        date_of(F.max("order_purchase_ts")).alias("purchase_date_key"),
        F.sum("price").alias("price"),
        F.sum(col("price") + col("freight_value")).alias("gross"),
        payment_total(),
    )
    return per_order.where(
        "order_id IS NOT NULL AND copies > 0 AND items > 0"
    ).selectExpr(
        "order_id",
        "purchase_date_key",
        "copies * items AS fact_rows",
        "copies * items * payment_total AS payment_total",
        "copies * price AS item_price",
        "copies * gross AS item_gross",
        "payment_total AS order_payment",
    )


def order_totals(staging: Staging) -> DataFrame:
    """Aggregate item and seller counts, price, freight, payments and mean review score by order."""
    return union_and_group(
        "order_id",
        staging.typed("order_items").withColumn("item_row", lit(1)),
        staging.typed("order_payments"),
        staging.typed("order_reviews"),
    ).agg(
        count("item_row").alias("item_rows"),
        count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("item_total"),
        F.sum("freight_value").alias("freight_total"),
        payment_total(),
        review_score_avg(),
    )


def build_fact_order(staging: Staging) -> DataFrame:
    """Build one row per order, even if it has no items, with customer, totals and delivery data."""
    orders = unique_orders(staging).join(order_totals(staging), "order_id", "left")
    return with_customer(orders, staging, PERSON_KEY, "customer_state").select(
        "order_id",
        PERSON_KEY,
        "customer_state",
        "purchase_date_key",
        zero_if_null("item_rows").alias("item_rows"),
        zero_if_null("sellers").alias("sellers"),
        "item_total",
        "freight_total",
        "payment_total",
        "review_score_avg",
        "delivery_days",
        "is_late",
    )


def build_wide_extract(staging: Staging) -> DataFrame:
    """Denormalize the fact and allocate each order's payment across its rows.

    Rows are weighted by price plus freight, treating null and negative amounts as 0. If an
    order's total weight is 0, its payment is split evenly. Order totals use an aggregation
    rather than a window, which would sort a very large order in a single task.
    """

    def clamp_to_zero(column: str) -> Column:
        return greatest(column, lit(0.0))

    items = staging.typed("order_items").withColumn(
        "weight", clamp_to_zero("price") + clamp_to_zero("freight_value")
    )
    orders = staging.typed("orders")
    totals = union_and_group(
        "order_id",
        orders.select("order_id", lit(1).alias("order_row")),
        items,
        staging.typed("order_payments"),
    ).agg(
        (count("order_row") * count("weight")).alias("fact_rows"),
        (count("order_row") * F.sum("weight")).alias("fact_weight"),
        payment_total(),
    )
    order_headers = with_customer(orders, staging, PERSON_KEY, "customer_state")
    order_headers = staging.join(
        order_headers, totals, "order_id", "left", sources=_ORDERS_WITH_TOTALS
    )
    # Look up dimensions while item and order rows are still narrow, before joining the two.
    enriched_items = with_category(with_seller(items, staging, "seller_state"), staging)

    share = coalesce(try_divide("weight", "fact_weight"), 1 / col("fact_rows"))
    return staging.join(
        enriched_items, order_headers, "order_id", sources=ITEMS_WITH_ORDERS
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        year_month("order_purchase_ts").alias("year_month"),
        PERSON_KEY,
        "customer_state",
        "seller_state",
        "category",
        col("price").alias("item_price"),
        (col("payment_total") * share).alias("allocated_payment"),
    )


def with_order(
    item_aggregates: DataFrame, orders: DataFrame, *sum_columns: str
) -> DataFrame:
    """Join items pre-aggregated within orders to :func:`unique_orders` or an enriched version.

    ``sum_columns`` are multiplied by the order's ``copies`` so that they match sums over fact
    rows. Reports use this to reduce the item row count before the first join.
    """
    joined = skew_join(item_aggregates, orders, "order_id")
    return joined.withColumns({name: col(name) * col("copies") for name in sum_columns})


def item_sums() -> list[Column]:
    """Return the ``order_items`` and ``item_revenue`` aggregate expressions for typed items."""
    return [row_count().alias("order_items"), F.sum("price").alias("item_revenue")]


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its order's customer, dates, payment total and mean review score."""
    return build_fact(Staging(spark, data_dir))


def fact_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the order-grain fact, which counts each payment once."""
    fact = build_fact_order(Staging(spark, data_dir))
    return Warehouse.at(spark, out_dir).write(f"{MART_LAYER}.fact_order", fact)


def fact_wide_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized star schema, whose revenue reconciles with payments."""
    extract = build_wide_extract(Staging(spark, data_dir))
    return Warehouse.at(spark, out_dir).write(
        f"{MART_LAYER}.fact_wide_extract", extract
    )
