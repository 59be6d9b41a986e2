"""Distinct active customer counts: exact per day, and approximate per month and state."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.dates import year_month
from salesmart.plans.mart.dimensions import build_dim_date
from salesmart.plans.mart.facts import MART_LAYER
from salesmart.plans.mart.orders import (
    PERSON_KEY,
    join_known_persons,
    purchase_days,
    unique_orders,
)
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14


def rolling_active_customers(
    spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 30, 90)
) -> DataFrame:
    """Count each day's new customers and distinct active customers in each trailing window.

    A purchase keeps a customer active until the span ends or they buy again. Each such interval
    emits +1 on its first day and -1 on the day after its last, and a running sum over the calendar
    gives the exact counts. This avoids exploding each purchase into the 90 days that it affects.
    """
    staging = Staging(spark, data_dir)
    day = col("purchase_date_key")
    # One row per customer and day caps each window partition at the number of calendar days,
    # even for a reseller.
    purchases = purchase_days(staging).distinct()
    person_window = Window.partitionBy(PERSON_KEY).orderBy(day)
    intervals = purchases.select(
        day,
        lag(day).over(person_window).isNull().alias("is_first"),
        least(datediff(lead(day).over(person_window), day), lit(max(spans))).alias(
            "gap"
        ),
    )
    interval_counts = intervals.groupBy(*intervals.columns).agg(
        row_count().alias("persons")
    )

    def build_delta(measure: str, date: Column, delta: Column) -> Column:
        return struct(
            lit(measure).alias("measure"), date.alias("date_key"), delta.alias("change")
        )

    person_count = col("persons")
    span_by_measure = {f"active_{span}d": span for span in spans}
    deltas = [build_delta("new_persons", day, when(col("is_first"), person_count))]
    for measure, span in span_by_measure.items():
        expiry_date = date_add(day, least("gap", lit(span)))
        deltas += [
            build_delta(measure, day, person_count),
            build_delta(measure, expiry_date, -person_count),
        ]
    daily_deltas = (
        interval_counts.select(inline(array(*deltas)))
        .groupBy("date_key")
        .pivot("measure", ["new_persons", *span_by_measure])
        .sum("change")
    )
    date_window = Window.orderBy("date_key")
    return (
        build_dim_date(staging)
        .join(daily_deltas, "date_key", "left")
        .select(
            "date_key",
            zero_if_null("new_persons").alias("new_persons"),
            *(
                zero_if_null(F.sum(measure).over(date_window)).alias(measure)
                for measure in span_by_measure
            ),
        )
    )


def buyer_sketches(staging: Staging) -> DataFrame:
    """Return the ``orders`` count and a HyperLogLog sketch of buyers per month and state."""
    orders = join_known_persons(unique_orders(staging), staging, "customer_state")
    grouped = orders.where("customer_state IS NOT NULL").groupBy(
        year_month("purchase_date_key").alias("year_month"), "customer_state"
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(PERSON_KEY), _HLL_PRECISION)
    return grouped.agg(row_count().alias("orders"), sketch.alias("buyers"))


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Return exact ``orders`` and estimated ``persons`` at every level of the month/state cube."""
    levels = lit(["month_state", "month", "state", "all"])
    totals = sketches.cube("year_month", "customer_state").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("persons"),
    )
    return totals.select("level", "year_month", "customer_state", "orders", "persons")


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compact buyer sketches and merge them to estimate distinct buyers.

    Distinct counts are not additive, but sketches can be merged, so a rollup never rescans orders.
    """
    sketches = buyer_sketches(Staging(spark, data_dir))
    return merge_buyer_sketches(
        Warehouse.at(spark, out_dir).write(f"{MART_LAYER}.buyer_sketches", sketches)
    )
