"""Sales dashboard metrics and their export as four JSON documents."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from salesmart.functions.columns import row_count
from salesmart.functions.dates import SECONDS_PER_DAY, seconds_between
from salesmart.functions.money import as_decimal, divide_and_round
from salesmart.operators.frames import union_and_group, sort_small_report, union_by_name
from salesmart.plans.kpis.categories import top_category_names
from salesmart.plans.kpis.retention import MAX_OFFSET, cohort_matrix_person
from salesmart.plans.mart.dimensions import unique_customers
from salesmart.plans.mart.orders import PERSON_KEY, unique_orders
from salesmart.session import run_concurrently
from salesmart.sources.json_documents import read_scalars, write_document
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, persons, average order value and delivery days per customer state.

    Every order of a known customer counts once, and so does each payment. Amounts and durations
    are summed as decimals, so that rounding to two places is exact and deterministic.
    """
    staging = Staging(spark, data_dir)
    payments_by_order = staging.typed("order_payments").groupBy("order_id")
    payment_totals = payments_by_order.agg(
        F.sum(as_decimal("payment_value")).alias("paid")
    )
    duration = seconds_between(
        "order_purchase_ts", "order_delivered_customer_ts"
    ).alias("seconds")
    orders = (
        staging.typed("orders").select("order_id", "customer_id", duration).distinct()
    )
    customer_totals = (
        orders.join(payment_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            row_count().alias("orders"),
            F.sum("paid").alias("paid"),
            count("seconds").alias("deliveries"),
            F.sum("seconds").alias("seconds"),
        )
    )
    customers = unique_customers(staging, PERSON_KEY, "customer_state")
    customers_by_state = customer_totals.join(customers, "customer_id").groupBy(
        "customer_state"
    )
    mean_days = divide_and_round(
        F.sum("seconds"), F.sum("deliveries") * SECONDS_PER_DAY
    )
    totals = customers_by_state.agg(
        divide_and_round(F.sum("paid")).alias("revenue"),
        F.sum("orders").alias("orders"),
        count_distinct(PERSON_KEY).alias("customers"),
        divide_and_round(F.sum("paid"), F.sum("orders")).alias("aov"),
        mean_days.alias("delivery_days"),
    )
    return sort_small_report(totals, desc("revenue"), asc_nulls_last("customer_state"))


def delivery_hist(
    spark: SparkSession, data_dir: str, bins: int = 30, bin_days: float = 2.0
) -> DataFrame:
    """Count orders per delivery time bin. The last bin includes overflow; empty bins show 0."""
    delivered_orders = unique_orders(Staging(spark, data_dir)).where(
        "delivery_days >= 0"
    )
    bin_index = least(floor(col("delivery_days") / bin_days), lit(bins - 1))
    counts = union_and_group(
        "bin",
        delivered_orders.select(bin_index.alias("bin"), "delivery_days"),
        spark.range(bins, numPartitions=1).toDF("bin"),
    ).agg(count("delivery_days").alias("orders"))
    bin_start = col("bin") * float(bin_days)
    return sort_small_report(counts, "bin").select(
        bin_start.alias("bin_start"), (bin_start + bin_days).alias("bin_end"), "orders"
    )


def _collect_sorted(value: Column, *sort_keys: Column) -> Column:
    """Collect an aggregated report's values into an array, sorted ascending by ``sort_keys``."""
    return sort_array(collect_list(struct(*sort_keys, value.alias("value"))))["value"]


def build_dashboard_documents(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Build each document as a single-row, single-column DataFrame, keyed by document name.

    A document holds an aggregated report with one entry per state, bin, top category or month,
    so its size does not grow with the number of orders.
    """
    revenue = col("revenue")
    state = col("customer_state")
    cohort = col("cohort_month")
    return {
        "state_totals": state_totals(spark, data_dir).agg(
            _collect_sorted(
                struct("*"), revenue.isNull(), -revenue, state.isNull(), state
            )
        ),
        "delivery_hist": delivery_hist(spark, data_dir).agg(
            _collect_sorted(struct("*"), col("bin_start"))
        ),
        "top_categories": top_category_names(spark, data_dir).agg(
            _collect_sorted(col("category"), col("category_rank"))
        ),
        "cohort_matrix": cohort_matrix_person(spark, data_dir).agg(
            struct(
                _collect_sorted(cohort.cast("string"), cohort).alias("cohort_months"),
                sequence(lit(0), lit(MAX_OFFSET)).alias("months_since"),
                _collect_sorted(col("active_customers"), cohort).alias("matrix"),
            )
        ),
    }


def dashboard_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's four JSON files, and return all scalar values read back from them."""
    dashboard_dir = Warehouse.at(spark, out_dir).path("dashboard")

    def export_document(name: str, document: DataFrame) -> DataFrame:
        path = f"{dashboard_dir}/{name}.json"
        write_document(document, path)
        scalars = read_scalars(spark, path, document.schema[0].dataType, unnamed="name")
        return scalars.select(lit(name).alias("document"), "*")

    documents = build_dashboard_documents(spark, data_dir)
    return union_by_name(
        run_concurrently(
            spark, (partial(export_document, *entry) for entry in documents.items())
        )
    )
