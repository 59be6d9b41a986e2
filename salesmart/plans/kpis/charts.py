"""Datasets for the three KPI charts, usable with any plotting tool."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode

from salesmart.functions.dates import year_month
from salesmart.functions.money import format_currency
from salesmart.operators.cohorts import pivot_cohort_activity, cohort_activity
from salesmart.operators.frames import sort_small_report, union_by_name
from salesmart.plans.kpis.categories import rank_categories
from salesmart.plans.kpis.columns import choose_columns, dated_fact
from salesmart.plans.kpis.retention import MAX_OFFSET
from salesmart.plans.kpis.revenue import revenue_by_month
from salesmart.plans.mart.dimensions import build_dim_date, build_dim_product
from salesmart.plans.mart.facts import FACT, MART_LAYER, build_fact
from salesmart.plans.mart.star import open_mart
from salesmart.sources import files
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

CHARTS_LAYER = "charts"

# Select expressions that map each chart's dataset to the common schema used for the union.
_CHART_PROJECTIONS = {
    "revenue_by_month": (
        "year_month AS label",
        "revenue AS value",
        "rev_roll3 AS trend",
    ),
    "top_categories_revenue": ("category AS label", "revenue AS value"),
    "cohort_activity_heatmap": (
        "cohort_ym AS label",
        "month_offset",
        "CAST(active_customers AS DOUBLE) AS value",
    ),
}


def _build_cohort_heatmap(fact: DataFrame, max_offset: int) -> DataFrame:
    """Build one row per cohort and month offset, omitting offsets where no cohort is active."""
    activity = cohort_activity(fact, "customer_id", "purchase_date_key", max_offset)
    cells = pivot_cohort_activity(activity, max_offset).select(
        year_month("cohort_month").alias("cohort_ym"),
        posexplode("active").alias("month_offset", "active_customers"),
    )
    max_active = F.max("active_customers").over(Window.partitionBy("month_offset"))
    return (
        cells.withColumn("busiest", max_active)
        .where("busiest > 0")
        .select("cohort_ym", col("month_offset").cast("long"), "active_customers")
    )


def write_chart_data(
    source: Warehouse, target: Warehouse, top: int = 15, max_offset: int = MAX_OFFSET
) -> dict[str, DataFrame]:
    """Build the chart datasets from the mart in ``source`` and overwrite them in ``target``.

    The mart is not modified, and its columns are resolved from the stored schemas. Each dataset
    has at most a few rows per month and is written as one file in plotting order. Categories are
    sorted by ascending revenue because horizontal bars are drawn from the bottom up.
    """
    mart = open_mart(source, FACT, "dim_date", "dim_product")
    columns = choose_columns(mart)
    fact_with_dates = dated_fact(mart, columns)
    monthly_totals = revenue_by_month(fact_with_dates, columns.revenue)
    categories = rank_categories(
        mart[FACT], mart["dim_product"], top, columns.revenue, columns.category
    )
    datasets = {
        "revenue_by_month": sort_small_report(
            monthly_totals.withColumn("year_month", year_month("month_start")),
            "month_start",
        ),
        "top_categories_revenue": sort_small_report(
            categories.withColumn("revenue_label", format_currency("revenue")),
            desc("revenue_rank"),
        ),
        "cohort_activity_heatmap": sort_small_report(
            _build_cohort_heatmap(fact_with_dates, max_offset),
            "cohort_ym",
            "month_offset",
        ),
    }
    return target.write_all(CHARTS_LAYER, datasets)


def stack_chart_data(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three datasets, with a ``chart`` column identifying each row's source."""
    chart_data = union_by_name(
        datasets[chart].selectExpr(f"'{chart}' AS chart", *columns)
        for chart, columns in _CHART_PROJECTIONS.items()
    )
    return chart_data.select("chart", "label", "month_offset", "value", "trend")


def store_chart_tables(staging: Staging, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the subset of the mart that the charts require."""
    keys = ("customer_id", "product_id", "purchase_date_key")
    measures = ("item_price", "freight_value", "payment_total")
    tables = {
        FACT: build_fact(staging, reviews=False).select(*keys, *measures),
        "dim_date": build_dim_date(staging),
        "dim_product": build_dim_product(staging),
    }
    return warehouse.write_all(MART_LAYER, tables)


def kpi_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly revenue, top category and cohort datasets, and return their union.

    If ``data_dir`` is a warehouse without a built mart, this fails fast with build instructions.
    If it is a directory of raw tables, the required mart tables are first written to a scratch
    warehouse.
    """
    staging = Staging(spark, data_dir)
    source = Warehouse(spark, data_dir)
    if not staging.is_warehouse and not files.exists(spark, source.path(MART_LAYER)):
        source = Warehouse.at(spark)
        store_chart_tables(staging, source)
    return stack_chart_data(write_chart_data(source, Warehouse.at(spark, out_dir)))
