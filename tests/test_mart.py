"""Tests for the materialized mart: data skipping, sampling, charts and schema variations."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from salesmart.plans.kpis.charts import store_chart_tables, write_chart_data
from salesmart.plans.kpis.dashboard import state_totals
from salesmart.plans.kpis.retention import cohort_offsets
from salesmart.plans.kpis.revenue import year_month_rollup
from salesmart.plans.mart.facts import (
    FACT,
    build_fact,
    fact_wide_extract,
    get_or_materialize_fact,
)
from salesmart.plans.mart.layout import ArrangedFact, rollup_benchmark
from salesmart.plans.mart.sample import sample_mart
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    reference_rows,
    final_plan,
    rows_of,
    sample_data_dir,
    write_raw,
)


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def arranged(spark, data):
    return ArrangedFact.write(build_fact(Staging(spark, data)), Warehouse.at(spark))


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_date_range_filter_prunes_other_months(arranged, data):
    days = [row["purchase_date_key"] for row in reference_rows(data, "fact_order_item")]
    days_in_months = [
        day for day in days if day and date(2018, 3, 1) <= day < date(2018, 5, 1)
    ]
    start, end = date(2018, 3, 20), date(2018, 4, 10)

    filtered_df = arranged.purchased_between(start, end)
    assert filtered_df.count() == sum(start <= day <= end for day in days_in_months)
    assert rows_scanned(filtered_df) <= len(days_in_months)


@pytest.mark.parametrize("column", ["customer_id", "product_id", "seller_id"])
def test_id_lookup_skips_non_matching_files(spark, column):
    fact_df = spark.range(20_000).selectExpr(
        "date_add(DATE'2018-01-01', int(id % 365)) AS purchase_date_key",
        *(
            f"md5(string(id)) AS {name}_id"
            for name in ("order", "order_item", "customer")
        ),
        *(f"md5(string(id)) AS {name}_id" for name in ("product", "seller")),
    )
    filtered_df = ArrangedFact.write(fact_df, Warehouse.at(spark)).with_value(
        column, fact_df.first()[column]
    )
    assert filtered_df.count() == 1
    assert rows_scanned(filtered_df) < 4000


def test_median_seller_or_product_lookup_scans_under_ten_percent_of_fact(spark):
    fact_df = get_or_materialize_fact(Staging(spark, sample_data_dir("sf0.1")))
    arranged = ArrangedFact.write(fact_df, Warehouse.at(spark))
    for column in ("seller_id", "product_id"):
        key_counts = rows_of(
            fact_df.dropna(subset=column)
            .groupBy(column)
            .count()
            .orderBy("count", column)
        )
        median_key, row_count = key_counts[len(key_counts) // 2]
        filtered_df = arranged.with_value(column, median_key)
        assert (
            row_count
            == filtered_df.count()
            <= rows_scanned(filtered_df)
            < fact_df.count() / 10
        )


def test_rollup_pushes_year_filter_below_first_shuffle(spark, data):
    pre_shuffle_plan = final_plan(year_month_rollup(spark, data)).rpartition(
        "Exchange"
    )[2]
    assert "2018" in pre_shuffle_plan


@pytest.mark.parametrize("report", [state_totals, cohort_offsets])
def test_deduplication_avoids_sort_aggregate(spark, data, report):
    assert "SortAggregate" not in final_plan(report(spark, data))


def test_benchmark_times_same_rollup_on_both_layouts(spark, data):
    months = reference_rows(data, "year_month_rollup")
    totals = [
        sum(month[name] for month in months) for name in ("order_items", "revenue")
    ]
    baseline, tuned = rollup_benchmark(spark, data).collect()

    assert_same_rows([baseline[-2:], tuned[-2:]], [totals, totals])
    assert (baseline.layout, tuned.layout, baseline.gain) == ("plain", "arranged", 0)
    assert tuned.median_seconds == pytest.approx(
        baseline.median_seconds * (1 - tuned.gain)
    )


def test_payment_is_split_equally_when_allocation_weights_are_zero(spark, tmp_path):
    def make_item(order_id, price, freight=None):
        return {"order_id": order_id, "price": price, "freight_value": freight}

    data_dir = write_raw(
        tmp_path,
        orders=[{"order_id": "free"}, {"order_id": "twice"}, {"order_id": "twice"}],
        order_items=[
            make_item("free", "-5"),
            make_item("free", None),
            make_item("twice", "2", "1"),
            make_item("twice", "1"),
        ],
        order_payments=[
            {"order_id": order_id, "payment_value": "80"}
            for order_id in ("free", "twice")
        ],
    )
    allocations = rows_of(
        fact_wide_extract(spark, data_dir).select("order_id", "allocated_payment")
    )
    assert_same_rows(
        allocations, [("free", 40.0), ("twice", 30.0), ("twice", 10.0)] * 2
    )


def test_chart_data_is_overwritten_in_plot_order_without_modifying_mart(
    spark, data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    store_chart_tables(Staging(spark, data), warehouse)
    mart_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "mart").rglob("*")
    }
    for _ in range(2):
        write_chart_data(warehouse, warehouse)

    folder = warehouse.version("charts.top_categories_revenue").folder
    revenues = pq.read_table(folder)["revenue"].to_pylist()
    assert len(revenues) == 15 and revenues == sorted(revenues)
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "mart").rglob("*")
    } == mart_mtimes


def one_row_mart(spark, date_exprs, fact_exprs, product_exprs):
    return {
        "dim_date": spark.sql(f"SELECT {date_exprs}"),
        FACT: spark.sql(
            f"SELECT 'p' AS product_id, DATE'2018-01-01' AS purchase_date_key, {fact_exprs}"
        ),
        "dim_product": spark.sql(f"SELECT 'p' AS product_id, {product_exprs}"),
    }
