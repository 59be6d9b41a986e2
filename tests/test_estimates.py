"""Tests for sketches, connected components and fitted effects against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from salesmart.jobs import JOBS
from salesmart.plans.customers.activity import (
    approx_active_customers,
    merge_buyer_sketches,
)
from salesmart.plans.delivery.places import delivery_zones
from salesmart.plans.delivery.sellers import seller_delay_effects
from salesmart.plans.delivery.transit import approx_delivery_percentiles
from salesmart.plans.sales.baskets import copurchase_groups
from salesmart.plans.sales.products import approx_heavy_hitters, find_heavy_hitters
from salesmart.sources.warehouse import Warehouse
from tests.brute_force import components_of, ridge_effects
from tests.support import (
    assert_same_rows,
    reference_rows,
    read_raw,
    rows_of,
    run_sql,
    sample_data_dir,
)


@pytest.fixture(params=["sample", "odd"])
def data(request, odd_data):
    return odd_data if request.param == "odd" else sample_data_dir("sf0.01")


def test_buyer_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, data, tmp_path
):
    result = rows_of(approx_active_customers(spark, data, str(tmp_path)))

    buyers = defaultdict(list)
    for order in reference_rows(data, "person_orders"):
        month = order["year_month"]
        state = order["customer_state"]
        levels = [
            ("month_state", month, state),
            ("month", month, None),
            ("state", None, state),
        ]
        for group in [*levels, ("all", None, None)] if state is not None else []:
            buyers[group].append(order["customer_unique_id"])
    assert {row[:3]: row[3] for row in result} == {
        g: len(ids) for g, ids in buyers.items()
    }
    exact_counts = {group: len(set(ids)) for group, ids in buyers.items()}
    assert {row[:3]: row[4] for row in result} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )

    sketches_df = Warehouse(spark, str(tmp_path)).read("mart.buyer_sketches")
    assert_same_rows(rows_of(merge_buyer_sketches(sketches_df)), result)


def test_delivery_percentiles_are_within_rank_error(spark, data):
    days = defaultdict(list)
    for order in reference_rows(data, "unique_orders"):
        if order["delivery_days"] is not None and order["delivery_days"] >= 0:
            days["state", order["customer_state"]].append(order["delivery_days"])
            days["all", None].append(order["delivery_days"])

    result = rows_of(approx_delivery_percentiles(spark, data))
    assert {row[:2]: row[2] for row in result} == {
        group: len(d) for group, d in days.items()
    }
    for level, state, count, *estimates in result:
        sorted_days = sorted(days[level, state])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = sorted_days[
                max(math.floor((quantile - 0.001) * count) - 1, 0)
            ]
            upper_bound = sorted_days[
                min(math.ceil((quantile + 0.001) * count), count - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def assert_heavy_hitters(actual, counts):
    total = counts.total()
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for key, units, total_units in actual:
        assert total_units == total
        assert counts[key] >= 0.0025 * total
        assert abs(units - counts[key]) <= 0.0005 * total


def test_finds_product_and_seller_heavy_hitters(spark, data):
    result = rows_of(approx_heavy_hitters(spark, data))
    for entity_type in ("product", "seller"):
        ids = (item[f"{entity_type}_id"] for item in read_raw(data, "order_items"))
        counts = Counter(key for key in ids if key is not None)
        assert_heavy_hitters(
            [row[1:] for row in result if row[0] == entity_type], counts
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rare_df = spark.range(500_000, numPartitions=8).selectExpr("string(id) AS key")
    frequent_df = spark.range(100_000).selectExpr(
        "concat('k', floor(sqrt(id / 40))) AS key"
    )
    counts = Counter(map(str, range(500_000)))
    counts.update(f"k{math.isqrt(n // 40)}" for n in range(100_000))
    assert_heavy_hitters(
        rows_of(find_heavy_hitters(rare_df.union(frequent_df), "key", 0.005)), counts
    )


def test_copurchase_groups_are_connected_components_of_repeated_pairs(spark, data):
    edges = [
        (pair["product_a"], pair["product_b"])
        for pair in reference_rows(data, "basket_pairs")
    ]
    products = [
        member["product_id"] for member in reference_rows(data, "basket_members")
    ]
    components = components_of(edges, products)
    expected = [
        (p, min(component), len(component))
        for component in components
        for p in component
    ]
    assert_same_rows(rows_of(copurchase_groups(spark, data)), expected)


def test_delivery_zones_are_connected_components_of_adjacent_dense_cells(spark, data):
    positions = {
        (row["lat"], row["lng"]) for row in reference_rows(data, "usable_positions")
    }
    point_counts = Counter(
        (math.floor(32 * lat), math.floor(32 * lng)) for lat, lng in positions
    )
    dense_cells = {cell for cell, count in point_counts.items() if count >= 2}
    edges = [
        ((y, x), (y + dy, x + dx))
        for (y, x), dy, dx in product(dense_cells, (-1, 0, 1), (-1, 0, 1))
        if (y + dy, x + dx) in dense_cells
    ]
    expected = [
        (
            *cell,
            point_counts[cell],
            *min(zone),
            len(zone),
            sum(map(point_counts.get, zone)),
        )
        for zone in components_of(edges)
        for cell in zone
    ]
    assert_same_rows(rows_of(delivery_zones(spark, data)), expected)


def test_seller_effects_match_exact_ridge_solution(spark, data):
    query = """-- uses: unique_orders
        SELECT DISTINCT order_id, seller_id, customer_zip_code_prefix, delivery_days
        FROM unique_orders JOIN raw_order_items USING (order_id) WHERE delivery_days >= 0"""
    observations_pdf = (
        run_sql(data, query).to_pandas().dropna().drop(columns="order_id")
    )
    observations = list(observations_pdf.itertuples(index=False))
    counts = Counter(
        level
        for row in observations
        for level in zip(("seller", "destination"), row, strict=False)
    )

    result = rows_of(seller_delay_effects(spark, data))
    assert {row[:2]: row[2] for row in result} == counts
    exact_effects = ridge_effects(observations, penalty=10)
    assert {row[:2]: row[3] for row in result} == pytest.approx(exact_effects, abs=0.04)


@pytest.mark.parametrize(
    "name",
    """approx_active_customers approx_heavy_hitters copurchase_groups
    delivery_zones seller_delay_effects delivery_days_model low_review_risk category_imputation
    customer_segments product_recommendations order_forecast""".split(),
)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert rows_of(JOBS[name](spark, empty_data)) == []


def test_delivery_percentiles_return_overall_row_for_empty_input(spark, empty_data):
    overall_row = ("all", None, 0, None, None, None)
    assert rows_of(JOBS["approx_delivery_percentiles"](spark, empty_data)) == [
        overall_row
    ]
