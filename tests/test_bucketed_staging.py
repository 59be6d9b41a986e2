"""Tests that large exports are bucketed by order id, so the fact table joins need no shuffle."""

from hashlib import md5
from pathlib import Path

import pytest

from salesmart.definitions import get_sql_definition
from salesmart.plans.mart.facts import build_fact
from salesmart.plans.staging.load import stage_exports
from salesmart.session import session_settings
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reference_rows,
    final_plan,
    read_raw,
    rows_of,
    write_raw,
)
from tests.test_refresh import write_exports

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_market() -> dict[str, list[dict]]:
    """Build orders with duplicates, and items, payments and reviews with null and unmatched ids."""
    order_ids = [md5(bytes([n])).hexdigest() for n in range(200)] + [
        "short",
        " padded ",
    ]
    foreign_keys = [
        *order_ids[10:],
        *order_ids[::3],
        order_ids[0].upper(),
        "padded",
        *[None] * 90,
    ]
    return {
        "orders": [
            {
                "order_id": order_id,
                "customer_id": order_id[::-1],
                "order_approved_at": "2018-05-06",
            }
            for order_id in order_ids + order_ids[::20]
        ],
        "order_items": [
            {"order_id": order_id, "price": f"{n}.25"}
            for n, order_id in enumerate(foreign_keys)
        ],
        "order_payments": [
            {"order_id": order_id, "payment_value": f"{n}.5"}
            for n, order_id in enumerate(foreign_keys[20:])
        ],
        "order_reviews": [
            {
                "order_id": order_id,
                "review_score": str(n % 6),
                "review_comment_message": "two\nlines",
            }
            for n, order_id in enumerate(foreign_keys[40:])
        ],
    }


def stage(warehouse: Warehouse, exports_dir: str, bucket_bytes: int = 8_000) -> Staging:
    with session_settings(
        warehouse.spark, {"spark.salesmart.maxBucketBytes": str(bucket_bytes)}
    ):
        stage_exports(warehouse, exports_dir)
    return Staging(warehouse.spark, warehouse.root)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's a folder"), prefix="bucketed_")


@pytest.mark.parametrize(
    "replaced", [{}, {"order_reviews": []}], ids=["all", "no reviews"]
)
def test_bucketed_fact_join_avoids_shuffle(warehouse, tmp_path, replaced):
    tables = make_market() | replaced
    data_dir = write_raw(tmp_path / "raw", **tables)
    staging = stage(warehouse, write_exports(tmp_path / "exports", tables))

    fact_df = build_fact(staging)
    assert "Exchange" not in final_plan(fact_df)
    assert_matches_sql(fact_df, data_dir, get_sql_definition("fact_order_item"))
    narrow_dfs = [
        build_fact(staging, payments=with_payments, reviews=False)
        for with_payments in (True, False)
    ]
    assert {df.count() for df in (fact_df, *narrow_dfs)} == {
        len(reference_rows(data_dir, "fact_order_item"))
    }
    for name in tables:
        expected = (row.values() for row in read_raw(data_dir, name))
        assert_same_rows(
            rows_of(warehouse.spark.table(f"bucketed_stg.{name}")), expected
        )


def test_skewed_order_is_salted_despite_bucketing(warehouse, tmp_path):
    tables = make_market()
    tables["order_items"] += [{"order_id": "short", "price": "1"}] * 500
    fact_df = build_fact(stage(warehouse, write_exports(tmp_path / "exports", tables)))

    assert "_salt" in final_plan(fact_df)
    assert_matches_sql(
        fact_df,
        write_raw(tmp_path / "raw", **tables),
        get_sql_definition("fact_order_item"),
    )
