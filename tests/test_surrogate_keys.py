"""Test surrogate keys across loads with late-arriving, updated and deleted dimension records."""

from salesmart.plans.mart.surrogate_keys import KeyedMart, surrogate_key_mart
from salesmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, rows_of, shuffled_bytes, write_raw


def test_keys_are_stable_and_late_arriving_record_fills_placeholder(spark, tmp_path):
    out_dir = str(tmp_path / "warehouse")

    def run_load(load_id, **cities):
        data_dir = write_raw(
            tmp_path / f"export{load_id}",
            orders=[{"order_id": "o"}],
            order_items=[
                {"order_id": "o", "seller_id": name} for name in ("late", "late", None)
            ],
            sellers=[
                {"seller_id": name, "seller_city": city}
                for name, city in cities.items()
            ]
            * 2,
        )
        members_df = surrogate_key_mart(spark, data_dir, out_dir, load_id)
        return rows_of(members_df.where("dimension = 'seller'").drop("dimension"))

    unchanged = [
        (None, 0, 1, True, 1),
        ("gone", 1, 1, False, 0),
        ("moved", 3, 1, False, 0),
    ]
    assert_same_rows(
        run_load(1, gone="North", moved="East"), [*unchanged, ("late", 2, 1, True, 2)]
    )
    expected = [*unchanged, ("late", 2, 1, False, 2), ("added", 4, 2, False, 0)]
    for load_id in (2, 3):
        assert_same_rows(
            run_load(load_id, added="West", late="South", moved=None), expected
        )

    sellers_df = Warehouse(spark, out_dir).read("keyed.dim_seller")
    cities = dict(rows_of(sellers_df.select("seller_key", "seller_city")))
    assert cities == {0: None, 1: "North", 2: "South", 3: None, 4: "West"}


def test_empty_input_produces_only_null_id_members(spark, empty_data):
    expected = [
        (name, None, 0, 1, True, 0) for name in ("customer", "product", "seller")
    ]
    assert_same_rows(rows_of(surrogate_key_mart(spark, empty_data)), expected)


def test_surrogate_key_lookup_does_not_shuffle_fact_table(spark, as_if_large):
    names = ("customer", "product", "seller")
    id_exprs = [f"md5(string(id % 50)) AS {name}_id" for name in names]
    fact_df = spark.range(40_000).selectExpr(
        "sha2(string(id), 256) AS payload", *id_exprs
    )
    dim_dfs = {
        name: spark.range(50).selectExpr(expr, "id")
        for name, expr in zip(names, id_exprs)
    }
    mart = KeyedMart(Warehouse.at(spark))

    assert (
        shuffled_bytes(spark, lambda: mart.load(1, fact_df, dim_dfs)) < 40_000 * 64 / 4
    )
    fact_counts_df = mart.members().where("member_key > 0").select("fact_rows")
    assert rows_of(fact_counts_df) == [(800,)] * 150
