"""Test the generic operators against brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id
from salesmart.operators.components import connected_components
from salesmart.operators.effects import NotConvergedError, fit_two_way_effects
from salesmart.operators.groups import split_by_group_size
from salesmart.operators.joins import lookup_dimension, skew_join, semi_join
from salesmart.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    lag_value,
    running_max,
    running_sum,
)
from salesmart.operators.pairs import (
    find_connectivity_pairs,
    filter_frequent_items,
    find_frequent_pairs,
)
from salesmart.operators.percentiles import Percentile, exact_percentiles, median
from salesmart.operators.salting import find_hot_keys, salted_join
from salesmart.plans.mart.facts import build_fact
from salesmart.session import session_settings
from salesmart.sources.staging import Staging
from tests.brute_force import components_of, ridge_effects
from tests.support import assert_same_rows, final_plan, rows_of, write_raw

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def groups():
    """Return values by group. The "hot" and null groups each span several slices."""
    rng = random.Random(2)
    values = defaultdict(list)
    for _ in range(900):
        group = rng.choice(
            ["hot", None, f"g{rng.randrange(60)}", f"z{rng.randrange(60)}"]
        )
        values[group].append(rng.choice([None, 1, 1, 1, 2, rng.randrange(500)]))
    return values


@pytest.fixture(scope="module")
def events(spark, groups):
    rows = [
        (group, n // 2, n, v)
        for group, values in groups.items()
        for n, v in enumerate(values)
    ]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "group string, time int, tie int, value int")


def test_aqe_splits_skewed_partition_in_lookup_but_not_in_plain_join(spark):
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
    )
    dim_df = spark.range(10_000).selectExpr(
        "id % 5000 AS key", "id % 5000 * 2 AS attribute"
    )

    def get_plan(joined_df):
        return final_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.max("attribute"))
        )

    with session_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_plan(
            lookup_dimension(fact_df, dim_df, "key", "attribute")
        )
        assert "skew=true" not in get_plan(
            fact_df.join(dim_df.distinct(), "key", "left")
        )


def test_hot_keys_with_duplicate_rows_are_detected_and_salted(spark):
    key = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'hot' WHEN 2 THEN 'hot' ELSE string(id) END key"
    df = spark.range(60_000, numPartitions=24).selectExpr(key)
    hot_keys = find_hot_keys(df, "key", about_rows=60_000)
    assert hot_keys.keys() == {"hot", None}

    joined_df = salted_join(
        df, df.distinct().withColumn("found", lit(1)), "key", "left", hot_keys
    )
    counts = rows_of(
        joined_df.groupBy(spark_partition_id()).agg(F.count("*"), F.count("found"))
    )
    assert [sum(column) for column in zip(*counts, strict=True)][1:] == [60_000, 50_000]
    assert max(size for _, size, _ in counts) < 15_000


@pytest.mark.parametrize("flooded", ["order_items", "orders"])
def test_fact_join_distributes_consecutive_duplicates_across_partitions(
    spark, tmp_path, flooded
):
    tables = dict.fromkeys(
        ["order_items", "orders"], [{"order_id": str(n)} for n in range(40_000)]
    )
    tables[flooded] = [{"order_id": "7"}] * 20_000 + tables[flooded]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        fact_df = build_fact(Staging(spark, write_raw(tmp_path, **tables)))
        sizes = [
            size for _, size in rows_of(fact_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 60_000 / 24


def test_single_basket_items_are_excluded_from_pairs(spark):
    df = spark.range(600).selectExpr(
        "id % 3 AS basket", "if(id < 6, id div 3, id) AS item"
    )
    assert {
        item for (item,) in rows_of(filter_frequent_items(df, 2).select("item"))
    } == {0, 1}
    assert rows_of(find_frequent_pairs(df)) == [(0, 1, 3)]


def test_join_salted_on_both_sides_matches_plain_join(spark):
    special_key = 'a "quoted\\" 🙂'
    keys = ["both", "both", "left", "right", special_key, "", None]
    left_df = spark.createDataFrame(
        [(keys[n % 7], n) for n in range(40)], "key string, a int"
    )
    right_df = spark.createDataFrame(
        [(keys[n % 7], n) for n in range(30)], "key string, b int"
    )
    left_hot_keys = {"both": 3, "left": 5, special_key: 2, None: 2}
    right_hot_keys = {"both": 4, "right": 2, "": 3}

    salted_df = salted_join(
        left_df, right_df, "key", "inner", left_hot_keys, right_hot_keys
    )
    assert_same_rows(rows_of(salted_df), rows_of(left_df.join(right_df, "key")))
    with pytest.raises(ValueError, match="left join"):
        salted_join(left_df, right_df, "key", "left", left_hot_keys, right_hot_keys)


def test_lookups_preserve_row_count_and_null_safe_matching_is_opt_in(spark):
    fact_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    dim_df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "key string, n int")

    lookup_rows = rows_of(lookup_dimension(fact_df, dim_df, "key", "n"))
    assert_same_rows(lookup_rows, [("a", 1), ("a", 1), ("b", None), (None, None)])
    assert_same_rows(rows_of(semi_join(fact_df, dim_df, "key")), [("a",), ("a",)])
    matched_rows = rows_of(skew_join(fact_df, dim_df, "key", null_safe=True))
    assert_same_rows(matched_rows, [("a", 1)] * 4 + [(None, 2)])


def test_window_functions_are_correct_across_slice_boundaries(events, groups):
    amount = coalesce("value", lit(0))
    ordered = OrderedGroups.of(events, ["group"], ["time", "tie"])
    result = ordered.with_columns(
        so_far=running_sum(amount),
        total=group_sum(amount),
        before=lag_value("value"),
        after=following("value"),
        highest=running_max(amount),
    )

    expected = []
    for group, values in groups.items():
        sums = list(accumulate(value or 0 for value in values))
        padded = [None, *values, None]
        for n, max_value in enumerate(
            accumulate((value or 0 for value in values), max)
        ):
            expected.append(
                (group, n, sums[n], sums[-1], padded[n], padded[n + 2], max_value)
            )
    assert ordered.is_split
    assert_same_rows(rows_of(result.rows.drop("time", "value")), expected)


def test_global_ranking_uses_balanced_slices(spark):
    ordered = OrderedGroups.of(spark.range(4000), [], ["id"])
    ranked_df = ordered.with_columns(rank=running_sum(lit(1))).rows

    assert_same_rows(rows_of(ranked_df), [(n, n + 1) for n in range(4000)])
    assert (
        max(size for _, size in rows_of(ordered.sliced.groupBy("_slice").count()))
        < 1000
    )


def test_groups_are_split_exactly_at_max_rows(events, groups):
    sizes = {group: len(values) for group, values in groups.items()}
    small_df, large_df = split_by_group_size(events, ["group"], max_rows=4)

    assert dict(rows_of(small_df.groupBy("group").count())).items() == {
        (group, size) for group, size in sizes.items() if size <= 4
    }
    assert dict(rows_of(large_df.groupBy("group").count())).items() == {
        (group, size) for group, size in sizes.items() if size > 4
    }
    assert (
        split_by_group_size(events, ["group"], max_rows=max(sizes.values()))[1] is None
    )


def test_exact_percentiles_match_numpy(events, groups):
    fractions = {"lowest": 0, "median": 0.5, "p90": 0.9, "highest": 1}
    input_df = events.selectExpr(
        "group", "value / 1 AS value", "if(group = 'hot', tie / 1, null) AS hot_tie"
    )
    result_df = exact_percentiles(
        input_df,
        ["group"],
        F.sum("value").alias("total"),
        **{name: Percentile("value", fraction) for name, fraction in fractions.items()},
        only_where_hot=median("hot_tie"),
    )

    expected = []
    for group, values in groups.items():
        non_null = [float(value) for value in values if value is not None]
        stats = [
            sum(non_null),
            *np.quantile(non_null or [0], list(fractions.values())).tolist(),
        ]
        hot_median = (len(values) - 1) / 2 if group == "hot" else None
        expected.append(
            (group, len(values), *(stats if non_null else [None] * 5), hot_median)
        )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(2, 4), (3, 30), (3, 256)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, tile_size):
    rng = random.Random(4)
    sizes = [60, 40, 40, 25, *(rng.randint(1, 5) for _ in range(150))]
    baskets = [sorted(rng.sample(range(80), size)) for size in sizes]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(basket_items, "basket int, item int")

    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(rows_of(find_frequent_pairs(df, min_baskets, tile_size)), expected)


def test_frequent_pairs_avoid_enumerating_all_pairs_of_large_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1 AS basket", "id AS item")
    small_baskets_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(large_basket_df.union(small_baskets_df))
    assert rows_of(pairs_df.groupBy(expr("item_b - item_a"), "baskets").count()) == [
        (1, 2, 100_000)
    ]


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_connectivity_pairs_yield_same_components_as_frequent_pairs(spark, min_baskets):
    rng = random.Random(8)
    large = [range(start, start + rng.randint(15, 45)) for start in range(0, 300, 14)]
    small = [
        rng.sample(range(start, start + 12), 3)
        for start in rng.choices(range(330), k=60)
    ]
    baskets = [sorted(items) for items in large + small]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(basket_items, "basket int, item int")

    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    all_edges = [pair for pair, count in counts.items() if count >= min_baskets]
    edges = rows_of(find_connectivity_pairs(df, min_baskets, tile_size=4))
    assert sorted(map(sorted, components_of(edges))) == sorted(
        map(sorted, components_of(all_edges))
    )
    assert len(components_of(all_edges)) > 1 and len(edges) < len(all_edges) / 2


def test_connectivity_pairs_form_star_graph_for_duplicate_large_baskets(spark):
    baskets_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    assert rows_of(find_connectivity_pairs(baskets_df).groupBy("item_a").count()) == [
        (0, 199_999)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(9999, n) for n in range(2000, 2800)]
    random_edges = [tuple(rng.sample(range(3000, 3900), 2)) for _ in range(400)]
    edges = [(f"n{a}", f"n{b}") for a, b in chain_edges + star_edges + random_edges * 2]

    components_df = connected_components(
        spark.createDataFrame([*edges, ("loop", "loop")])
    )
    actual = defaultdict(set)
    for node, component in rows_of(components_df):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, components_of(edges))
    )


@pytest.fixture(scope="module")
def observations():
    """Return data for two regions with disjoint, weakly connected factor levels.

    The data is skewed towards one seller-destination pair.
    """
    rng = random.Random(7)
    rows = [("s0", "d0", 30 + rng.random()) for _ in range(1500)]
    for _ in range(3000):
        region = rng.randrange(2)
        seller = rng.randrange(12)
        outcome = 9 * region + seller + rng.gauss(0, 2)
        level = 20 * region + seller
        rows.append((f"s{level}", f"d{level + rng.randrange(2)}", outcome))
    return rows


def test_two_way_effects_match_exact_solution_within_tolerance(spark, observations):
    df = spark.createDataFrame(
        observations, "seller string, destination string, y double"
    )
    effects_df = fit_two_way_effects(
        df, "seller", "destination", "y", penalty=10, tolerance=0.01
    )

    effects = {
        (factor, level): effect for factor, level, _, effect in rows_of(effects_df)
    }
    assert effects == pytest.approx(ridge_effects(observations, penalty=10), abs=0.01)


def test_two_way_effects_raise_when_not_converged(spark, observations):
    df = spark.createDataFrame(observations, "a string, b string, y double")
    with pytest.raises(NotConvergedError):
        fit_two_way_effects(
            df, "a", "b", "y", penalty=10, tolerance=1e-6, max_iterations=2
        )
