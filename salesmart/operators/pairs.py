"""Frequent item pairs with exact support counts, for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.operators.groups import split_by_group_size
from salesmart.operators.joins import skew_join, semi_join
from salesmart.sources.scratch import materialize

_PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in at least ``min_support`` baskets, with exact counts.

    ``basket_items`` holds distinct, non-null ``basket`` and ``item`` values and is read several
    times, so pass a materialized table.

    Items in fewer than ``min_support`` baskets cannot be in a frequent pair and are removed first.
    A basket of at most ``tile_size`` items is self-joined, at a bounded cost per item.
    Larger ones use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): they are ordered by
    size, and every item is pruned from the largest basket that contains it. Two items that share
    several baskets still co-occur in all of them except possibly the last, which is checked with
    one lookup. This empties the largest basket overall, and every other large basket keeps only
    the items that also appear in a larger one.
    """
    return _filter_by_min_support(
        *_small_basket_cooccurrences(basket_items, min_support, tile_size),
        min_support,
        tile_size,
    )


def find_connectivity_pairs(
    basket_items: DataFrame, min_support: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with the connectivity of :func:`find_frequent_pairs`.

    Items that appear in exactly the same large baskets, and in at least ``min_support`` of them,
    form a clique. Each is paired only with the clique's smallest item, which represents it in
    later steps. A repeated bulk order thus produces a linear rather than quadratic number of pairs.
    """
    cooccurrences, large_baskets = _small_basket_cooccurrences(
        basket_items, min_support, tile_size
    )
    if large_baskets is None:
        return _filter_by_min_support(cooccurrences, None, min_support, tile_size).drop(
            "baskets"
        )

    representatives = materialize(
        _find_representative_items(large_baskets, min_support)
    )
    pairs = _sum_pair_counts(cooccurrences)
    for column in _PAIR_COLUMNS:
        pairs = skew_join(
            pairs, representatives.withColumnRenamed("item", column), column, "left"
        )
        pairs = pairs.withColumn(column, coalesce("stand_in", column)).drop("stand_in")
    # Pairs with the same representatives share the same large baskets, so the max count suffices.
    grouped = pairs.groupBy(
        least(*_PAIR_COLUMNS).alias("item_a"), greatest(*_PAIR_COLUMNS).alias("item_b")
    )
    max_counts = grouped.agg(F.max("baskets").alias("baskets"))

    reduced_baskets = materialize(
        skew_join(large_baskets, representatives, "item", "left_anti")
    )
    edges = _filter_by_min_support(
        max_counts, reduced_baskets, min_support, tile_size
    ).drop("baskets")
    return edges.unionByName(
        representatives.select("stand_in", "item").toDF(*_PAIR_COLUMNS)
    )


def filter_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Materialize the ``basket`` and ``item`` rows of items in at least ``min_support`` baskets."""
    frequent = basket_items.groupBy("item").count().where(col("count") >= min_support)
    return materialize(
        semi_join(basket_items.select("basket", "item"), frequent, "item")
    )


def _small_basket_cooccurrences(
    basket_items: DataFrame, min_support: int, tile_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return frequent items' small-basket co-occurrences and their large-basket rows, if any."""
    if min_support < 2:
        raise ValueError("min_baskets must be at least 2.")
    small_baskets, large_baskets = split_by_group_size(
        filter_frequent_items(basket_items, min_support), ["basket"], tile_size
    )
    left, right = (
        small_baskets.withColumnRenamed("item", column) for column in _PAIR_COLUMNS
    )
    return (
        left.join(right, "basket").select(*_PAIR_COLUMNS, lit(1).alias("baskets")),
        large_baskets,
    )


def _filter_by_min_support(
    cooccurrences: DataFrame,
    large_baskets: DataFrame | None,
    min_support: int,
    tile_size: int,
) -> DataFrame:
    """Return the pairs that reach ``min_support`` across both inputs combined."""
    if large_baskets is None:
        pairs = _sum_pair_counts(cooccurrences)
    else:
        with_sizes = skew_join(
            large_baskets,
            large_baskets.groupBy("basket").agg(row_count().alias("size")),
            "basket",
        )
        largest = F.max(struct("size", "basket")).alias("largest")
        largest_by_item = materialize(with_sizes.groupBy("item").agg(largest))
        remaining = skew_join(large_baskets, largest_by_item, "item").where(
            "basket != largest.basket"
        )
        tiled = _tiled_cooccurrences(materialize(remaining.drop("largest")), tile_size)
        pairs = _add_pruned_cooccurrences(
            _sum_pair_counts(cooccurrences.unionByName(tiled)),
            largest_by_item,
            large_baskets,
        )
    return pairs.where(col("baskets") >= min_support)


def _find_representative_items(large_baskets: DataFrame, min_support: int) -> DataFrame:
    """Map each ``item`` to a smaller ``stand_in`` in the same baskets, compared by 128-bit hash."""
    digest = struct(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    items = large_baskets.groupBy("item").agg(
        digest.alias("digest"), row_count().alias("baskets")
    )
    frequent = items.where(col("baskets") >= min_support)
    representatives = frequent.groupBy("digest").agg(F.min("item").alias("stand_in"))
    joined = skew_join(frequent, representatives, "digest")
    return joined.where("item != stand_in").select("item", "stand_in")


def _sum_pair_counts(cooccurrences: DataFrame) -> DataFrame:
    return (
        cooccurrences.where("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _tiled_cooccurrences(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Self-join the items that remain in each large basket.

    Each basket is hash-partitioned into tiles of about ``tile_size`` items and every pair of tiles
    is joined, which spreads the work over many join keys with a bounded number of rows each.
    """
    tile_counts = basket_items.groupBy("basket").agg(
        ceil(row_count() / tile_size).alias("tiles")
    )
    tiled = skew_join(basket_items, tile_counts, "basket")

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tiled.select(
            "basket",
            col("item").alias(f"item_{side}"),
            pmod(xxhash64("item"), "tiles").alias(f"tile_{side}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_side}"),
        )

    # Use a sort-merge join: a broadcast would leave all tiles of a basket in the task that read it.
    joined = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["basket", "tile_a", "tile_b"]
    )
    return joined.select(*_PAIR_COLUMNS, lit(1).alias("baskets"))


def _add_pruned_cooccurrences(
    pairs: DataFrame, largest_by_item: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Increment the basket count of each pair that lost a co-occurrence to prefix filtering."""
    for side in ("a", "b"):
        largest = largest_by_item.toDF(f"item_{side}", f"largest_{side}")
        pairs = skew_join(pairs, largest, f"item_{side}", "left")
    # Of the two baskets the items were pruned from, only the smaller can contain both items.
    a_is_smaller = col("largest_a") < col("largest_b")
    with_lookup_keys = pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(a_is_smaller, col("item_b")).when(
                ~a_is_smaller, col("item_a")
            ),
        }
    )
    joined = skew_join(
        with_lookup_keys,
        large_baskets.withColumn("also", lit(1)),
        ["basket", "item"],
        "left",
    )
    return joined.select(
        "item_a", "item_b", (col("baskets") + zero_if_null("also")).alias("baskets")
    )
