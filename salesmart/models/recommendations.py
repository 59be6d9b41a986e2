"""Item-to-item product recommendations based on consecutive purchases.

The model is a first-order Markov chain over each person's products, ordered by first purchase.
A source product scores a candidate by the share of its buyers who bought the two consecutively,
in either order. Each purchase adds one transition, so cost stays linear even for resellers.
Global popularity is an additional candidate source for every person, so every list is full.
A product's final score for a person is its maximum score across all of their sources.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from salesmart.functions.columns import row_count
from salesmart.models import DEFAULT_CUTOFF
from salesmart.operators.frames import union_and_group, global_aggregate, union_by_name
from salesmart.operators.joins import null_safe_join, skew_join
from salesmart.operators.ordered import OrderedGroups, following, group_sum, running_sum
from salesmart.plans.mart.orders import PERSON_KEY, join_known_persons, unique_orders
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging

# Pseudo-count added to each product's buyers, so a small sample like 2 of 2 does not score 1.
PRIOR_BUYERS = 20

# For histories of up to this many products, a person's candidates are merged in a single row.
_SMALL_HISTORY_THRESHOLD = 32


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return each person's ``top`` unpurchased items as ``person``, ``rank``, ``item``, ``score``.

    ``purchases`` has one row per ``person`` and ``item``, with ``bought_at``. A person with n
    purchased products excludes at most n candidates per source, so only a source's first
    ``top + n`` (the person's ``depth``) can be recommended. Retrieving just those gives the same
    result as scoring every product.
    """
    ordered = OrderedGroups.of(purchases, ["person"], ["bought_at", "item"])
    with_next_item = ordered.with_columns(
        next_item=following("item"), owned=group_sum(lit(1))
    )
    histories = materialize(with_next_item.rows).withColumn("depth", col("owned") + top)
    candidates = materialize(_rank_candidates(histories))
    is_small = col("owned") <= _SMALL_HISTORY_THRESHOLD
    return _recommend_for_small_histories(
        histories.where(is_small), candidates, top
    ).unionByName(
        _recommend_for_large_histories(histories.where(~is_small), candidates, top)
    )


def _rank_candidates(histories: DataFrame) -> DataFrame:
    """Return each candidate ``item`` per ``source``, with ``negated_score`` and rank (``place``).

    A null source represents global popularity.
    """
    buyer_counts = histories.groupBy("item").agg(row_count().alias("buyers"))
    symmetric_pairs = array(
        struct(col("item").alias("source"), col("next_item").alias("item")),
        struct(col("next_item").alias("source"), "item"),
    )
    pairs = histories.where("next_item IS NOT NULL").select(inline(symmetric_pairs))
    pair_counts = pairs.groupBy("source", "item").agg(row_count().alias("buyers"))
    related = skew_join(pair_counts, buyer_counts.toDF("source", "out_of"), "source")
    # Each person has exactly one row with a null next_item: their last product.
    person_count = global_aggregate(histories, count_if(col("next_item").isNull()))

    negated_score = -col("buyers") / (col("out_of") + PRIOR_BUYERS)
    scored = union_by_name(
        [related, buyer_counts.withColumn("out_of", person_count)]
    ).select("source", "item", negated_score.alias("negated_score"))
    ordered = OrderedGroups.of(scored, ["source"], ["negated_score", "item"])
    return ordered.with_columns(place=running_sum(lit(1))).rows


def _recommend_for_small_histories(
    histories: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    """Recommend for small purchase histories by merging arrays of each source's top candidates."""
    top_candidates = candidates.where(col("place") <= top + _SMALL_HISTORY_THRESHOLD)
    sorted_by_score = sort_array(collect_list(struct("negated_score", "item")))
    top_by_source = (
        top_candidates.groupBy("source").agg(sorted_by_score).toDF("item", "head")
    )
    popular = global_aggregate(top_candidates.where("source IS NULL"), sorted_by_score)

    depth = col("depth").cast("int")
    by_person = skew_join(histories, top_by_source, "item", "left").groupBy(
        "person", "depth"
    )
    aggregated = by_person.agg(
        collect_list("item").alias("items"),
        flatten(collect_list(F.slice("head", 1, depth))).alias("related"),
    )
    merged = sort_array(concat("related", F.slice(popular, 1, depth)))
    person_candidates = aggregated.withColumn("offers", merged).withColumn(
        "offered", col("offers.item")
    )
    # array_except preserves order and keeps each item's first, highest-scoring occurrence.
    top_items = F.slice(array_except("offered", "items"), 1, top)
    best_match = element_at(
        "offers", array_position("offered", col("item")).cast("int")
    )
    return person_candidates.select(
        "*", posexplode(top_items).alias("position", "item")
    ).select(
        "person",
        (col("position") + 1).alias("rank"),
        "item",
        (-best_match["negated_score"]).alias("score"),
    )


def _rank_tier(rank_col: str) -> Column:
    """Bucket ranks into tiers: 1 to 16 is tier 0, and each later tier doubles the upper bound."""
    return greatest(ceil(log2(rank_col)) - 4, lit(0))


def _get_unpurchased_candidates(
    requests: DataFrame, candidates: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return each requested source's top ``depth`` candidates, minus the person's purchases.

    The join key includes the rank tier, so a bestseller's buyers are not joined with all of its
    candidates.
    """
    tiered_requests = requests.withColumn(
        "tier", explode(sequence(lit(0), _rank_tier("depth")))
    )
    tiered_candidates = candidates.withColumn("tier", _rank_tier("place"))
    matches = skew_join(
        tiered_requests, tiered_candidates, ["source", "tier"], null_safe=True
    ).where("place <= depth")
    return skew_join(matches, histories, ["person", "item"], "left_anti").select(
        "person", "source", "item", "negated_score"
    )


def _recommend_for_large_histories(
    histories: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    """Recommend for purchase histories of any size, using one row per candidate.

    A source's first few candidates usually include ``top`` unpurchased products, in which case
    the rest can be pruned. Only the remaining sources are read to the person's full depth.
    """
    sources = histories.select("person", "depth", col("item").alias("source"))
    requests = union_by_name(
        [sources, histories.where("next_item IS NULL").select("person", "depth")]
    )
    shallow_requests = requests.withColumn("depth", lit(top + _SMALL_HISTORY_THRESHOLD))
    matches = materialize(
        _get_unpurchased_candidates(shallow_requests, candidates, histories)
    )
    satisfied_requests = (
        matches.groupBy("person", "source").count().where(col("count") >= top)
    )
    deep_requests = null_safe_join(
        requests, satisfied_requests, ["person", "source"], "left_anti"
    )
    scores = union_and_group(
        ["person", "item"],
        matches,
        _get_unpurchased_candidates(deep_requests, candidates, histories),
    ).agg((-F.min("negated_score")).alias("score"))

    # Spark applies the rank limit in every task before the shuffle.
    window = Window.partitionBy("person").orderBy(desc("score"), "item")
    ranked = scores.select(
        "person", row_number().over(window).alias("rank"), "item", "score"
    )
    return ranked.where(col("rank") <= top)


def product_recommendations(
    spark: SparkSession, data_dir: str, top: int = 10, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend unpurchased products to each person, based on all purchases before ``cutoff``."""
    staging = Staging(spark, data_dir)
    training_orders = unique_orders(staging).where(col("purchase_date_key") < cutoff)
    items = staging.raw("order_items").where("product_id IS NOT NULL")
    purchased_items = skew_join(
        items, join_known_persons(training_orders, staging), "order_id"
    )
    purchases = purchased_items.groupBy(PERSON_KEY, "product_id").agg(
        F.min("order_purchase_ts")
    )
    recommendations = recommend(purchases.toDF("person", "item", "bought_at"), top)
    return recommendations.toDF(
        PERSON_KEY, "recommendation_rank", "product_id", "score"
    )
