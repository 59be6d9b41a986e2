"""Tests for model accuracy on holdout data and for the absence of target leakage."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from salesmart.models.delivery import delivery_days_model, late_delivery_risk
from salesmart.models.forecast import forecast_total_orders, order_forecast
from salesmart.models.imputation import category_imputation
from salesmart.models.linear import LinearModel
from salesmart.models.recommendations import (
    PRIOR_BUYERS,
    product_recommendations,
    recommend,
)
from salesmart.models.review_risk import low_review_risk
from salesmart.models.segments import customer_segments
from salesmart.sources.schemas import RAW_SCHEMAS
from tests.support import (
    assert_same_rows,
    reference_rows,
    read_raw,
    rows_of,
    run_sql,
    sample_data_dir,
    write_raw,
)

CUTOFF = "2018-11-01"


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def orders(data):
    query = """-- uses: unique_orders, order_review
        FROM unique_orders LEFT JOIN order_review USING (order_id)"""
    return run_sql(data, query).to_pandas().set_index("order_id")


def copy_with_transforms(data, output_dir, **transforms):
    """Copy a dataset, applying a row-level transform to each named table."""
    tables = {name: read_raw(data, name) for name in RAW_SCHEMAS}
    return write_raw(
        output_dir,
        **tables | {name: map(f, tables[name]) for name, f in transforms.items()},
    )


def area_under_roc(labels, scores):
    labels = labels.to_numpy(dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_delivery_days_model_beats_median_baseline(spark, data, orders, tmp_path):
    result = (
        delivery_days_model(spark, data, str(tmp_path)).toPandas().set_index("order_id")
    )

    delivered = orders[orders.delivery_days >= 0]
    holdout = delivered[delivered.order_purchase_ts >= CUTOFF]
    assert_same_rows(result.actual_days.items(), holdout.delivery_days.items())
    median = delivered[
        delivered.order_delivered_customer_ts < CUTOFF
    ].delivery_days.median()
    mae = (result.predicted_days - result.actual_days).abs().mean(skipna=False)
    assert mae <= 0.75 * (result.actual_days - median).abs().mean()
    assert result.predicted_days.min() >= 0
    assert (tmp_path / "models/delivery_days/model.json").exists()


def test_late_delivery_risk_meets_auc_threshold(spark, data, orders):
    result = late_delivery_risk(spark, data).toPandas().set_index("order_id")

    holdout = orders[(orders.delivery_days >= 0) & (orders.order_purchase_ts >= CUTOFF)]
    assert_same_rows(result.is_late.items(), holdout.is_late.dropna().items())
    assert result.late_probability.between(0, 1).all()
    assert area_under_roc(result.is_late, result.late_probability) >= 0.8


def test_delivery_days_model_has_no_target_leakage(spark, data, orders, tmp_path):
    holdout_ids = set(
        orders.index[(orders.order_purchase_ts >= CUTOFF) & (orders.delivery_days >= 0)]
    )

    def delay_delivery(order):
        overrides = {
            "order_delivered_customer_date": "2020-01-01",
            "order_status": "lost",
        }
        return order | overrides if order["order_id"] in holdout_ids else order

    delayed_dir = copy_with_transforms(data, tmp_path, orders=delay_delivery)
    assert_same_rows(
        *(
            rows_of(delivery_days_model(spark, d).drop("actual_days"))
            for d in (data, delayed_dir)
        )
    )


def test_low_review_risk_meets_auc_threshold_without_target_leakage(
    spark, data, orders, tmp_path
):
    result = low_review_risk(spark, data).toPandas().set_index("order_id")

    scores = orders[orders.order_purchase_ts >= CUTOFF].review_score_avg.dropna()
    assert_same_rows(result.is_low.items(), (scores <= 2).items())
    assert result.low_probability.between(0, 1).all()
    assert area_under_roc(result.is_low, result.low_probability) >= 0.75

    def set_max_score(review):
        return (
            review | {"review_score": "5"}
            if review["order_id"] in scores.index
            else review
        )

    relabeled_df = low_review_risk(
        spark, copy_with_transforms(data, tmp_path, order_reviews=set_max_score)
    )
    assert_same_rows(
        rows_of(relabeled_df.drop("is_low")), result.low_probability.items()
    )


def test_category_imputation_excludes_own_label(spark, tmp_path):
    def make_product(product_id, category, weight):
        return {
            "product_id": product_id,
            "product_category_name": category,
            "product_weight_g": weight,
        }

    data_dir = write_raw(
        tmp_path,
        products=[
            *(make_product(f"pen{n}", "pens", str(10 + n)) for n in range(20)),
            *[make_product("the only piano", "pianos", "250000")] * 3,
            make_product("unlabelled", None, "240000"),
            make_product("unmeasured", None, None),
        ],
        category_translation=[
            {"product_category_name": name, "product_category_name_english": name}
            for name in ("pens", "pianos")
        ],
    )
    predictions = dict(rows_of(category_imputation(spark, data_dir).drop("category")))
    assert predictions["the only piano"] == "pens"
    assert predictions["unlabelled"] == "pianos"
    assert predictions["unmeasured"] == "pens"


def test_segments_are_compact_and_converged(spark, data):
    result = customer_segments(spark, data).toPandas()

    expected = (list(row.values())[:4] for row in reference_rows(data, "customer_rfm"))
    assert_same_rows(result.iloc[:, :4].itertuples(index=False), expected)
    features = np.log1p(result[["recency_days", "orders", "paid_cents"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        distances[result.index, result.segment].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_recommendations_match_brute_force_scoring(spark, as_if_large):
    rng = random.Random(5)
    products = [f"p{n:02}" for n in range(70)]
    histories = {
        f"u{n}": ["p00", *rng.sample(products[1:], rng.randint(0, 9))]
        for n in range(150)
    }
    histories |= {
        f"owns {size}": rng.sample(products, size) for size in (32, 33, 40, 68, 70)
    }

    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    pair_counts = Counter(
        frozenset(pair) for history in histories.values() for pair in pairwise(history)
    )
    expected = []
    for customer, history in histories.items():
        scores = {
            candidate: max(
                buyer_counts[candidate] / (len(histories) + PRIOR_BUYERS),
                *(
                    pair_counts[frozenset((p, candidate))]
                    / (buyer_counts[p] + PRIOR_BUYERS)
                    for p in history
                ),
            )
            for candidate in buyer_counts.keys() - set(history)
        }
        top_items = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [
            (customer, rank, *entry) for rank, entry in enumerate(top_items, 1)
        ]

    rows = [
        (customer, p, time)
        for customer, history in histories.items()
        for time, p in enumerate(history)
    ]
    purchases_df = spark.createDataFrame(
        rows, "person string, item string, bought_at int"
    )
    assert_same_rows(rows_of(recommend(purchases_df, top=3)), expected)


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, data, orders, tmp_path
):
    result = order_forecast(spark, data).toPandas()

    daily_orders = pd.crosstab(
        pd.to_datetime(orders.purchase_date_key), orders.customer_state
    )
    daily_orders = daily_orders.asfreq("D", fill_value=0)
    daily_orders = daily_orders.loc[:, daily_orders.iloc[:-28].any()]
    pivoted = result.pivot(index="date_key", columns="customer_state")
    actual = pivoted["actual_orders"].to_numpy()
    assert (actual == daily_orders.iloc[-28:].to_numpy()).all()
    baseline = np.tile(daily_orders.iloc[-35:-28].to_numpy(), (4, 1))
    error = np.linalg.norm(pivoted["forecast_orders"].to_numpy() - actual)
    assert error <= 0.8 * np.linalg.norm(baseline - actual)

    def delay_purchase(order):
        in_horizon = (
            orders.order_purchase_ts[order["order_id"]] >= daily_orders.index[-28]
        )
        return (
            order | {"order_purchase_timestamp": str(daily_orders.index[-1])}
            if in_horizon
            else order
        )

    delayed_df = order_forecast(
        spark, copy_with_transforms(data, tmp_path, orders=delay_purchase)
    )
    expected = result.drop(columns="actual_orders").itertuples(index=False)
    assert_same_rows(rows_of(delayed_df.drop("actual_orders")), expected)


def run_forecast(spark, history):
    rows = [
        (len(history) - n, float(order_count)) for n, order_count in enumerate(history)
    ]
    history_df = spark.createDataFrame(rows, "age int, orders double").coalesce(1)
    return np.array(
        spark.range(1).select(forecast_total_orders(history_df, 28)).first()[0]
    )


def test_total_forecast_uses_multi_year_history(spark):
    history = np.full(800, 100.0)
    assert run_forecast(spark, history) == pytest.approx(100)
    history[:300:7] = 200
    assert run_forecast(spark, history) != pytest.approx(100, rel=0.02)


def test_total_forecast_tracks_trend_and_seasonality_despite_promotion_spike(spark):
    seasonality = np.array([3, 3, 3, 3, 4, 2, 2]) / 20
    series = np.outer(1000 + 10 * np.arange(34), seasonality).ravel()
    history = series[3:210].copy()
    history[-14:-7] *= 3
    assert run_forecast(spark, history) == pytest.approx(series[210:], rel=0.02)


@pytest.mark.parametrize(
    "history", [[], [4], [0] * 30, [9] + [0] * 60, list(range(99, 0, -1))]
)
def test_total_forecast_is_never_negative_or_nan(spark, history):
    assert (run_forecast(spark, history) >= 0).all()


def test_saved_linear_model_imputes_nulls_and_does_not_extrapolate(spark, tmp_path):
    train_df = spark.range(11).selectExpr(
        "id AS x", "1 AS constant", "CAST(NULL AS DOUBLE) AS gap"
    )
    LinearModel.fit(train_df, train_df.columns, col("x") * 2 + 1).save(
        spark, str(tmp_path)
    )

    test_df = spark.sql(
        "SELECT x, 7 AS constant, 7 AS gap FROM VALUES 2, NULL, 1000 AS t(x)"
    )
    predictions = rows_of(
        test_df.select(LinearModel.load(spark, str(tmp_path)).prediction())
    )
    assert [value for (value,) in predictions] == pytest.approx([5, 11, 21], abs=0.02)


def test_logistic_model_handles_single_class(spark):
    train_df = spark.range(5)
    model = LinearModel.fit(train_df, ["id"], lit(False), logistic=True)
    assert rows_of(train_df.select(model.prediction()).distinct()) == [(0.0,)]
