"""Predicting a product's category from its weight, size and listing.

The model is Gaussian naive Bayes on log-transformed measures. It needs only counts, sums and
sums of squares, so one aggregation trains the models for all cross-validation folds, and a
missing measure is omitted from the likelihood. MLlib's classifier supports neither.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, pandas_udf, pmod, when, xxhash64

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.text import UNKNOWN, normalize_label
from salesmart.plans.mart.dimensions import with_category_translation
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import Staging

MEASURES = [field.name for field in EXPORTS["products"].converted]

_MIN_VARIANCE = 1e-4


def _compute_moments(
    labelled: DataFrame, folds: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the categories, plus product counts and measure power sums per fold and category.

    The translation table bounds the number of categories, so the result collected to the driver
    stays small regardless of the number of products.
    """
    power_sums = [
        array(*(zero_if_null(F.sum(col(name) ** power)) for name in MEASURES))
        for power in range(3)
    ]
    stats = (
        labelled.groupBy("fold", "category")
        .agg(row_count(), array(*power_sums))
        .collect()
    )
    categories = sorted({row.category for row in stats})
    counts = np.zeros((folds + 1, len(categories)))
    sums = np.zeros((*counts.shape, 3, len(MEASURES)))
    for fold, category, count, group_sums in stats:
        counts[fold, categories.index(category)] = count
        sums[fold, categories.index(category)] = group_sums
    return categories, counts, sums


def _fit_naive_bayes(
    class_counts: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fold's log priors and weights for 1, x and x squared, fit on the other folds."""
    class_counts = class_counts.sum(axis=0) - class_counts
    sums = sums.sum(axis=0) - sums
    # Add one pseudo-observation with the pooled moments to each category to stabilise rare ones.
    pooled_sums = sums.sum(axis=1, keepdims=True)
    sums = sums + pooled_sums / np.maximum(pooled_sums[:, :, :1], 1)
    count = np.maximum(sums[:, :, 0], 1)
    mean = sums[:, :, 1] / count
    variance = np.maximum(sums[:, :, 2] / count - mean**2, _MIN_VARIANCE)

    weights = [
        -(mean**2 / variance + np.log(variance)) / 2,
        mean / variance,
        -0.5 / variance,
    ]
    priors = np.log(
        class_counts, out=np.full_like(class_counts, -np.inf), where=class_counts > 0
    )
    return priors, np.concatenate(weights, axis=2)


def _predict_category(
    categories: list[str], priors: np.ndarray, weights: np.ndarray
) -> Column:
    """Predict each row's category with the model for its ``fold``, via batched matrix products."""

    @pandas_udf("string")
    def predict(folds, *measures):
        values = np.column_stack(measures).astype(float)
        terms = np.nan_to_num(np.hstack([~np.isnan(values), values, values**2]))
        predicted = np.full(len(folds), None, dtype=object)
        for fold in folds.unique():
            if np.isfinite(priors[fold]).any():
                fold_mask = (folds == fold).to_numpy()
                class_indices = (
                    terms[fold_mask] @ weights[fold].T + priors[fold]
                ).argmax(axis=1)
                predicted[fold_mask] = np.array(categories, dtype=object)[class_indices]
        return pd.Series(predicted)

    return predict("fold", *MEASURES)


def category_imputation(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Predict every product's category, so that revenue under 'unknown' can be attributed.

    Labelled products get out-of-fold predictions, so agreement with the label measures accuracy
    without leakage. Unlabelled products use a model trained on all labelled products.
    """
    staging = Staging(spark, data_dir)
    products = staging.typed("products").distinct()
    products = with_category_translation(
        products, staging.typed("category_translation")
    )
    products = products.withColumn("category", normalize_label("category_en"))
    is_labelled = col("category") != UNKNOWN
    # Unlabelled products go into an extra fold that contributes no training data.
    fold = when(is_labelled, pmod(xxhash64("product_id"), lit(folds))).otherwise(folds)
    products = products.withColumns(
        {"fold": fold, **{name: log(name) for name in MEASURES}}
    )

    categories, counts, sums = _compute_moments(products.where(is_labelled), folds)
    predicted = _predict_category(categories, *_fit_naive_bayes(counts, sums))
    return products.select(
        "product_id", "category", predicted.alias("predicted_category")
    )
