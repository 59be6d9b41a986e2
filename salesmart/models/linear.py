"""Linear models trained with MLlib, serialised as JSON and scored with column expressions.

Scoring therefore needs no feature vectors, stays in whole-stage codegen and supports streaming.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column, row_count
from salesmart.sources import files

# A small ridge penalty keeps coefficients finite under collinearity or perfect separation.
_REG_PARAM = 1e-3
# Each iteration scans all training data, and a tighter tolerance does not improve the ranking.
_TOLERANCE = 1e-4


def log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + value), clipping negative input to 0. Null or non-finite input gives null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), log1p(greatest(value, lit(0))))


@dataclass(frozen=True)
class Feature:
    """An input column, with its mean and range in the training data."""

    name: str
    mean: float
    low: float
    high: float

    def value(self) -> Column:
        """Return the column with nulls mean-imputed and values clipped to the training range."""
        imputed = coalesce(col(self.name).cast("double"), lit(self.mean))
        return least(greatest(imputed, lit(self.low)), lit(self.high))


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic regression model. A logistic model predicts probabilities."""

    features: list[Feature]
    weights: list[float]
    intercept: float
    logistic: bool

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        feature_cols: Sequence[str],
        target: Column,
        *,
        logistic: bool = False,
    ) -> "LinearModel":
        """Fit on a materialized table. If it is empty, the model predicts 0 (0.5 if logistic)."""
        statistics = [
            array(
                *(
                    coalesce(agg_func(name), lit(0.0))
                    for agg_func in (avg, F.min, F.max)
                )
            )
            for name in feature_cols
        ]
        num_rows, *summaries = training.agg(row_count(), *statistics).first()
        features = [
            Feature(name, *summary)
            for name, summary in zip(feature_cols, summaries, strict=True)
        ]
        if num_rows == 0:
            return cls(features, [0.0] * len(features), 0.0, logistic)

        examples = training.select(
            array_to_vector(array(*(feature.value() for feature in features))).alias(
                "features"
            ),
            target.cast("double").alias("label"),
        )
        if logistic:
            estimator = LogisticRegression(
                family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
            )
        else:
            estimator = GeneralizedLinearRegression(regParam=_REG_PARAM)
        fitted = estimator.fit(examples)
        return cls(
            features, fitted.coefficients.toArray().tolist(), fitted.intercept, logistic
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load the model saved in ``model_dir``."""
        params = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
        return cls(
            **params
            | {"features": [Feature(**feature) for feature in params["features"]]}
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        files.write_text(
            spark, f"{model_dir}/model.json", json.dumps(asdict(self), indent=2)
        )

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns. It is never null."""
        terms = zip(self.features, self.weights, strict=True)
        margin = sum(
            (feature.value() * weight for feature, weight in terms), lit(self.intercept)
        )
        return 1 / (1 + exp(-margin)) if self.logistic else margin
