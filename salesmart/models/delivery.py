"""Predict an order's delivery time and late-delivery risk at the time of purchase."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, greatest, lit, sqrt, when

from salesmart.functions.columns import zero_if_null, row_count, true_rate
from salesmart.functions.dates import date_of, days_between
from salesmart.functions.geo import distance_km
from salesmart.models import DEFAULT_CUTOFF
from salesmart.models.linear import LinearModel, log_scale
from salesmart.operators.frames import global_aggregate, union_by_name
from salesmart.operators.joins import skew_join
from salesmart.plans.delivery.places import build_zip_centroids, with_position
from salesmart.plans.mart.dimensions import with_customer, with_seller
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources import tables
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

# Entities to target-encode, as their delivery history is predictive of future deliveries.
_ENTITY_COLUMNS = ("seller_id", "customer_zip_code_prefix", "customer_state")
# Smoothing prior for the target encoding: a pseudo-count of parcels with average speed.
_PRIOR_PARCELS = 5
_OUTCOME_COLUMNS = ("delivery_days", "is_late")


def build_parcel_features(orders: DataFrame, staging: Staging) -> DataFrame:
    """Return one row per order and seller, with the features available at purchase time.

    ``orders`` comes from :func:`unique_orders`. An order without items gets one row. Order dates
    and outcomes are passed through for training and evaluation.
    """
    centroids = materialize(build_zip_centroids(staging))
    items_by_parcel = staging.typed("order_items").groupBy("order_id", "seller_id")
    parcels = items_by_parcel.agg(
        row_count().alias("items"),
        avg("freight_value").alias("freight"),
        F.max("shipping_limit_ts").alias("shipping_limit_ts"),
    )
    # Add empty parcels to avoid an outer join, which could not split skewed many-seller orders.
    order_ids, ids_with_items = (
        staging.raw(name).select("order_id") for name in ("orders", "order_items")
    )
    parcels = union_by_name(
        [
            parcels,
            order_ids.distinct().join(
                ids_with_items.distinct(), "order_id", "left_anti"
            ),
        ]
    )
    parcels = with_seller(parcels, staging, "seller_zip_code_prefix", "seller_state")
    orders = with_customer(
        orders, staging, "customer_zip_code_prefix", "customer_state"
    )
    joined = skew_join(
        with_position(parcels, centroids, "seller"),
        with_position(orders, centroids, "customer"),
        "order_id",
    )
    return joined.select(
        "order_id",
        *_ENTITY_COLUMNS,
        "items",
        "freight",
        distance_km("seller_position", "customer_position").alias("km"),
        (col("seller_state") != col("customer_state")).alias("crosses_states"),
        days_between("order_purchase_ts", "shipping_limit_ts").alias("handling_days"),
        days_between("order_purchase_ts", "order_estimated_delivery_ts").alias(
            "promised_days"
        ),
        "purchase_date_key",
        date_of("order_delivered_customer_ts").alias("delivery_date"),
        *_OUTCOME_COLUMNS,
    )


def _explode_by_entity(parcels: DataFrame) -> DataFrame:
    """Unpivot the entity columns into one (``party``, ``party_id``) row per parcel and entity."""
    id_columns = [name for name in parcels.columns if name not in _ENTITY_COLUMNS]
    return parcels.unpivot(id_columns, list(_ENTITY_COLUMNS), "party", "party_id")


def _build_order_features(parcels: DataFrame, entity_stats: DataFrame) -> DataFrame:
    """Return one row per order, with its outcomes and model features.

    Entities use leave-one-out target encoding: a parcel's own ``slowness``, if not null, is
    excluded from the entity statistics to prevent target leakage.
    """
    joined = skew_join(
        _explode_by_entity(parcels), entity_stats, ["party", "party_id"], "left"
    )
    other_count = col("parcels") - col("slowness").isNotNull().cast("int")
    encoding = zero_if_null(
        (col("total_slowness") - zero_if_null("slowness"))
        / (other_count + _PRIOR_PARCELS)
    )
    return joined.groupBy("order_id", *_OUTCOME_COLUMNS).agg(
        *(
            avg(when(col("party") == c, encoding)).alias(f"record_of_{c}")
            for c in _ENTITY_COLUMNS
        ),
        log_scale(F.max("promised_days")).alias("promised_days"),
        log_scale(F.max("handling_days")).alias("handling_days"),
        log_scale(F.sum("items") / len(_ENTITY_COLUMNS)).alias("items"),
        log_scale(avg("freight")).alias("freight"),
        sqrt(avg("km")).alias("mean_distance"),
        sqrt(F.max("km")).alias("longest_distance"),
        true_rate("crosses_states").alias("crosses_states"),
    )


@dataclass(frozen=True)
class DeliveryModel:
    """A regression on route, promised delivery time, and seller and destination history.

    The entity statistics in ``track_records`` grow with the number of sellers, so they are stored
    as a table and joined. Only the few regression weights are held in memory.
    """

    track_records: DataFrame
    regression: LinearModel

    @classmethod
    def train(
        cls, parcels: DataFrame, target: Column, model_dir: str, *, logistic: bool
    ) -> "DeliveryModel":
        """Train on delivered parcels, save to ``model_dir`` and return the reloaded model."""
        spark = parcels.sparkSession
        overrun = log_scale("delivery_days") - log_scale("promised_days")
        parcels = parcels.withColumn(
            "slowness", overrun - global_aggregate(parcels, avg(overrun))
        )
        entity_parcels = _explode_by_entity(parcels).dropna(
            subset=["party_id", "slowness"]
        )
        entity_stats = entity_parcels.groupBy("party", "party_id").agg(
            row_count().alias("parcels"), F.sum("slowness").alias("total_slowness")
        )
        tables.write_table(entity_stats, f"{model_dir}/track_records")

        entity_stats = tables.read_tables(spark, f"{model_dir}/track_records")
        train_df = materialize(_build_order_features(parcels, entity_stats))
        feature_columns = train_df.drop("order_id", *_OUTCOME_COLUMNS).columns
        LinearModel.fit(train_df, feature_columns, target, logistic=logistic).save(
            spark, model_dir
        )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeliveryModel":
        """Load a saved model from ``model_dir``."""
        entity_stats = tables.read_tables(spark, f"{model_dir}/track_records")
        return cls(entity_stats, LinearModel.load(spark, model_dir))

    def score(self, parcels: DataFrame) -> DataFrame:
        """Return a ``prediction`` per order. Outcomes are passed through, not used as features."""
        unlabeled = parcels.withColumn("slowness", lit(None).cast("double"))
        return _build_order_features(unlabeled, self.track_records).select(
            "order_id",
            *_OUTCOME_COLUMNS,
            self.regression.prediction().alias("prediction"),
        )


def _backtest(
    staging: Staging, target: Column, cutoff: date, model_dir: str, *, logistic: bool
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those purchased on or after it."""
    delivered = unique_orders(staging).where(
        (col("delivery_days") >= 0) & target.isNotNull()
    )
    parcels = materialize(build_parcel_features(delivered, staging))
    train_parcels = parcels.where(col("delivery_date") < cutoff)
    model = DeliveryModel.train(train_parcels, target, model_dir, logistic=logistic)
    return model.score(parcels.where(col("purchase_date_key") >= cutoff))


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the delivery time in days for each order purchased on or after ``cutoff``.

    Days are modelled on a log scale, so the prediction is a typical delivery time that is robust
    to a few very slow outliers.
    """
    model_dir = Warehouse.at(spark, out_dir).path("models.delivery_days")
    target = log_scale("delivery_days")
    return _backtest(
        Staging(spark, data_dir), target, cutoff, model_dir, logistic=False
    ).select(
        "order_id",
        col("delivery_days").alias("actual_days"),
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_days"),
    )


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of late delivery for each order purchased on or after ``cutoff``."""
    model_dir = Warehouse.at(spark, out_dir).path("models.late_delivery")
    scored = _backtest(
        Staging(spark, data_dir), col("is_late"), cutoff, model_dir, logistic=True
    )
    return scored.select(
        "order_id", "is_late", col("prediction").alias("late_probability")
    )
