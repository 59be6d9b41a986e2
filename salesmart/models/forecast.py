"""Forecasting daily orders per state.

Most states have too few daily orders to estimate their own trend or weekly seasonality. The
forecast is therefore top-down: total orders are forecast first, then allocated to the states.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    transform,
    try_divide,
    when,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.operators.frames import union_and_group, global_aggregate
from salesmart.plans.mart.dimensions import with_customer
from salesmart.plans.mart.orders import unique_orders
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


@dataclass(frozen=True)
class DecayConfig:
    """Exponential decay half-lives, in days, and outlier settings for the forecast.

    A week more than a factor of ``unusual`` above or below the rolling median (``neighbours``
    weeks on each side) is treated as an outlier, such as a promotion or an outage, and is
    replaced by that median when fitting the trend.
    """

    trend_half_life: float = 42
    rhythm_half_life: float = 365
    share_half_life: float = 180
    unusual: float = 1.75
    neighbours: int = 4


DEFAULT_DECAY_CONFIG = DecayConfig()


def _decay_weight(age: Column, half_life: float) -> Column:
    return F.pow(0.5, age / half_life)


def forecast_total_orders(
    history: DataFrame, horizon: int, config: DecayConfig = DEFAULT_DECAY_CONFIG
) -> Column:
    """Forecast total orders for the next ``horizon`` days, as an array-valued scalar subquery.

    ``history`` has ``orders`` by ``age`` in days, starting at 1; missing days count as zero. The
    weekly totals are extrapolated by weighted least squares, then split by day-of-week
    seasonality. After the first aggregation there is only one row per week.
    """
    week = col("week")
    weekday = pmod(-col("age"), 7)
    days = history.withColumn("week", floor((col("age") - 1) / 7))
    max_age = history.agg(F.max("age").alias("oldest"))
    calendar = max_age.withColumn(
        "week", explode(expr("sequence(0, (oldest - 1) div 7)"))
    )
    by_weekday = (
        zero_if_null(F.sum(when(weekday == n, col("orders")))) for n in range(7)
    )
    weeks = union_and_group("week", days, calendar).agg(
        array(*by_weekday).alias("by_weekday"),
        zero_if_null(F.sum("orders")).alias("orders"),
        least((F.max("oldest") - 7 * week) / 7, lit(1.0)).alias("covered"),
    )

    total = col("orders") / col("covered")
    rolling_window = Window.orderBy("week").rowsBetween(
        -config.neighbours, config.neighbours
    )
    median = percentile(total, 0.5).over(rolling_window)
    is_inlier = (median == 0) | total.between(
        median / config.unusual, median * config.unusual
    )
    weeks = weeks.withColumn("level", when(is_inlier, total).otherwise(median))

    weight = _decay_weight(7 * week, config.trend_half_life) * col("covered")

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    # A small term added to the variance shrinks the slope toward zero for very short histories.
    level = col("level")
    variance = mean(week * week) - mean(week) ** 2 + 1 / F.sum(weight)
    slope = (mean(week * level) - mean(week) * mean(level)) / variance

    # Estimate seasonality from complete weeks only. A uniform one-week prior covers cold starts.
    is_valid_week = (col("covered") == 1) & (col("orders") > 0)
    week_weight = when(is_valid_week, _decay_weight(7 * week, config.rhythm_half_life))
    shares = (
        F.sum(week_weight * try_divide(col("by_weekday")[n], "orders"))
        for n in range(7)
    )
    seasonality = array(
        *(
            (zero_if_null(share) + 1 / 7) / (zero_if_null(F.sum(week_weight)) + 1)
            for share in shares
        )
    )
    intercept = mean(level) - slope * mean(week)
    fitted = weeks.agg(
        intercept.alias("now"), slope.alias("slope"), seasonality.alias("rhythm")
    )

    def forecast_day(day_offset: Column) -> Column:
        weekly_total = col("now") - col("slope") * (floor(day_offset / 7) + 1)
        return greatest(weekly_total, lit(0.0)) * col("rhythm")[day_offset % 7]

    return fitted.select(
        transform(sequence(lit(0), lit(horizon - 1)), forecast_day)
    ).scalar()


def forecast_states(
    daily: DataFrame,
    start_date: date,
    horizon: int,
    config: DecayConfig = DEFAULT_DECAY_CONFIG,
) -> DataFrame:
    """Return ``forecast_orders`` per state and day from ``start_date``, using all earlier days.

    ``daily`` has ``customer_state``, ``date_key`` and ``orders``.
    """
    history = daily.withColumn("age", datediff(lit(start_date), "date_key")).where(
        "age > 0"
    )
    weight = F.sum(col("orders") * _decay_weight(col("age"), config.share_half_life))
    states = history.groupBy("customer_state").agg(weight.alias("weight"))
    share = zero_if_null(try_divide("weight", global_aggregate(history, weight)))
    shares = states.withColumns(
        {"share": share, "days": forecast_total_orders(history, horizon, config)}
    )
    return shares.select("*", posexplode("days").alias("ahead", "market")).select(
        "customer_state",
        date_add(lit(start_date), "ahead").alias("date_key"),
        (col("share") * col("market")).alias("forecast_orders"),
    )


def order_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Backtest the latest ``horizon`` days, returning forecast and actual orders per state."""
    staging = Staging(spark, data_dir)
    daily = materialize(
        with_customer(unique_orders(staging), staging, "customer_state")
        .where("customer_state IS NOT NULL AND purchase_date_key IS NOT NULL")
        .groupBy("customer_state", col("purchase_date_key").alias("date_key"))
        .agg(row_count().alias("orders"))
    )
    # Empty input has no states to forecast, so the fallback date is arbitrary.
    end_date = daily.agg(F.max("date_key")).first()[0] or date.max
    forecast = forecast_states(daily, end_date - timedelta(days=horizon - 1), horizon)
    return forecast.join(daily, ["customer_state", "date_key"], "left").select(
        "customer_state",
        "date_key",
        zero_if_null("orders").alias("actual_orders"),
        "forecast_orders",
    )
