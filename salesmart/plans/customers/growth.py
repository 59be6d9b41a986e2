"""Customer retention by month and by days since first purchase."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lead,
    product,
    struct,
    when,
)

from salesmart.functions.columns import row_count
from salesmart.functions.dates import month_start, year_month
from salesmart.plans.mart.dimensions import calendar_span
from salesmart.plans.mart.orders import PERSON_KEY, purchase_days
from salesmart.sources.staging import Staging


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, returning and lapsed customers.

    Retained customers also bought in the previous month, returning ones only before that. Lapsed
    customers bought in the previous month but not in this one, so the number of buyers changes by
    ``new + returning - lapsed``.
    """
    staging = Staging(spark, data_dir)
    _, last_day = calendar_span(staging)
    month = col("month")
    # One row per customer and month caps each window partition at the number of calendar months,
    # even for a reseller.
    months = purchase_days(staging).select(
        PERSON_KEY, month_start("purchase_date_key").alias("month")
    )
    person_window = Window.partitionBy(PERSON_KEY).orderBy(month)
    active_months = months.distinct().withColumns(
        {
            "before": lag(month).over(person_window),
            "after": lead(month).over(person_window),
        }
    )

    def build_event(event_month: Column, status: Column) -> Column:
        return struct(event_month.alias("month"), status.alias("kind"))

    next_month = add_months(month, 1)
    active_status = (
        when(col("before").isNull(), "new")
        .when(add_months("before", 1) == month, "retained")
        .otherwise("returning")
    )
    lapsed_status = when(~next_month.eqNullSafe(col("after")), "lapsed")
    events = active_months.select(
        inline(
            array(
                build_event(month, active_status),
                build_event(next_month, lapsed_status),
            )
        )
    )
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        events.where(month <= last_day)
        .groupBy(year_month(month).alias("year_month"))
        .agg(
            *(
                count_if(col("kind") == status).alias(f"{status}_persons")
                for status in statuses
            )
        )
    )


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since first purchase.

    Recent buyers have had little time to repurchase (right censoring), which biases a naive rate
    downward. The Kaplan-Meier estimator counts each customer as ``at_risk`` only while they could
    be observed. Additional orders on the first day do not count as repurchases.
    """
    staging = Staging(spark, data_dir)
    _, last_day = calendar_span(staging)
    day = col("purchase_date_key")
    person_window = Window.partitionBy(PERSON_KEY).orderBy(day)
    first_purchases = (
        purchase_days(staging)
        .distinct()
        .withColumns(
            {
                "before": lag(day).over(person_window),
                "again": lead(day).over(person_window),
            }
        )
        .where("before IS NULL")
        .withColumn("days", datediff(coalesce("again", last_day), day))
    )
    duration_counts = first_purchases.groupBy("days").agg(
        row_count().alias("persons"), count("again").alias("returned")
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    at_risk = F.sum("persons").over(Window.orderBy(desc("days")))
    survival = product(1 - col("returned") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .where("returned > 0")
        .select("days", "at_risk", "returned", (1 - survival).alias("returned_share"))
    )
