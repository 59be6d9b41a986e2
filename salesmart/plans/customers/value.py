"""Customer RFM scores and cohort lifetime value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    datediff,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from salesmart.functions.columns import zero_if_null, row_count
from salesmart.functions.dates import calendar_months_between, year_month
from salesmart.operators.cohorts import cohort_activity
from salesmart.operators.ordered import OrderedGroups, group_sum, running_sum
from salesmart.plans.mart.dimensions import calendar_span
from salesmart.plans.mart.orders import (
    PERSON_KEY,
    join_known_persons,
    unique_orders,
    with_paid_cents,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging


def _paid_orders(staging: Staging) -> DataFrame:
    return join_known_persons(with_paid_cents(unique_orders(staging), staging), staging)


def rfm_measures(staging: Staging) -> DataFrame:
    """Return each customer's recency, order count and spend as of the latest purchase overall."""
    _, last_day = calendar_span(staging)
    orders_by_person = _paid_orders(staging).groupBy(PERSON_KEY)
    totals = orders_by_person.agg(
        F.max("purchase_date_key").alias("last_purchase"),
        row_count().alias("orders"),
        F.sum("paid_cents").alias("paid_cents"),
    )
    recency = datediff(last_day, "last_purchase").alias("recency_days")
    return totals.select(PERSON_KEY, recency, "orders", "paid_cents")


def with_quantile_scores(
    df: DataFrame, num_buckets: int, **metrics: Column
) -> DataFrame:
    """Score each metric from 1 to ``num_buckets`` by the share of rows with a strictly lower value.

    Ties get the same score. Only distinct metric values are ranked, and the rows are then compared
    with a few score thresholds, so they are neither sorted nor joined. The input is read twice.
    """
    entries = [
        struct(lit(name).alias("score"), metric.cast("long").alias("merit"))
        for name, metric in metrics.items()
    ]
    counts = df.select(inline(array(*entries))).groupBy("score", "merit").count()
    ranked = OrderedGroups.all_sliced(counts, ["score"], ["merit"]).with_columns(
        through=running_sum("count"), total=group_sum("count")
    )
    lower_count = col("through") - col("count")
    threshold_exprs = [
        F.min(when(lower_count * num_buckets >= col("total") * bucket, col("merit")))
        for bucket in range(1, num_buckets)
    ]
    thresholds = dict(
        ranked.rows.groupBy("score")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return with_quantile_scores(
        materialize(rfm_measures(Staging(spark, data_dir))),
        5,
        r_score=-col("recency_days"),
        f_score=col("orders"),
        m_score=col("paid_cents"),
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, max_offset: int = 12
) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer by month offset.

    Months without sales are included, but months after the latest purchase are not.
    """
    staging = Staging(spark, data_dir)
    _, last_day = calendar_span(staging)
    activity = cohort_activity(
        _paid_orders(staging), PERSON_KEY, "purchase_date_key", max_offset, "paid_cents"
    )
    # A cohort has at most one row per offset, and all its members are active in its first month.
    cohorts = activity.groupBy("cohort_month").agg(
        F.max("active").alias("cohort_size"),
        map_from_entries(collect_list(struct("month_offset", "paid_cents"))).alias(
            "paid"
        ),
    )
    last_offset = least(
        calendar_months_between("cohort_month", "last_day"), lit(max_offset)
    )
    months = (
        cohorts.withColumn("last_day", last_day)
        .withColumn("month_offset", explode(sequence(lit(0), last_offset)))
        .withColumn(
            "revenue_cents", zero_if_null(try_element_at("paid", "month_offset"))
        )
    )
    cumulative_revenue = F.sum("revenue_cents").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return months.select(
        year_month("cohort_month").alias("cohort_ym"),
        "month_offset",
        "cohort_size",
        "revenue_cents",
        (cumulative_revenue / 100 / col("cohort_size")).alias("value_per_person"),
    )
