"""Reconcile staging tables to detect data loss that is not visible in the mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from salesmart.functions.columns import zero_if_null
from salesmart.functions.money import cents
from salesmart.operators.frames import union_and_group, union_by_name
from salesmart.sources.staging import Staging

# Join key -> (source, target) table pairs. Every source key should exist in the target.
_FOREIGN_KEYS = {
    "order_id": [
        ("order_items", "orders"),
        ("order_payments", "orders"),
        ("order_reviews", "orders"),
        ("orders", "order_items"),
        ("orders", "order_payments"),
    ],
    "customer_id": [("orders", "customers")],
    "product_category_name": [("products", "category_translation")],
    "zip_code_prefix": [("customers", "geolocation"), ("sellers", "geolocation")],
}


def reconcile_foreign_keys(
    key_dfs: dict[str, DataFrame], table_pairs: list[tuple[str, str]]
) -> DataFrame:
    """Count null and unmatched keys for (source, target) table pairs that share a join key.

    ``key_dfs`` maps each table name to a DataFrame of its key column. A single aggregation counts
    rows per key across all tables, so additional pairs need no extra scan or join.
    """
    tagged_keys = [
        df.toDF("key").withColumn(table, lit(1)) for table, df in key_dfs.items()
    ]
    counts = union_and_group("key", *tagged_keys).agg(
        *(count(table).alias(table) for table in key_dfs)
    )

    def summarize_pair(source: str, target: str) -> Column:
        source_count = col(source)
        is_null = col("key").isNull()
        is_unmatched = ~is_null & (source_count > 0) & (col(target) == 0)
        return struct(
            lit(source).alias("from_table"),
            lit(target).alias("to_table"),
            zero_if_null(F.sum(source_count)).alias("total_rows"),
            zero_if_null(F.sum(when(is_null, source_count))).alias("null_key_rows"),
            zero_if_null(F.sum(when(is_unmatched, source_count))).alias(
                "unmatched_rows"
            ),
            count_if(is_unmatched).alias("unmatched_keys"),
        )

    summaries = counts.agg(
        array(*(summarize_pair(*pair) for pair in table_pairs)).alias("links")
    )
    return summaries.select(inline("links"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows whose null or unmatched keys cause dropped rows or nulls in the mart."""
    staged = Staging(spark, data_dir).raw_exports()

    def reconcile_key(key: str) -> DataFrame:
        tables = dict.fromkeys(table for pair in _FOREIGN_KEYS[key] for table in pair)
        # Match by suffix because zip code columns have a table-specific prefix.
        key_dfs = {
            name: staged[name].select(staged[name].colRegex(f"`.*{key}`"))
            for name in tables
        }
        return reconcile_foreign_keys(key_dfs, _FOREIGN_KEYS[key])

    return union_by_name(map(reconcile_key, _FOREIGN_KEYS))


def payment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance_cents: int = 1
) -> DataFrame:
    """Find orders with no items, no payment, or payments that do not match price plus freight.

    Amounts are compared in integer cents. Unparseable amounts are treated as 0.
    """
    staging = Staging(spark, data_dir)
    billed = zero_if_null(cents("price")) + zero_if_null(cents("freight_value"))
    totals = union_and_group(
        "order_id",
        staging.raw("orders").withColumn("is_known", lit(True)),
        staging.typed("order_items").withColumn("billed", billed),
        staging.typed("order_payments").withColumn(
            "paid", zero_if_null(cents("payment_value"))
        ),
    ).agg(
        F.max("is_known").alias("is_known"),
        F.sum("billed").alias("billed_cents"),
        F.sum("paid").alias("paid_cents"),
    )
    diff_cents = col("paid_cents") - col("billed_cents")
    finding = (
        when(col("billed_cents").isNull(), "no_items")
        .when(col("paid_cents").isNull(), "no_payment")
        .when(diff_cents > tolerance_cents, "overpaid")
        .when(diff_cents < -tolerance_cents, "underpaid")
    )
    return totals.where(col("is_known") & finding.isNotNull()).select(
        "order_id", finding.alias("finding"), "billed_cents", "paid_cents"
    )
