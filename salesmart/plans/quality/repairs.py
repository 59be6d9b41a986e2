"""Diagnose key test failures: malformed foreign keys and conflicting duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, struct, trim, when

from salesmart.functions.columns import row_count
from salesmart.operators.frames import union_and_group
from salesmart.operators.joins import skew_join, semi_join
from salesmart.plans.quality.mart_tests import FACT_KEY
from salesmart.sources.staging import Staging

# Key column -> (parent table, child tables that reference it).
_FOREIGN_KEYS = {
    "order_id": ("orders", ("order_items", "order_payments", "order_reviews")),
    "customer_id": ("customers", ("orders",)),
    "product_id": ("products", ("order_items",)),
    "seller_id": ("sellers", ("order_items",)),
}


def qa_repairable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched foreign keys that match a parent key after trimming and lowercasing.

    These rows are dropped from the mart or fail its foreign key tests even though the parent row
    exists. A repair is suggested only when exactly one parent key matches.
    """
    staging = Staging(spark, data_dir)

    def select_keys(table: str, column: str) -> DataFrame:
        return staging.raw(table).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("raw_key"),
        )

    normalized_key = lower(trim("raw_key"))
    parent_keys, child_keys = [], []
    for column, (parent_table, child_tables) in _FOREIGN_KEYS.items():
        parent_keys.append(
            select_keys(parent_table, column).withColumn("form", normalized_key)
        )
        child_keys += [select_keys(table, column) for table in child_tables]

    candidates = union_and_group(["column_name", "form"], *parent_keys).agg(
        F.min("raw_key").alias("repaired_key"), F.max("raw_key").alias("rival")
    )
    key_counts = union_and_group(child_keys[0].columns, *child_keys).agg(
        row_count().alias("affected_rows")
    )
    matched = skew_join(
        key_counts.withColumn("form", normalized_key),
        candidates.where("repaired_key = rival"),
        ["column_name", "form"],
    )
    return matched.where("raw_key != repaired_key").select(
        "table_name", "column_name", "raw_key", "repaired_key", "affected_rows"
    )


def qa_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate item key has identical or conflicting rows.

    Keys with a single version are safe to deduplicate. For the rest, ``differing_columns``
    lists the columns that need manual resolution.
    """
    key_columns = FACT_KEY.columns
    items = Staging(spark, data_dir).raw("order_items").where("order_id IS NOT NULL")
    duplicates = semi_join(items, FACT_KEY.failures(items), key_columns, null_safe=True)
    versions = duplicates.groupBy(*items.columns).agg(row_count().alias("rows"))

    def label_conflict(name: str) -> Column:
        # Wrap in a struct so that min and max treat null as a distinct value.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    conflict_labels = [
        label_conflict(name) for name in items.columns if name not in key_columns
    ]
    return versions.groupBy(*key_columns).agg(
        F.sum("rows").alias("item_rows"),
        row_count().alias("versions"),
        concat_ws(",", *conflict_labels).alias("differing_columns"),
    )
