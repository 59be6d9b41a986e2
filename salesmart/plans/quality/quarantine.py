"""Quarantine fact rows that fail data quality tests so that the valid rows can be published."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from salesmart.functions.columns import row_count
from salesmart.operators import checks
from salesmart.operators.frames import union_and_group
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.facts import FACT, get_or_materialize_fact
from salesmart.plans.mart.star import Mart
from salesmart.plans.quality.mart_tests import (
    FACT_KEY,
    QA_LAYER,
    TEST_NAMES,
    TESTED_COLUMNS,
    QualityGateError,
    dimension_keys,
    enforce_quality_gate,
    fact_tests,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse


def split_fact(mart: Mart, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Split a materialized fact table into clean and quarantined rows, then write and return both.

    Quarantined rows get a ``reasons`` column with the sorted, comma-separated codes of the failed
    tests. All rows with a duplicate key are quarantined, since the correct one cannot be
    determined. This also allows selecting the clean rows with a single anti join on the key.
    """
    fact, key_columns = mart[FACT], FACT_KEY.columns
    codes_by_name = {name: code for code, name in TEST_NAMES.items()}
    tests = [replace(test, name=codes_by_name[test.name]) for test in fact_tests(mart)]
    flagged = checks.with_failed_tests(
        fact, tests, materialize(checks.failing_keys(fact, tests))
    )
    failed = flagged.where("failed_tests != ''").withColumnRenamed(
        "failed_tests", "reasons"
    )
    quarantined = warehouse.write(f"{QA_LAYER}.fact_quarantine", failed)

    clean = skew_join(
        fact,
        quarantined.select(*key_columns).distinct(),
        key_columns,
        "left_anti",
        null_safe=True,
    )
    return warehouse.write(f"{QA_LAYER}.fact_clean", clean), quarantined


def fact_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine fact tables, and return totals grouped by ``reasons``."""
    staging = Staging(spark, data_dir)
    mart = dimension_keys(staging) | {FACT: get_or_materialize_fact(staging)}
    clean, quarantined = split_fact(mart, Warehouse.at(spark, out_dir))
    return union_and_group(
        "reasons", clean.withColumn("reasons", lit("clean")), quarantined
    ).agg(
        row_count().alias("fact_rows"),
        count_distinct("order_id").alias("orders"),
        F.sum("item_price").alias("item_total"),
    )


def qa_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether the fact table passes the quality gate before and after quarantine.

    Each candidate's test results are written to a separate warehouse under ``out_dir``.
    """
    staging = Staging(spark, data_dir)
    root_warehouse = Warehouse.at(spark, out_dir)
    tests = fact_tests(dimension_keys(staging))
    fact = get_or_materialize_fact(staging, TESTED_COLUMNS)
    failing_keys = materialize(checks.failing_keys(fact, tests))
    cleaned = materialize(
        checks.with_failed_tests(fact, tests, failing_keys).where("failed_tests = ''")
    )

    def evaluate_gate(
        candidate: str, df: DataFrame, test_results: DataFrame
    ) -> DataFrame:
        warehouse = Warehouse(
            spark,
            root_warehouse.path(candidate),
            prefix=f"{root_warehouse.prefix}{candidate}_",
        )
        failed_tests, message = [], None
        try:
            enforce_quality_gate(test_results, warehouse)
        except QualityGateError as error:
            failed_tests, message = error.failed_tests, str(error)
        return df.agg(
            lit(candidate).alias("candidate"),
            row_count().alias("fact_rows"),
            lit(len(failed_tests)).cast("long").alias("failed_tests"),
            lit(int(message is None)).alias("ok"),
            lit(message).cast("string").alias("message"),
        )

    as_built = evaluate_gate("as_built", fact, checks.tally(failing_keys, tests))
    return as_built.union(
        evaluate_gate("cleaned", cleaned, checks.count_failures(cleaned, tests))
    )
