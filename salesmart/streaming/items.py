"""Streaming jobs for order items: incremental fact loads and data quality tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salesmart.functions.columns import row_count
from salesmart.operators.checks import count_failures
from salesmart.operators.frames import union_and_group
from salesmart.operators.joins import skew_join
from salesmart.plans.mart.dimensions import build_dim_date
from salesmart.plans.mart.facts import join_fact
from salesmart.plans.quality.mart_tests import (
    FACT_KEY,
    TESTED_COLUMNS,
    fact_tests,
    with_status,
)
from salesmart.session import run_concurrently
from salesmart.sources.lookups import StagedLookups
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.arrivals import deduplicate_across_batches
from salesmart.streaming.job import StreamJob, accumulate


def _order_tables(lookups: StagedLookups, items: DataFrame) -> list[DataFrame]:
    """Look up the typed orders, payments and reviews that may join to a batch of items."""
    table_names = ("orders", "order_payments", "order_reviews")
    return [lookups.matching(name, "order_id", items) for name in table_names]


class FactAppendJob(StreamJob):
    """Appends each distinct raw item row to ``fact``, or to ``unmatched`` if it has no order."""

    name = "fact_append"

    def __init__(self, warehouse: Warehouse, staging: Staging) -> None:
        super().__init__(warehouse)
        self.static = self.lookups(staging)
        self.items = self.keyed_log("received_items", *EXPORTS["order_items"].raw_names)
        self.fact = self.log("fact_order_item")
        self.unmatched = self.log("unmatched_items")

    def prepare(self, items: DataFrame) -> DataFrame:
        """Return the items unchanged, since only raw text distinguishes redelivered rows."""
        return items

    def receive(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch against all earlier batches and log the new rows."""
        return self.items.append(
            batch_id, deduplicate_across_batches(batch, batch_id, self.items)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Enrich the new items and append them."""
        orders, payments, reviews = _order_tables(self.static, batch)
        items = EXPORTS["order_items"].typed(batch)
        order_ids = orders.select("order_id").distinct()
        outputs = {
            self.fact: join_fact(items, orders.distinct(), payments, reviews),
            self.unmatched: skew_join(batch, order_ids, "order_id", "left_anti"),
        }
        append_tasks = [
            partial(log.append, batch_id, df) for log, df in outputs.items()
        ]
        run_concurrently(self.spark, append_tasks)

    def result(self) -> DataFrame:
        """Return the fact rows appended so far."""
        return self.fact.read()


class QualityReportJob(StreamJob):
    """Incrementally updates the seven data quality test results, testing each fact row once.

    Six tests are row-level, so their failure counts are additive across batches. The key
    uniqueness test is stateful and looks up each batch's keys in ``key_counts``.
    """

    name = "quality_report"

    def __init__(self, warehouse: Warehouse, staging: Staging) -> None:
        super().__init__(warehouse)
        self.static = self.lookups(staging)
        self.key_counts = self.keyed_log("key_counts", *FACT_KEY.columns)
        self.results = self.keyed_table("test_results", "test_name")

    def prepare(self, items: DataFrame) -> DataFrame:
        """Cast the items to their schema, keeping duplicates so the tests can detect them."""
        return EXPORTS["order_items"].typed(items)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Test the batch's fact rows and add the failure counts to the stored results."""
        enriched_items = join_fact(batch, *_order_tables(self.static, batch))
        fact = materialize(enriched_items.select(*TESTED_COLUMNS))
        dimensions = {
            "dim_date": self.static.derived("dim_date", "orders", build_dim_date)
        }
        for entity in ("customer", "product", "seller"):
            dimensions[f"dim_{entity}"] = self.static.matching(
                f"{entity}s", f"{entity}_id", fact
            )
        row_tests = [test for test in fact_tests(dimensions) if test is not FACT_KEY]
        duplicate_count = self._new_duplicates(fact, batch_id)
        accumulate(
            self.results,
            batch_id,
            count_failures(fact, row_tests).union(duplicate_count),
        )

    def result(self) -> DataFrame:
        """Return the failure count and status of each test."""
        return with_status(self.results.read())

    def _new_duplicates(self, fact: DataFrame, batch_id: int) -> DataFrame:
        """Count the keys that first become duplicates in this batch."""
        key_columns = FACT_KEY.columns
        batch_counts = fact.groupBy(*key_columns).agg(row_count().alias("rows"))
        counts = self.key_counts.append(batch_id, batch_counts).withColumn(
            "earlier", lit(0)
        )
        if (history := self.key_counts.before(batch_id, keys_of=counts)) is not None:
            previous_counts = history.withColumn("earlier", col("rows"))
            counts = union_and_group(key_columns, counts, previous_counts).agg(
                F.sum("rows").alias("rows"), F.sum("earlier").alias("earlier")
            )
        return counts.where("rows > 1 AND earlier <= 1").agg(
            lit(FACT_KEY.name), row_count()
        )


def stream_fact_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new items to the fact table exactly once, with order, payment and review data."""
    staging = Staging(spark, data_dir)
    job = FactAppendJob(Warehouse.at(spark, out_dir), staging)
    return job.catch_up(staging.stream("order_items"))


def stream_qa_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the seven data quality tests on incoming items. Failures do not stop the stream."""
    staging = Staging(spark, data_dir)
    job = QualityReportJob(Warehouse.at(spark, out_dir), staging)
    return job.catch_up(staging.stream("order_items"))
