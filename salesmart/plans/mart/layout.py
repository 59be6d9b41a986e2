"""A clustered copy of the fact that uses data skipping in place of indexes for selective reads.

* The table is partitioned by purchase month, so date range filters prune partitions.
* Each partition is sorted by seller and product, so each seller and product spans few row
  groups, and Parquet min/max statistics skip the row groups of other sellers.
* Bloom filters on customer, product and seller skip row groups that lack the requested id.
* Row groups are the unit of skipping, so each is a small fraction of the fact at any scale.
"""

import statistics
import time
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from salesmart.functions.columns import row_count
from salesmart.functions.dates import month_start
from salesmart.operators.frames import union_and_group, literal_rows
from salesmart.plans.kpis.revenue import roll_up_year
from salesmart.plans.mart.facts import FACT_TABLE, read_fact, get_or_materialize_fact
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

CLUSTERED_FACT_TABLE = f"{FACT_TABLE}_arranged"
ID_COLUMNS = ("customer_id", "product_id", "seller_id")

_DATE_COLUMN = "purchase_date_key"
_MONTH_COLUMN = "purchase_month"
# The trailing order keys let a high-volume seller or product span multiple files.
_SORT_ORDER = (_MONTH_COLUMN, "seller_id", "product_id", "order_id", "order_item_id")
_BLOOM_FILTERS = {
    f"parquet.bloom.filter.enabled#{column}": "true" for column in ID_COLUMNS
}
_MIN_ROW_GROUPS = 200
_ROW_GROUP_ROWS = (256, 500_000)


class ArrangedFact:
    """Access to the clustered fact table that scans only the required files and row groups."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._stored = warehouse.read(CLUSTERED_FACT_TABLE)

    @classmethod
    def write(cls, fact: DataFrame, warehouse: Warehouse) -> "ArrangedFact":
        """Overwrite the clustered copy. Materialize ``fact`` first, as it is read repeatedly."""
        min_rows, max_rows = _ROW_GROUP_ROWS
        group_rows = min(max(fact.count() // _MIN_ROW_GROUPS, min_rows), max_rows)
        options = _BLOOM_FILTERS | {"parquet.block.row.count.limit": str(group_rows)}
        options |= {
            f"parquet.bloom.filter.expected.ndv#{c}": str(group_rows)
            for c in ID_COLUMNS
        }
        clustered_fact = (
            fact.withColumn(_MONTH_COLUMN, month_start(_DATE_COLUMN))
            .repartitionByRange(*_SORT_ORDER)
            .sortWithinPartitions(*_SORT_ORDER)
        )
        warehouse.write(
            CLUSTERED_FACT_TABLE,
            clustered_fact,
            partition_by=[_MONTH_COLUMN],
            options=options,
        )
        return cls(warehouse)

    def all_rows(self) -> DataFrame:
        """Return all fact rows."""
        return self._stored.drop(_MONTH_COLUMN)

    def purchased_between(self, start: date, end: date) -> DataFrame:
        """Return rows with a purchase date between ``start`` and ``end``, inclusive."""
        month_filter = col(_MONTH_COLUMN).between(start.replace(day=1), end)
        return self._stored.where(
            month_filter & col(_DATE_COLUMN).between(start, end)
        ).drop(_MONTH_COLUMN)

    def with_value(self, column: str, value: str) -> DataFrame:
        """Return the rows for one customer, product, seller or purchase date (as YYYY-MM-DD)."""
        if column == _DATE_COLUMN:
            return self.purchased_between(
                date.fromisoformat(value), date.fromisoformat(value)
            )
        return self.all_rows().where(col(column) == value)


def _most_and_least_frequent_values(fact: DataFrame) -> list[tuple[str, str, str]]:
    """Collect the most and least frequent value of each lookup column (at most eight in total)."""
    columns = [_DATE_COLUMN, *ID_COLUMNS]
    values = fact.select(*(col(name).cast("string") for name in columns)).unpivot(
        [], columns, "key_column", "key_value"
    )
    counts = (
        values.dropna()
        .groupBy("key_column", "key_value")
        .agg(row_count().alias("rows"))
    )

    def min_value_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key, "key_value"))["key_value"]

    extremes = counts.groupBy("key_column").agg(
        min_value_by(-col("rows")).alias("busiest"),
        min_value_by(col("rows")).alias("rarest"),
    )
    probes = extremes.unpivot("key_column", ["busiest", "rarest"], "probe", "key_value")
    return [tuple(probe) for probe in probes.collect()]


def benchmark_lookups(fact: ArrangedFact) -> DataFrame:
    """Aggregate the full fact and a lookup of each column's most and least frequent value."""
    label_columns = ("key_column", "probe", "key_value")
    full_scan_key = ("all", "all", None)
    lookups = {full_scan_key: fact.all_rows()} | {
        (column, probe, value): fact.with_value(column, value)
        for column, probe, value in _most_and_least_frequent_values(fact.all_rows())
    }

    def with_labels(df: DataFrame, lookup_key: tuple) -> DataFrame:
        literals = (lit(label).cast("string") for label in lookup_key)
        return df.withColumns(dict(zip(label_columns, literals, strict=True)))

    results = [
        with_labels(df.withColumn("found", lit(1)), key) for key, df in lookups.items()
    ]
    placeholder_row = with_labels(
        fact.all_rows().sparkSession.range(1, numPartitions=1), full_scan_key
    )
    return union_and_group(label_columns, *results, placeholder_row).agg(
        count("found").alias("order_items"),
        count_distinct("order_id").alias("orders"),
        F.sum("payment_total").alias("revenue"),
    )


def benchmark_rollup(
    fact: DataFrame, clustered_fact: ArrangedFact, year: int, runs: int = 3
) -> DataFrame:
    """Benchmark one year's rollup on the plain and clustered fact tables.

    Each layout gets one warm-up run, and the timed runs alternate between layouts to avoid
    ordering bias. ``gain`` is the fraction of the plain layout's median runtime saved.
    ``order_items`` and ``revenue`` are control totals that must match across layouts.
    """
    layouts = {
        "plain": fact,
        "arranged": clustered_fact.purchased_between(
            date(year, 1, 1), date(year, 12, 31)
        ),
    }
    timings = {name: [] for name in layouts}
    monthly_rows = {}
    for _ in range(runs + 1):
        for name, df in layouts.items():
            start_time = time.perf_counter()
            monthly_rows[name] = roll_up_year(df, year).collect()
            timings[name].append(time.perf_counter() - start_time)

    medians = {
        name: statistics.median(durations[1:]) for name, durations in timings.items()
    }
    report = literal_rows(
        fact.sparkSession,
        (
            {
                "layout": name,
                "runs": runs,
                "median_seconds": medians[name],
                "gain": 1 - medians[name] / medians["plain"],
                "order_items": sum(month.order_items for month in monthly_rows[name]),
                "revenue": float(
                    sum(month.revenue or 0 for month in monthly_rows[name])
                ),
            }
            for name in layouts
        ),
    )
    return report.withColumn("order_items", col("order_items").cast("long"))


def fact_layout_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a clustered copy of the fact and run sample lookups against it."""
    fact = get_or_materialize_fact(Staging(spark, data_dir))
    return benchmark_lookups(ArrangedFact.write(fact, Warehouse.at(spark, out_dir)))


def rollup_benchmark(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Benchmark the year-month rollup before and after clustering the fact, and report the gain."""
    warehouse = Warehouse.at(spark)
    fact = warehouse.write(
        FACT_TABLE, read_fact(Staging(spark, data_dir), reviews=False)
    )
    return benchmark_rollup(fact, ArrangedFact.write(fact, warehouse), year)
