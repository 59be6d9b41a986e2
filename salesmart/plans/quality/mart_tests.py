"""The mart's seven data tests, exposed as a report, a quality gate and failure listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, when

from salesmart.functions.columns import row_count
from salesmart.operators import checks
from salesmart.operators.checks import DataTest, ForeignKey, RowRule, UniqueKey
from salesmart.plans.mart.dimensions import build_dim_date
from salesmart.plans.mart.facts import FACT, read_fact, get_or_materialize_fact
from salesmart.plans.mart.star import Mart
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

QA_LAYER = "qa"
TEST_RESULTS = f"{QA_LAYER}.test_results"

# Maps each test's short code, used to tag quarantined rows, to its name in reports.
TEST_NAMES = {
    "duplicate_key": "fact_pk_unique (order_id, order_item_id)",
    "negative_money": "no_negative_money",
    "no_date": "purchase_date_key_exists_in_dim_date",
    "unknown_customer": "customer_fk_exists",
    "unknown_product": "product_fk_exists",
    "unknown_seller": "seller_fk_exists",
    "review_range": "review_score_avg_in_1_to_5",
}
FACT_KEY = UniqueKey(TEST_NAMES["duplicate_key"], ("order_id", "order_item_id"))

# Maps each dimension to (test code, fact foreign key column, dimension key column).
_FOREIGN_KEYS = {
    "date": ("no_date", "purchase_date_key", "date_key"),
    "customer": ("unknown_customer", "customer_id", "customer_id"),
    "product": ("unknown_product", "product_id", "product_id"),
    "seller": ("unknown_seller", "seller_id", "seller_id"),
}
_AMOUNT_COLUMNS = ("item_price", "freight_value", "payment_total")

TESTED_COLUMNS = (
    *FACT_KEY.columns,
    *(column for _, column, _ in _FOREIGN_KEYS.values()),
    *_AMOUNT_COLUMNS,
    "review_score_avg",
)


class QualityGateError(RuntimeError):
    """Raised when data tests have failing rows; ``failed_tests`` lists the test names."""

    def __init__(self, failed_tests: list[str]) -> None:
        super().__init__(f"QA tests failed. See {TEST_RESULTS}.")
        self.failed_tests = failed_tests


def _money_rule() -> RowRule:
    return checks.not_negative(TEST_NAMES["negative_money"], *_AMOUNT_COLUMNS)


def _score_rule() -> RowRule:
    return checks.in_range(TEST_NAMES["review_range"], "review_score_avg", 1, 5)


def _foreign_keys(dimensions: Mart) -> dict[str, ForeignKey]:
    return {
        name: ForeignKey(
            TEST_NAMES[code], column, dimensions[f"dim_{name}"].select(key)
        )
        for name, (code, column, key) in _FOREIGN_KEYS.items()
    }


def fact_tests(dimensions: Mart) -> list[DataTest]:
    """Return the seven tests that validate a fact table against the given dimensions."""
    return [FACT_KEY, _money_rule(), *_foreign_keys(dimensions).values(), _score_rule()]


def dimension_keys(staging: Staging) -> dict[str, DataFrame]:
    """Return the reference tables for the foreign key tests, sourced directly from staging."""
    return {
        "dim_date": build_dim_date(staging),
        "dim_customer": staging.raw("customers"),
        "dim_product": staging.raw("products"),
        "dim_seller": staging.raw("sellers"),
    }


def run_tests(mart: Mart) -> DataFrame:
    """Return ``test_name`` and ``failing_rows`` per test for a mart with a materialized fact."""
    return checks.count_failures(mart[FACT], fact_tests(mart))


def raise_on_failures(results: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any test has failing rows. Empty results pass."""
    failed_tests = sorted(
        row.test_name for row in results.where("failing_rows > 0").collect()
    )
    if failed_tests:
        raise QualityGateError(failed_tests)


def enforce_quality_gate(results: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored results, then raise if any test failed. Results persist on failure."""
    raise_on_failures(warehouse.write(TEST_RESULTS, results))


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status``: PASS if there are no failing rows, otherwise FAIL."""
    status = when(col("failing_rows") == 0, "PASS").otherwise("FAIL")
    return results.withColumn("status", status)


def build_test_report(results: DataFrame) -> DataFrame:
    """Add ``status`` and ``report_order``: passed tests first, then by failing rows descending."""
    report_window = Window.orderBy(desc("status"), desc("failing_rows"), "test_name")
    return with_status(results).withColumn(
        "report_order", row_number().over(report_window)
    )


def qa_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the seven data tests, write their results, and report each as passed or failed."""
    staging = Staging(spark, data_dir)
    mart = dimension_keys(staging) | {
        FACT: get_or_materialize_fact(staging, TESTED_COLUMNS)
    }
    return build_test_report(
        Warehouse.at(spark, out_dir).write(TEST_RESULTS, run_tests(mart))
    )


def qa_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact's duplicate primary keys with their row counts."""
    fact = read_fact(Staging(spark, data_dir), payments=False, reviews=False)
    return FACT_KEY.failures(fact).withColumnRenamed("rows", "dupes")


def qa_negative_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows with a negative price, freight or payment total."""
    return _money_rule().failures(read_fact(Staging(spark, data_dir)))


def qa_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact's date, customer, product and seller keys with no matching dimension row."""
    staging = Staging(spark, data_dir)
    tests = _foreign_keys(dimension_keys(staging))
    fact = read_fact(staging, payments=False, reviews=False)
    orphans = checks.failing_keys(fact, list(tests.values()))
    dimension_by_test = {test.name: dimension for dimension, test in tests.items()}
    return orphans.replace(dimension_by_test, subset="test_name").selectExpr(
        "test_name AS dimension", "key_0 AS key_value", "rows AS fact_rows"
    )


def qa_review_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mean review scores outside the range 1 to 5, with their fact row counts."""
    failures = _score_rule().failures(
        read_fact(Staging(spark, data_dir), payments=False)
    )
    return failures.groupBy("review_score_avg").agg(row_count().alias("fact_rows"))
