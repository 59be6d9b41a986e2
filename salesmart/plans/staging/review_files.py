"""Ingest additional reviews from uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import Staging
from salesmart.sources.uploads import audit_uploads, split_uploads
from salesmart.sources.warehouse import Warehouse

REVIEW_COLUMNS = EXPORTS["order_reviews"].raw_names
UPLOADS_LAYER = "stg_uploads"


def stage_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid uploaded records as strings, and quarantine malformed files and records.

    A header must contain each review column exactly once, in any order. A record must have as
    many fields as the header and no unclosed quotes. Returns the staged records.
    """
    valid, quarantined = split_uploads(
        Staging(spark, data_dir).raw("review_files"), REVIEW_COLUMNS
    )
    tables = Warehouse.at(spark, out_dir).write_all(
        UPLOADS_LAYER, {"reviews": valid, "review_quarantine": quarantined}
    )
    return tables["reviews"]


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and the number of valid and malformed records for each upload."""
    return audit_uploads(Staging(spark, data_dir).raw("review_files"), REVIEW_COLUMNS)
