"""Tests for lossless parsing of CSV exports and uploads. All test data is synthetic."""

import csv
import gzip
import random

import pytest

from salesmart.plans.staging.review_files import (
    REVIEW_COLUMNS,
    review_file_audit,
    stage_review_files,
)
from salesmart.sources.uploads import split_uploads
from salesmart.sources.warehouse import Warehouse
from tests.brute_force import read_upload
from tests.support import assert_same_rows, read_raw, rows_of, sample_data_dir

SINGLE_LINE_VALUES = [
    None,
    "007",
    " padded ",
    "\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "#",
    "null",
]
SINGLE_LINE_VALUES += ["Zé 🙂", "\N{BYTE ORDER MARK}x", "\0", " ", "x" * 3000]
MULTILINE_VALUES = [
    "\n",
    "a\nb",
    "a\r\nb",
    "\r",
    'a"\n\n"b',
    "\na,b,c\n",
    "p,q,r\n" * 900,
]
SPLIT_SIZES = ["128m", "2k"]
# Make each task read many splits, with each split spanning several Arrow batches.
FEW_TASKS_SETTINGS = {
    "spark.sql.files.maxPartitionNum": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
}


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_upload_parsing_matches_reference_parser(spark, odd_data, tmp_path, source):
    data_dir = odd_data if source == "odd" else sample_data_dir("sf0.1")
    files = read_raw(data_dir, "review_files")
    uploads = {row["file_id"]: read_upload(row["csv_text"]) for row in files}

    audits = [
        (file_id, status, missing, len(valid), n_bad)
        for file_id, (status, missing, valid, n_bad) in uploads.items()
    ]
    assert_same_rows(rows_of(review_file_audit(spark, data_dir)), audits)

    staged = rows_of(stage_review_files(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        staged,
        [
            (file_id, *record)
            for file_id, parsed in uploads.items()
            for record in parsed[2]
        ],
    )

    quarantine_df = Warehouse(spark, str(tmp_path)).read(
        "stg_uploads.review_quarantine"
    )
    expected_counts = {
        file_id: n_bad or 1
        for file_id, status, _, _, n_bad in audits
        if n_bad or status != "accepted"
    }
    assert dict(rows_of(quarantine_df.groupBy("file_id").count())) == expected_counts


def test_quarantine_records_rejected_text_and_reason(spark):
    rows = [(1, 'a,b\n1,2\n\n3\n4,"open'), (2, "a;b\n"), (3, "\r\n"), (4, "b,a")]
    uploads_df = spark.createDataFrame(rows, "file_id long, csv_text string")
    valid_df, quarantine_df = split_uploads(uploads_df, ["a", "b"])
    assert rows_of(valid_df) == [(1, "1", "2")]
    assert rows_of(quarantine_df) == [
        (1, 2, "field_count", "3"),
        (1, 3, "open_quote", '4,"open'),
        (2, None, "bad_header", "a;b\n"),
        (3, None, "empty", "\r\n"),
    ]


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    message = 'a "b",\n' * 200_000
    csv_text = (
        ",".join(REVIEW_COLUMNS) + '\nr,o,5,,"' + message.replace('"', '""') + '",,'
    )
    uploads_df = spark.createDataFrame([(1, csv_text)], "file_id long, csv_text string")
    valid_df, _ = split_uploads(uploads_df, REVIEW_COLUMNS)
    assert rows_of(valid_df) == [(1, "r", "o", "5", None, message, None, None)]
