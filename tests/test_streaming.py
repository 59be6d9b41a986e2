"""Test that streaming jobs match batch results despite out-of-order input and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesmart.definitions import get_sql_definition
from salesmart.plans.staging.review_files import REVIEW_COLUMNS
from salesmart.session import session_settings
from salesmart.sources.batch_tables import BUCKET_ROWS
from salesmart.sources.lookups import StagedLookups
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.arrivals import deduplicate_by_key
from salesmart.streaming.items import FactAppendJob, QualityReportJob
from salesmart.streaming.job import STATE_PARTITIONS, state_partitions
from salesmart.streaming.order_changes import (
    OrderStateJob,
    StalledOrdersJob,
    stream_stalled_orders,
)
from salesmart.streaming.reviews import (
    OrderReviewMatchJob,
    ReviewFilesJob,
    stream_review_files,
)
from salesmart.streaming.totals import OrderWindowsJob, StateRevenueJob
from tests.brute_force import read_upload
from tests.support import assert_matches_sql, raw_table, read_raw, rows_of, write_raw

# Job class -> (streaming source tables, whether the job also reads static tables).
INPUTS = {
    FactAppendJob: (["order_items"], True),
    QualityReportJob: (["order_items"], True),
    StateRevenueJob: (["order_payments"], True),
    OrderWindowsJob: (["orders"], True),
    OrderStateJob: (["order_updates"], False),
    StalledOrdersJob: (["order_updates"], False),
    OrderReviewMatchJob: (["orders", "order_reviews"], False),
    ReviewFilesJob: (["review_files"], False),
}
DEFINITIONS = {
    FactAppendJob: "distinct_item_fact",
    QualityReportJob: "test_results",
    StateRevenueJob: "state_revenue",
    OrderWindowsJob: "order_windows",
    OrderStateJob: "order_states",
    StalledOrdersJob: "stalled_orders",
    OrderReviewMatchJob: "order_review_matches",
}


def write_inbox_file(inbox: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in the table's streaming source directory."""
    folder = inbox / f"raw_{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        raw_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def run_disturbed(spark, job_class, data: str, folder: Path):
    """Run a job on three batches of randomly ordered input.

    The job crashes after writing the second batch but before checkpointing it.
    """
    tables, reads_static = INPUTS[job_class]
    rows_by_table = {name: read_raw(data, name) for name in tables}
    for rows in rows_by_table.values():
        random.Random(9).shuffle(rows)

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("crash before the batch is checkpointed")

    def run_job(job_type):
        static_sources = [Staging(spark, data)] if reads_static else []
        job = job_type(Warehouse(spark, str(folder / "out")), *static_sources)
        job.catch_up(*map(Staging(spark, str(folder / "inbox")).stream, tables))
        return job

    for batch_index in range(3):
        for name, rows in rows_by_table.items():
            write_inbox_file(folder / "inbox", name, rows[batch_index::3])
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crash before"):
                run_job(CrashingJob)
        else:
            run_job(job_class)
    return run_job(job_class)


@pytest.fixture(scope="module")
def finished(spark, odd_data, tmp_path_factory):
    """Return a future for each job's crash-recovery run. Jobs run concurrently to save time."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                run_disturbed, spark, job, odd_data, tmp_path_factory.mktemp(job.name)
            )
            for job in INPUTS
        }


@pytest.mark.parametrize("job_class", DEFINITIONS)
def test_stream_matches_batch_result_after_crash_recovery(
    finished, odd_data, job_class
):
    job = finished[job_class].result()
    assert_matches_sql(
        job.result(), odd_data, get_sql_definition(DEFINITIONS[job_class])
    )


def test_unmatched_order_items_are_recorded_exactly_once(finished, odd_data):
    job = finished[FactAppendJob].result()
    statement = (
        "SELECT DISTINCT * FROM raw_order_items ANTI JOIN raw_orders USING (order_id)"
    )
    assert_matches_sql(job.unmatched.read(), odd_data, statement)


def test_uploads_are_aggregated_and_quarantined_exactly_once(
    spark, finished, odd_data, tmp_path
):
    uploads = [
        read_upload(row["csv_text"]) for row in read_raw(odd_data, "review_files")
    ]
    records = [
        dict(zip(REVIEW_COLUMNS, r, strict=True))
        for upload in uploads
        for r in upload[2]
    ]
    parsed_dir = write_raw(tmp_path, order_reviews=records)
    statement = """-- uses: order_review
        SELECT order_id, count(*) AS reviews, review_score_avg, first_review_created_ts
        FROM order_review JOIN raw_order_reviews USING (order_id) GROUP BY ALL"""

    job = finished[ReviewFilesJob].result()
    assert_matches_sql(job.result(), parsed_dir, statement)
    assert_matches_sql(stream_review_files(spark, odd_data), parsed_dir, statement)
    n_rejected = sum(
        n_invalid + (status != "accepted") for status, _, _, n_invalid in uploads
    )
    assert job.quarantine.read().count() == n_rejected


def make_order_update(update_id: int, order_id: str, day: int, status: str) -> dict:
    timestamp = datetime(2018, 1, day)
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_deleted": False,
        "order_id": order_id,
        "order_status": status,
    }


def test_stalled_order_alert_is_raised_on_timeout_and_retracted_by_late_update(
    spark, tmp_path
):
    def get_alerts_after(update):
        write_inbox_file(tmp_path / "inbox", "order_updates", [update])
        return rows_of(
            stream_stalled_orders(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
        )

    assert get_alerts_after(make_order_update(1, "slow", 1, "approved")) == []
    assert get_alerts_after(make_order_update(2, "other", 8, "delivered")) == []
    alert = (1, "slow", "approved", datetime(2018, 1, 1), None)
    assert get_alerts_after(make_order_update(3, "other", 9, "delivered")) == [alert]
    assert get_alerts_after(make_order_update(4, "slow", 3, "delivered")) == []


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    write_inbox_file(
        tmp_path / "inbox", "order_updates", [make_order_update(1, "o", 1, "created")]
    )
    job = OrderStateJob(Warehouse(spark, str(tmp_path / "out")))
    updates_df = Staging(spark, str(tmp_path / "inbox")).stream("order_updates")
    query = job.start(updates_df, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert rows_of(job.result().select("order_status", "updates")) == [
            ("created", 1)
        ]
    finally:
        query.stop()


def test_state_partitions_use_parallelism_or_override_not_shuffle_partitions(
    spark, tmp_path
):
    write_inbox_file(
        tmp_path, "order_updates", [make_order_update(1, "o", 1, "created")]
    )
    updates_df = Staging(spark, str(tmp_path)).stream("order_updates")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert state_partitions(spark) == spark.sparkContext.defaultParallelism
        with session_settings(spark, {STATE_PARTITIONS: "3"}):
            query = OrderStateJob(Warehouse.at(spark)).start(updates_df)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20000"
    assert {
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    } == {3}


def test_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    updates = [
        make_order_update(n if n < 50 else 0, "o", 1, "created") for n in range(50_000)
    ]
    write_inbox_file(tmp_path, "order_updates", updates)
    deduped_df = deduplicate_by_key(
        Staging(spark, str(tmp_path)).stream("order_updates"), "update_id"
    )
    writer = deduped_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 50
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_small_batch_lookup_reuses_one_bucket_until_source_is_replaced(spark, tmp_path):
    def lookup(status):
        if status:
            orders = [{"order_id": str(n), "order_status": status} for n in range(1000)]
            write_raw(tmp_path, orders=orders)
        lookups = StagedLookups(
            Staging(spark, str(tmp_path)), str(tmp_path / "lookups")
        )
        matched_df = lookups.matching(
            "orders", "order_id", spark.sql("SELECT '7' AS order_id")
        )
        return (
            rows_of(matched_df.select("order_id", "order_status")),
            matched_df.inputFiles(),
        )

    with session_settings(spark, {BUCKET_ROWS: "100"}):
        rows, (bucket_file,) = lookup("created")
        assert (
            rows == [("7", "created")] and spark.read.parquet(bucket_file).count() < 150
        )
        assert lookup(None) == (rows, [bucket_file])
        assert lookup("delivered")[0] == [("7", "delivered")]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_lookup_skips_bucketed_copy_when_batch_needs_full_scan(
    spark, tmp_path, broadcast_limit
):
    data_dir = write_raw(tmp_path, orders=[{"order_id": str(n)} for n in range(1000)])
    lookups = StagedLookups(Staging(spark, data_dir), str(tmp_path / "lookups"))
    batch_df = spark.range(50).selectExpr("string(id) AS order_id")
    settings = {
        BUCKET_ROWS: "100",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        matched_rows = rows_of(
            lookups.matching("orders", "order_id", batch_df).select("order_id")
        )
    assert sorted(matched_rows) == sorted(rows_of(batch_df))
    assert not (tmp_path / "lookups").exists()
