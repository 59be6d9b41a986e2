"""Streaming jobs for reviews: summarizing uploaded files and joining reviews to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, try_divide

from salesmart.functions.columns import row_count
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import skew_join
from salesmart.plans.staging.review_files import REVIEW_COLUMNS
from salesmart.sources.schemas import EXPORTS
from salesmart.sources.staging import Staging
from salesmart.sources.uploads import split_uploads
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.arrivals import deduplicate_across_batches
from salesmart.streaming.job import StreamJob, accumulate


class ReviewFilesJob(StreamJob):
    """Aggregates valid upload records into ``summary`` and writes rejects to ``quarantine``."""

    name = "review_files"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.quarantine = self.log("quarantine")
        self.summary = self.keyed_table("summary", "order_id")

    def prepare(self, uploads: DataFrame) -> DataFrame:
        """Deduplicate uploads by ``file_id``. State holds only the IDs, not the file contents."""
        return uploads.select("file_id", "csv_text").dropDuplicates(["file_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the new files, storing scores as a sum and a count so that they are additive."""
        valid, rejected = split_uploads(batch, REVIEW_COLUMNS)
        self.quarantine.append(batch_id, rejected)
        reviews = EXPORTS["order_reviews"].typed(valid).where("order_id IS NOT NULL")
        deltas = reviews.groupBy("order_id").agg(
            row_count().alias("reviews"),
            F.sum("review_score").alias("score_total"),
            count("review_score").alias("scores"),
            F.min("review_creation_ts").alias("first_review_created_ts"),
        )
        accumulate(self.summary, batch_id, deltas, first_review_created_ts=F.min)

    def result(self) -> DataFrame:
        """Return the review count, average score and first review timestamp for each order."""
        mean = try_divide("score_total", "scores").alias("review_score_avg")
        return self.summary.read().select(
            "order_id", "reviews", mean, "first_review_created_ts"
        )


class OrderReviewMatchJob(StreamJob):
    """Joins orders to the reviews created within ``within_days`` of purchase.

    Either side may arrive first, and arbitrarily late. A stream-stream outer join could emit an
    unreviewed order only after the watermark had passed, which would drop its late reviews. This
    job writes the order to ``unreviewed`` immediately and retracts it when a review arrives.
    """

    name = "order_review_match"

    def __init__(self, warehouse: Warehouse, within_days: int = 30) -> None:
        super().__init__(warehouse)
        self.within_days = within_days
        self.arrivals = self.keyed_log("arrivals", "order_id")
        self.matches = self.log("matches")
        self.unreviewed = self.keyed_table("unreviewed", "order_id")

    def prepare(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        """Union the orders and reviews that have a timestamp into a single stream."""
        orders = EXPORTS["orders"].typed(orders)
        reviews = EXPORTS["order_reviews"].typed(reviews)
        return union_by_name([_select_orders(orders), _select_reviews(reviews)])

    def receive(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate orders across batches and log them together with all reviews."""
        orders = deduplicate_across_batches(
            _select_orders(batch), batch_id, self.arrivals
        )
        return self.arrivals.append(
            batch_id, union_by_name([orders, _select_reviews(batch)])
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append the matches in which either side is new, and update ``unreviewed``."""
        match_dfs = [self._match(batch, batch)]
        if (history := self.arrivals.before(batch_id, keys_of=batch)) is not None:
            match_dfs += [self._match(batch, history), self._match(history, batch)]
        matches = self.matches.append(batch_id, union_by_name(match_dfs))

        reviewed_order_ids = matches.select("order_id").distinct()
        unreviewed_orders = _select_orders(batch).join(
            reviewed_order_ids, "order_id", "left_anti"
        )
        newly_reviewed_orders = self.unreviewed.before(batch_id, keys_of=matches)
        self.unreviewed.replace(
            batch_id, unreviewed_orders, clear=newly_reviewed_orders
        )

    def result(self) -> DataFrame:
        """Return one row per order-review match and one per unreviewed order."""
        return union_by_name(
            table.read().withColumn("reviewed", lit(is_reviewed))
            for table, is_reviewed in ((self.unreviewed, False), (self.matches, True))
        )

    def _match(self, order_events: DataFrame, review_events: DataFrame) -> DataFrame:
        purchase_ts = col("order_purchase_ts")
        deadline = purchase_ts + make_dt_interval(lit(self.within_days))
        joined = skew_join(
            _select_reviews(review_events), _select_orders(order_events), "order_id"
        )
        return joined.where(col("review_creation_ts").between(purchase_ts, deadline))


def _select_orders(events: DataFrame) -> DataFrame:
    return events.where("order_purchase_ts IS NOT NULL").select(
        "order_id", "order_purchase_ts"
    )


def _select_reviews(events: DataFrame) -> DataFrame:
    reviews = events.where("review_creation_ts IS NOT NULL AND order_id IS NOT NULL")
    return reviews.select("order_id", "review_id", "review_score", "review_creation_ts")


def stream_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest review CSV files as they arrive and update each order's review summary."""
    uploads = Staging(spark, data_dir).stream("review_files")
    return ReviewFilesJob(Warehouse.at(spark, out_dir)).catch_up(uploads)


def stream_order_review_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the order and review streams, and report orders with no review within 30 days."""
    staging = Staging(spark, data_dir)
    job = OrderReviewMatchJob(Warehouse.at(spark, out_dir))
    return job.catch_up(staging.stream("orders"), staging.stream("order_reviews"))
