"""Structured Streaming jobs over the review change feed.

The feed arrives as Parquet files in a landing folder; each job reads it with
``readStream`` and a declared schema, keeps its progress and state in a
checkpoint folder, and writes to a stored table. Restarting a job with the same
checkpoint resumes where it stopped: the file source remembers which files it
has read, the state store remembers what was seen, and the sinks are
idempotent, so no change is lost or applied twice.

Run modes: :func:`run_available` processes everything that has landed and
stops (``availableNow``), which suits a scheduled job; the same queries can be
started with any other trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.functions import parse_lenient_date
from revlens.operators import changes as change_ops
from revlens.operators import rating_alerts
from revlens.sources.tables import DELIVERY_SCHEMA

# Days an eligible change's submission date may trail the newest one already
# seen before it is ignored as late.
DEFAULT_LATENESS_DAYS = 7

# Most partitions that the state of a stream is spread over. In every batch, each
# partition's task reports a metric for every partition to Spark's driver, so what the
# driver receives grows with the square of this number. The state keeps its partitions
# for good, and they should follow the cores of the cluster, not the size of the feed.
STATE_PARTITIONS = 64


def read_changes(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The change feed as a stream, ``files_per_batch`` landed files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .select(*DELIVERY_SCHEMA.fieldNames())
    )


def run_available(writer: DataStreamWriter) -> None:
    """Process every landed file, in as many micro-batches as the source allows, then stop."""
    _finish(writer.trigger(availableNow=True).start())


def run_available_with_state(spark: SparkSession, writer: DataStreamWriter) -> None:
    """:func:`run_available` for a stream that keeps state, in at most ``STATE_PARTITIONS`` partitions.

    A checkpoint that exists already keeps the number of partitions it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    # A stream copies the session's settings when it starts.
    spark.conf.set(setting, str(min(int(partitions), STATE_PARTITIONS)))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, partitions)
    _finish(query)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Each change once, however late a redelivery arrives.

    The state holds every change id seen; with a large feed, use the RocksDB
    state store provider so it lives on local disk instead of the heap.
    """
    return feed.dropDuplicates(["change_id"])


def stream_dedupe_deliveries(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append each change once to the Parquet table ``sink``; return the stored table."""
    deduped = distinct_changes(read_changes(spark, source, files_per_batch))
    run_available_with_state(
        spark, deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    )
    return spark.read.schema(DELIVERY_SCHEMA).parquet(sink)


def eligible_review_days(feed: DataFrame) -> DataFrame:
    """Upserts whose submission time gives a date, with the day each was delivered."""
    return feed.where(F.col("op") == "upsert").select(
        "product_id",
        parse_lenient_date("submission_time").alias("submission_date"),
        "review_id",
        F.to_date("delivered_at").alias("delivered_on"),
    ).where(F.col("submission_date").isNotNull())


def daily_counts(review_days: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """New reviews per (product, submission day), ignoring late changes.

    A change is late when its date is more than ``lateness_days`` days before the
    newest date delivered on earlier days.
    """
    newest = review_days.groupBy("delivered_on").agg(F.max("submission_date").alias("newest"))
    # One row per delivery day, so this window stays small.
    earlier_days = Window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    marks = newest.select("delivered_on", F.max("newest").over(earlier_days).alias("newest_before"))
    on_time = F.col("newest_before").isNull() | (
        F.col("submission_date") >= F.date_sub("newest_before", lateness_days)
    )
    return (
        review_days.join(marks, "delivered_on")
        .where(on_time)
        .groupBy("product_id", "submission_date")
        .agg(F.count_distinct("review_id").alias("new_reviews"))
    )


def stream_daily_review_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Count new reviews per product and submission day from the feed, ignoring late changes.

    The stream appends the eligible changes to ``sink``, each exactly once across
    restarts. Lateness is judged by the day of delivery when the counts are read, so
    they don't depend on how the feed is cut into files and micro-batches, as they
    would with a watermark.
    """
    review_days = eligible_review_days(read_changes(spark, source, files_per_batch))
    run_available(
        review_days.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    )
    return daily_counts(spark.read.schema(review_days.schema).parquet(sink), lateness_days)


def stream_review_deliveries(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the stored review table at ``table`` current from the change feed.

    The table must exist (see :func:`revlens.operators.changes.init_review_table`).
    Applying a change twice changes nothing, so a micro-batch replayed after a
    failure leaves the table right. Returns the reviews as they stand.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        change_ops.apply_changes(table, batch)

    feed = read_changes(spark, source, files_per_batch)
    run_available(feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint))
    return change_ops.current_reviews(spark, table)


def stream_rating_drop_alerts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Alerts for products whose newest ratings fell well below their usual level, as of the latest delivery.

    The stream appends what the alerts need of each change to ``sink``, each change exactly
    once across restarts. A change that comes late can open or close alerts of the past, so
    they are worked out from the stored changes and don't depend on how the feed is cut.
    """
    rated = rating_alerts.rated_changes(distinct_changes(read_changes(spark, source, files_per_batch)))
    run_available_with_state(
        spark, rated.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    )
    return rating_alerts.rating_drop_alerts(spark.read.schema(rated.schema).parquet(sink))
