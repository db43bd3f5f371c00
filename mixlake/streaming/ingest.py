"""Streaming ingestion of dated files, which avoids rescanning every file on each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mixlake.plans.ingest.dated import load_deliveries, open_bronze_table
from mixlake.sources.feeds import Feed
from mixlake.sources.files import UNLIMITED_FILE_AGE, LISTING_SCHEMA, escape_glob
from mixlake.sources.landing import LandingArea
from mixlake.streaming.sinks import start_stream


def start_ingest_stream(
    spark: SparkSession,
    feed: Feed,
    table_name: str,
    landing_path: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Start streaming the feed's CSV files into its bronze table, using the same rules as the batch load.

    The stream only discovers file paths, and each file is then parsed using its own header. A CSV stream has a
    fixed schema, so it would misalign reordered columns or fail on them. All landed files for a date are
    evaluated together, so the result does not depend on micro-batch boundaries.

    Spark does not report the completion marker of a multipart directory. A heartbeat source therefore forces a
    micro-batch on every trigger, even without new files, and each one also picks up completed directories that
    have not been processed yet.
    """
    landing = LandingArea(spark, landing_path)
    table = open_bronze_table(spark, feed, table_name)
    processed_dirs = set()

    def write_batch(batch_df: DataFrame, _: int) -> None:
        entry_names = {
            name for row in batch_df.collect() for name in row.path.split("/")[-2:]
        }
        deliveries = landing.deliveries(feed)
        processed_dirs.difference_update(entry_names)
        pending = (
            delivery
            for delivery in deliveries
            if delivery.entry.is_folder and delivery.entry.name not in processed_dirs
        )
        completed_dirs = {
            delivery.entry.name
            for delivery in pending
            if delivery.fault != "unfinished"
        }
        affected_dates = {
            delivery.file_date
            for delivery in deliveries
            if delivery.entry.name in entry_names | completed_dirs
        }
        if affected_dates:
            load_deliveries(
                landing,
                feed,
                [
                    delivery
                    for delivery in deliveries
                    if delivery.file_date in affected_dates
                ],
                table,
            )
        processed_dirs.update(completed_dirs)

    files = (
        spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .load(f"{escape_glob(landing.root)}/{feed.name}/{feed.file_pattern}")
    )
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(
        files.select("path").union(heartbeat.selectExpr("''")),
        table,
        write_batch,
        every,
    )
