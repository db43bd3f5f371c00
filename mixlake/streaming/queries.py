"""Streaming queries over a dataset directory. Each runs to completion in a scratch lake and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlake.sources.dataset import stream_table
from mixlake.sources.feeds import ORDERS, TICKETS
from mixlake.sources.lake import Lake
from mixlake.streaming import deliveries, products


def _read_ticket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, TICKETS.bronze_name)


def stream_order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each order's on-time-in-full status as its tickets arrive."""
    lake = Lake.scratch(spark)
    deliveries.follow_order_otif(
        lake, _read_ticket_stream(spark, data_dir)
    ).awaitTermination()
    return lake.read(products.LIVE_ORDER_OTIF)


def stream_plant_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrivals, late arrivals and volume by plant and hour."""
    lake = Lake.scratch(spark)
    deliveries.follow_plant_hours(
        lake, _read_ticket_stream(spark, data_dir)
    ).awaitTermination()
    return lake.read(products.PLANT_HOURLY)


def stream_site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of truck arrivals into pouring sessions per job site."""
    lake = Lake.scratch(spark)
    deliveries.follow_site_sessions(
        lake, _read_ticket_stream(spark, data_dir)
    ).awaitTermination()
    return lake.read(products.SITE_SESSIONS)


def stream_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the order and ticket streams to track delivery progress per order."""
    lake = Lake.scratch(spark)
    orders = stream_table(spark, data_dir, ORDERS.bronze_name)
    deliveries.follow_order_progress(
        lake, orders, _read_ticket_stream(spark, data_dir)
    ).awaitTermination()
    return deliveries.order_progress(lake)


def stream_ticket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ticket stream, regardless of how late duplicates arrive."""
    lake = Lake.scratch(spark)
    deliveries.follow_distinct_tickets(
        lake, _read_ticket_stream(spark, data_dir)
    ).awaitTermination()
    return deliveries.distinct_tickets(lake)
