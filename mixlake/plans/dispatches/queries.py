"""Dispatch jobs that run on a dataset directory. Jobs that write a table use a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.clock import in_last_days
from mixlake.plans.dispatches import (
    fleet,
    otif,
    plants,
    products,
    punctuality,
    sketches,
    trips,
)
from mixlake.sources.dataset import REPORT_DATE, read_tickets
from mixlake.sources.lake import Lake


def dispatch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every truck trip with its productive, travel and idle time."""
    return Lake.scratch(spark).publish(
        products.DISPATCH_CYCLE, trips.dispatch_cycle(read_tickets(spark, data_dir))
    )


def dispatch_cycle_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of ten trips."""
    return trips.preview_trips(trips.dispatch_cycle(read_tickets(spark, data_dir)))


def order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time, in-full (OTIF) status of each order."""
    return Lake.scratch(spark).publish(
        products.ORDER_OTIF, otif.order_otif(read_tickets(spark, data_dir))
    )


def order_otif_whole_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order OTIF, treating each ticket's ordered quantity as the order total rather than a single load."""
    return otif.order_otif(read_tickets(spark, data_dir), order_qty="max")


def otif_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders that were on time and in full, late, short, or both late and short."""
    return otif.summarize_otif(otif.order_otif(read_tickets(spark, data_dir)))


def order_otif_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one OTIF status per order across all its plants and files."""
    return otif.compute_consolidated_otif(read_tickets(spark, data_dir))


def customer_punctuality(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish service metrics per customer and serving plant for the trailing year."""
    metrics = punctuality.customer_punctuality(
        otif.order_otif(read_tickets(spark, data_dir)), as_of
    )
    return Lake.scratch(spark).publish(products.CUSTOMER_PUNCTUALITY, metrics)


def customer_service_overall(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute service metrics per customer across all plants."""
    return punctuality.compute_overall_service(
        otif.order_otif(read_tickets(spark, data_dir)), as_of
    )


def plant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all daily plant metrics and return them sorted by plant, then by date descending."""
    published = Lake.scratch(spark).publish(
        products.PLANT_DAILY, plants.plant_daily(read_tickets(spark, data_dir))
    )
    return published.orderBy("plant_name", "fecha_analisis", ascending=[True, False])


def plant_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's daily volume and its ticket, truck and customer counts."""
    return plants.plant_daily(read_tickets(spark, data_dir)).selectExpr(
        *products.PLANT_VOLUME_COLUMNS
    )


def plant_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's daily cycle times and its breakdown of fast and slow trips."""
    return plants.plant_daily(read_tickets(spark, data_dir)).selectExpr(
        *products.PLANT_CYCLE_COLUMNS
    )


def plant_otif_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each plant's daily ticket-level OTIF and truck utilisation."""
    daily_metrics = plants.plant_otif_daily(read_tickets(spark, data_dir))
    return Lake.scratch(spark).publish(products.PLANT_OTIF_DAILY, daily_metrics)


def plant_recent(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top twenty daily plant records of the last week, newest and busiest first."""
    recent_tickets = read_tickets(spark, data_dir).filter(
        in_last_days("order_date", plants.RECENT_DAYS, as_of)
    )
    return plants.get_recent_plant_days(plants.plant_otif_daily(recent_tickets), as_of)


def truck_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual time each truck spent on trips per day."""
    return fleet.truck_daily_utilisation(read_tickets(spark, data_dir))


def truck_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips assigned to the same truck."""
    return fleet.find_truck_double_bookings(read_tickets(spark, data_dir))


def plant_peak_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's daily peak of concurrent trips, for fleet sizing."""
    return fleet.compute_plant_peak_trucks(read_tickets(spark, data_dir))


def pour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between pours during which the concrete may set."""
    return fleet.pour_gaps(read_tickets(spark, data_dir))


def approx_plant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish HLL sketches per plant and month, and use them to estimate distinct customers, sites and orders."""
    reach_sketches = sketches.build_reach_sketches(read_tickets(spark, data_dir))
    return sketches.estimate_plant_reach(
        Lake.scratch(spark).publish(products.PLANT_REACH_SKETCHES, reach_sketches)
    )


def approx_leg_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles, in minutes, for each trip leg per plant and month."""
    return sketches.estimate_leg_percentiles(read_tickets(spark, data_dir))
