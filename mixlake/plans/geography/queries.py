"""Geospatial jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.geography import network, sites
from mixlake.sources.dataset import read_orders, read_tickets


def nearest_plant_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often loads are dispatched from a plant other than the nearest, and the extra distance driven."""
    return network.compute_nearest_plant_savings(read_tickets(spark, data_dir))


def plant_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest plant locations using demand-weighted k-means."""
    return network.optimize_plant_locations(
        read_orders(spark, data_dir), read_tickets(spark, data_dir)
    )


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job site codes into physical sites by proximity."""
    return sites.site_clusters(read_orders(spark, data_dir))
