"""Identify physical job sites, which often have several codes in the order system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.geo import LIMA, City
from mixlake.functions.numbers import total
from mixlake.operators.clusters import with_cluster
from mixlake.operators.frames import aggregate
from mixlake.operators.joins import lookup_join
from mixlake.plans.geography.positions import (
    SITE_COORDINATES,
    project_coordinates,
    get_most_frequent_positions,
)
from mixlake.session import checkpoint

CLUSTER_RADIUS_KM = 0.03


def site_clusters(
    orders: DataFrame, radius_km: float = CLUSTER_RADIUS_KM, city: City = LIMA
) -> DataFrame:
    """Cluster site codes into connected components, linking sites within ``radius_km`` of each other.

    Returns one row per code with its cluster's ID (the lowest site code), site count and total ordered volume.
    """
    sites = checkpoint(
        get_most_frequent_positions(
            project_coordinates(orders, SITE_COORDINATES, city), "co_obr", "order_qty"
        )
    )
    clustered = with_cluster(sites, city.flat_map, radius_km)
    cluster_stats = aggregate(
        clustered,
        ["cluster"],
        cluster_id="min(co_obr)",
        cluster_sites="count(*)",
        cluster_order_qty=total("order_qty"),
    )
    return lookup_join(
        clustered.select("co_obr", "cluster"), cluster_stats, ["cluster"]
    ).drop("cluster")
