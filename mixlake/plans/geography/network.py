"""Plant network analysis: plant placement relative to demand, and the assignment of loads to plants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.geo import LIMA, GRID_UNITS_PER_DEGREE, City
from mixlake.functions.numbers import total
from mixlake.operators.frames import aggregate, with_columns, project, union_all
from mixlake.operators.joins import broadcast_if_small, lookup_join, materialize_by_size
from mixlake.operators.nearest import with_nearest
from mixlake.plans.geography.positions import (
    SITE_COORDINATES,
    project_coordinates,
    get_plant_positions,
)
from mixlake.session import checkpoint


def compute_nearest_plant_savings(tickets: DataFrame, city: City = LIMA) -> DataFrame:
    """Compute ticket counts, one-way kilometres and avoidable kilometres per loading plant and nearest plant."""
    plants = materialize_by_size(get_plant_positions(tickets, city))
    routes = aggregate(
        project_coordinates(tickets, SITE_COORDINATES, city),
        ["plant_code", "x", "y"],
        tickets="count(*)",
        off_pivot="count_if(pivot_plant_code != plant_code)",
    )
    origins = broadcast_if_small(plants.toDF("plant_code", "plant_x", "plant_y"))
    routes_with_origin = lookup_join(routes, origins, ["plant_code"], "inner")
    route_distances = with_columns(
        with_nearest(routes_with_origin, plants, city.flat_map),
        km=city.flat_map.km("x - plant_x", "y - plant_y"),
    )
    return aggregate(
        route_distances,
        ["plant_code", "nearest AS nearest_plant_code"],
        tickets="sum(tickets)",
        off_pivot_tickets="sum(off_pivot)",
        driven_km="sum(tickets * km)",
        extra_km="sum(tickets * (km - nearest_km))",
    )


def optimize_plant_locations(
    orders: DataFrame, tickets: DataFrame, iterations: int = 10, city: City = LIMA
) -> DataFrame:
    """Suggest plant locations using k-means, weighted by ordered volume and seeded with the current locations.

    Orders are pre-aggregated to one row per site position, so each iteration scans only the aggregated rows.
    """
    projected_orders = project_coordinates(
        orders.filter("order_qty > 0"), SITE_COORDINATES, city
    )
    demand = checkpoint(
        aggregate(
            projected_orders,
            ["x", "y"],
            order_rows="count(*)",
            order_qty=total("order_qty"),
        )
    )
    initial_positions = materialize_by_size(get_plant_positions(tickets, city))
    centroids = with_columns(
        initial_positions, order_rows="0L", order_qty="CAST(0 AS DECIMAL(20, 2))"
    )

    def weighted_centroid_expr(axis: str) -> str:
        return f"coalesce(sum({axis} * double(order_qty)) / double(sum(order_qty)), max(last_{axis}))"

    for _ in range(iterations):
        assignments = with_nearest(demand, centroids, city.flat_map)
        previous_centroids = project(
            centroids, nearest="centre", last_x="x", last_y="y"
        )
        centroids = materialize_by_size(
            aggregate(
                union_all([assignments, previous_centroids]),
                ["nearest AS centre"],
                x=weighted_centroid_expr("x"),
                y=weighted_centroid_expr("y"),
                order_rows="coalesce(sum(order_rows), 0)",
                order_qty=total("order_qty"),
            )
        )
    return project(
        centroids.join(
            initial_positions.toDF("centre", "start_x", "start_y"), "centre"
        ),
        plant_code="centre",
        latitud=f"y / {GRID_UNITS_PER_DEGREE}",
        longitud=f"x / {GRID_UNITS_PER_DEGREE}",
        moved_km=city.flat_map.km("x - start_x", "y - start_y"),
        order_rows="order_rows",
        order_qty="order_qty",
    )
