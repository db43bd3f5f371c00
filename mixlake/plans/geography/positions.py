"""Resolve conflicting coordinates to a single position per plant or site."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.geo import City, to_grid_units
from mixlake.operators.frames import aggregate, with_columns, filter_not_null

SITE_COORDINATES = ("obra_latitud", "obra_longitud")
PLANT_COORDINATES = ("plant_latitud", "plant_longitud")


def project_coordinates(
    df: DataFrame, coordinate_columns: tuple[str, str], city: City
) -> DataFrame:
    """Add ``x`` and ``y`` grid coordinates. Rows outside the service area are dropped as data entry errors."""
    lat, lon = coordinate_columns
    return with_columns(
        df.filter(city.service_area.contains(lat, lon)),
        x=to_grid_units(lon),
        y=to_grid_units(lat),
    )


def get_most_frequent_positions(
    df: DataFrame, key: str, *sum_columns: str
) -> DataFrame:
    """Return the most frequent ``(x, y)`` per ``key``, breaking ties by southernmost, then westernmost."""
    sums = {name: f"sum({name})" for name in sum_columns}
    position_counts = aggregate(
        filter_not_null(df, key), [key, "x", "y"], times="count(*)", **sums
    )
    most_frequent = aggregate(
        position_counts, [key], usual="min(struct(-times, y, x))", **sums
    )
    return most_frequent.select(key, "usual.x", "usual.y", *sum_columns)


def get_plant_positions(tickets: DataFrame, city: City) -> DataFrame:
    """Return each plant's most frequent position in the tickets, with ``plant_code`` renamed to ``centre``."""
    return get_most_frequent_positions(
        project_coordinates(tickets, PLANT_COORDINATES, city), "plant_code"
    ).withColumnRenamed("plant_code", "centre")
