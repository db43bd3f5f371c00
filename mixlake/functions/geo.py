"""Geospatial classification of job sites by zone, quadrant, distance ring and urban density."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from mixlake.functions.numbers import round_half_up
from mixlake.functions.rules import CaseRules

KM_PER_DEGREE = 111

# Coordinates have eight decimal places. In grid units they are integers, so their differences are exact.
GRID_UNITS_PER_DEGREE = 10**8
KM_PER_GRID_UNIT = KM_PER_DEGREE / GRID_UNITS_PER_DEGREE

_MISSING_COORDINATES = "{lat} IS NULL OR {lon} IS NULL"


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: str = "{lat}", lon: str = "{lon}") -> str:
        """Check whether a point is within the bounding box."""
        return f"({lat} >= {self.south} AND {lat} <= {self.north} AND {lon} >= {self.west} AND {lon} <= {self.east})"


class LongitudeBand(NamedTuple):
    """Inclusive longitude bounds, at any latitude."""

    west: float
    east: float

    def contains(self, lat: str = "{lat}", lon: str = "{lon}") -> str:
        """Check whether a point is within the band."""
        return f"({lat} IS NOT NULL AND {lon} >= {self.west} AND {lon} <= {self.east})"


class PlanarProjection(NamedTuple):
    """A planar projection with a fixed scale, in kilometres per unit, on each axis."""

    x_km: float
    y_km: float

    def km(self, dx: str, dy: str) -> str:
        """Return the Euclidean length of an offset, in kilometres."""
        return (
            f"sqrt(pow(({dx}) * {self.x_km!r}D, 2D) + pow(({dy}) * {self.y_km!r}D, 2D))"
        )


def to_grid_units(degrees: str) -> str:
    """Convert a latitude to ``y``, or a longitude to ``x``, in a city's planar projection."""
    return f"rint(double({degrees}) * {GRID_UNITS_PER_DEGREE})"


@dataclass(frozen=True)
class City:
    """Reference geography for classifying sites. Where zones overlap, the first one listed takes precedence."""

    centre: tuple[float, float]
    zones: Mapping[str, BoundingBox | LongitudeBand]
    commercial: BoundingBox
    residential: BoundingBox
    built_up: BoundingBox
    service_area: BoundingBox

    @property
    def zone(self) -> CaseRules:
        """Rules that assign a point to a sales zone."""
        zone_conditions = {name: area.contains() for name, area in self.zones.items()}
        return CaseRules(
            {"ZONA_SIN_COORDENADAS": _MISSING_COORDINATES, **zone_conditions},
            "ZONA_PERIFERICA",
        )

    @property
    def quadrant(self) -> CaseRules:
        """Rules that assign a quadrant relative to the centre. The published labels have east and west swapped."""
        is_north = f"{{lat}} >= {self.centre[0]}"
        is_east = f"{{lon}} >= {self.centre[1]}"
        return CaseRules(
            {
                "SIN_COORDENADAS": _MISSING_COORDINATES,
                "CUADRANTE_NOROESTE": f"{is_north} AND {is_east}",
                "CUADRANTE_NORESTE": is_north,
                "CUADRANTE_SUROESTE": is_east,
            },
            "CUADRANTE_SURESTE",
        )

    @property
    def ring(self) -> CaseRules:
        """Rules that bucket a ``km_from_centre`` distance into rings."""
        return CaseRules(
            {
                "SIN_COORDENADAS": "{km} IS NULL",
                "ANILLO_CENTRO_5KM": "{km} <= 5",
                "ANILLO_MEDIO_10KM": "{km} <= 10",
                "ANILLO_EXTERIOR_20KM": "{km} <= 20",
            },
            "ANILLO_LEJANO_MAS20KM",
        )

    @property
    def density(self) -> CaseRules:
        """Rules that classify a point by urban density."""
        return CaseRules(
            {
                "DENSIDAD_DESCONOCIDA": _MISSING_COORDINATES,
                "DENSIDAD_ALTA_COMERCIAL": self.commercial.contains(),
                "DENSIDAD_MEDIA_RESIDENCIAL": self.residential.contains(),
                "DENSIDAD_MEDIA_MIXTA": self.built_up.contains(),
            },
            "DENSIDAD_BAJA_PERIFERICA",
        )

    @property
    def flat_map(self) -> PlanarProjection:
        """Equirectangular projection for point-to-point distances, with longitude scaled at the centre's latitude."""
        return PlanarProjection(
            KM_PER_GRID_UNIT * math.cos(math.radians(self.centre[0])), KM_PER_GRID_UNIT
        )

    def km_from_centre(self, lat: str, lon: str) -> str:
        """Return the equirectangular distance from the centre, with longitude scaled at the site's latitude."""
        dy = f"double({lat} - ({self.centre[0]}))"
        dx = f"double({lon} - ({self.centre[1]})) * cos(radians({lat}))"
        return f"{KM_PER_DEGREE} * sqrt(pow({dy}, 2) + pow({dx}, 2))"


# The centre, sales zones and density areas of metropolitan Lima.
LIMA = City(
    centre=(-12.05, -77.05),
    zones={
        "ZONA_NORTE": BoundingBox(-12.0, -11.8, -77.2, -76.8),
        "ZONA_CENTRO": BoundingBox(-12.15, -12.0, -77.2, -76.8),
        "ZONA_SUR": BoundingBox(-12.35, -12.15, -77.2, -76.8),
        "ZONA_ESTE": LongitudeBand(-76.8, -76.5),
        "ZONA_OESTE": LongitudeBand(-77.5, -77.2),
        "ZONA_CALLAO": BoundingBox(-12.1, -11.9, -77.3, -77.0),
    },
    commercial=BoundingBox(-12.08, -12.02, -77.08, -77.02),
    residential=BoundingBox(-12.2, -11.9, -77.15, -76.9),
    built_up=BoundingBox(-12.3, -11.8, -77.3, -76.7),
    service_area=BoundingBox(-13, -11, -78, -76),
)


def bbox_area_and_diagonal(
    south: str, north: str, west: str, east: str
) -> tuple[str, str]:
    """Return a bounding box's area (sq km) and diagonal (km), rounded to two decimals; 0 if any bound is null."""
    height = (
        f"(({to_grid_units(north)} - {to_grid_units(south)}) * {KM_PER_GRID_UNIT!r}D)"
    )
    width = f"(({to_grid_units(east)} - {to_grid_units(west)}) * {KM_PER_GRID_UNIT!r}D * cos(radians(double({south} + {north}) / 2)))"
    area = round_half_up(f"{height} * {width}", 2)
    diagonal = round_half_up(f"sqrt(pow({height}, 2) + pow({width}, 2))", 2)
    return f"coalesce({area}, 0)", f"coalesce({diagonal}, 0)"
