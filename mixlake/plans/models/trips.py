"""Late arrival and travel time models, using only features available before departure."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from mixlake.functions.geo import LIMA, City, to_grid_units
from mixlake.operators.frames import project, filter_not_null
from mixlake.plans.dispatches.otif import TICKET_ON_TIME
from mixlake.plans.models.linear import (
    FeatureSpec,
    categorical_feature,
    clipped_feature,
    fit_classifier,
    fit_regression,
    with_probability,
)

IS_LATE = f"NOT {TICKET_ON_TIME}"

_MAX_DRIVE_MINUTES = 24 * 60

# Candidate site coordinates: as recorded, swapped, and with missing signs restored.
_COORDINATE_VARIANTS = [
    ("lat", "lon"),
    ("lon", "lat"),
    ("-lat", "-lon"),
    ("-lat", "lon"),
    ("lat", "-lon"),
]


def _build_route_features(city: City, bands: int, **extra_features: str) -> FeatureSpec:
    """Build route features. Distance is null unless the plant and the site (corrected if needed) are in the service area."""
    distance_cases = " ".join(
        f"WHEN {city.service_area.contains(lat, lon)}"
        f" THEN {city.flat_map.km(to_grid_units(f'{lon} - plant_lon'), to_grid_units(f'{lat} - plant_lat'))}"
        for lat, lon in _COORDINATE_VARIANTS
    )
    return FeatureSpec(
        helpers={
            "lat": "double(obra_latitud)",
            "lon": "double(obra_longitud)",
            "plant_lat": "double(plant_latitud)",
            "plant_lon": "double(plant_longitud)",
            "log_km": f"if({city.service_area.contains('plant_lat', 'plant_lon')}, log1p(CASE {distance_cases} END), NULL)",
        },
        expressions={
            "distance_band": categorical_feature(f"floor(log_km * {bands})"),
            "plant": categorical_feature("plant_code"),
            "hour": categorical_feature("hour(start_time)"),
            "weekday": categorical_feature("dayofweek(start_time)"),
            **extra_features,
        },
    )


def fit_late_arrival(
    tickets: DataFrame, path: str | None = None, city: City = LIMA
) -> PipelineModel:
    """Fit a classifier for arrivals past the grace period. Uses the load number, as delays accumulate within an order."""
    features = _build_route_features(
        city,
        bands=4,
        load=categorical_feature(clipped_feature("try_cast(load_num AS INT)", 0, 8)),
    )
    return fit_classifier(
        filter_not_null(tickets, "start_time", "on_job_time"),
        features,
        IS_LATE,
        penalty=0.005,
        path=path,
    )


def with_late_probability(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``p_late`` to planned or historical tickets."""
    return with_probability(model, tickets, "p_late")


def fit_travel_time(
    tickets: DataFrame, path: str | None = None, city: City = LIMA
) -> PipelineModel:
    """Fit a regression for travel time to the site. The target is log-transformed because traffic effects are multiplicative."""
    features = _build_route_features(city, bands=2, distance="floor(log_km * 20) / 20D")
    return fit_regression(
        tickets.filter("tiempo_a_obra > 0"),
        features,
        "ln(tiempo_a_obra)",
        penalty=0.002,
        path=path,
    )


def with_predicted_travel_time(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to planned or historical tickets."""
    minutes_expr = clipped_feature("exp(prediction)", 0.01, _MAX_DRIVE_MINUTES)
    return project(
        model.transform(tickets), *tickets.columns, predicted_minutes=minutes_expr
    )
