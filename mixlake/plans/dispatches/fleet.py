"""Truck and pour metrics derived from ticket timestamps. Duplicate tickets do not affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import interval_to_minutes
from mixlake.functions.numbers import percent
from mixlake.operators.frames import aggregate, with_columns, project, filter_not_null
from mixlake.operators.intervals import (
    daily_occupancy,
    find_overlapping_pairs,
    with_gaps,
)
from mixlake.plans.dispatches.trips import SHIFT_MINUTES


def _get_trip_intervals(tickets: DataFrame, *keys: str) -> DataFrame:
    """Return intervals from plant departure to return, keeping only those with non-null, increasing timestamps."""
    valid_tickets = filter_not_null(tickets, *keys).filter(
        "to_job_time < at_plant_time"
    )
    return project(valid_tickets, *keys, starts="to_job_time", ends="at_plant_time")


def truck_daily_utilisation(tickets: DataFrame) -> DataFrame:
    """Compute busy minutes and idle minutes between trips per truck and day, counting overlaps once."""
    busy_minutes = interval_to_minutes("sum(if(level_before > 0, elapsed, NULL))")
    return aggregate(
        daily_occupancy(_get_trip_intervals(tickets, "truck_code"), ["truck_code"]),
        ["truck_code", "work_day"],
        trips="sum(opened)",
        busy_minutes=busy_minutes,
        idle_minutes=f"coalesce({interval_to_minutes('sum(if(level_before = 0, elapsed, NULL))')}, 0)",
        utilisation_pct=percent(busy_minutes, str(SHIFT_MINUTES)),
    )


def compute_plant_peak_trucks(tickets: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per plant and day, and the time it was first reached."""
    return aggregate(
        daily_occupancy(
            _get_trip_intervals(tickets, "plant_code", "truck_code"), ["plant_code"]
        ),
        ["plant_code", "work_day"],
        trips="sum(opened)",
        peak_trips="max(level)",
        peak_time="min(struct(-level, instant)).instant",
    )


def find_truck_double_bookings(tickets: DataFrame) -> DataFrame:
    """Find pairs of overlapping trips for the same truck, which indicate an incorrect truck code or timestamp."""
    pairs = find_overlapping_pairs(
        _get_trip_intervals(tickets, "truck_code"), ["truck_code"]
    )
    return with_columns(
        pairs,
        overlap_minutes=interval_to_minutes(
            "least(first_end, second_end) - second_start"
        ),
    )


def pour_gaps(tickets: DataFrame) -> DataFrame:
    """Compare the gaps between pours with the planned truck spacing for each order with multiple pours."""
    order_tickets = filter_not_null(tickets, "order_code")
    pours = project(
        order_tickets, "order_code", starts="begin_unld_time", ends="end_unld_time"
    ).filter("starts <= ends")
    gaps = with_gaps(pours, ["order_code"])
    # Total gap time is bounded by the order's duration, so even a hot key has few distinct gap lengths.
    gap_counts = aggregate(
        gaps,
        ["order_code", "gap"],
        times="count(*)",
        starts="min(starts)",
        ends="max(ends)",
    )
    order_stats = aggregate(
        gap_counts.join(
            aggregate(order_tickets, ["order_code"], spacing="max(frecuencia)"),
            "order_code",
        ),
        ["order_code"],
        pours="sum(times)",
        pour_start="min(starts)",
        pour_end="max(ends)",
        gaps="sum(if(gap IS NULL, 0, times))",
        gap_minutes=f"coalesce({interval_to_minutes('sum(gap * times)')}, 0)",
        longest_gap_minutes=f"coalesce({interval_to_minutes('max(gap)')}, 0)",
        frecuencia="max(spacing)",
        gaps_over_spacing="if(max(spacing) IS NULL, NULL, sum(if(gap > spacing * INTERVAL 1 MINUTE, times, 0)))",
    )
    return order_stats.filter("pours >= 2")
