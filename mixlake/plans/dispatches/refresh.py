"""Incremental refresh of the silver dispatch tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from mixlake.functions.clock import start_of_month, resolve_run_timestamp
from mixlake.plans.dispatches import plants, products
from mixlake.plans.dispatches.otif import GRACE_MINUTES, order_otif
from mixlake.plans.dispatches.trips import dispatch_cycle
from mixlake.session import run_concurrently
from mixlake.sources.lake import Lake, DataProduct
from mixlake.sources.refresh import VersionedSource, refresh


def get_file_date_transforms(
    grace_minutes: int = GRACE_MINUTES,
) -> list[tuple[DataProduct, Callable[[DataFrame], DataFrame]]]:
    """Return (product, ticket transform) pairs for tables where each row derives from a single file date."""
    return [
        (products.DISPATCH_CYCLE, dispatch_cycle),
        (
            products.PLANT_OTIF_DAILY,
            partial(plants.plant_otif_daily, grace_minutes=grace_minutes),
        ),
        (products.ORDER_OTIF, partial(order_otif, grace_minutes=grace_minutes)),
    ]


def refresh_silver(
    lake: Lake,
    tickets: VersionedSource,
    run_ts: datetime | None = None,
    full_refresh: bool = False,
    grace_minutes: int = GRACE_MINUTES,
) -> set[date]:
    """Refresh the trip, plant and OTIF tables from bronze and return the rewritten file dates.

    Existing dates keep the ``grace_minutes`` they were computed with until a ``full_refresh``.
    """
    run_ts = resolve_run_timestamp(run_ts)
    # Trips are a row-wise transform of tickets, so they stay clustered by file date when the source is a stored table.
    clustered_products = [] if tickets.versions is None else [products.DISPATCH_CYCLE]
    jobs = (
        partial(
            refresh,
            lake,
            product,
            tickets,
            "file_date",
            transform,
            run_ts,
            full_refresh,
            product in clustered_products,
        )
        for product, transform in get_file_date_transforms(grace_minutes)
    )
    return set().union(*run_concurrently(lake.spark, *jobs))


def refresh_plant_daily(
    lake: Lake,
    tickets: VersionedSource,
    run_ts: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Republish ``plant_daily``. For unchanged months, only the deviation from the all-time load baseline is recomputed."""
    partial_aggregates = (
        (products.PLANT_DAYS, start_of_month("order_date"), plants.plant_days),
        (products.LOAD_TOTALS, start_of_month("file_date"), plants.load_totals),
    )
    jobs = (
        partial(refresh, lake, product, tickets, *refresh_args, run_ts, full_refresh)
        for product, *refresh_args in partial_aggregates
    )
    run_concurrently(lake.spark, *jobs)
    daily_metrics = plants.with_overall_load_deviation(
        lake.read(products.PLANT_DAYS), lake.read(products.LOAD_TOTALS)
    )
    return lake.publish(
        products.PLANT_DAILY, daily_metrics, run_ts, drop_first=full_refresh
    )
