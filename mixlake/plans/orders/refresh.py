"""Incremental refresh of the silver order tables."""

from __future__ import annotations

from datetime import date, datetime

from mixlake.functions.clock import start_of_month
from mixlake.plans.orders.daily import orders_daily
from mixlake.plans.orders.monthly import monthly_measures
from mixlake.plans.orders.products import ORDERS_DAILY, ORDERS_MONTHLY
from mixlake.sources.lake import Lake
from mixlake.sources.refresh import VersionedSource, refresh


def refresh_orders_daily(
    lake: Lake,
    orders_source: VersionedSource,
    run_ts: datetime | None = None,
    full_refresh: bool = False,
) -> set[date]:
    """Refresh the daily table from bronze and return the start dates of the rewritten month partitions.

    Running totals and ranks can span source files, but never cross a month boundary.
    """
    partition_expr = start_of_month("order_date")
    return refresh(
        lake,
        ORDERS_DAILY,
        orders_source,
        partition_expr,
        orders_daily,
        run_ts,
        full_refresh,
        is_clustered=True,
    )


def refresh_orders_monthly(
    lake: Lake, run_ts: datetime | None = None, full_refresh: bool = False
) -> set[date]:
    """Refresh the monthly measures from the daily table and return the rewritten month partitions."""
    daily_source = VersionedSource.stored(lake.open(ORDERS_DAILY))
    return refresh(
        lake,
        ORDERS_MONTHLY,
        daily_source,
        daily_source.column,
        monthly_measures,
        run_ts,
        full_refresh,
    )
