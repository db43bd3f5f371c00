"""Weekly domain pipelines and the monthly stock pipeline: load bronze, refresh silver, publish gold.

Every step is idempotent, so an interrupted run can simply be restarted. Table names come from the lake.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from mixlake.functions.clock import resolve_run_timestamp
from mixlake.plans.customers.products import (
    ACTIVE_CUSTOMERS,
    CUSTOMER_PROFILE,
    CUSTOMER_SEGMENTS,
)
from mixlake.plans.customers.profile import customer_profile
from mixlake.plans.customers.segments import get_active_customers, segment_customers
from mixlake.plans.dispatches.otif import GRACE_MINUTES
from mixlake.plans.dispatches.products import CUSTOMER_PUNCTUALITY, ORDER_OTIF
from mixlake.plans.dispatches.punctuality import customer_punctuality
from mixlake.plans.dispatches.refresh import refresh_plant_daily, refresh_silver
from mixlake.plans.ingest.dated import Load, load_dated_files, open_bronze_table
from mixlake.plans.ingest.snapshots import load_snapshot
from mixlake.plans.orders.monthly import build_demand_from_measures, demand_quarterly
from mixlake.plans.orders.products import (
    DEMAND_MONTHLY,
    DEMAND_QUARTERLY,
    DEMAND_RESTATEMENTS,
    ORDERS_MONTHLY,
)
from mixlake.plans.orders.refresh import refresh_orders_daily, refresh_orders_monthly
from mixlake.plans.orders.restatements import find_demand_restatements
from mixlake.plans.runs.gold import enforce_field_rules
from mixlake.plans.stock import rotation
from mixlake.plans.stock.sales import export_sales
from mixlake.session import run_concurrently
from mixlake.sources.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    SALE_LINES,
    SALES,
    TICKETS,
    Feed,
)
from mixlake.sources.lake import Lake
from mixlake.sources.landing import read_delivery
from mixlake.sources.refresh import VersionedSource


def _open_bronze_source(lake: Lake, feed: Feed) -> VersionedSource:
    return VersionedSource.stored(
        open_bronze_table(lake.spark, feed, lake.bronze(feed))
    )


def publish_demand(
    lake: Lake, run_ts: datetime | None = None, restatements: bool = False
) -> None:
    """Refresh the silver order tables from bronze, and publish monthly and quarterly demand.

    Raises ``ContractError`` and leaves the published demand unchanged if the new version violates its contract. With
    ``restatements``, the differences from the previous version are also stored before that version is replaced.
    """
    run_ts = resolve_run_timestamp(run_ts)
    refresh_orders_daily(lake, _open_bronze_source(lake, ORDERS), run_ts)
    refresh_orders_monthly(lake, run_ts)
    was_published = lake.has(DEMAND_MONTHLY)

    def validate_and_record_restatements(new_version: DataFrame) -> None:
        enforce_field_rules(DEMAND_MONTHLY, new_version, run_ts.date())
        if restatements:
            previous_version = (
                lake.read(DEMAND_MONTHLY) if was_published else new_version.limit(0)
            )
            lake.publish(
                DEMAND_RESTATEMENTS,
                find_demand_restatements(previous_version, new_version),
                run_ts,
            )

    monthly_demand = lake.publish(
        DEMAND_MONTHLY,
        build_demand_from_measures(lake.read(ORDERS_MONTHLY)),
        run_ts,
        validate_and_record_restatements,
    )
    lake.publish(DEMAND_QUARTERLY, demand_quarterly(monthly_demand), run_ts)


def run_orders(
    lake: Lake,
    landing_path: str,
    run_ts: datetime | None = None,
    restatements: bool = False,
) -> Load:
    """Load new order files, then run ``publish_demand``."""
    run_ts = resolve_run_timestamp(run_ts)
    load_result = load_dated_files(
        lake.spark, ORDERS, lake.bronze(ORDERS), landing_path, run_ts
    )
    publish_demand(lake, run_ts, restatements)
    return load_result


def run_dispatches(
    lake: Lake, landing_path: str, as_of: date, run_ts: datetime | None = None
) -> Load:
    """Load new ticket files, refresh the four silver tables, and publish customer punctuality."""
    run_ts = resolve_run_timestamp(run_ts)
    load_result = load_dated_files(
        lake.spark, TICKETS, lake.bronze(TICKETS), landing_path, run_ts
    )
    tickets = _open_bronze_source(lake, TICKETS)
    run_concurrently(
        lake.spark,
        lambda: refresh_silver(lake, tickets, run_ts),
        lambda: refresh_plant_daily(lake, tickets, run_ts),
    )
    lake.publish(
        CUSTOMER_PUNCTUALITY, customer_punctuality(lake.read(ORDER_OTIF), as_of), run_ts
    )
    return load_result


def rebuild_silver(
    lake: Lake, run_ts: datetime | None = None, grace_minutes: int = GRACE_MINUTES
) -> None:
    """Drop and rebuild the silver order and dispatch tables, so that rule changes apply to all historical data."""
    run_ts, orders, tickets = (
        resolve_run_timestamp(run_ts),
        _open_bronze_source(lake, ORDERS),
        _open_bronze_source(lake, TICKETS),
    )

    def rebuild_orders() -> None:
        refresh_orders_daily(lake, orders, run_ts, full_refresh=True)
        if lake.has(ORDERS_MONTHLY):
            refresh_orders_monthly(lake, run_ts, full_refresh=True)

    run_concurrently(
        lake.spark,
        rebuild_orders,
        lambda: refresh_silver(
            lake, tickets, run_ts, full_refresh=True, grace_minutes=grace_minutes
        ),
        lambda: refresh_plant_daily(lake, tickets, run_ts, full_refresh=True),
    )


def run_customers(
    lake: Lake, landing_path: str, as_of: date, run_ts: datetime | None = None
) -> None:
    """Replace the customer snapshot, and publish the customer segments and active customers tables."""
    run_ts = resolve_run_timestamp(run_ts)
    customers = load_snapshot(
        lake.spark, CUSTOMERS, lake.bronze(CUSTOMERS), landing_path, as_of, run_ts
    )
    lake.publish(CUSTOMER_SEGMENTS, segment_customers(customers), run_ts)
    lake.publish(ACTIVE_CUSTOMERS, get_active_customers(customers, as_of), run_ts)


def run_stock(
    lake: Lake, landing_path: str, as_of: date, run_ts: datetime | None = None
) -> DataFrame:
    """Reload inventory and sales, close the month before ``as_of``, and return the latest month's stock rotation."""
    run_ts = resolve_run_timestamp(run_ts)
    inventory, sales = (
        load_snapshot(lake.spark, feed, lake.bronze(feed), landing_path, as_of, run_ts)
        for feed in (INVENTORY, SALES)
    )
    rotation.publish_rotation(lake, inventory, sales, run_ts)
    rotation.record_last_month(lake, inventory, sales, as_of, run_ts)
    return rotation.publish_latest(lake, run_ts)


def run_stock_recount(
    lake: Lake,
    landing_path: str,
    sale_lines_path: str,
    output_dir: str,
    run_ts: datetime | None = None,
) -> None:
    """Replace the inventory snapshot, and recompute the rankings for every month in it using the stored sales.

    Other months in the history are unchanged. Concurrently, the sale lines in the CSV at ``sale_lines_path`` are
    priced and exported with their summary to ``output_dir``.
    """
    run_ts = resolve_run_timestamp(run_ts)
    inventory = load_snapshot(
        lake.spark, INVENTORY, lake.bronze(INVENTORY), landing_path, run_ts=run_ts
    )
    sales = lake.read_bronze(SALES)
    run_concurrently(
        lake.spark,
        lambda: rotation.publish_rotation(lake, inventory, sales, run_ts),
        lambda: rotation.record_months(lake, inventory, sales, run_ts),
        lambda: export_sales(
            read_delivery(lake.spark, sale_lines_path, SALE_LINES.columns), output_dir
        ),
    )
    rotation.publish_latest(lake, run_ts)


def run_all(
    lake: Lake, landing_path: str, as_of: date, run_ts: datetime | None = None
) -> DataFrame:
    """Run the three domain pipelines concurrently, then publish and return the customer profile that joins them."""
    run_ts = resolve_run_timestamp(run_ts)
    run_concurrently(
        lake.spark,
        lambda: run_orders(lake, landing_path, run_ts),
        lambda: run_dispatches(lake, landing_path, as_of, run_ts),
        lambda: run_customers(lake, landing_path, as_of, run_ts),
    )
    inputs = map(lake.read, (CUSTOMER_SEGMENTS, DEMAND_MONTHLY, CUSTOMER_PUNCTUALITY))
    return lake.publish(CUSTOMER_PROFILE, customer_profile(*inputs), run_ts)
