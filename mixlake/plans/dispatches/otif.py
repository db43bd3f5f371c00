"""On-time in-full (OTIF) status per order and summary metrics per category."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from mixlake.functions.clock import delay_minutes
from mixlake.functions.numbers import mean, percent
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    distinct_rows,
    project,
    filter_not_null,
)
from mixlake.plans.dispatches.products import ORDER_OTIF
from mixlake.sources.feeds import TICKETS

GRACE_MINUTES = 30
IN_FULL_THRESHOLD = 0.95

# Published OTIF categories. A null delay or fill rate matches no rule and defaults to Late&Short.
OTIF_CATEGORY = CaseRules(
    {
        "Perfect": "{on_time} AND {in_full}",
        "Late": "NOT {on_time} AND {in_full}",
        "Short": "{on_time} AND NOT {in_full}",
    },
    "Late&Short",
)

# An order that spans multiple plants or file dates is evaluated separately for each.
ORDER_KEYS = (
    "order_code",
    "order_date",
    "cust_code",
    "de_obr",
    "plant_name",
    "file_date",
)


def on_time_expr(delay: str, grace_minutes: int = GRACE_MINUTES) -> str:
    """Build a SQL predicate checking that a delay in minutes is within the grace period; null if the delay is null."""
    return f"({delay} <= {grace_minutes})"


def in_full_expr(delivered: str, ordered: str) -> str:
    """Build a SQL predicate checking the fill rate threshold without division; null if ``ordered`` is 0."""
    required_qty = f"{IN_FULL_THRESHOLD} * {ordered}"
    return f"CASE WHEN {ordered} > 0 THEN {delivered} >= {required_qty} WHEN {ordered} < 0 THEN {delivered} <= {required_qty} END"


_TICKET_DELAY = delay_minutes("start_time", "on_job_time")
TICKET_ON_TIME = on_time_expr(_TICKET_DELAY)


def ticket_otif_expr(grace_minutes: int = GRACE_MINUTES) -> str:
    """Build a SQL predicate checking that a single ticket was delivered on time and in full."""
    return f"({on_time_expr(_TICKET_DELAY, grace_minutes)} AND delv_qty >= {IN_FULL_THRESHOLD} * order_qty)"


def compute_partial_totals(tickets: DataFrame) -> DataFrame:
    """Map each ticket to a partial aggregate of its order's quantities, counts and delivery times."""
    return project(
        with_columns(
            filter_not_null(tickets, "order_code", "order_date"),
            order_date="date(order_date)",
        ),
        *ORDER_KEYS,
        "order_qty",
        "delv_qty",
        total_despachos="1",
        despachos_completos="if(delv_qty >= order_qty, 1, 0)",
        planned_delivery_time="start_time",
        actual_delivery_time="on_job_time",
    )


def merge_partial_totals(
    totals: DataFrame, order_qty: Literal["sum", "max"] = "sum"
) -> DataFrame:
    """Merge partial totals of the same order. The result does not depend on how the tickets were batched."""
    if order_qty not in ("sum", "max"):
        raise ValueError(f"order_qty must be 'sum' or 'max', not {order_qty!r}")
    return aggregate(
        totals,
        ORDER_KEYS,
        order_qty=f"{order_qty}(order_qty)",
        delv_qty="sum(delv_qty)",
        total_despachos="sum(total_despachos)",
        despachos_completos="sum(despachos_completos)",
        planned_delivery_time="min(planned_delivery_time)",
        actual_delivery_time="max(actual_delivery_time)",
    )


def with_otif_status(
    totals: DataFrame, grace_minutes: int = GRACE_MINUTES
) -> DataFrame:
    """Add OTIF status to order totals. Delay is measured from the first scheduled to the last actual arrival."""
    with_delay = with_columns(
        totals,
        delivery_delay_minutes=delay_minutes(
            "planned_delivery_time", "actual_delivery_time"
        ),
    )
    is_on_time = on_time_expr("delivery_delay_minutes", grace_minutes)
    with_flags = with_columns(
        with_delay, on_time=is_on_time, in_full=in_full_expr("delv_qty", "order_qty")
    )
    classified = with_columns(
        with_flags,
        qty_fill_rate=percent("delv_qty", "order_qty", 2),
        is_on_time="on_time IS TRUE",
        is_in_full="in_full IS TRUE",
        is_otif="(on_time AND in_full) IS TRUE",
        otif_category=OTIF_CATEGORY.of(on_time="on_time", in_full="in_full"),
    )
    return ORDER_OTIF.shape(classified)


def order_otif(
    tickets: DataFrame,
    order_qty: Literal["sum", "max"] = "sum",
    grace_minutes: int = GRACE_MINUTES,
) -> DataFrame:
    """Determine whether each order was delivered on time and in full.

    By default, ordered quantity is summed across tickets, which assumes each records only its own load. Pass
    ``order_qty="max"`` for a source that repeats the whole order's quantity on every ticket.
    """
    return with_otif_status(
        merge_partial_totals(compute_partial_totals(tickets), order_qty), grace_minutes
    )


def summarize_otif(orders: DataFrame) -> DataFrame:
    """Return the order count, share of total, mean fill rate and mean delay per category, largest first."""
    category_stats = aggregate(
        orders,
        ["otif_category"],
        total_ordenes="count(*)",
        fill_rate_promedio=mean("qty_fill_rate", 2),
        delay_promedio_min=mean("delivery_delay_minutes", 1, per_unit=60),
    )
    # The unpartitioned window is safe because there is only one row per category.
    summary = with_columns(
        category_stats,
        porcentaje_total=percent("total_ordenes", "sum(total_ordenes) OVER ()", 2),
    )
    return summary.orderBy("total_ordenes", "otif_category", ascending=[False, True])


def compute_consolidated_otif(tickets: DataFrame) -> DataFrame:
    """Compute OTIF status per order across plants and files, using both the sum and the max of ordered quantity.

    Exact duplicate tickets are removed before aggregation.
    """
    order_totals = aggregate(
        distinct_rows(
            filter_not_null(tickets, "order_code", "order_date"), TICKETS.columns
        ),
        ["order_code"],
        tickets="count(*)",
        plants="count(DISTINCT plant_code)",
        delivery_delay_minutes=delay_minutes("min(start_time)", "max(on_job_time)"),
        delivered="sum(delv_qty)",
        summed="sum(order_qty)",
        greatest="max(order_qty)",
    )
    is_on_time = on_time_expr("delivery_delay_minutes")
    return project(
        order_totals,
        "order_code",
        "tickets",
        "plants",
        "delivery_delay_minutes",
        fill_sum_pct=percent("delivered", "summed"),
        fill_max_pct=percent("delivered", "greatest"),
        is_otif_sum=f"({is_on_time} AND {in_full_expr('delivered', 'summed')}) IS TRUE",
        is_otif_max=f"({is_on_time} AND {in_full_expr('delivered', 'greatest')}) IS TRUE",
    )
