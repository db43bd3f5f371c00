"""Reconcile the source systems: orders against tickets, and both against customers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.numbers import total
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    project,
    filter_not_null,
    union_all,
)
from mixlake.operators.joins import lookup_join

_STATUS_RULES = CaseRules(
    {
        "no_order": "order_rows = 0",
        "no_tickets": "tickets = 0",
        "match": "difference = 0",
    },
    "differs",
)

# When a row has several versions, use the one from the latest file, breaking ties by the largest quantity.
_LATEST_QUANTITY = "max(struct(file_date, delv_qty)).delv_qty"

# Strip the surrounding spaces and leading zeros that exports tend to add.
_NORMALIZED_CUSTOMER_CODE = "trim(LEADING '0' FROM trim(cust_code))"


def reconcile_deliveries(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compare each order's delivered quantity in the order system with the sum of its tickets.

    Resent tickets are counted once. Rows without a ticket code cannot be deduplicated, so all of them are counted.
    """
    order_summary = aggregate(
        filter_not_null(orders, "order_code"),
        ["order_code"],
        order_rows="count(*)",
        stated_qty=_LATEST_QUANTITY,
    )
    deduplicated_tickets = aggregate(
        filter_not_null(tickets, "order_code"),
        ["order_code", "tkt_code"],
        tickets="if(tkt_code IS NULL, count(*), 1)",
        quantity=f"if(tkt_code IS NULL, sum(delv_qty), {_LATEST_QUANTITY})",
    )
    ticket_totals = aggregate(
        deduplicated_tickets,
        ["order_code"],
        tickets="sum(tickets)",
        ticket_qty=total("quantity"),
    )
    joined = order_summary.join(ticket_totals, "order_code", "full").fillna(
        0, ["order_rows", "tickets", "ticket_qty"]
    )
    compared = with_columns(
        joined,
        difference="CAST(ticket_qty - coalesce(stated_qty, 0) AS DECIMAL(20, 2))",
    )
    return with_columns(compared, status=_STATUS_RULES.of())


def find_unknown_customer_codes(
    orders: DataFrame, tickets: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the customer codes in orders and tickets that are missing from ``customers``, with suggested matches."""
    references = union_all(
        [
            project(orders, "cust_code", "file_date", "order_qty", is_order="true"),
            project(tickets, "cust_code", "file_date", is_order="false"),
        ]
    )
    code_usage = aggregate(
        filter_not_null(references, "cust_code"),
        ["cust_code"],
        order_rows="count_if(is_order)",
        ticket_rows="count_if(NOT is_order)",
        order_qty=total("order_qty"),
        last_file_date="max(file_date)",
    )
    known_codes = filter_not_null(customers, "cust_code").select("cust_code").distinct()
    unknown_codes = with_columns(
        code_usage.join(known_codes, "cust_code", "left_anti"),
        bare_code=_NORMALIZED_CUSTOMER_CODE,
    )
    suggestions = aggregate(
        known_codes,
        [f"{_NORMALIZED_CUSTOMER_CODE} AS bare_code"],
        suggested_code="min(cust_code)",
    )
    return lookup_join(unknown_codes, suggestions, ["bare_code"]).drop("bare_code")
