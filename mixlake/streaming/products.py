"""Definitions of the tables maintained by the streaming jobs."""

from dataclasses import replace

from mixlake.functions.clock import start_of_week
from mixlake.plans.dispatches.products import ORDER_OTIF
from mixlake.sources.feeds import TICKETS
from mixlake.sources.lake import PartitionSpec, DataProduct

LIVE_ORDER_OTIF = replace(ORDER_OTIF, name="live_order_otif", stamp="updated_at")

PLANT_HOURLY = DataProduct(
    domain="operaciones",
    layer="gold",
    name="plant_hourly",
    comment="Arrivals, late arrivals and volume per plant and hour",
    columns={
        "plant_code": ("string", "Plant that loaded the trucks"),
        "hour_start": ("timestamp_ntz", "Start of the hour of arrival"),
        "arrivals": ("bigint", "Tickets"),
        "late_arrivals": ("bigint", "Tickets known to be over 30 minutes late"),
        "delv_qty": ("decimal(20,2)", "Cubic metres delivered"),
        "mean_wait_minutes": ("double", "Mean known minutes waiting to pour"),
    },
    stamp="updated_at",
    partition=PartitionSpec("week", "date", start_of_week("hour_start")),
)

SITE_SESSIONS = DataProduct(
    domain="operaciones",
    layer="silver",
    name="site_sessions",
    comment="Pouring sessions: the arrivals at a job site that follow each other without a long break",
    columns={
        "co_obr": ("string", "Job site"),
        "first_arrival": ("timestamp_ntz", "Arrival of the first truck"),
        "last_arrival": ("timestamp_ntz", "Arrival of the last truck so far"),
        "arrivals": ("bigint", "Tickets"),
        "delv_qty": ("decimal(20,2)", "Cubic metres delivered"),
    },
    stamp="updated_at",
    partition=PartitionSpec("week", "date", start_of_week("first_arrival")),
)

ORDER_PROGRESS = DataProduct(
    domain="operaciones",
    layer="silver",
    name="order_progress",
    comment="How much of each order has been delivered so far",
    columns={
        "order_code": ("bigint", "Order"),
        "order_qty": (
            "decimal(10,2)",
            "Cubic metres ordered, by the order's largest version",
        ),
        "tickets": ("bigint", "Tickets"),
        "delivered_qty": ("decimal(20,2)", "Cubic metres delivered"),
        "last_arrival": ("timestamp_ntz", "Arrival of the last truck so far"),
        "status": (
            "string",
            "Waiting, partial or complete; null while only tickets have come",
        ),
        "first_file_date": ("date", "Date of the first file that named the order"),
    },
    stamp="updated_at",
    partition=PartitionSpec("week", "date", start_of_week("first_file_date")),
)

DISTINCT_TICKETS = DataProduct(
    domain="operaciones",
    layer="silver",
    name="distinct_tickets",
    comment="Every ticket row once, however often it was sent",
    columns={
        **{
            name: (sql_type, "As the dispatch system sent it")
            for name, sql_type in TICKETS.columns.items()
        },
        "row_hash": (
            "bigint",
            "Hash of the other columns, by which a row that is sent again is looked up",
        ),
    },
    partition=PartitionSpec("week", "date", start_of_week("order_date")),
)
