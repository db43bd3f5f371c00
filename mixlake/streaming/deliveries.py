"""Streaming delivery tables. Each ``follow_*`` function starts and returns a streaming query.

``every`` sets the trigger interval, such as ``"5 minutes"``, and the query then runs until stopped.
If it is omitted, the query terminates after processing all available files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mixlake.functions.clock import start_of_hour
from mixlake.functions.numbers import mean, total
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    distinct_rows,
    project,
    filter_not_null,
    union_all,
)
from mixlake.operators.intervals import sessionize
from mixlake.operators.ranking import top_n_per_group
from mixlake.plans.dispatches import otif
from mixlake.sources.feeds import TICKETS
from mixlake.sources.lake import Lake
from mixlake.sources.merge import SINGLE_SLOT, MergeKey, append_new_rows, merge_into
from mixlake.streaming.products import (
    DISTINCT_TICKETS,
    LIVE_ORDER_OTIF,
    ORDER_PROGRESS,
    PLANT_HOURLY,
    SITE_SESSIONS,
)
from mixlake.streaming.sinks import start_incremental_aggregation, start_stream

SESSION_GAP_MINUTES = 120

_PROGRESS_RULES = CaseRules(
    {
        "waiting": "tickets = 0",
        "complete": f"order_qty > 0 AND delivered_qty >= {otif.IN_FULL_THRESHOLD} * order_qty",
    },
    "partial",
)


def follow_order_otif(
    lake: Lake, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's on-time-in-full (OTIF) status. A later ticket can make an OTIF order late or short."""

    def compute_otif_status(partial_totals: DataFrame) -> DataFrame:
        return otif.with_otif_status(otif.merge_partial_totals(partial_totals))

    return start_incremental_aggregation(
        lake,
        LIVE_ORDER_OTIF,
        otif.compute_partial_totals(tickets),
        MergeKey(otif.ORDER_KEYS),
        compute_otif_status,
        every,
    )


def follow_plant_hours(
    lake: Lake, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics per plant. Key cardinality is low, so the aggregates stay in Spark's state store."""
    hourly_metrics = aggregate(
        filter_not_null(tickets, "plant_code", "on_job_time"),
        ["plant_code", f"{start_of_hour('on_job_time')} AS hour_start"],
        arrivals="count(*)",
        late_arrivals=f"count_if(NOT {otif.TICKET_ON_TIME})",
        delv_qty=total("delv_qty"),
        mean_wait_minutes=mean("tiempo_espera"),
    )
    table = lake.open(PLANT_HOURLY)
    merge_key = MergeKey(["plant_code", "hour_start"])

    def get_latest_records(versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, merge_key.columns, "arrivals DESC")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(table, PLANT_HOURLY.stamped(batch_df), merge_key, get_latest_records)

    return start_stream(hourly_metrics, table, write_batch, every)


def follow_site_sessions(
    lake: Lake,
    tickets: DataFrame,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain pouring sessions per site, including open sessions. A late-arriving ticket can merge two sessions."""
    arrivals = project(
        filter_not_null(tickets, "co_obr", "on_job_time"),
        "co_obr",
        delv_qty="coalesce(delv_qty, 0)",
        first_arrival="on_job_time",
        last_arrival="on_job_time",
        arrivals="1L",
    )

    def merge_sessions(df: DataFrame) -> DataFrame:
        intervals = with_columns(df, starts="first_arrival", ends="last_arrival")
        sessions = sessionize(
            intervals, ["co_obr"], gap_minutes, ["arrivals", "delv_qty"]
        )
        return with_columns(sessions, first_arrival="starts", last_arrival="ends")

    session_dates_expr = f"sequence(date(first_arrival), date(last_arrival + INTERVAL {gap_minutes} MINUTES))"
    return start_incremental_aggregation(
        lake,
        SITE_SESSIONS,
        arrivals,
        MergeKey(["co_obr"], session_dates_expr),
        merge_sessions,
        every,
    )


def follow_order_progress(
    lake: Lake, orders: DataFrame, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain delivery progress per order. Ticket totals are stored with a null status until the order arrives."""
    order_partials = project(
        orders,
        "order_code",
        "order_qty",
        status="'waiting'",
        first_file_date="file_date",
    )
    ticket_partials = project(
        tickets,
        "order_code",
        tickets="1L",
        delivered_qty="delv_qty",
        last_arrival="on_job_time",
        first_file_date="file_date",
    )

    def aggregate_progress(df: DataFrame) -> DataFrame:
        totals = aggregate(
            df,
            ["order_code"],
            is_ordered="count(status) > 0",
            order_qty="max(order_qty)",
            tickets="coalesce(sum(tickets), 0)",
            delivered_qty=total("delivered_qty"),
            last_arrival="max(last_arrival)",
            first_file_date="min(first_file_date)",
        )
        return with_columns(
            totals, status=f"if(is_ordered, {_PROGRESS_RULES.of()}, NULL)"
        )

    partials = filter_not_null(
        union_all([order_partials, ticket_partials]), "order_code"
    )
    return start_incremental_aggregation(
        lake,
        ORDER_PROGRESS,
        partials,
        MergeKey(["order_code"], SINGLE_SLOT),
        aggregate_progress,
        every,
    )


def order_progress(lake: Lake) -> DataFrame:
    """Read order progress, excluding ticket totals whose order has not arrived yet."""
    return filter_not_null(lake.read(ORDER_PROGRESS), "status").drop("first_file_date")


def follow_distinct_tickets(
    lake: Lake, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate tickets on all source columns and append new rows. A resent row with any change counts as new."""
    table = lake.open(DISTINCT_TICKETS)
    columns = list(TICKETS.columns)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated = with_columns(
            distinct_rows(batch_df, columns), row_hash=f"xxhash64({', '.join(columns)})"
        )
        append_new_rows(
            table,
            table.clustered(DISTINCT_TICKETS.stamped(deduplicated)),
            columns,
            "row_hash",
        )

    return start_stream(tickets.selectExpr(*columns), table, write_batch, every)


def distinct_tickets(lake: Lake) -> DataFrame:
    """Read the deduplicated tickets with the dispatch system's original columns."""
    return lake.read(DISTINCT_TICKETS).drop("row_hash")
