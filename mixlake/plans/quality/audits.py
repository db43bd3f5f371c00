"""Bronze data audits: timestamp consistency, late-arriving data, column profiling and sampling for manual review."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from mixlake.functions.clock import month_label, start_of_month
from mixlake.functions.literals import quote_identifier, literal
from mixlake.functions.numbers import percent, total
from mixlake.functions.sketches import hll_sketch
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    project,
    filter_not_null,
    union_all,
)
from mixlake.operators.sampling import stratified_sample
from mixlake.sources.feeds import TRIP_TIMESTAMP_COLUMNS, LEG_DURATION_COLUMNS

LEG_TOLERANCE = "INTERVAL 1 MINUTE"


def _any_true_expr(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)}) IS TRUE"


def ticket_time_audit(tickets: DataFrame) -> DataFrame:
    """Count tickets with missing or inconsistent timestamps and leg durations, per plant and file date."""
    leg_bounds = dict(
        zip(LEG_DURATION_COLUMNS, pairwise(TRIP_TIMESTAMP_COLUMNS), strict=True)
    )

    def duration_expr(leg: str) -> str:
        return f"bigint(rint(double({leg}) * 100)) * INTERVAL 600 MILLISECONDS"

    failure_conditions = {
        "missing_clock": _any_true_expr(
            f"{ts_column} IS NULL" for ts_column in TRIP_TIMESTAMP_COLUMNS
        ),
        "missing_leg": _any_true_expr(f"{leg} IS NULL" for leg in LEG_DURATION_COLUMNS),
        "clock_disorder": _any_true_expr(
            f"{end} < {start}" for start, end in leg_bounds.values()
        ),
        "leg_mismatch": _any_true_expr(
            f"abs({end} - {start} - {duration_expr(leg)}) > {LEG_TOLERANCE}"
            for leg, (start, end) in leg_bounds.items()
        ),
    }
    return aggregate(
        with_columns(tickets, **failure_conditions),
        ["plant_code", "file_date"],
        tickets="count(*)",
        **{check_name: f"count_if({check_name})" for check_name in failure_conditions},
        clean_tickets=f"count_if(NOT {_any_true_expr(failure_conditions)})",
    )


def profile_late_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate bronze rows by feed, month and arrival delay in weeks, with the cumulative percentage arrived.

    A row that arrives in the first weekly file after its order date is 0 weeks late.
    """
    combined_df = union_all(
        project(
            filter_not_null(df, "order_date"),
            "order_date",
            "file_date",
            "delv_qty",
            entity=literal(table_name),
        )
        for table_name, df in tables.items()
    )
    weeks_late_expr = (
        "int(greatest(datediff(file_date, date(order_date)) - 1, 0) DIV 7)"
    )
    delay_counts_df = aggregate(
        combined_df,
        [
            "entity",
            f"{start_of_month('order_date')} AS periodo_mes",
            f"{weeks_late_expr} AS weeks_late",
        ],
        row_count="count(*)",
        delv_qty=total("delv_qty"),
    )
    # Each window partition holds only one row per week of delay.
    partition_clause = "PARTITION BY entity, periodo_mes"
    arrived_pct_expr = percent(
        f"sum(row_count) OVER ({partition_clause} ORDER BY weeks_late)",
        f"sum(row_count) OVER ({partition_clause})",
    )
    return with_columns(
        delay_counts_df,
        periodo_mes=month_label("periodo_mes"),
        arrived_pct=arrived_pct_expr,
    )


def profile_columns(
    tables: Mapping[str, DataFrame], columns_per_scan: int = 12
) -> DataFrame:
    """Compute the null count, space-padded string count and approximate distinct count of every column.

    Each column is read once. Scanning columns in batches keeps the generated code small enough for the JVM to compile.
    """

    def profile_expr(table_name: str, column_name: str, sql_type: str) -> str:
        column = quote_identifier(column_name)
        padded_count_expr = (
            f"count_if({column} LIKE ' %' OR {column} LIKE '% ')"
            if sql_type == "string"
            else "bigint(NULL)"
        )
        return (
            f"struct({literal(table_name)} AS table_name, {literal(column_name)} AS column_name, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count, {padded_count_expr} AS padded_count,"
            f" hll_sketch_estimate({hll_sketch(column)}) AS distinct_estimate)"
        )

    profile_dfs = []
    for table_name, df in tables.items():
        exprs = [profile_expr(table_name, *field) for field in df.dtypes]
        for start in range(0, len(exprs), columns_per_scan):
            profile_dfs.append(
                df.selectExpr(
                    f"inline(array({', '.join(exprs[start : start + columns_per_scan])}))"
                )
            )
    return union_all(profile_dfs)


def draw_audit_sample(
    tickets: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of ``sample_size`` ticket codes per plant and month, to check against waybills.

    ``weight`` is the sampling weight: the number of tickets that each sampled ticket represents.
    """
    valid_df = filter_not_null(tickets, "plant_code", "order_date", "tkt_code")
    population_df = project(
        valid_df, "plant_code", "tkt_code", month=start_of_month("order_date")
    )
    return project(
        stratified_sample(
            population_df, ["plant_code", "month"], "tkt_code", sample_size, seed
        ),
        "plant_code",
        periodo_mes=month_label("month"),
        tkt_code="tkt_code",
        stratum_tickets="stratum_size",
        weight=f"stratum_size / least(stratum_size, {sample_size})",
    )
