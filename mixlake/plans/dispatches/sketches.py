"""Approximate distinct counts and percentiles over tickets, using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mixlake.functions.clock import month_label, start_of_month
from mixlake.functions.literals import literal
from mixlake.functions.sketches import hll_sketch
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    alias_expressions,
    project,
    filter_not_null,
)
from mixlake.sources.feeds import LEG_DURATION_COLUMNS

_SKETCH_COLUMNS = {
    "customers": "cust_code",
    "sites": "co_obr",
    "distinct_orders": "order_code",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _aggregate_by_plant_month(tickets: DataFrame, /, **measures: str) -> DataFrame:
    valid_tickets = filter_not_null(tickets, "plant_code", "order_date")
    monthly = aggregate(
        valid_tickets,
        ["plant_code", f"{start_of_month('order_date')} AS periodo_mes"],
        **measures,
    )
    return with_columns(monthly, periodo_mes=month_label("periodo_mes"))


def build_reach_sketches(tickets: DataFrame) -> DataFrame:
    """Return the ticket count and HLL sketches of customers, sites and orders per plant and month."""
    sketch_exprs = {
        name: hll_sketch(column) for name, column in _SKETCH_COLUMNS.items()
    }
    return _aggregate_by_plant_month(tickets, tickets="count(*)", **sketch_exprs)


def estimate_plant_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts over a cube of plant and month. Rolled-up dimensions are null in total rows.

    Only the sketches are read. A customer that appears in several plants or months counts once in each total.
    """
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in _SKETCH_COLUMNS
    }
    return sketches.cube("plant_code", "periodo_mes").agg(
        *map(expr, alias_expressions({"tickets": "sum(tickets)", **estimates}))
    )


def estimate_leg_percentiles(tickets: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each leg per plant and month.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles_expr = f"array({', '.join(map(str, _QUANTILES.values()))})"
    leg_structs = (
        f"struct({literal(leg)} AS leg, count({leg}) AS value_count,"
        f" percentile_approx(double({leg}), {quantiles_expr}, {accuracy}) AS found)"
        for leg in LEG_DURATION_COLUMNS
    )
    monthly = _aggregate_by_plant_month(
        tickets, legs=f"array({', '.join(leg_structs)})"
    )
    legs = monthly.selectExpr("plant_code", "periodo_mes", "inline(legs)").filter(
        "value_count > 0"
    )
    percentiles = {
        name: f"CAST(found[{index}] AS DECIMAL(12, 2))"
        for index, name in enumerate(_QUANTILES)
    }
    return project(
        legs, "plant_code", "periodo_mes", "leg", "value_count", **percentiles
    )
