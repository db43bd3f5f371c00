"""Cycle metrics for truck trips, covering the outbound, wait, pour, exit and return legs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import minute_label
from mixlake.functions.numbers import percent, safe_divide, zero_unless_positive
from mixlake.functions.rules import bucket_by_upper_bound
from mixlake.operators.frames import with_columns, filter_not_null
from mixlake.plans.dispatches.products import DISPATCH_CYCLE
from mixlake.sources.feeds import LEG_DURATION_COLUMNS

ASSUMED_SPEED_KMH = 30
SHIFT_MINUTES = 480

# Published cycle categories, bucketed by duration in minutes.
CYCLE_CLASS = bucket_by_upper_bound(
    {"Rápido": 120, "Normal": 180, "Lento": 240}, "Muy Lento"
)


def with_cycle_components(tickets: DataFrame) -> DataFrame:
    """Fill null leg durations and delivered quantities with 0, then add total, productive, travel and idle time."""
    return with_columns(
        tickets.fillna(0, [*LEG_DURATION_COLUMNS, "delv_qty"]),
        tiempo_ciclo_total=" + ".join(LEG_DURATION_COLUMNS),
        tiempo_productivo="tiempo_vaciado",
        tiempo_transporte="tiempo_a_obra + tiempo_a_planta",
        tiempo_no_productivo="tiempo_espera + tiempo_salida",
    )


def cycle_efficiency_expr(pour_minutes: str, cycle_minutes: str) -> str:
    """Return SQL for the percentage of cycle time spent pouring, or 0 if the cycle time is not positive."""
    return zero_unless_positive(cycle_minutes, percent(pour_minutes, cycle_minutes, 2))


def productivity_expr(quantity: str, cycle_minutes: str) -> str:
    """Return SQL for cubic metres per cycle minute, or 0 if the cycle time is not positive."""
    return zero_unless_positive(cycle_minutes, safe_divide(quantity, cycle_minutes))


def estimated_km_expr(driving_minutes: str) -> str:
    """Return SQL for the kilometres driven at the assumed city speed."""
    return f"double({driving_minutes}) * {ASSUMED_SPEED_KMH / 60}"


def dispatch_cycle(tickets: DataFrame) -> DataFrame:
    """Build one classified trip per ticket with a non-null order, truck, plant and scheduled time."""
    trips = with_columns(
        with_cycle_components(
            filter_not_null(
                tickets, "start_time", "order_code", "truck_code", "plant_name"
            )
        ),
        despacho_id=f"concat_ws('_', string(order_code), truck_code, {minute_label('start_time')})",
        fecha_despacho="date(order_date)",
        eficiencia_ciclo=cycle_efficiency_expr("tiempo_vaciado", "tiempo_ciclo_total"),
        categoria_ciclo=CYCLE_CLASS.of("tiempo_ciclo_total"),
        distancia_estimada=estimated_km_expr("tiempo_transporte"),
        velocidad_promedio=zero_unless_positive(
            "tiempo_transporte", str(ASSUMED_SPEED_KMH)
        ),
        productividad=productivity_expr("delv_qty", "tiempo_ciclo_total"),
    )
    return DISPATCH_CYCLE.shape(trips)


def preview_trips(trips: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the main columns of a few arbitrary trips, to spot-check the table after a refresh."""
    columns = (
        "despacho_id",
        "plant_name",
        "categoria_ciclo",
        "tiempo_ciclo_total",
        "eficiencia_ciclo",
    )
    return trips.select(*columns, "productividad").limit(num_rows)
