"""Daily plant performance metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from mixlake.functions.clock import in_last_days, start_of_day, start_of_month
from mixlake.functions.numbers import (
    mean,
    percent,
    percent_matching,
    safe_divide,
    round_half_up,
    total,
)
from mixlake.functions.rules import bucket_by_lower_bound, bucket_by_upper_bound
from mixlake.operators.frames import aggregate, with_columns, project, filter_not_null
from mixlake.operators.summaries import summarize
from mixlake.plans.dispatches.otif import GRACE_MINUTES, ticket_otif_expr
from mixlake.plans.dispatches.products import (
    LOAD_DEVIATION_COLUMN,
    PLANT_DAILY,
    PLANT_DAYS,
    PLANT_OTIF_DAILY,
)
from mixlake.plans.dispatches.trips import (
    SHIFT_MINUTES,
    cycle_efficiency_expr,
    estimated_km_expr,
    productivity_expr,
    with_cycle_components,
)

PLANT_KEYS = ("plant_code", "plant_name", "plant_latitud", "plant_longitud")
RECENT_DAYS = 7

# Published daily plant classes, based on mean cycle time in minutes and on ticket count.
EFFICIENCY_CLASS = bucket_by_upper_bound(
    {"Planta Eficiente": 150, "Planta Normal": 200}, "Planta a Mejorar"
)
VOLUME_CLASS = bucket_by_lower_bound(
    {"Alto Volumen": 100, "Volumen Medio": 50}, "Bajo Volumen"
)

# Published cycle time buckets. The bounds are whole minutes, so a value such as 120.5 matches no bucket.
SPEED_BANDS = {
    "porcentaje_despachos_rapidos": "<= 120",
    "porcentaje_despachos_normales": "BETWEEN 121 AND 180",
    "porcentaje_despachos_lentos": "BETWEEN 181 AND 240",
    "porcentaje_despachos_muy_lentos": "> 240",
}

_CYCLE_COMPONENTS = (
    "a_obra",
    "espera",
    "vaciado",
    "salida",
    "a_planta",
    "ciclo_total",
    "transporte",
    "no_productivo",
    "productivo",
)


def plant_daily(tickets: DataFrame) -> DataFrame:
    """Compute volume, cycle times and speed distribution per plant and day. Null leg times and loads count as 0."""
    return with_overall_load_deviation(plant_days(tickets), load_totals(tickets))


def plant_days(tickets: DataFrame) -> DataFrame:
    """Compute the ``plant_daily`` columns that depend only on tickets for the same plant and day."""
    trips = with_cycle_components(
        filter_not_null(tickets, "plant_code", "plant_name", "order_date", "start_time")
    )
    daily_metrics = summarize(
        with_columns(
            trips, fecha_analisis="date(order_date)", start_hour="hour(start_time)"
        ),
        [*PLANT_KEYS, "fecha_analisis"],
        measures={
            "total_despachos": "count(*)",
            "volumen_total_entregado": "sum(delv_qty)",
            "volumen_promedio_por_despacho": mean("delv_qty"),
            "volumen_minimo": "min(delv_qty)",
            "volumen_maximo": "max(delv_qty)",
            "volumen_desviacion_estandar": "stddev_samp(delv_qty)",
            "hora_promedio_inicio": mean("start_hour", 1, per_unit=1),
            "hora_inicio_mas_temprana": "min(start_hour)",
            "hora_inicio_mas_tardia": "max(start_hour)",
            "fecha_primer_registro": "min(file_date)",
            "fecha_ultimo_registro": "max(file_date)",
            "tiempo_minimo_ciclo": "min(tiempo_ciclo_total)",
            "tiempo_maximo_ciclo": "max(tiempo_ciclo_total)",
            **{
                f"tiempo_promedio_{component}": mean(f"tiempo_{component}")
                for component in _CYCLE_COMPONENTS
            },
            **{
                name: percent_matching(f"tiempo_ciclo_total {condition}", 2)
                for name, condition in SPEED_BANDS.items()
            },
        },
        distinct={
            "total_ordenes_unicas": "order_code",
            "total_camiones_utilizados": "truck_code",
            "total_clientes_atendidos": "cust_code",
            "total_obras_atendidas": "co_obr",
            "dias_con_actividad": "file_date",
        },
    )
    enriched = with_columns(
        daily_metrics.fillna(0, ["plant_latitud", "plant_longitud"]),
        periodo_mes=start_of_day(start_of_month("fecha_analisis")),
        ano="year(fecha_analisis)",
        mes="month(fecha_analisis)",
        dia_semana_mas_frecuente="dayofweek(fecha_analisis)",
        distancia_promedio_estimada=estimated_km_expr("tiempo_promedio_transporte"),
        eficiencia_promedio_ciclo=cycle_efficiency_expr(
            "tiempo_promedio_vaciado", "tiempo_promedio_ciclo_total"
        ),
        productividad_promedio=round_half_up(
            productivity_expr(
                "volumen_promedio_por_despacho", "tiempo_promedio_ciclo_total"
            ),
            4,
        ),
        clasificacion_eficiencia=EFFICIENCY_CLASS.of("tiempo_promedio_ciclo_total"),
        clasificacion_volumen=VOLUME_CLASS.of("total_despachos"),
    )
    return PLANT_DAYS.shape(enriched)


def load_totals(tickets: DataFrame) -> DataFrame:
    """Return the ticket count and total delivered volume per file date."""
    return aggregate(
        tickets, ["file_date"], tickets="count(*)", delv_qty=total("delv_qty")
    )


def with_overall_load_deviation(
    daily_metrics: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add the difference between each ``plant_days`` row's mean load and the overall mean from ``load_totals``."""
    overall_mean_load = aggregate(
        totals, [], load=f"{safe_divide('100 * sum(delv_qty)', 'sum(tickets)')} / 100"
    ).scalar()
    return PLANT_DAILY.shape(
        daily_metrics.withColumn(
            LOAD_DEVIATION_COLUMN,
            col("volumen_promedio_por_despacho") - overall_mean_load,
        )
    )


def plant_otif_daily(
    tickets: DataFrame, grace_minutes: int = GRACE_MINUTES
) -> DataFrame:
    """Aggregate ticket-level OTIF metrics per plant, day and file date. Null measures are ignored, not counted as 0.

    Cycle time follows the definition used for fleet planning, which excludes the time spent leaving the site.
    """
    mean_cycle_time = mean(
        "tiempo_a_obra + tiempo_espera + tiempo_vaciado + tiempo_a_planta"
    )
    daily_metrics = summarize(
        with_columns(
            filter_not_null(tickets, "plant_code"),
            fecha_analisis="date(order_date)",
            is_otif=ticket_otif_expr(grace_minutes),
        ),
        [*PLANT_KEYS, "fecha_analisis", "file_date"],
        measures={
            "total_despachos": "count(*)",
            "volumen_total": "sum(delv_qty)",
            "volumen_promedio": mean("delv_qty"),
            "tiempo_ciclo_promedio": mean_cycle_time,
            "tiempo_a_obra_promedio": mean("tiempo_a_obra"),
            "tiempo_espera_promedio": mean("tiempo_espera"),
            "tiempo_vaciado_promedio": mean("tiempo_vaciado"),
            "tiempo_regreso_promedio": mean("tiempo_a_planta"),
            "utilizacion_camiones": percent(mean_cycle_time, str(SHIFT_MINUTES)),
            "despachos_otif": "count_if(is_otif)",
            "tasa_otif": percent_matching("is_otif"),
        },
        distinct={
            "total_ordenes": "order_code",
            "total_clientes": "cust_code",
            "productos_despachados": "prod_code",
        },
    )
    return PLANT_OTIF_DAILY.shape(daily_metrics)


def get_recent_plant_days(
    daily_otif: DataFrame,
    as_of: date,
    lookback_days: int = RECENT_DAYS,
    max_rows: int = 20,
) -> DataFrame:
    """Return the top ``plant_otif_daily`` rows by date, then ticket count, since ``lookback_days`` before ``as_of``."""
    recent_rows = daily_otif.filter(
        in_last_days("fecha_analisis", lookback_days, as_of)
    )
    top_rows = recent_rows.orderBy(
        desc("fecha_analisis"), desc("total_despachos"), *PLANT_KEYS, "file_date"
    ).limit(max_rows)
    return project(
        top_rows,
        "plant_name",
        "fecha_analisis",
        "total_despachos",
        "total_ordenes",
        "volumen_total",
        tasa_otif_pct=round_half_up("tasa_otif", 2),
        tiempo_ciclo_min=round_half_up("tiempo_ciclo_promedio", 1),
    )
