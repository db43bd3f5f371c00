"""Monthly and quarterly demand aggregates per customer.

Monthly metrics are aggregated from the published daily table: averages weight every daily row equally,
and daily distinct counts are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import (
    WEEKDAY_NAME,
    month_label,
    month_ordinal,
    start_of_month,
    quarter_label,
)
from mixlake.functions.geo import LIMA, City
from mixlake.functions.labels import (
    count_distinct_days,
    count_distinct_labels,
    most_frequent,
)
from mixlake.functions.literals import literal
from mixlake.functions.numbers import (
    growth_percent,
    mean,
    percent,
    safe_divide,
    round_half_up,
    total,
    zero_unless_positive,
)
from mixlake.operators.frames import aggregate, with_columns, project, filter_not_null
from mixlake.operators.ranking import Ranking, with_positions
from mixlake.operators.skew import GroupSpec, GroupStep, with_group_columns
from mixlake.operators.windows import with_lookback_columns, with_running_sums
from mixlake.plans.orders import classes
from mixlake.plans.orders.products import DEMAND_MONTHLY, DEMAND_QUARTERLY, MONTH_KEYS

# Input columns required to compute trends and market ranks.
TREND_INPUTS = (*MONTH_KEYS, "ano_pedido", "total_pedidos_mes", "volumen_pedido_mes")
MARKET_INPUTS = (
    *MONTH_KEYS,
    "total_pedidos_mes",
    "volumen_pedido_mes",
    "eficiencia_entrega_mes_pct",
    "tasa_cumplimiento_completo_mes_pct",
    "frecuencia_actividad_mes_pct",
    "zona_predominante_mes",
)

_SUMS = {
    "total_pedidos_mes": "total_pedidos_dia",
    "volumen_pedido_mes": "volumen_pedido_dia",
    "volumen_entregado_mes": "volumen_entregado_dia",
    "pedidos_cumplidos_mes": "pedidos_cumplidos_completos",
    "pedidos_casi_completos_mes": "pedidos_casi_completos",
    "pedidos_con_faltante_mes": "pedidos_con_faltante",
    "pedidos_no_entregados_mes": "pedidos_no_entregados",
}

# Each average is rounded to the same number of decimal places as its daily column.
_MEANS = {
    "volumen_promedio_pedido_mes": ("volumen_promedio_pedido", 2),
    "volumen_promedio_entregado_mes": ("volumen_promedio_entregado", 2),
    "cumplimiento_promedio_mes": ("cumplimiento_promedio_dia", 2),
    "eficiencia_promedio_mes": ("eficiencia_ciclo_promedio_pct", 2),
    "tiempo_obra_promedio_mes": ("tiempo_obra_promedio", 1),
    "tiempo_espera_promedio_mes": ("tiempo_espera_promedio", 1),
    "tiempo_vaciado_promedio_mes": ("tiempo_vaciado_promedio", 1),
    "ciclo_total_promedio_mes": ("ciclo_total_promedio", 1),
    "area_promedio_cobertura_mes": ("area_cobertura_aproximada_km2", 2),
    "distancia_promedio_maxima_mes": ("distancia_maxima_entre_obras_km", 2),
    "latitud_centro_gravedad_mes": ("latitud_promedio_obras", 6),
    "longitud_centro_gravedad_mes": ("longitud_promedio_obras", 6),
}

_MODES = {
    "perfil_zona_predominante_mes": ("perfil_cliente_por_zona", classes.AREA_PROFILE),
    "perfil_distancia_predominante_mes": (
        "perfil_cliente_por_distancia",
        classes.DISTANCE_PROFILE,
    ),
    "patron_concentracion_predominante": (
        "patron_concentracion_geografica",
        classes.CONCENTRATION,
    ),
    "dispersion_predominante": ("categoria_dispersion_geografica", classes.DISPERSION),
    "tipo_alerta_predominante": ("alerta_operacional", classes.ALERT),
    "performance_predominante_mes": ("categoria_performance", classes.DAY_PERFORMANCE),
    "intensidad_predominante_mes": ("intensidad_dia", classes.DAY_INTENSITY),
    "categoria_volumen_predominante_mes": ("categoria_volumen_dia", classes.DAY_VOLUME),
    "dia_semana_mas_activo": ("dia_semana_nombre", WEEKDAY_NAME),
}

_VARIETY_AGGS = {
    "total_ordenes_mes": "sum(ordenes_unicas_dia)",
    "total_obras_mes": "sum(obras_dia)",
    "total_productos_mes": "sum(productos_diferentes_dia)",
    "total_proyectos_mes": "sum(proyectos_diferentes_dia)",
    "obras_promedio_por_dia_activo": round_half_up(
        safe_divide("sum(obras_dia)", count_distinct_days("fecha_pedido")), 2
    ),
    "diversidad_productos_predominante": most_frequent(
        "diversidad_productos", classes.PRODUCT_DIVERSITY.labels
    ),
}


def monthly_measures(days: DataFrame, city: City = LIMA) -> DataFrame:
    """Compute the monthly columns that depend only on each group's daily rows, in a single hash aggregate.

    ``city`` must match the one used to label the daily rows. If the daily distinct-count columns are
    missing, the monthly columns derived from them are omitted.
    """
    monthly_df = aggregate(
        days,
        ["cust_code", "no_cli", f"{start_of_month('fecha_pedido')} AS month"],
        **{name: f"sum({column})" for name, column in _SUMS.items()},
        **{
            name: mean(column, scale, per_unit=10**scale)
            for name, (column, scale) in _MEANS.items()
        },
        **{
            name: most_frequent(column, rules.labels)
            for name, (column, rules) in _MODES.items()
        },
        **(_VARIETY_AGGS if "obras_dia" in days.columns else {}),
        zona_predominante_mes=most_frequent("zona_geografica_obra", city.zone.labels),
        cuadrante_predominante_mes=most_frequent(
            "cuadrante_obra", city.quadrant.labels
        ),
        anillo_predominante_mes=most_frequent(
            "anillo_distancia_obra", city.ring.labels
        ),
        densidad_predominante_mes=most_frequent(
            "densidad_urbana_obra", city.density.labels
        ),
        zonas_diferentes_mes=count_distinct_labels(
            "zona_geografica_obra", city.zone.labels
        ),
        cuadrantes_diferentes_mes=count_distinct_labels(
            "cuadrante_obra", city.quadrant.labels
        ),
        anillos_diferentes_mes=count_distinct_labels(
            "anillo_distancia_obra", city.ring.labels
        ),
        densidades_diferentes_mes=count_distinct_labels(
            "densidad_urbana_obra", city.density.labels
        ),
        dias_activos_mes=count_distinct_days("fecha_pedido"),
        primera_fecha_actividad_mes="min(fecha_pedido)",
        ultima_fecha_actividad_mes="max(fecha_pedido)",
        area_maxima_cobertura_mes="max(area_cobertura_aproximada_km2)",
        distancia_maxima_obras_mes="max(distancia_maxima_entre_obras_km)",
        dias_con_alertas_mes=f"count_if(alerta_operacional != {literal(classes.ALERT.otherwise)})",
    )
    delivered_pct = percent("volumen_entregado_mes", "volumen_pedido_mes", 2)
    metrics_df = with_columns(
        monthly_df,
        periodo_mes=month_label("month"),
        ano_pedido="year(month)",
        mes_numero="month(month)",
        trimestre_numero="quarter(month)",
        periodo_trimestre=quarter_label("month"),
        pedidos_promedio_por_dia_activo=round_half_up(
            safe_divide("total_pedidos_mes", "dias_activos_mes"), 2
        ),
        volumen_promedio_por_dia_activo=round_half_up(
            safe_divide("volumen_pedido_mes", "dias_activos_mes"), 2
        ),
        porcentaje_dias_con_alertas=percent(
            "dias_con_alertas_mes", "dias_activos_mes", 2
        ),
        frecuencia_actividad_mes_pct=percent(
            "dias_activos_mes", "if(month(month) = 2, 28, day(last_day(month)))", 2
        ),
        eficiencia_entrega_mes_pct=zero_unless_positive(
            "volumen_pedido_mes", delivered_pct
        ),
        tasa_cumplimiento_completo_mes_pct=percent(
            "pedidos_cumplidos_mes", "total_pedidos_mes", 2
        ),
    )
    health_expr = classes.HEALTH.of(
        delivered="eficiencia_entrega_mes_pct",
        served="tasa_cumplimiento_completo_mes_pct",
        alerts="porcentaje_dias_con_alertas",
    )
    return DEMAND_MONTHLY.shape_part(
        with_columns(metrics_df, salud_cliente=health_expr)
    )


def _moving_average_expr(column: str, over_clause: str) -> str:
    return round_half_up(
        safe_divide(f"sum({column}) {over_clause}", f"count(*) {over_clause}"), 2
    )


def _build_trend_exprs(history: str) -> dict[str, str]:
    three_row_window = f"OVER ({history} ROWS 2 PRECEDING)"

    def growth_expr(column: str, offset: int) -> str:
        return growth_percent(column, f"lag({column}, {offset}) OVER ({history})")

    return {
        "crecimiento_pedidos_mes_pct": growth_expr("total_pedidos_mes", 1),
        "crecimiento_volumen_mes_pct": growth_expr("volumen_pedido_mes", 1),
        "crecimiento_pedidos_ano_pct": growth_expr("total_pedidos_mes", 12),
        "crecimiento_volumen_ano_pct": growth_expr("volumen_pedido_mes", 12),
        "promedio_movil_3m_pedidos": _moving_average_expr(
            "total_pedidos_mes", three_row_window
        ),
        "promedio_movil_3m_volumen": _moving_average_expr(
            "volumen_pedido_mes", three_row_window
        ),
    }


def _compute_trends(months: DataFrame, customers: GroupSpec) -> DataFrame:
    order_by = ["periodo_mes", "no_cli"]
    trends_df = with_running_sums(
        with_lookback_columns(months, customers, order_by, 12, _build_trend_exprs),
        customers.split_by("ano_pedido"),
        order_by,
        pedidos_acumulados_ano="total_pedidos_mes",
        volumen_acumulado_ano="volumen_pedido_mes",
    )
    return with_columns(
        trends_df,
        clasificacion_crecimiento=classes.GROWTH.of("crecimiento_volumen_ano_pct"),
    )


def _compute_market_ranks(months: DataFrame, market: GroupSpec) -> DataFrame:
    zone_groups = market.split_by("zona_predominante_mes")
    rankings = {
        "ranking_pedidos_general_mes": Ranking(
            "total_pedidos_mes", market, total="market_orders"
        ),
        "ranking_volumen_general_mes": Ranking(
            "volumen_pedido_mes", market, total="market_volume"
        ),
        "ranking_eficiencia_general_mes": Ranking("eficiencia_entrega_mes_pct", market),
        "ranking_cumplimiento_general_mes": Ranking(
            "tasa_cumplimiento_completo_mes_pct", market
        ),
        "ranking_volumen_zona_predominante_mes": Ranking(
            "volumen_pedido_mes", zone_groups, total="zone_volume"
        ),
    }
    return with_columns(
        with_positions(months, rankings, list(MONTH_KEYS)),
        participacion_pedidos_mercado_pct=percent(
            "total_pedidos_mes", "market_orders", 3
        ),
        participacion_volumen_mercado_pct=percent(
            "volumen_pedido_mes", "market_volume", 3
        ),
        participacion_volumen_zona_predominante_pct=percent(
            "volumen_pedido_mes", "zone_volume", 2
        ),
        segmentacion_estrategica=classes.STRATEGIC_SEGMENT.of(
            position="ranking_volumen_general_mes",
            activity="frecuencia_actividad_mes_pct",
        ),
    )


_TRENDS_STEP = GroupStep(["cust_code"], TREND_INPUTS, _compute_trends)
_MARKET_STEP = GroupStep(["periodo_mes"], MARKET_INPUTS, _compute_market_ranks)


def with_trends(months: DataFrame) -> DataFrame:
    """Add growth rates, moving averages and year-to-date totals.

    The windows are row-based per customer, as in the published table, so a month without orders or an
    alternate name spelling shifts the results. ``compute_calendar_trends`` compares calendar months instead.
    """
    return DEMAND_MONTHLY.shape_part(with_group_columns(months, _TRENDS_STEP))


def with_market_ranks(months: DataFrame) -> DataFrame:
    """Add each row's positions and shares among all customers of the month, and its strategic segment.

    The months are stored on the way, so pass only ``MARKET_INPUTS`` and the columns that you want to keep.
    """
    return DEMAND_MONTHLY.shape_part(with_group_columns(months, _MARKET_STEP))


def build_demand_from_measures(months: DataFrame) -> DataFrame:
    """Build the full monthly table from the ``monthly_measures`` output for all months."""
    return DEMAND_MONTHLY.shape_part(
        with_group_columns(months, _TRENDS_STEP, _MARKET_STEP)
    )


def demand_monthly(days: DataFrame, city: City = LIMA) -> DataFrame:
    """Build the full monthly table from the daily table."""
    return build_demand_from_measures(monthly_measures(days, city))


def demand_quarterly(months: DataFrame, city: City = LIMA) -> DataFrame:
    """Aggregate monthly rows by customer and quarter. The input must include the market ranking columns."""
    quarterly_df = aggregate(
        months,
        ["cust_code", "no_cli", "ano_pedido", "trimestre_numero", "periodo_trimestre"],
        meses_activos_trimestre="count(*)",
        total_pedidos_trimestre="sum(total_pedidos_mes)",
        volumen_pedido_trimestre="sum(volumen_pedido_mes)",
        volumen_entregado_trimestre="sum(volumen_entregado_mes)",
        eficiencia_promedio_trimestre=mean("eficiencia_entrega_mes_pct"),
        cumplimiento_promedio_trimestre=mean("tasa_cumplimiento_completo_mes_pct"),
        zona_predominante_trimestre=most_frequent(
            "zona_predominante_mes", city.zone.labels
        ),
        segmentacion_predominante_trimestre=most_frequent(
            "segmentacion_estrategica", classes.STRATEGIC_SEGMENT.labels
        ),
        salud_predominante_trimestre=most_frequent(
            "salud_cliente", classes.HEALTH.labels
        ),
    )
    return DEMAND_QUARTERLY.shape(quarterly_df)


def aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate order ``volume`` and ``active_days`` by customer code and ``month``, ignoring name spelling."""
    return aggregate(
        filter_not_null(orders, "cust_code", "order_date"),
        ["cust_code", f"{start_of_month('order_date')} AS month"],
        volume=total("order_qty"),
        active_days=count_distinct_days("order_date"),
    )


def compute_calendar_trends(orders: DataFrame) -> DataFrame:
    """Compute growth and activity by calendar month.

    Growth is null when the comparison month is missing, and February has 29 days in leap years.
    """

    def month_range_window(start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"OVER (PARTITION BY cust_code ORDER BY number {frame})"

    return project(
        with_columns(aggregate_customer_months(orders), number=month_ordinal("month")),
        "cust_code",
        periodo_mes=month_label("month"),
        volumen_pedido_mes="volume",
        crecimiento_volumen_mes_pct=growth_percent(
            "volume", f"max(volume) {month_range_window(1, 1)}"
        ),
        crecimiento_volumen_ano_pct=growth_percent(
            "volume", f"max(volume) {month_range_window(12, 12)}"
        ),
        promedio_movil_3m_volumen=_moving_average_expr(
            "volume", month_range_window(2, 0)
        ),
        frecuencia_actividad_mes_pct=percent("active_days", "day(last_day(month))", 2),
    )
