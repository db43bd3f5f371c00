"""Customer profiles that combine the customer, order and dispatch domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from mixlake.functions.clock import month_label, start_of_month
from mixlake.functions.literals import literal
from mixlake.functions.numbers import remove_float_noise, percent, round_half_up, total
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    alias_expressions,
    project,
    filter_not_null,
)
from mixlake.operators.joins import lookup_join
from mixlake.operators.ranking import top_n_per_group
from mixlake.plans.customers.products import CUSTOMER_PROFILE

# Published customer classes. Punctuality defaults to 0 for customers with no deliveries in the last year.
CUSTOMER_CLASS = CaseRules(
    {
        "VIP": "{tier} = 'PREMIUM' AND {punctuality} >= 90 AND {volume} >= 1000",
        "PREMIUM": "{tier} = 'PREMIUM' AND {punctuality} >= 75",
        "CORPORATIVO_A": "{tier} = 'CORPORATIVO' AND {punctuality} >= 80",
        "CORPORATIVO_B": "{tier} = 'CORPORATIVO'",
        "FRECUENTE": "{activity} >= 80 AND {volume} >= 300",
        "RIESGO": "{punctuality} < 50 OR {alerts} > 50",
        "OCASIONAL": "{volume} < 50",
    },
    "REGULAR",
)
CUSTOMER_STATUS = CaseRules(
    {"ACTIVO": "{active} AND {volume} > 0", "INACTIVO": "{active} AND {volume} = 0"},
    "SUSPENDIDO",
)

# Class sort order requested by the sales team.
CLASS_PRIORITY = (
    "VIP",
    "PREMIUM",
    "CORPORATIVO_A",
    "FRECUENTE",
    "CORPORATIVO_B",
    "REGULAR",
    "OCASIONAL",
    "RIESGO",
)

_SCORE_WEIGHTS = {
    "tasa_puntualidad_pct": 0.5,
    "eficiencia_entrega_mes_pct": 0.3,
    "tasa_cumplimiento_completo_mes_pct": 0.2,
}
_DEMAND_METRICS = (
    "volumen_pedido_mes",
    "eficiencia_entrega_mes_pct",
    "tasa_cumplimiento_completo_mes_pct",
    "frecuencia_actividad_mes_pct",
    "porcentaje_dias_con_alertas",
)


def customer_profile(
    segments: DataFrame, monthly_demand: DataFrame, punctuality: DataFrame
) -> DataFrame:
    """Score and classify each customer row by punctuality and its latest month of demand, regardless of age.

    A customer appears once per matching row in ``punctuality``; the published table has one per serving plant.
    """
    latest_month = top_n_per_group(
        filter_not_null(monthly_demand, "cust_code"),
        ["cust_code"],
        "periodo_mes DESC, no_cli",
    )
    demand = latest_month.select(
        "cust_code", "ano_pedido", "zona_predominante_mes", *_DEMAND_METRICS
    )
    service = filter_not_null(punctuality, "cust_code").select(
        "cust_code", "tasa_puntualidad_pct"
    )
    enriched = lookup_join(
        segments, demand.join(service, "cust_code", "full"), ["cust_code"]
    )
    score_expr = " + ".join(
        f"{weight} * {column}" for column, weight in _SCORE_WEIGHTS.items()
    )
    profile = with_columns(
        enriched.fillna(0, [*_DEMAND_METRICS, "tasa_puntualidad_pct"]),
        zona_principal="coalesce(zona_predominante_mes, 'Sin Zona')",
        score_operacional=round_half_up(remove_float_noise(score_expr, 1), 1),
        clasificacion_cliente=CUSTOMER_CLASS.of(
            tier="corporative_segmentation",
            punctuality="tasa_puntualidad_pct",
            volume="volumen_pedido_mes",
            activity="frecuencia_actividad_mes_pct",
            alerts="porcentaje_dias_con_alertas",
        ),
        ultimo_periodo_activo="coalesce(string(ano_pedido), 'Sin Actividad')",
        estado_cliente=CUSTOMER_STATUS.of(
            active="active_flg", volume="volumen_pedido_mes"
        ),
    )
    return CUSTOMER_PROFILE.shape(profile)


def sort_by_class_priority(profile: DataFrame) -> DataFrame:
    """Sort profiles by class priority, then by descending score and volume."""
    class_rank = expr(
        f"array_position(array({', '.join(map(literal, CLASS_PRIORITY))}), clasificacion_cliente)"
    )
    return profile.orderBy(
        class_rank, desc("score_operacional"), desc("volumen_pedido_mes"), "cust_code"
    )


def service_by_segment(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate OTIF ``orders`` into a cube over main segment, plant and month.

    ``total_level`` is the grouping ID: it adds 4, 2 and 1 when segment, plant and month, respectively, are
    rolled up. A customer with multiple rows uses the segment with the highest sales priority. Orders are
    pre-aggregated before the customer join and again before the cube to avoid skew from large customers.
    """
    sum_exprs = {
        name: f"sum({name})"
        for name in ("total_ordenes", "ordenes_puntuales", "ordenes_perfectas")
    }
    customer_totals = aggregate(
        orders,
        ["cust_code", "plant_name", f"{start_of_month('order_date')} AS month"],
        total_ordenes="count(*)",
        ordenes_puntuales="count_if(is_on_time)",
        ordenes_perfectas="count_if(is_otif)",
        volume="sum(delv_qty)",
    )
    primary_segments = top_n_per_group(
        filter_not_null(segments, "cust_code"),
        ["cust_code"],
        "prioridad_comercial, segmento_principal",
    )
    segment_totals = aggregate(
        lookup_join(
            customer_totals,
            project(primary_segments, "cust_code", segment="segmento_principal"),
            ["cust_code"],
        ),
        [
            "coalesce(segment, 'Sin Cliente') AS segmento_principal",
            "plant_name",
            "month",
        ],
        **sum_exprs,
        volume="sum(volume)",
    )
    measures = {
        "total_level": "int(grouping_id())",
        **sum_exprs,
        "tasa_otif_pct": percent(
            sum_exprs["ordenes_perfectas"], sum_exprs["total_ordenes"], 2
        ),
        "volumen_entregado": total("volume"),
    }
    keys = ("segmento_principal", "plant_name", "periodo_mes")
    subtotals = (
        with_columns(segment_totals, periodo_mes=month_label("month"))
        .cube(*keys)
        .agg(*map(expr, alias_expressions(measures)))
    )
    return subtotals.select("total_level", *keys, *list(measures)[1:])
