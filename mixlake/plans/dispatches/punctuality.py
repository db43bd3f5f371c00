"""Delivery service metrics per customer over the trailing year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from mixlake.functions.clock import in_last_days
from mixlake.functions.numbers import (
    remove_float_noise,
    mean,
    percent,
    percent_matching,
    safe_divide,
    round_half_up,
)
from mixlake.functions.rules import bucket_by_lower_bound
from mixlake.operators.frames import aggregate, with_columns
from mixlake.operators.joins import lookup_join
from mixlake.plans.dispatches.products import CUSTOMER_PUNCTUALITY

YEAR_DAYS = 365
RECENT_DAYS = 30

# Published service classes, based on the unrounded OTIF percentage.
SERVICE_CLASS = bucket_by_lower_bound(
    {"EXCELENTE": 95, "BUENO": 85, "REGULAR": 70}, "NECESITA_MEJORA"
)

# min() over this key selects the plant with the most orders. Ties are broken by name ascending, nulls first.
_PLANT_SORT_KEY = "struct(-total_ordenes, plant_name)"


def customer_punctuality(
    orders: DataFrame, as_of: date, per_plant: bool = True
) -> DataFrame:
    """Compute on-time, in-full and OTIF rates from the OTIF rows in the year before ``as_of``.

    The published table has one row per customer and serving plant, although it omits the plant
    column. Pass ``per_plant=False`` for one row per customer.
    """
    trailing_year_orders = orders.filter(in_last_days("order_date", YEAR_DAYS, as_of))
    span_days = "(datediff(max(order_date), min(order_date)) + 1)"
    service_metrics = aggregate(
        trailing_year_orders,
        ["cust_code", "plant_name"] if per_plant else ["cust_code"],
        obras_atendidas="count(DISTINCT de_obr)",
        plantas_utilizadas=(
            "if(plant_name IS NULL, 0, 1)"
            if per_plant
            else "count(DISTINCT plant_name)"
        ),
        total_ordenes="count(*)",
        total_despachos="sum(total_despachos)",
        volumen_ordenado_total="sum(order_qty)",
        volumen_entregado_total="sum(delv_qty)",
        ordenes_puntuales="count_if(is_on_time)",
        tasa_puntualidad_pct=percent_matching("is_on_time", 2),
        delay_promedio_minutos=mean("delivery_delay_minutes", 1, per_unit=60),
        delay_desviacion_std=round_half_up(
            remove_float_noise("stddev_samp(delivery_delay_minutes)", 3), 1
        ),
        ordenes_completas="count_if(is_in_full)",
        tasa_completitud_pct=percent_matching("is_in_full", 2),
        fill_rate_promedio_pct=mean("qty_fill_rate", 2),
        ordenes_perfectas="count_if(is_otif)",
        tasa_otif_pct=percent_matching("is_otif", 2),
        ordenes_perfect="count_if(otif_category = 'Perfect')",
        ordenes_late="count_if(otif_category = 'Late')",
        ordenes_short="count_if(otif_category = 'Short')",
        ordenes_late_short="count_if(otif_category = 'Late&Short')",
        categoria_cliente=SERVICE_CLASS.of(percent_matching("is_otif")),
        primera_orden="min(order_date)",
        ultima_orden="max(order_date)",
        dias_como_cliente=span_days,
        ordenes_por_dia=round_half_up(safe_divide("count(*)", span_days), 2),
        otif_ultimos_30_dias=percent_matching(
            f"is_otif AND {in_last_days('order_date', RECENT_DAYS, as_of)}", 2
        ),
    )
    if per_plant:
        main_plant_expr = (
            f"(min({_PLANT_SORT_KEY}) OVER (PARTITION BY cust_code)).plant_name"
        )
        return CUSTOMER_PUNCTUALITY.shape(
            with_columns(service_metrics, planta_principal=main_plant_expr)
        )
    main_plants = compute_overall_service(orders, as_of).select(
        "cust_code", "planta_principal"
    )
    return CUSTOMER_PUNCTUALITY.shape(
        lookup_join(service_metrics, main_plants, ["cust_code"])
    )


def compute_overall_service(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute service metrics per customer. The 30-day OTIF rate uses only recent orders as its denominator."""
    is_recent = in_last_days("order_date", RECENT_DAYS, as_of)
    by_plant = aggregate(
        orders.filter(in_last_days("order_date", YEAR_DAYS, as_of)),
        ["cust_code", "plant_name"],
        total_ordenes="count(*)",
        punctual="count_if(is_on_time)",
        perfect="count_if(is_otif)",
        recent=f"count_if({is_recent})",
        recent_perfect=f"count_if(is_otif AND {is_recent})",
    )
    return aggregate(
        by_plant,
        ["cust_code"],
        total_ordenes="sum(total_ordenes)",
        plantas_utilizadas="count(plant_name)",
        planta_principal=f"min({_PLANT_SORT_KEY}).plant_name",
        tasa_puntualidad_pct=percent("sum(punctual)", "sum(total_ordenes)", 2),
        tasa_otif_pct=percent("sum(perfect)", "sum(total_ordenes)", 2),
        categoria_cliente=SERVICE_CLASS.of(
            percent("sum(perfect)", "sum(total_ordenes)")
        ),
        ordenes_30_dias="sum(recent)",
        tasa_otif_30_dias_pct=percent("sum(recent_perfect)", "sum(recent)", 2),
    )
