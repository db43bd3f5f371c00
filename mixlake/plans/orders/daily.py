"""Aggregate orders by customer, day, location and file date.

The file date is part of the grouping key, so late-arriving orders produce separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import WEEKDAY_NAME, start_of_day, start_of_month
from mixlake.functions.geo import LIMA, City, bbox_area_and_diagonal
from mixlake.functions.numbers import (
    remove_float_noise,
    mean,
    percent,
    round_half_up,
    zero_unless_positive,
)
from mixlake.operators.frames import aggregate, with_columns, filter_not_null
from mixlake.operators.ranking import Ranking, with_positions
from mixlake.operators.skew import (
    GroupSpec,
    GroupStep,
    split_by_subgroup_skew,
    with_group_columns,
)
from mixlake.operators.summaries import (
    ValueList,
    summarize_single_pass,
    summarize_small_groups,
)
from mixlake.operators.windows import with_group_totals, with_running_sums
from mixlake.plans.dispatches.trips import cycle_efficiency_expr
from mixlake.plans.orders import classes
from mixlake.plans.orders.products import (
    DAY_KEYS,
    DAY_LOCATION_COLUMNS,
    DAY_ZONE_METRIC_COLUMNS,
    ORDERS_DAILY,
)
from mixlake.session import materialize

# Maps each trip leg's daily mean column to its source column in the order system.
_LEG_MEANS = {
    "tiempo_obra_promedio": "promedio_tiempo_a_obra",
    "tiempo_espera_promedio": "promedio_tiempo_espera",
    "tiempo_vaciado_promedio": "promedio_tiempo_vaciado",
    "tiempo_salida_promedio": "promedio_tiempo_salida",
    "tiempo_retorno_promedio": "promedio_tiempo_a_planta",
}

_DISTINCT_COUNTS = {
    "ordenes_unicas_dia": "order_code",
    "obras_dia": "co_obr",
    "productos_diferentes_dia": "prod_code",
    "proyectos_diferentes_dia": "proj_code",
}

_VALUE_LISTS = {
    "muestra_productos_utilizados": ValueList("short_prod_descr", max_length=200),
    "tamanos_carga_utilizados": ValueList("tamano_de_carga"),
    "elementos_utilizados": ValueList("elemento"),
    "muestra_proyectos_atendidos": ValueList("proj_code", max_length=100),
}

_BOUNDING_BOX_AGGS = {
    "latitud_min_obras": "min(obra_latitud)",
    "latitud_max_obras": "max(obra_latitud)",
    "longitud_min_obras": "min(obra_longitud)",
    "longitud_max_obras": "max(obra_longitud)",
}
_AREA, _DIAGONAL = bbox_area_and_diagonal(*_BOUNDING_BOX_AGGS.values())

# Order line columns required by the daily aggregation.
_LINE_COLUMNS = sorted(
    {*DAY_KEYS, "order_qty", "delv_qty", "frecuencia", "obra_latitud", "obra_longitud"}
    | {
        *_LEG_MEANS.values(),
        *_DISTINCT_COUNTS.values(),
        *(spec.column for spec in _VALUE_LISTS.values()),
    }
)

_CUSTOMER_DAY_KEYS = ("cust_code", "fecha_pedido")
_ZONE_MONTH_KEYS = ("mes_pedido", "zona_geografica_obra")
_CUSTOMER_ZONE_MONTH_KEYS = ("cust_code", *_ZONE_MONTH_KEYS)
_ZONE_DAY_KEYS = ("fecha_pedido", "zona_geografica_obra")
_DATE_SORT_KEYS = ("fecha_pedido", *DAY_KEYS)
_ZONE_METRIC_INPUTS = (
    *DAY_KEYS,
    "mes_pedido",
    "total_pedidos_dia",
    "volumen_pedido_dia",
)


def _delivered_at_least_expr(min_fraction: float) -> str:
    """Build a predicate for lines with at least ``min_fraction`` delivered. A non-positive ``order_qty`` counts as undelivered."""
    return f"(order_qty > 0 AND delv_qty >= {min_fraction} * order_qty)"


# Columns with English names are unrounded intermediates. They drive the classifications and are not published.
_MEASURES = {
    "total_pedidos_dia": "count(*)",
    "volumen_pedido_dia": "sum(order_qty)",
    "volumen_entregado_dia": "sum(delv_qty)",
    "pedidos_cumplidos_completos": f"count_if({_delivered_at_least_expr(1)})",
    "pedidos_casi_completos": f"count_if({_delivered_at_least_expr(0.95)})",
    "pedidos_con_faltante": f"count_if(NOT {_delivered_at_least_expr(0.8)})",
    "pedidos_no_entregados": "count_if(delv_qty = 0)",
    "fulfilment": remove_float_noise(
        f"avg({zero_unless_positive('order_qty', percent('delv_qty', 'order_qty'))})", 3
    ),
    **{name: mean(leg, 1) for name, leg in _LEG_MEANS.items()},
    "pour": mean("promedio_tiempo_vaciado"),
    "cycle": mean(" + ".join(_LEG_MEANS.values())),
    "frecuencia_promedio_dia": mean("frecuencia", 1, per_unit=1),
    "frecuencia_minima": "min(frecuencia)",
    "frecuencia_maxima": "max(frecuencia)",
    "latitud_promedio_obras": mean("obra_latitud", 6, per_unit=10**8),
    "longitud_promedio_obras": mean("obra_longitud", 6, per_unit=10**8),
    **{
        name: round_half_up(bound_expr, 6)
        for name, bound_expr in _BOUNDING_BOX_AGGS.items()
    },
    "area_cobertura_aproximada_km2": _AREA,
    "distancia_maxima_entre_obras_km": _DIAGONAL,
    "latitude_spread": remove_float_noise("coalesce(stddev_samp(obra_latitud), 0)", 6),
    "longitude_spread": remove_float_noise(
        "coalesce(stddev_samp(obra_longitud), 0)", 6
    ),
}


def with_site_geography(orders: DataFrame, city: City = LIMA) -> DataFrame:
    """Add the zone, quadrant, distance ring and urban density of each row's job site."""
    # Casting coordinates to double preserves ordering and equality, and makes comparisons much faster.
    coordinate_columns = {"lat": "_lat", "lon": "_lon"}
    coordinates_df = with_columns(
        orders, _lat="double(obra_latitud)", _lon="double(obra_longitud)"
    )
    return with_columns(
        with_columns(coordinates_df, _km=city.km_from_centre(**coordinate_columns)),
        zona_geografica_obra=city.zone.of(**coordinate_columns),
        cuadrante_obra=city.quadrant.of(**coordinate_columns),
        anillo_distancia_obra=city.ring.of(km="_km"),
        densidad_urbana_obra=city.density.of(**coordinate_columns),
    ).drop("_lat", "_lon", "_km")


def compute_daily_measures(
    orders: DataFrame, city: City = LIMA, variety: bool = True
) -> DataFrame:
    """Compute the daily table columns that depend only on each row's own orders.

    Select only the columns you need so Spark can prune the rest. ``variety=False`` skips the distinct
    counts and value lists, which are the only columns that require hot key detection.
    """
    return ORDERS_DAILY.shape_part(
        _with_classifications(
            _aggregate_daily(_prepare_order_lines(orders, city), variety)
        )
    )


def _aggregate_daily(order_lines: DataFrame, variety: bool) -> DataFrame:
    if not variety:
        return _with_rates(
            _with_volume_rates(aggregate(order_lines, DAY_KEYS, **_MEASURES))
        )
    daily_df = summarize_small_groups(
        order_lines,
        list(DAY_KEYS),
        _MEASURES,
        _DISTINCT_COUNTS,
        _VALUE_LISTS,
        _CUSTOMER_DAY_KEYS,
    )
    return _with_diversity(_with_rates(_with_volume_rates(daily_df)))


def _prepare_order_lines(orders: DataFrame, city: City) -> DataFrame:
    enriched_df = with_site_geography(
        filter_not_null(orders, "cust_code", "order_date"), city
    ).fillna(0, ["order_qty", "delv_qty"])
    leg_exprs = {leg: f"coalesce(double({leg}), 0)" for leg in _LEG_MEANS.values()}
    return with_columns(
        enriched_df,
        **leg_exprs,
        fecha_pedido="date(order_date)",
        mes_pedido=start_of_day(start_of_month("order_date")),
    )


def _with_diversity(days: DataFrame) -> DataFrame:
    return with_columns(
        days,
        diversidad_productos=classes.PRODUCT_DIVERSITY.of("productos_diferentes_dia"),
    )


def _with_volume_rates(days: DataFrame) -> DataFrame:
    delivered_pct = percent("volumen_entregado_dia", "volumen_pedido_dia", 2)
    return with_columns(
        days,
        volumen_promedio_pedido=round_half_up(
            "double(volumen_pedido_dia) / total_pedidos_dia", 2
        ),
        volumen_promedio_entregado=round_half_up(
            "double(volumen_entregado_dia) / total_pedidos_dia", 2
        ),
        eficiencia_entrega_pct=zero_unless_positive(
            "volumen_pedido_dia", delivered_pct
        ),
    )


def _with_rates(days: DataFrame) -> DataFrame:
    return with_columns(
        days,
        mes_pedido=start_of_day(start_of_month("fecha_pedido")),
        trimestre_pedido=start_of_day("trunc(fecha_pedido, 'quarter')"),
        ano_pedido="year(fecha_pedido)",
        cumplimiento_promedio_dia=round_half_up("fulfilment", 2),
        tasa_cumplimiento_completo_pct=percent(
            "pedidos_cumplidos_completos", "total_pedidos_dia", 2
        ),
        ciclo_total_promedio=round_half_up("cycle", 1),
        eficiencia_ciclo_promedio_pct=cycle_efficiency_expr("pour", "cycle"),
        dispersion_latitud=round_half_up("latitude_spread", 6),
        dispersion_longitud=round_half_up("longitude_spread", 6),
        zonas_diferentes_dia="1",
        cuadrantes_diferentes_dia="1",
    )


def _with_classifications(days: DataFrame) -> DataFrame:
    return with_columns(
        days,
        dia_semana_nombre=WEEKDAY_NAME.of("dayofweek(fecha_pedido)"),
        intensidad_dia=classes.DAY_INTENSITY.of("total_pedidos_dia"),
        categoria_volumen_dia=classes.DAY_VOLUME.of("volumen_pedido_dia"),
        categoria_performance=classes.DAY_PERFORMANCE.of(
            fulfilment="fulfilment", orders="total_pedidos_dia"
        ),
        categoria_dispersion_geografica=classes.DISPERSION.of(
            remove_float_noise("latitude_spread + longitude_spread", 6)
        ),
        perfil_cliente_por_zona=classes.AREA_PROFILE.of("densidad_urbana_obra"),
        perfil_cliente_por_distancia=classes.DISTANCE_PROFILE.of(
            "anillo_distancia_obra"
        ),
        patron_concentracion_geografica=classes.CONCENTRATION.of(
            zones="zonas_diferentes_dia", quadrants="cuadrantes_diferentes_dia"
        ),
        alerta_operacional=classes.ALERT.of(
            orders="total_pedidos_dia",
            undelivered="pedidos_no_entregados",
            short="pedidos_con_faltante",
            fulfilment="fulfilment",
            cycle="cycle",
            efficiency="eficiencia_ciclo_promedio_pct",
            diagonal="distancia_maxima_entre_obras_km",
            area="area_cobertura_aproximada_km2",
            zone="zona_geografica_obra",
        ),
    )


def _with_month_to_date(days: DataFrame, groups: GroupSpec) -> DataFrame:
    sum_columns = {
        "pedidos_acumulados_mes_zona": "total_pedidos_dia",
        "volumen_acumulado_mes_zona": "volumen_pedido_dia",
    }
    return with_running_sums(days, groups, _DATE_SORT_KEYS, **sum_columns)


def _with_zone_rank(days: DataFrame, groups: GroupSpec) -> DataFrame:
    volume_ranking = Ranking("volumen_pedido_dia", groups, total="zone_volume")
    ranked_df = with_positions(
        days, {"ranking_cliente_dia_zona": volume_ranking}, list(DAY_KEYS)
    )
    return with_columns(
        ranked_df,
        participacion_cliente_zona_dia_pct=percent(
            "volumen_pedido_dia", "zone_volume", 2
        ),
    )


def _with_zone_metrics(days: DataFrame) -> DataFrame:
    """Add month-to-date totals per customer and zone, and each row's daily rank and volume share in its zone."""
    return with_group_columns(
        days,
        GroupStep(_CUSTOMER_ZONE_MONTH_KEYS, _ZONE_METRIC_INPUTS, _with_month_to_date),
        GroupStep(_ZONE_DAY_KEYS, _ZONE_METRIC_INPUTS, _with_zone_rank),
    )


def _aggregate_daily_small_groups(order_lines: DataFrame) -> DataFrame:
    """Compute daily rates and zone metrics, shuffling only the order lines, which are much narrower than daily rows.

    Lines of the same daily row tie on the window's sort keys, so each gets that row's month-to-date totals.
    """
    month_to_date_window = f"OVER ({GroupSpec(_CUSTOMER_ZONE_MONTH_KEYS).window(_DATE_SORT_KEYS)} RANGE UNBOUNDED PRECEDING)"
    total_exprs = {
        "pedidos_acumulados_mes_zona": "count(*)",
        "volumen_acumulado_mes_zona": "sum(order_qty)",
    }
    running_totals_df = with_columns(
        order_lines,
        **{
            name: f"{agg_expr} {month_to_date_window}"
            for name, agg_expr in total_exprs.items()
        },
    )
    measures = _MEASURES | {name: f"max({name})" for name in total_exprs}
    daily_df = summarize_single_pass(
        running_totals_df.repartitionByRange(*_ZONE_DAY_KEYS),
        list(DAY_KEYS),
        measures,
        _DISTINCT_COUNTS,
        _VALUE_LISTS,
    )
    # Derive columns both before and after the window, or the generated code would be too large for the JVM to compile.
    return _with_rates(
        _with_zone_rank(
            _with_diversity(_with_volume_rates(daily_df)),
            GroupSpec(_ZONE_DAY_KEYS, are_small=True),
        )
    )


def orders_daily(orders: DataFrame, city: City = LIMA) -> DataFrame:
    """Build the full daily table, clustered by month so it can be written to monthly partitions without repartitioning.

    Only zone-months with a hot customer or day key use the slower skew-handling path. The long label columns
    are added last to avoid shuffling them.
    """
    unskewed_df, skewed_df = split_by_subgroup_skew(
        _prepare_order_lines(orders, city),
        _ZONE_MONTH_KEYS,
        ["cust_code"],
        ["fecha_pedido"],
    )
    daily_df = _aggregate_daily_small_groups(unskewed_df)
    if skewed_df is not None:
        skewed_daily_df = _with_zone_metrics(
            _aggregate_daily(
                materialize(skewed_df.select(*_LINE_COLUMNS)), variety=True
            )
        )
        daily_df = daily_df.unionByName(skewed_daily_df.hint("rebalance", "mes_pedido"))
    return ORDERS_DAILY.shape(_with_classifications(daily_df))


def compute_zone_metrics(orders: DataFrame, city: City = LIMA) -> DataFrame:
    """Compute only the daily table's zone metrics: each customer's month-to-date totals, rank and volume share."""
    daily_df = _aggregate_daily(
        _prepare_order_lines(orders, city), variety=False
    ).select(*_ZONE_METRIC_INPUTS)
    return ORDERS_DAILY.shape(
        _with_zone_metrics(daily_df), DAY_KEYS | DAY_ZONE_METRIC_COLUMNS
    )


def build_location_profile(orders: DataFrame, city: City = LIMA) -> DataFrame:
    """Return the daily location classifications and ``patron_dia_cliente``, the geographic concentration per customer and day."""
    location_columns = {"zones": "zona_geografica_obra", "quadrants": "cuadrante_obra"}

    def with_concentration(days: DataFrame, groups: GroupSpec) -> DataFrame:
        location_sets_df = with_group_totals(
            days,
            groups,
            **{
                name: f"collect_set({column})"
                for name, column in location_columns.items()
            },
        )
        concentration_expr = classes.CONCENTRATION.of(
            zones="size(zones)", quadrants="size(quadrants)"
        )
        return with_columns(
            location_sets_df, patron_dia_cliente=concentration_expr
        ).drop(*location_columns)

    locations_df = compute_daily_measures(orders, city, variety=False).select(
        *DAY_KEYS, *DAY_LOCATION_COLUMNS
    )
    input_columns = [*_CUSTOMER_DAY_KEYS, *location_columns.values()]
    return with_group_columns(
        locations_df, GroupStep(_CUSTOMER_DAY_KEYS, input_columns, with_concentration)
    )
