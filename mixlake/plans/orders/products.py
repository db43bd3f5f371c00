"""Table definitions for the orders domain. The two wide schemas are declared in column groups by topic."""

from mixlake.functions.clock import start_of_month
from mixlake.sources.lake import PartitionSpec, DataProduct

_CUSTOMER_COLUMNS = {
    "cust_code": ("string", "Customer"),
    "no_cli": ("string", "Customer name as the orders spell it"),
}

DAY_KEYS = {
    **_CUSTOMER_COLUMNS,
    "fecha_pedido": ("date", "Day of the orders"),
    "zona_geografica_obra": ("string", "Sales zone of the job sites"),
    "cuadrante_obra": ("string", "Quadrant of the job sites"),
    "anillo_distancia_obra": ("string", "Their ring around the city centre"),
    "densidad_urbana_obra": ("string", "Urban density around them"),
    "file_date": ("date", "Date of the file that brought the orders"),
}

DAY_VOLUME_COLUMNS = {
    "mes_pedido": ("timestamp_ntz", "Start of the month"),
    "trimestre_pedido": ("timestamp_ntz", "Start of the quarter"),
    "ano_pedido": ("int", "Year"),
    "dia_semana_nombre": ("string", "Weekday"),
    "total_pedidos_dia": ("bigint", "Order lines"),
    "ordenes_unicas_dia": ("bigint", "Distinct orders"),
    "obras_dia": ("bigint", "Distinct job sites"),
    "productos_diferentes_dia": ("bigint", "Distinct mixes"),
    "proyectos_diferentes_dia": ("bigint", "Distinct projects"),
    "volumen_pedido_dia": ("decimal(20,2)", "Cubic metres ordered"),
    "volumen_entregado_dia": ("decimal(20,2)", "Cubic metres delivered"),
    "volumen_promedio_pedido": ("double", "Mean ordered per line"),
    "volumen_promedio_entregado": ("double", "Mean delivered per line"),
    "intensidad_dia": ("string", "Class of the number of lines"),
    "categoria_volumen_dia": ("string", "Class of the ordered volume"),
    "diversidad_productos": ("string", "Class of the number of mixes"),
}

DAY_FULFILMENT_COLUMNS = {
    "cumplimiento_promedio_dia": ("double", "Mean of each line's delivered percentage"),
    "pedidos_cumplidos_completos": ("bigint", "Lines delivered in whole"),
    "pedidos_casi_completos": ("bigint", "Lines at least 95 percent delivered"),
    "pedidos_con_faltante": ("bigint", "Lines under 80 percent delivered"),
    "pedidos_no_entregados": ("bigint", "Lines with nothing delivered"),
    "tasa_cumplimiento_completo_pct": (
        "double",
        "Percentage of lines delivered in whole",
    ),
    "eficiencia_entrega_pct": ("double", "Delivered as a percentage of ordered volume"),
    "categoria_performance": ("string", "Class of the day's fulfilment"),
}

DAY_CYCLE_COLUMNS = {
    "tiempo_obra_promedio": ("double", "Mean minutes driving out"),
    "tiempo_espera_promedio": ("double", "Mean minutes waiting"),
    "tiempo_vaciado_promedio": ("double", "Mean minutes pouring"),
    "tiempo_salida_promedio": ("double", "Mean minutes leaving the site"),
    "tiempo_retorno_promedio": ("double", "Mean minutes driving back"),
    "ciclo_total_promedio": ("double", "Mean minutes of all five legs"),
    "eficiencia_ciclo_promedio_pct": (
        "double",
        "Percentage of the cycle spent pouring",
    ),
    "frecuencia_promedio_dia": ("double", "Mean minutes between trucks"),
    "frecuencia_minima": ("int", "Fewest minutes between trucks"),
    "frecuencia_maxima": ("int", "Most minutes between trucks"),
}

DAY_LIST_COLUMNS = {
    "muestra_productos_utilizados": ("string", "Mixes, in at most 200 characters"),
    "tamanos_carga_utilizados": ("string", "Load sizes"),
    "elementos_utilizados": ("string", "Building elements poured"),
    "muestra_proyectos_atendidos": ("string", "Projects, in at most 100 characters"),
}

DAY_FOOTPRINT_COLUMNS = {
    "latitud_promedio_obras": ("double", "Mean latitude of the sites"),
    "longitud_promedio_obras": ("double", "Mean longitude of the sites"),
    "latitud_min_obras": ("double", "Southern edge of the sites"),
    "latitud_max_obras": ("double", "Northern edge of the sites"),
    "longitud_min_obras": ("double", "Western edge of the sites"),
    "longitud_max_obras": ("double", "Eastern edge of the sites"),
    "dispersion_latitud": ("double", "Sample standard deviation of the latitudes"),
    "dispersion_longitud": ("double", "Sample standard deviation of the longitudes"),
    "categoria_dispersion_geografica": ("string", "Class of that spread"),
    "area_cobertura_aproximada_km2": ("double", "Area of the sites' bounding box"),
    "distancia_maxima_entre_obras_km": ("double", "Diagonal of that box"),
}

DAY_LOCATION_COLUMNS = {
    "perfil_cliente_por_zona": ("string", "Kind of area built in"),
    "perfil_cliente_por_distancia": ("string", "Class of the distance from the centre"),
    "zonas_diferentes_dia": ("bigint", "Zones in the row, which is 1"),
    "cuadrantes_diferentes_dia": ("bigint", "Quadrants in the row, which is 1"),
    "patron_concentracion_geografica": ("string", "Class of those two counts"),
}

DAY_ALERT_COLUMNS = {"alerta_operacional": ("string", "The most pressing alert")}

DAY_ZONE_METRIC_COLUMNS = {
    "pedidos_acumulados_mes_zona": (
        "bigint",
        "The customer's lines in the zone, month to date",
    ),
    "volumen_acumulado_mes_zona": (
        "decimal(20,2)",
        "The customer's volume in the zone, month to date",
    ),
    "ranking_cliente_dia_zona": ("int", "Position by volume in the zone that day"),
    "participacion_cliente_zona_dia_pct": (
        "double",
        "Percentage of the zone's volume that day",
    ),
}

ORDERS_DAILY = DataProduct(
    domain="comercial",
    layer="silver",
    name="orders_daily",
    comment="Orders per customer, day, place and file date; unknown quantities and legs count as 0",
    columns={
        **DAY_KEYS,
        **DAY_VOLUME_COLUMNS,
        **DAY_FULFILMENT_COLUMNS,
        **DAY_CYCLE_COLUMNS,
        **DAY_LIST_COLUMNS,
        **DAY_FOOTPRINT_COLUMNS,
        **DAY_LOCATION_COLUMNS,
        **DAY_ALERT_COLUMNS,
        **DAY_ZONE_METRIC_COLUMNS,
    },
    partition=PartitionSpec("month", "date", start_of_month("fecha_pedido")),
)

MONTH_KEYS = {**_CUSTOMER_COLUMNS, "periodo_mes": ("string", "Month, like 2024-03")}

MONTH_TOTAL_COLUMNS = {
    "ano_pedido": ("int", "Year"),
    "mes_numero": ("int", "Month of the year"),
    "trimestre_numero": ("int", "Quarter of the year"),
    "periodo_trimestre": ("string", "Quarter, like 2024-Q1"),
    "total_pedidos_mes": ("bigint", "Order lines"),
    "dias_activos_mes": ("bigint", "Days with orders"),
    "primera_fecha_actividad_mes": ("date", "First of those days"),
    "ultima_fecha_actividad_mes": ("date", "Last of those days"),
    "volumen_pedido_mes": ("decimal(20,2)", "Cubic metres ordered"),
    "volumen_entregado_mes": ("decimal(20,2)", "Cubic metres delivered"),
    "pedidos_cumplidos_mes": ("bigint", "Lines delivered in whole"),
    "pedidos_promedio_por_dia_activo": ("double", "Lines per active day"),
    "volumen_promedio_por_dia_activo": ("double", "Ordered volume per active day"),
    "frecuencia_actividad_mes_pct": (
        "double",
        "Percentage of the month's days active; February has 28",
    ),
    "eficiencia_entrega_mes_pct": (
        "double",
        "Delivered as a percentage of ordered volume",
    ),
    "tasa_cumplimiento_completo_mes_pct": (
        "double",
        "Percentage of lines delivered in whole",
    ),
}

MONTH_OPERATING_COLUMNS = {
    "total_ordenes_mes": ("bigint", "Sum of the daily distinct orders"),
    "total_obras_mes": ("bigint", "Sum of the daily distinct job sites"),
    "total_productos_mes": ("bigint", "Sum of the daily distinct mixes"),
    "total_proyectos_mes": ("bigint", "Sum of the daily distinct projects"),
    "pedidos_casi_completos_mes": ("bigint", "Lines at least 95 percent delivered"),
    "pedidos_con_faltante_mes": ("bigint", "Lines under 80 percent delivered"),
    "pedidos_no_entregados_mes": ("bigint", "Lines with nothing delivered"),
    "volumen_promedio_pedido_mes": ("double", "Mean of the daily mean ordered"),
    "volumen_promedio_entregado_mes": ("double", "Mean of the daily mean delivered"),
    "tiempo_obra_promedio_mes": ("double", "Mean of the daily minutes driving out"),
    "tiempo_espera_promedio_mes": ("double", "Mean of the daily minutes waiting"),
    "tiempo_vaciado_promedio_mes": ("double", "Mean of the daily minutes pouring"),
    "ciclo_total_promedio_mes": ("double", "Mean of the daily cycle"),
    "cumplimiento_promedio_mes": ("double", "Mean of the daily fulfilment"),
    "eficiencia_promedio_mes": ("double", "Mean of the daily cycle efficiency"),
    "obras_promedio_por_dia_activo": ("double", "Job sites per active day"),
}

MONTH_TREND_COLUMNS = {
    "crecimiento_pedidos_mes_pct": (
        "double",
        "Growth of lines since the customer's previous row",
    ),
    "crecimiento_volumen_mes_pct": (
        "double",
        "Growth of volume since the customer's previous row",
    ),
    "crecimiento_pedidos_ano_pct": (
        "double",
        "Growth of lines since twelve rows before",
    ),
    "crecimiento_volumen_ano_pct": (
        "double",
        "Growth of volume since twelve rows before",
    ),
    "promedio_movil_3m_pedidos": (
        "double",
        "Mean lines of this and the two previous rows",
    ),
    "promedio_movil_3m_volumen": (
        "double",
        "Mean volume of this and the two previous rows",
    ),
    "pedidos_acumulados_ano": ("bigint", "Lines, year to date"),
    "volumen_acumulado_ano": ("decimal(20,2)", "Volume, year to date"),
    "clasificacion_crecimiento": ("string", "Class of the yearly growth of volume"),
}

MONTH_MARKET_COLUMNS = {
    "ranking_pedidos_general_mes": ("int", "Position in the month by lines"),
    "ranking_volumen_general_mes": ("int", "Position in the month by volume"),
    "ranking_eficiencia_general_mes": (
        "int",
        "Position in the month by delivered percentage",
    ),
    "ranking_cumplimiento_general_mes": (
        "int",
        "Position in the month by percentage of whole lines",
    ),
    "ranking_volumen_zona_predominante_mes": (
        "int",
        "Position by volume among those of the same main zone",
    ),
    "participacion_pedidos_mercado_pct": ("double", "Percentage of the month's lines"),
    "participacion_volumen_mercado_pct": ("double", "Percentage of the month's volume"),
    "participacion_volumen_zona_predominante_pct": (
        "double",
        "Percentage of the volume of the same main zone",
    ),
    "segmentacion_estrategica": ("string", "Segment by position and activity"),
}

MONTH_GEO_COLUMNS = {
    "zonas_diferentes_mes": ("bigint", "Distinct zones"),
    "cuadrantes_diferentes_mes": ("bigint", "Distinct quadrants"),
    "anillos_diferentes_mes": ("bigint", "Distinct rings"),
    "densidades_diferentes_mes": ("bigint", "Distinct densities"),
    "zona_predominante_mes": ("string", "Most frequent zone"),
    "cuadrante_predominante_mes": ("string", "Most frequent quadrant"),
    "anillo_predominante_mes": ("string", "Most frequent ring"),
    "densidad_predominante_mes": ("string", "Most frequent density"),
    "perfil_zona_predominante_mes": ("string", "Most frequent kind of area"),
    "perfil_distancia_predominante_mes": ("string", "Most frequent distance class"),
    "patron_concentracion_predominante": (
        "string",
        "Most frequent concentration class",
    ),
    "dispersion_predominante": ("string", "Most frequent spread class"),
    "area_promedio_cobertura_mes": ("double", "Mean daily area"),
    "area_maxima_cobertura_mes": ("double", "Largest daily area"),
    "distancia_promedio_maxima_mes": ("double", "Mean daily diagonal"),
    "distancia_maxima_obras_mes": ("double", "Largest daily diagonal"),
    "latitud_centro_gravedad_mes": ("double", "Mean of the daily mean latitudes"),
    "longitud_centro_gravedad_mes": ("double", "Mean of the daily mean longitudes"),
}

MONTH_HEALTH_COLUMNS = {
    "dias_con_alertas_mes": ("bigint", "Daily rows with an alert"),
    "porcentaje_dias_con_alertas": (
        "double",
        "Those rows as a percentage of the active days; may pass 100",
    ),
    "salud_cliente": ("string", "Grade from deliveries and alerts"),
    "tipo_alerta_predominante": ("string", "Most frequent alert, or normal operation"),
    "performance_predominante_mes": ("string", "Most frequent fulfilment class"),
    "intensidad_predominante_mes": ("string", "Most frequent intensity"),
    "categoria_volumen_predominante_mes": ("string", "Most frequent volume class"),
    "diversidad_productos_predominante": ("string", "Most frequent diversity of mixes"),
    "dia_semana_mas_activo": ("string", "Most frequent weekday"),
}

DEMAND_MONTHLY = DataProduct(
    domain="comercial",
    layer="gold",
    name="demand_monthly",
    comment="Demand per customer and month, with trends, market positions and health",
    columns={
        **MONTH_KEYS,
        **MONTH_TOTAL_COLUMNS,
        **MONTH_OPERATING_COLUMNS,
        **MONTH_TREND_COLUMNS,
        **MONTH_MARKET_COLUMNS,
        **MONTH_GEO_COLUMNS,
        **MONTH_HEALTH_COLUMNS,
    },
    stamp="fecha_calculo",
)

DEMAND_QUARTERLY = DataProduct(
    domain="comercial",
    layer="gold",
    name="demand_quarterly",
    comment="Demand per customer and quarter, with its prevailing zone, segment and health",
    columns={
        **_CUSTOMER_COLUMNS,
        "ano_pedido": ("int", "Year"),
        "trimestre_numero": ("int", "Quarter of the year"),
        "periodo_trimestre": ("string", "Quarter, like 2024-Q1"),
        "meses_activos_trimestre": ("bigint", "Months with orders"),
        "total_pedidos_trimestre": ("bigint", "Order lines"),
        "volumen_pedido_trimestre": ("decimal(20,2)", "Cubic metres ordered"),
        "volumen_entregado_trimestre": ("decimal(20,2)", "Cubic metres delivered"),
        "eficiencia_promedio_trimestre": (
            "double",
            "Mean of the monthly delivered percentages",
        ),
        "cumplimiento_promedio_trimestre": (
            "double",
            "Mean of the monthly percentages of whole lines",
        ),
        "zona_predominante_trimestre": ("string", "Most frequent main zone"),
        "segmentacion_predominante_trimestre": (
            "string",
            "Most frequent strategic segment",
        ),
        "salud_predominante_trimestre": ("string", "Most frequent health grade"),
    },
    stamp="fecha_calculo",
)

ORDERS_MONTHLY = DataProduct(
    domain="comercial",
    layer="silver",
    name="orders_monthly",
    comment="The columns of the monthly demand that follow from a customer month's own orders",
    columns={
        name: column
        for name, column in DEMAND_MONTHLY.columns.items()
        if name not in MONTH_TREND_COLUMNS | MONTH_MARKET_COLUMNS
    },
    partition=PartitionSpec(
        "month", "date", start_of_month("primera_fecha_actividad_mes")
    ),
)

# Monthly demand columns whose changes are reported to downstream consumers, keyed by alias.
TRACKED_MEASURES = {
    "pedidos": "total_pedidos_mes",
    "volumen": "volumen_pedido_mes",
    "entregado": "volumen_entregado_mes",
}
TRACKED_CLASSES = {
    "segmento": "segmentacion_estrategica",
    "crecimiento": "clasificacion_crecimiento",
    "salud": "salud_cliente",
}

DEMAND_RESTATEMENTS = DataProduct(
    domain="comercial",
    layer="gold",
    name="demand_restatements",
    comment="The customer months that the latest edition of the monthly demand added or changed",
    columns={
        **MONTH_KEYS,
        "change_type": (
            "string",
            "Added, restated in its figures, or only reclassified",
        ),
        **{
            f"{alias}_{suffix}": (
                DEMAND_MONTHLY.columns[column][0],
                f"{column} {suffix} the change",
            )
            for alias, column in (TRACKED_MEASURES | TRACKED_CLASSES).items()
            for suffix in ("before", "after")
        },
    },
)
