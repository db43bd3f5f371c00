"""Data product definitions for the delivery domain."""

from mixlake.functions.clock import start_of_month
from mixlake.sources.lake import PartitionSpec, DataProduct

_PLANT_DAY_COLUMNS = {
    "plant_code": ("string", "Plant that loaded the trucks"),
    "plant_name": ("string", "Plant name as the tickets spell it"),
    "plant_latitud": ("decimal(12,8)", "Plant latitude"),
    "plant_longitud": ("decimal(12,8)", "Plant longitude"),
    "fecha_analisis": ("date", "Day of the orders"),
}
_FILE_DATE_COLUMN = {"file_date": ("date", "Date of the file that brought the tickets")}
_FILE_DATE_PARTITION = PartitionSpec("file_date")

DISPATCH_CYCLE = DataProduct(
    domain="operaciones",
    layer="silver",
    name="dispatch_cycle",
    comment="One row per truck trip, split into productive, travel and idle minutes",
    columns={
        "despacho_id": ("string", "Order, truck and scheduled minute; not unique"),
        "order_code": ("bigint", "Order served"),
        "truck_code": ("string", "Truck"),
        "plant_name": ("string", "Plant that loaded the truck"),
        "fecha_despacho": ("date", "Day of the order"),
        "start_time": ("timestamp_ntz", "Scheduled arrival"),
        "on_job_time": ("timestamp_ntz", "Arrival at the site"),
        "at_plant_time": ("timestamp_ntz", "Return to the plant"),
        "tiempo_a_obra": ("decimal(12,2)", "Minutes driving out, 0 if unknown"),
        "tiempo_espera": ("decimal(12,2)", "Minutes waiting to pour, 0 if unknown"),
        "tiempo_vaciado": ("decimal(12,2)", "Minutes pouring, 0 if unknown"),
        "tiempo_salida": ("decimal(12,2)", "Minutes leaving the site, 0 if unknown"),
        "tiempo_a_planta": ("decimal(12,2)", "Minutes driving back, 0 if unknown"),
        "tiempo_ciclo_total": ("decimal(20,2)", "Minutes of all five legs"),
        "tiempo_productivo": ("decimal(20,2)", "Minutes pouring"),
        "tiempo_transporte": ("decimal(20,2)", "Minutes driving"),
        "tiempo_no_productivo": ("decimal(20,2)", "Minutes waiting and leaving"),
        "eficiencia_ciclo": ("double", "Percentage of the cycle spent pouring"),
        "categoria_ciclo": ("string", "Class of the cycle's length"),
        "distancia_estimada": ("double", "Kilometres driven at the assumed speed"),
        "velocidad_promedio": (
            "double",
            "The assumed speed in km/h, 0 without driving time",
        ),
        "delv_qty": ("decimal(12,2)", "Cubic metres delivered, 0 if unknown"),
        "productividad": ("double", "Cubic metres per minute of the cycle"),
        **_FILE_DATE_COLUMN,
    },
    partition=_FILE_DATE_PARTITION,
)

ORDER_OTIF = DataProduct(
    domain="operaciones",
    layer="silver",
    name="order_otif",
    comment="Whether each order arrived on time and in full, per serving plant and file date",
    columns={
        "order_code": ("bigint", "Order"),
        "order_date": ("date", "Day of the order"),
        "cust_code": ("string", "Customer"),
        "de_obr": ("string", "Job site name"),
        "plant_name": ("string", "Serving plant"),
        "order_qty": (
            "decimal(20,2)",
            "Cubic metres ordered, as the tickets state them",
        ),
        "delv_qty": ("decimal(20,2)", "Cubic metres delivered"),
        "total_despachos": ("bigint", "Tickets"),
        "despachos_completos": (
            "bigint",
            "Tickets that delivered at least their ordered quantity",
        ),
        "planned_delivery_time": ("timestamp_ntz", "Earliest scheduled arrival"),
        "actual_delivery_time": ("timestamp_ntz", "Arrival of the last truck"),
        "delivery_delay_minutes": (
            "double",
            "Minutes from the planned to the actual time",
        ),
        "qty_fill_rate": ("double", "Delivered as a percentage of ordered"),
        "is_on_time": ("boolean", "Known to be at most 30 minutes late"),
        "is_in_full": ("boolean", "Known to be at least 95 percent delivered"),
        "is_otif": ("boolean", "Both on time and in full"),
        "otif_category": (
            "string",
            "Perfect, Late, Short, or Late&Short, which also covers the unknown",
        ),
        **_FILE_DATE_COLUMN,
    },
    partition=_FILE_DATE_PARTITION,
)

PLANT_OTIF_DAILY = DataProduct(
    domain="operaciones",
    layer="silver",
    name="plant_otif_daily",
    comment="Ticket-level service, leg times and truck use per plant, day and file date",
    columns={
        **_PLANT_DAY_COLUMNS,
        "total_despachos": ("bigint", "Tickets"),
        "total_ordenes": ("bigint", "Distinct orders"),
        "total_clientes": ("bigint", "Distinct customers"),
        "volumen_total": ("decimal(20,2)", "Cubic metres delivered"),
        "volumen_promedio": ("double", "Mean known load"),
        "tiempo_ciclo_promedio": (
            "double",
            "Mean minutes out, waiting, pouring and back, where all are known",
        ),
        "tiempo_a_obra_promedio": ("double", "Mean known minutes driving out"),
        "tiempo_espera_promedio": ("double", "Mean known minutes waiting"),
        "tiempo_vaciado_promedio": ("double", "Mean known minutes pouring"),
        "tiempo_regreso_promedio": ("double", "Mean known minutes driving back"),
        "utilizacion_camiones": ("double", "The mean cycle as a percentage of a shift"),
        "despachos_otif": ("bigint", "Tickets on time and in full"),
        "tasa_otif": ("double", "Percentage of tickets on time and in full"),
        "productos_despachados": ("bigint", "Distinct mixes"),
        **_FILE_DATE_COLUMN,
    },
    partition=_FILE_DATE_PARTITION,
)

PLANT_VOLUME_COLUMNS = {
    **_PLANT_DAY_COLUMNS,
    "periodo_mes": ("timestamp_ntz", "Start of the month"),
    "ano": ("int", "Year"),
    "mes": ("int", "Month"),
    "dia_semana_mas_frecuente": ("int", "Weekday, Sunday being 1"),
    "total_despachos": ("bigint", "Tickets"),
    "total_ordenes_unicas": ("bigint", "Distinct orders"),
    "total_camiones_utilizados": ("bigint", "Distinct trucks"),
    "total_clientes_atendidos": ("bigint", "Distinct customers"),
    "total_obras_atendidas": ("bigint", "Distinct job sites"),
    "volumen_total_entregado": ("decimal(20,2)", "Cubic metres delivered"),
    "volumen_promedio_por_despacho": ("double", "Mean load"),
    "volumen_minimo": ("decimal(12,2)", "Smallest load"),
    "volumen_maximo": ("decimal(12,2)", "Largest load"),
    "volumen_desviacion_estandar": ("double", "Sample standard deviation of the loads"),
    "diferencia_volumen_vs_promedio_general": (
        "double",
        "Mean load minus that of all tickets ever",
    ),
    "hora_promedio_inicio": ("double", "Mean scheduled hour"),
    "hora_inicio_mas_temprana": ("int", "Earliest scheduled hour"),
    "hora_inicio_mas_tardia": ("int", "Latest scheduled hour"),
    "clasificacion_volumen": ("string", "Class of the ticket count"),
    "fecha_primer_registro": ("date", "Earliest file date"),
    "fecha_ultimo_registro": ("date", "Latest file date"),
    "dias_con_actividad": ("bigint", "Distinct file dates"),
}

PLANT_CYCLE_COLUMNS = {
    **_PLANT_DAY_COLUMNS,
    "tiempo_promedio_a_obra": ("double", "Mean minutes driving out"),
    "tiempo_promedio_espera": ("double", "Mean minutes waiting"),
    "tiempo_promedio_vaciado": ("double", "Mean minutes pouring"),
    "tiempo_promedio_salida": ("double", "Mean minutes leaving the site"),
    "tiempo_promedio_a_planta": ("double", "Mean minutes driving back"),
    "tiempo_promedio_ciclo_total": ("double", "Mean minutes of all five legs"),
    "tiempo_minimo_ciclo": ("decimal(20,2)", "Shortest cycle"),
    "tiempo_maximo_ciclo": ("decimal(20,2)", "Longest cycle"),
    "tiempo_promedio_transporte": ("double", "Mean minutes driving"),
    "tiempo_promedio_no_productivo": ("double", "Mean minutes waiting and leaving"),
    "tiempo_promedio_productivo": ("double", "Mean productive minutes"),
    "distancia_promedio_estimada": (
        "double",
        "Mean kilometres driven at the assumed speed",
    ),
    "eficiencia_promedio_ciclo": (
        "double",
        "Percentage of all cycle time spent pouring",
    ),
    "productividad_promedio": ("double", "Cubic metres per minute of all cycle time"),
    "porcentaje_despachos_rapidos": (
        "double",
        "Percentage of cycles up to 120 minutes",
    ),
    "porcentaje_despachos_normales": (
        "double",
        "Percentage of cycles from 121 to 180 minutes",
    ),
    "porcentaje_despachos_lentos": (
        "double",
        "Percentage of cycles from 181 to 240 minutes",
    ),
    "porcentaje_despachos_muy_lentos": (
        "double",
        "Percentage of cycles over 240 minutes",
    ),
    "clasificacion_eficiencia": ("string", "Class of the mean cycle"),
}

PLANT_DAILY = DataProduct(
    domain="operaciones",
    layer="silver",
    name="plant_daily",
    comment="Volume, cycle times and speed mix per plant and day; unknown measures count as 0",
    columns={**PLANT_VOLUME_COLUMNS, **PLANT_CYCLE_COLUMNS},
    stamp="fecha_calculo",
)

LOAD_DEVIATION_COLUMN = "diferencia_volumen_vs_promedio_general"

PLANT_DAYS = DataProduct(
    domain="operaciones",
    layer="silver",
    name="plant_days",
    comment="The columns of plant_daily that follow from a plant day's own tickets",
    columns={
        name: column
        for name, column in PLANT_DAILY.columns.items()
        if name != LOAD_DEVIATION_COLUMN
    },
    partition=PartitionSpec("month", "date", start_of_month("fecha_analisis")),
)

LOAD_TOTALS = DataProduct(
    domain="operaciones",
    layer="silver",
    name="load_totals",
    comment="Tickets and volume per file date, from which the mean load of all tickets follows",
    columns={
        **_FILE_DATE_COLUMN,
        "tickets": ("bigint", "Tickets"),
        "delv_qty": ("decimal(20,2)", "Cubic metres delivered"),
    },
    partition=PartitionSpec("month", "date", start_of_month("file_date")),
)

CUSTOMER_PUNCTUALITY = DataProduct(
    domain="operaciones",
    layer="gold",
    name="customer_punctuality",
    comment="Punctuality and completeness of the last 365 days, one row per customer and serving plant",
    columns={
        "cust_code": ("string", "Customer"),
        "obras_atendidas": ("bigint", "Distinct job site names"),
        "plantas_utilizadas": ("bigint", "Distinct plant names in the row"),
        "total_ordenes": ("bigint", "Judged orders"),
        "total_despachos": ("bigint", "Tickets"),
        "volumen_ordenado_total": ("decimal(20,2)", "Cubic metres ordered"),
        "volumen_entregado_total": ("decimal(20,2)", "Cubic metres delivered"),
        "ordenes_puntuales": ("bigint", "Orders on time"),
        "tasa_puntualidad_pct": ("double", "Percentage on time"),
        "delay_promedio_minutos": ("double", "Mean delay in minutes"),
        "delay_desviacion_std": ("double", "Sample standard deviation of the delay"),
        "ordenes_completas": ("bigint", "Orders in full"),
        "tasa_completitud_pct": ("double", "Percentage in full"),
        "fill_rate_promedio_pct": ("double", "Mean fill rate"),
        "ordenes_perfectas": ("bigint", "Orders on time and in full"),
        "tasa_otif_pct": ("double", "Percentage on time and in full"),
        "ordenes_perfect": ("bigint", "Orders in the category Perfect"),
        "ordenes_late": ("bigint", "Orders in the category Late"),
        "ordenes_short": ("bigint", "Orders in the category Short"),
        "ordenes_late_short": ("bigint", "Orders in the category Late&Short"),
        "categoria_cliente": ("string", "Class of the service received"),
        "primera_orden": ("date", "First order day"),
        "ultima_orden": ("date", "Last order day"),
        "dias_como_cliente": (
            "int",
            "Days from the first to the last order, both included",
        ),
        "ordenes_por_dia": ("double", "Orders per day of that span"),
        "otif_ultimos_30_dias": (
            "double",
            "Perfect orders of the last 30 days as a percentage of all orders",
        ),
        "planta_principal": (
            "string",
            "The plant that served most of the customer's orders",
        ),
    },
    stamp="updated_at",
)

PLANT_REACH_SKETCHES = DataProduct(
    domain="operaciones",
    layer="silver",
    name="plant_reach_sketches",
    comment="Mergeable distinct-count sketches per plant and month, of at most a few kilobytes each",
    columns={
        "plant_code": ("string", "Plant that loaded the trucks"),
        "periodo_mes": ("string", "Month of the orders"),
        "tickets": ("bigint", "Tickets, counted exactly"),
        "customers": ("binary", "HyperLogLog sketch of the customer codes"),
        "sites": ("binary", "HyperLogLog sketch of the job site codes"),
        "distinct_orders": ("binary", "HyperLogLog sketch of the order codes"),
    },
)
