"""Classification rules for the published daily and monthly customer labels, with business-defined thresholds."""

from mixlake.functions.rules import (
    CaseRules,
    bucket_by_lower_bound,
    bucket_by_upper_bound,
    map_labels,
)

DAY_INTENSITY = bucket_by_lower_bound(
    {"DIA_INTENSIVO": 10, "DIA_ALTO": 5, "DIA_MODERADO": 3, "DIA_BAJO": 2},
    "DIA_MINIMAL",
)

DAY_VOLUME = bucket_by_lower_bound(
    {"VOLUMEN_ALTO": 1000, "VOLUMEN_MEDIO": 500, "VOLUMEN_BAJO": 100}, "VOLUMEN_MINIMAL"
)

PRODUCT_DIVERSITY = bucket_by_lower_bound(
    {
        "ALTA_DIVERSIDAD_PRODUCTOS": 5,
        "MEDIA_DIVERSIDAD_PRODUCTOS": 3,
        "BAJA_DIVERSIDAD_PRODUCTOS": 2,
    },
    "SIN_DIVERSIDAD_PRODUCTOS",
)

DAY_PERFORMANCE = CaseRules(
    {
        "PERFORMANCE_EXCELENTE": "{fulfilment} >= 98 AND {orders} >= 3",
        "PERFORMANCE_BUENA": "{fulfilment} >= 90 AND {orders} >= 2",
        "PERFORMANCE_REGULAR": "{fulfilment} >= 80",
        "PERFORMANCE_DEFICIENTE": "{fulfilment} >= 60",
    },
    "PERFORMANCE_CRITICA",
)

# Bucketed by the sum of the latitude and longitude standard deviations, in degrees.
DISPERSION = bucket_by_upper_bound(
    {
        "DISPERSION_MUY_BAJA": 0.01,
        "DISPERSION_BAJA": 0.05,
        "DISPERSION_MEDIA": 0.1,
        "DISPERSION_ALTA": 0.2,
    },
    "DISPERSION_MUY_ALTA",
)

CONCENTRATION = CaseRules(
    {
        "CONCENTRADO_ZONA_UNICA": "{zones} = 1 AND {quadrants} = 1",
        "CONCENTRADO_ZONAS_CERCANAS": "{zones} <= 2 AND {quadrants} <= 2",
        "DISTRIBUIDO_ZONAS_MULTIPLES": "{zones} <= 3 AND {quadrants} <= 4",
        "DISPERSO_ZONAS_AMPLIAS": "{zones} > 3 OR {quadrants} > 4",
    },
    "PATRON_GEOGRAFICO_MIXTO",
)

AREA_PROFILE = map_labels(
    {
        "DENSIDAD_ALTA_COMERCIAL": "CLIENTE_ZONA_COMERCIAL",
        "DENSIDAD_MEDIA_RESIDENCIAL": "CLIENTE_ZONA_RESIDENCIAL",
        "DENSIDAD_BAJA_PERIFERICA": "CLIENTE_ZONA_PERIFERICA",
    },
    "CLIENTE_ZONA_MIXTA",
)

DISTANCE_PROFILE = map_labels(
    {
        "ANILLO_CENTRO_5KM": "CLIENTE_CENTRO_CIUDAD",
        "ANILLO_MEDIO_10KM": "CLIENTE_ZONA_INTERMEDIA",
        "ANILLO_EXTERIOR_20KM": "CLIENTE_ZONA_EXTERIOR",
    },
    "CLIENTE_ZONA_LEJANA",
)

# Ordered from highest to lowest priority.
ALERT = CaseRules(
    {
        "ALERTA: Pedidos no entregados": "{undelivered} > 0",
        "ALERTA: Bajo cumplimiento": "{fulfilment} < 70",
        "ALERTA: Muchos faltantes": "{short} > {orders} / 2",
        "ALERTA: Ciclos muy largos": "{cycle} > 400",
        "ALERTA: Sobrecarga operativa": "{orders} > 20",
        "ALERTA: Baja eficiencia ciclo": "{efficiency} < 15",
        "ALERTA: Obras muy dispersas geográficamente": "{diagonal} > 50",
        "ALERTA: Área de cobertura muy amplia": "{area} > 100",
        "ALERTA: Faltan coordenadas geográficas": "{zone} = 'ZONA_SIN_COORDENADAS'",
    },
    "OPERACION_NORMAL",
)

# Bucketed by year-over-year volume growth, in percent. Customers without prior-year data get the default label.
GROWTH = bucket_by_lower_bound(
    {
        "CRECIMIENTO_ACELERADO": 50,
        "CRECIMIENTO_ALTO": 20,
        "CRECIMIENTO_MODERADO": 5,
        "CRECIMIENTO_ESTABLE": -5,
        "DECRECIMIENTO_MODERADO": -20,
    },
    "DECRECIMIENTO_ALTO",
)

STRATEGIC_SEGMENT = CaseRules(
    {
        "CLIENTE_ESTRATEGICO_A+": "{position} <= 10 AND {activity} >= 80",
        "CLIENTE_ESTRATEGICO_A": "{position} <= 20 AND {activity} >= 60",
        "CLIENTE_IMPORTANTE_B+": "{position} <= 50 AND {activity} >= 40",
        "CLIENTE_IMPORTANTE_B": "{position} <= 100 AND {activity} >= 20",
        "CLIENTE_REGULAR_C+": "{activity} >= 30",
        "CLIENTE_REGULAR_C": "{activity} >= 10",
    },
    "CLIENTE_OCASIONAL_D",
)

HEALTH = CaseRules(
    {
        "SALUD_EXCELENTE": "{delivered} >= 95 AND {served} >= 90 AND {alerts} <= 10",
        "SALUD_BUENA": "{delivered} >= 85 AND {served} >= 80 AND {alerts} <= 20",
        "SALUD_REGULAR": "{delivered} >= 70 AND {served} >= 70 AND {alerts} <= 40",
        "SALUD_DEFICIENTE": "{delivered} >= 50 AND {served} >= 50",
    },
    "SALUD_CRITICA",
)
