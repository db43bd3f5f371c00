"""Boundary tests for every published scale and rule list, at and just past each threshold."""

from decimal import Decimal

import pytest

from mixlake.functions.geo import LIMA
from mixlake.functions.literals import literal
from mixlake.plans.customers import profile, segments
from mixlake.plans.dispatches import plants, punctuality, trips
from mixlake.plans.orders import classes

EPSILON = Decimal("0.0001")

# Each string alternates labels and thresholds. A value equal to a threshold gets the preceding label.
THRESHOLD_CASES = [
    (
        classes.DAY_INTENSITY,
        "DIA_INTENSIVO|10|DIA_ALTO|5|DIA_MODERADO|3|DIA_BAJO|2|DIA_MINIMAL",
    ),
    (
        classes.DAY_VOLUME,
        "VOLUMEN_ALTO|1000|VOLUMEN_MEDIO|500|VOLUMEN_BAJO|100|VOLUMEN_MINIMAL",
    ),
    (
        classes.PRODUCT_DIVERSITY,
        "ALTA_DIVERSIDAD_PRODUCTOS|5|MEDIA_DIVERSIDAD_PRODUCTOS|3|BAJA_DIVERSIDAD_PRODUCTOS|2|SIN_DIVERSIDAD_PRODUCTOS",
    ),
    (
        classes.DISPERSION,
        "DISPERSION_MUY_BAJA|0.01|DISPERSION_BAJA|0.05|DISPERSION_MEDIA|0.1|DISPERSION_ALTA|0.2|DISPERSION_MUY_ALTA",
    ),
    (
        classes.GROWTH,
        "CRECIMIENTO_ACELERADO|50|CRECIMIENTO_ALTO|20|CRECIMIENTO_MODERADO|5|CRECIMIENTO_ESTABLE|-5"
        "|DECRECIMIENTO_MODERADO|-20|DECRECIMIENTO_ALTO",
    ),
    (trips.CYCLE_CLASS, "Rápido|120|Normal|180|Lento|240|Muy Lento"),
    (
        plants.EFFICIENCY_CLASS,
        "Planta Eficiente|150|Planta Normal|200|Planta a Mejorar",
    ),
    (plants.VOLUME_CLASS, "Alto Volumen|100|Volumen Medio|50|Bajo Volumen"),
    (punctuality.SERVICE_CLASS, "EXCELENTE|95|BUENO|85|REGULAR|70|NECESITA_MEJORA"),
    (segments.PAYMENT_SEGMENT, "Excelente|5|Bueno|15|Regular|30|Deficiente"),
    (segments.CREDIT_SEGMENT, "Alto|500000|Medio|100000|Bajo|20000|Mínimo"),
]

RULE_CASES = {
    "ring": (
        LIMA.ring,
        ["km"],
        {
            "ANILLO_CENTRO_5KM": [(5,)],
            "ANILLO_MEDIO_10KM": [(5.01,), (10,)],
            "ANILLO_EXTERIOR_20KM": [(10.01,), (20,)],
            "ANILLO_LEJANO_MAS20KM": [(20.01,)],
            "SIN_COORDENADAS": [(None,)],
        },
    ),
    "performance": (
        classes.DAY_PERFORMANCE,
        ["fulfilment", "orders"],
        {
            "PERFORMANCE_EXCELENTE": [(98, 3)],
            "PERFORMANCE_BUENA": [(97.99, 3), (98, 2), (90, 2)],
            "PERFORMANCE_REGULAR": [(89.99, 2), (100, 1), (80, 1)],
            "PERFORMANCE_DEFICIENTE": [(79.99, 9), (60, 1)],
            "PERFORMANCE_CRITICA": [(59.99, 9)],
        },
    ),
    "concentration": (
        classes.CONCENTRATION,
        ["zones", "quadrants"],
        {
            "CONCENTRADO_ZONA_UNICA": [(1, 1)],
            "CONCENTRADO_ZONAS_CERCANAS": [(1, 2), (2, 2)],
            "DISTRIBUIDO_ZONAS_MULTIPLES": [(1, 3), (3, 4)],
            "DISPERSO_ZONAS_AMPLIAS": [(4, 1), (3, 5)],
        },
    ),
    "strategic segment": (
        classes.STRATEGIC_SEGMENT,
        ["position", "activity"],
        {
            "CLIENTE_ESTRATEGICO_A+": [(10, 80)],
            "CLIENTE_ESTRATEGICO_A": [(11, 80), (10, 79.99), (20, 60)],
            "CLIENTE_IMPORTANTE_B+": [(21, 60), (20, 59.99), (50, 40)],
            "CLIENTE_IMPORTANTE_B": [(51, 40), (50, 39.99), (100, 20)],
            "CLIENTE_REGULAR_C+": [(101, 30)],
            "CLIENTE_REGULAR_C": [(101, 29.99), (1, 19.99), (1, 10)],
            "CLIENTE_OCASIONAL_D": [(1, 9.99)],
        },
    ),
    "health": (
        classes.HEALTH,
        ["delivered", "served", "alerts"],
        {
            "SALUD_EXCELENTE": [(95, 90, 10)],
            "SALUD_BUENA": [
                (94.99, 90, 10),
                (95, 89.99, 10),
                (95, 90, 10.01),
                (85, 80, 20),
            ],
            "SALUD_REGULAR": [
                (84.99, 80, 20),
                (85, 79.99, 20),
                (85, 80, 20.01),
                (70, 70, 40),
            ],
            "SALUD_DEFICIENTE": [
                (69.99, 70, 40),
                (70, 69.99, 40),
                (70, 70, 40.01),
                (50, 50, 300),
            ],
            "SALUD_CRITICA": [(49.99, 50, 0), (50, 49.99, 0)],
        },
    ),
    "main segment": (
        segments.MAIN_SEGMENT,
        ["tier", "rating", "delay"],
        {
            "VIP": [("PREMIUM", "BUENO", 10)],
            "Premium": [("PREMIUM", "BUENO", 10.01)],
            "Corporativo A": [("CORPORATIVO", "BUENO", 15)],
            "Corporativo B": [
                ("CORPORATIVO", "BUENO", 15.01),
                ("CORPORATIVO", "BUENO", None),
            ],
            "Masivo A": [("MASIVO", "BUENO", 99)],
            "Riesgo": [("PREMIUM", "MALO", 0), (None, "MALO", None)],
            "Estándar": [("premium", "BUENO", 0), ("PREMIUM", None, 0)],
        },
    ),
    "growth potential": (
        segments.GROWTH_POTENTIAL,
        ["rating", "share"],
        {
            "Alto Potencial": [("BUENO", 30)],
            "Medio Potencial": [("BUENO", 30.01), ("BUENO", 60)],
            "Saturado": [(None, 90.01)],
            "Bajo Potencial": [("BUENO", 60.01), ("BUENO", 90), ("MALO", 0)],
        },
    ),
    "customer class": (
        profile.CUSTOMER_CLASS,
        ["tier", "punctuality", "volume", "activity", "alerts"],
        {
            "VIP": [("PREMIUM", 90, 1000, 0, 99)],
            "PREMIUM": [
                ("PREMIUM", 89.99, 1000, 0, 0),
                ("PREMIUM", 90, 999.99, 0, 0),
                ("PREMIUM", 75, 0, 0, 0),
            ],
            "CORPORATIVO_A": [("CORPORATIVO", 80, 0, 0, 0)],
            "CORPORATIVO_B": [("CORPORATIVO", 79.99, 300, 80, 0)],
            "FRECUENTE": [(None, 0, 300, 80, 99)],
            "RIESGO": [(None, 49.99, 299.99, 80, 0), (None, 100, 300, 79.99, 50.01)],
            "OCASIONAL": [("PREMIUM", 74.99, 49.99, 0, 0)],
            "REGULAR": [(None, 50, 50, 0, 50)],
        },
    ),
}


def assert_labels(spark, expected):
    actual = spark.range(1).selectExpr(*expected).first()
    assert list(actual) == list(expected.values())


@pytest.mark.parametrize(
    ("rules", "scale"),
    THRESHOLD_CASES,
    ids=[scale.partition("|")[0] for _, scale in THRESHOLD_CASES],
)
def test_label_changes_just_past_each_threshold(spark, rules, scale):
    labels = scale.split("|")[::2]
    thresholds = list(map(Decimal, scale.split("|")[1::2]))
    offset = EPSILON if thresholds[0] < thresholds[1] else -EPSILON
    expected = {}
    for i, threshold in enumerate(thresholds):
        expected[rules.of(literal(threshold))] = labels[i]
        expected[rules.of(literal(threshold + offset))] = labels[i + 1]
    assert_labels(spark, expected)


@pytest.mark.parametrize("name", RULE_CASES)
def test_label_requires_all_rule_conditions(spark, name):
    rules, input_names, cases_by_label = RULE_CASES[name]
    expected = {
        rules.of(**dict(zip(input_names, map(literal, case), strict=True))): label
        for label, cases in cases_by_label.items()
        for case in cases
    }
    assert_labels(spark, expected)
