"""Customer segmentation and the active customer directory, derived only from customer master data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from mixlake.functions.literals import literal
from mixlake.functions.numbers import remove_float_noise, mean, percent, round_half_up
from mixlake.functions.rules import (
    CaseRules,
    bucket_by_lower_bound,
    bucket_by_upper_bound,
)
from mixlake.operators.frames import aggregate, with_columns, filter_not_null
from mixlake.plans.customers.products import ACTIVE_CUSTOMERS, CUSTOMER_SEGMENTS

# The source flag is a boolean, or a Y/N string when loaded with schema inference.
IS_ACTIVE = "try_cast(active_flg AS BOOLEAN)"

# Published as credit utilization, although it is the percentage of credit still available.
_CREDIT_SHARE = percent("available_credit", "credit_line", 2)

# Published segments, with thresholds defined by marketing. Delay is in days.
_GOOD = "{rating} = 'BUENO'"
_BAD = "{rating} = 'MALO'"
_GOOD_PREMIUM = _GOOD + " AND {tier} = 'PREMIUM'"
_GOOD_CORPORATE = _GOOD + " AND {tier} = 'CORPORATIVO'"
_GOOD_MASS = _GOOD + " AND {tier} = 'MASIVO'"

PAYMENT_SEGMENT = bucket_by_upper_bound(
    {"Excelente": 5, "Bueno": 15, "Regular": 30}, "Deficiente"
)
CREDIT_SEGMENT = bucket_by_lower_bound(
    {"Alto": 500_000, "Medio": 100_000, "Bajo": 20_000}, "Mínimo"
)
MAIN_SEGMENT = CaseRules(
    {
        "VIP": _GOOD_PREMIUM + " AND {delay} <= 10",
        "Premium": _GOOD_PREMIUM,
        "Corporativo A": _GOOD_CORPORATE + " AND {delay} <= 15",
        "Corporativo B": _GOOD_CORPORATE,
        "Masivo A": _GOOD_MASS,
        "Riesgo": _BAD,
    },
    "Estándar",
)
GROWTH_POTENTIAL = CaseRules(
    {
        "Alto Potencial": _GOOD + " AND {share} <= 30",
        "Medio Potencial": _GOOD + " AND {share} <= 60",
        "Saturado": "{share} > 90",
    },
    "Bajo Potencial",
)
SALES_PRIORITY_RULES = CaseRules(
    {1: _GOOD_PREMIUM, 2: _GOOD_CORPORATE, 3: _GOOD_MASS, 5: _BAD}, 4
)


def segment_customers(customers: DataFrame) -> DataFrame:
    """Every customer row with its segments, growth potential and sales priority."""
    rule_columns = {
        "tier": "corporative_segmentation",
        "rating": "customer_behaviour_calification",
    }
    segmented = with_columns(
        with_columns(
            customers, active_flg=IS_ACTIVE, credit_utilization_pct=_CREDIT_SHARE
        ),
        segmento_pago=PAYMENT_SEGMENT.of("average_delay"),
        segmento_credito=CREDIT_SEGMENT.of("credit_line"),
        segmento_principal=MAIN_SEGMENT.of(delay="average_delay", **rule_columns),
        potencial_crecimiento=GROWTH_POTENTIAL.of(
            share="credit_utilization_pct", **rule_columns
        ),
        prioridad_comercial=SALES_PRIORITY_RULES.of(**rule_columns),
    )
    return CUSTOMER_SEGMENTS.shape(segmented)


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return the customer count, mean credit and mean payment delay per main segment, largest first."""
    segment_stats = aggregate(
        segments,
        ["segmento_principal"],
        total_clientes="count(*)",
        utilizacion_credito_promedio=mean("credit_utilization_pct", 2),
        delay_promedio_dias=round_half_up(
            remove_float_noise("avg(average_delay)", 3), 1
        ),
        linea_credito_promedio=round_half_up(
            remove_float_noise("avg(credit_line)", 0), 0
        ),
    )
    # The unpartitioned window is safe because there is only one row per segment.
    summary = with_columns(
        segment_stats,
        porcentaje_total=percent("total_clientes", "sum(total_clientes) OVER ()", 2),
    )
    return summary.orderBy(
        "total_clientes", "segmento_principal", ascending=[False, True]
    )


def get_active_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Return active customers with a non-null code, including their tenure in days on ``as_of``."""
    active_df = with_columns(
        filter_not_null(customers, "cust_code").filter(IS_ACTIVE),
        credit_utilization_pct=_CREDIT_SHARE,
        days_since_creation=f"datediff({literal(as_of)}, date(created_ts))",
    )
    return ACTIVE_CUSTOMERS.shape(active_df)
