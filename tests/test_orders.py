"""Tests for the daily, monthly and current order tables against hand-computed results."""

import re
from datetime import date

import pytest

from mixlake.operators.frames import with_columns, create_local_df
from mixlake.operators.skew import GROUP_LIMIT_SETTING
from mixlake.plans.orders import cohorts, current, daily, monthly
from mixlake.plans.orders.products import (
    MONTH_KEYS,
    ORDERS_DAILY,
    ORDERS_MONTHLY,
    TRACKED_CLASSES,
    TRACKED_MEASURES,
)
from mixlake.plans.orders.refresh import refresh_orders_daily, refresh_orders_monthly
from mixlake.plans.orders.restatements import find_demand_restatements
from mixlake.sources.feeds import ORDERS
from tests.rows import data_files, make_orders, write_bronze, values
from tests.shuffles import collect_shuffle_metrics


def day_of(spark, *rows):
    (daily_row,) = daily.compute_daily_measures(make_orders(spark, *rows)).collect()
    return daily_row


def compute_monthly_measures(spark, *rows):
    return monthly.monthly_measures(
        daily.compute_daily_measures(make_orders(spark, *rows), variety=False)
    )


def test_boundary_points_get_first_matching_zone(spark):
    expected_zones = {
        (-12.0, -77.0): "ZONA_NORTE",
        (-12.15, -76.8): "ZONA_CENTRO",
        (-12.15000001, -76.8): "ZONA_SUR",
        (5, -76.5): "ZONA_ESTE",
        (-12.05, -77.25): "ZONA_OESTE",
        (-13, -77.0): "ZONA_PERIFERICA",
        (None, -76.6): "ZONA_SIN_COORDENADAS",
    }
    geography_df = daily.with_site_geography(
        make_orders(
            spark,
            *(
                {"obra_latitud": lat, "obra_longitud": lon}
                for lat, lon in expected_zones
            ),
        )
    )
    assert [row.zona_geografica_obra for row in geography_df.collect()] == list(
        expected_zones.values()
    )


def test_site_north_east_of_centre_keeps_published_labels(spark):
    daily_row = day_of(spark, {"obra_latitud": -12.0, "obra_longitud": -77.0})
    labels = (
        daily_row.cuadrante_obra,
        daily_row.anillo_distancia_obra,
        daily_row.densidad_urbana_obra,
    )
    assert labels == (
        "CUADRANTE_NOROESTE",
        "ANILLO_MEDIO_10KM",
        "DENSIDAD_MEDIA_RESIDENCIAL",
    )


@pytest.mark.parametrize(
    ("rows", "alert"),
    [
        ([{}, {"delv_qty": None}], "ALERTA: Pedidos no entregados"),
        ([{"delv_qty": 69.99}], "ALERTA: Bajo cumplimiento"),
        ([{"delv_qty": 70}], "ALERTA: Muchos faltantes"),
        ([{"delv_qty": 70}, {}], "OPERACION_NORMAL"),
        ([{"promedio_tiempo_vaciado": 320.01}], "ALERTA: Ciclos muy largos"),
        ([{}] * 21, "ALERTA: Sobrecarga operativa"),
        ([{"promedio_tiempo_vaciado": None}], "ALERTA: Baja eficiencia ciclo"),
        (
            [{"obra_latitud": -13}, {"obra_latitud": -13.5}],
            "ALERTA: Obras muy dispersas geográficamente",
        ),
        (
            [{"obra_latitud": -13}, {"obra_latitud": -13.1, "obra_longitud": -76.9}],
            "ALERTA: Área de cobertura muy amplia",
        ),
        ([{"obra_latitud": None}], "ALERTA: Faltan coordenadas geográficas"),
    ],
)
def test_highest_priority_alert_is_reported(spark, rows, alert):
    assert values(
        daily.compute_daily_measures(make_orders(spark, *rows), variety=False),
        "alerta_operacional",
    ) == [alert]


def test_performance_category_uses_unrounded_mean(spark):
    daily_row = day_of(spark, *[{"order_qty": 1000, "delv_qty": 979.96}] * 3)
    assert (daily_row.cumplimiento_promedio_dia, daily_row.categoria_performance) == (
        98.0,
        "PERFORMANCE_BUENA",
    )


def test_value_lists_sort_lexicographically_and_truncate_after_concatenation(spark):
    daily_row = day_of(
        spark,
        {"tamano_de_carga": 7.5, "short_prod_descr": "ñ" * 150},
        {"tamano_de_carga": 11, "short_prod_descr": "z" * 150},
    )
    assert (daily_row.tamanos_carga_utilizados, daily_row.elementos_utilizados) == (
        "11.00, 7.50",
        "",
    )
    assert daily_row.muestra_productos_utilizados == "z" * 150 + ", " + "ñ" * 48


def test_shares_are_null_when_zone_volume_is_zero(spark):
    zone_metrics_df = daily.compute_zone_metrics(
        make_orders(spark, {"order_qty": 5}, {"cust_code": "C2", "order_qty": -5})
    )
    assert values(
        zone_metrics_df,
        "ranking_cliente_dia_zona",
        "participacion_cliente_zona_dia_pct",
    ) == [(1, None), (2, None)]


def test_published_growth_skips_missing_months_but_calendar_growth_does_not(spark):
    rows = [
        {"order_date": "2024-01-10"},
        {"order_date": "2024-04-10", "order_qty": 150},
    ]
    published_df = monthly.with_trends(compute_monthly_measures(spark, *rows))
    assert values(
        published_df, "crecimiento_volumen_mes_pct", "volumen_acumulado_ano"
    ) == [(None, 100), (50.0, 250)]
    assert set(values(published_df, "clasificacion_crecimiento")) == {
        "DECRECIMIENTO_ALTO"
    }
    assert values(
        monthly.compute_calendar_trends(make_orders(spark, *rows)),
        "crecimiento_volumen_mes_pct",
    ) == [None, None]


def test_published_activity_frequency_ignores_leap_years(spark):
    rows = [{"order_date": f"2024-02-{day:02}"} for day in range(1, 30)]
    assert values(
        compute_monthly_measures(spark, *rows), "frecuencia_actividad_mes_pct"
    ) == [103.57]
    assert values(
        monthly.compute_calendar_trends(make_orders(spark, *rows)),
        "frecuencia_actividad_mes_pct",
    ) == [100.0]


def test_alert_rate_counts_daily_rows_and_can_exceed_100_percent(spark):
    monthly_df = compute_monthly_measures(
        spark, {"delv_qty": 0}, {"delv_qty": 0, "file_date": "2024-03-18"}
    )
    assert values(monthly_df, "porcentaje_dias_con_alertas", "salud_cliente") == [
        (200.0, "SALUD_CRITICA")
    ]


def test_late_arriving_file_refreshes_only_affected_month_partitions(spark, lake):
    rows = [
        {"order_date": "2024-01-31 23:59"},
        {"order_date": "2024-02-01"},
        {},
        {"order_date": None},
    ]
    refresh_orders_daily(lake, write_bronze(lake, ORDERS, *rows))
    refresh_orders_monthly(lake)
    files_before = data_files(lake.open(ORDERS_DAILY).location)

    late_row = {
        "order_date": "2024-02-01",
        "cust_code": "C2",
        "order_qty": 300,
        "file_date": "2024-04-01",
    }
    bronze = write_bronze(lake, ORDERS, late_row)
    assert (
        refresh_orders_daily(lake, bronze)
        == refresh_orders_monthly(lake)
        == {date(2024, 2, 1)}
    )
    assert values(lake.read(ORDERS_DAILY), "*") == values(
        daily.orders_daily(bronze.rows), "*"
    )
    assert values(lake.read(ORDERS_MONTHLY), "*") == values(
        monthly.monthly_measures(lake.read(ORDERS_DAILY)), "*"
    )
    unchanged_files = files_before & data_files(lake.open(ORDERS_DAILY).location)
    assert {path.parent.name for path in unchanged_files} == {
        "month=2024-01-01",
        "month=2024-03-01",
    }


def test_market_ranks_break_ties_by_customer_and_include_monthly_shares(spark):
    rows = [
        {"cust_code": "C3", "order_qty": 400},
        {"cust_code": "C2"},
        {"order_qty": 50},
        {"order_qty": 50},
    ]
    ranked_df = monthly.with_market_ranks(
        compute_monthly_measures(spark, *rows).select(*monthly.MARKET_INPUTS)
    )
    rank_columns = (
        f"ranking_{measure}_general_mes"
        for measure in ("pedidos", "volumen", "eficiencia")
    )
    share_columns = (
        f"participacion_{measure}_mercado_pct" for measure in ("pedidos", "volumen")
    )
    assert values(ranked_df, "cust_code", *rank_columns, *share_columns) == [
        ("C1", 1, 2, 1, 50, 16.667),
        ("C2", 2, 3, 2, 25, 16.667),
        ("C3", 3, 1, 3, 25, 66.667),
    ]


def test_restatements_distinguish_added_restated_and_reclassified_rows(spark):
    def make_snapshot(*rows):
        monthly_df = create_local_df(
            spark,
            rows,
            "cust_code string, volumen_pedido_mes int, salud_cliente string",
        )
        missing_columns = {
            *MONTH_KEYS,
            *TRACKED_MEASURES.values(),
            *TRACKED_CLASSES.values(),
        } - set(monthly_df.columns)
        return with_columns(
            monthly_df, **dict.fromkeys(missing_columns, "string(NULL)")
        )

    before_df = make_snapshot(
        ("same", 1, "good"),
        ("more", 1, "good"),
        ("worse", 1, "good"),
        ("gone", 1, "good"),
    )
    after_df = make_snapshot(
        ("same", 1, "good"),
        ("more", 2, "poor"),
        ("worse", 1, "poor"),
        ("new", 3, "good"),
    )
    changes_df = find_demand_restatements(before_df, after_df)
    assert values(
        changes_df, "cust_code", "change_type", "volumen_before", "volumen_after"
    ) == [
        ("more", "restated", 1, 2),
        ("new", "added", None, 3),
        ("worse", "reclassified", 1, 1),
    ]


def test_cohort_retention_includes_months_without_orders(spark):
    rows = [
        {"order_date": "2023-12-31"},
        {"order_date": "2023-12-01", "cust_code": "C2"},
        {"order_date": "2024-02-01"},
    ]
    retention_df = cohorts.compute_cohort_retention(make_orders(spark, *rows))
    assert values(retention_df, "months_since", "retention_pct", "order_qty") == [
        (0, 100, 200),
        (1, 0, 0),
        (2, 50, 100),
    ]


def test_upsert_is_idempotent_and_independent_of_file_order(spark, lake):
    january_df = make_orders(spark, *[{"file_date": "2024-01-08", "delv_qty": 9}] * 2)
    march_df = make_orders(spark, {"delv_qty": None}, {"order_code": 2})
    table_name = lake.qualify("comercial", "silver", "orders_current")
    for batch_df in (march_df, january_df, march_df, january_df):
        current.upsert_orders(batch_df, table_name)
    current_df = current.current_orders(spark, table_name)
    assert values(
        current_df, "order_code", "delv_qty", "first_file_date", "versions"
    ) == [
        (1, None, date(2024, 1, 8), 3),
        (2, 100, date(2024, 3, 11), 1),
    ]


def test_daily_table_shuffles_only_order_lines(spark):
    shuffle_metrics = collect_shuffle_metrics(
        daily.orders_daily(make_orders(spark, {}, {}, {"cust_code": "C2"}))
    )
    assert ["order_qty" in columns for columns, _ in shuffle_metrics] == [True, True]


@pytest.mark.parametrize("group_limit", [1, 3, 100])
def test_zone_metrics_are_independent_of_skew_threshold(spark, configure, group_limit):
    configure({GROUP_LIMIT_SETTING: group_limit})
    order_lines = [
        ("A", 4, 11, -12.0, 5),
        ("A", 4, 11, -12.0, 5),
        ("A", 4, 18, -12.0, None),
        ("A", 5, 11, -12.0, 7),
        ("B", 4, 11, -12.0, 30),
        ("C", 4, 11, None, 1),
        ("C", 4, 11, None, 2),
    ]
    rows = (
        {
            "cust_code": customer,
            "order_date": f"2024-03-0{order_day}",
            "file_date": f"2024-03-{file_day}",
            "obra_latitud": latitude,
            "obra_longitud": -77.0,
            "order_qty": quantity,
        }
        for customer, order_day, file_day, latitude, quantity in order_lines
    )
    cumulative_columns = ("pedidos_acumulados_mes_zona", "volumen_acumulado_mes_zona")
    rank_and_share_columns = (
        "ranking_cliente_dia_zona",
        "participacion_cliente_zona_dia_pct",
    )
    assert values(
        daily.orders_daily(make_orders(spark, *rows)),
        "cust_code",
        *cumulative_columns,
        *rank_and_share_columns,
    ) == [
        ("A", 2, 10, 2, 25),
        ("A", 3, 10, 3, 0),
        ("A", 4, 17, 1, 100),
        ("B", 1, 30, 1, 75),
        ("C", 2, 3, 1, 100),
    ]


def test_daily_table_codegen_stays_within_jit_method_size_limit(
    lake, configure, capsys
):
    daily_df = ORDERS_DAILY.stamped(
        daily.orders_daily(write_bronze(lake, ORDERS, {}).rows)
    )
    configure({"spark.sql.adaptive.enabled": False})
    daily_df.select("*").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
