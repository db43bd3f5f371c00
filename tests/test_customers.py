"""Hand-computed test cases for customer segments, profiles, SCD Type 2 history and holding rollups."""

from datetime import date

import pytest

from mixlake.plans.customers import profile, queries, segments
from mixlake.plans.customers.history import merge_snapshot
from mixlake.plans.customers.holdings import holding_rollup
from mixlake.plans.dispatches.otif import order_otif
from mixlake.plans.dispatches.punctuality import customer_punctuality
from mixlake.plans.orders.daily import compute_daily_measures
from mixlake.plans.orders.monthly import monthly_measures
from tests.rows import make_customers, make_orders, make_tickets, values

JUNE, JULY, AUGUST = (date(2024, month, 1) for month in (6, 7, 8))


def build_profile(spark, customer, order_rows=(), ticket_rows=()):
    monthly_df = monthly_measures(
        compute_daily_measures(make_orders(spark, *order_rows), variety=False)
    )
    punctuality_df = customer_punctuality(
        order_otif(make_tickets(spark, *ticket_rows)), JULY
    )
    return profile.customer_profile(
        segments.segment_customers(make_customers(spark, customer)),
        monthly_df,
        punctuality_df,
    )


def test_unknown_credit_and_delay_map_to_lowest_segments(spark):
    row = {
        "corporative_segmentation": "PREMIUM",
        "credit_line": 0,
        "available_credit": 5,
    }
    segment_columns = (
        "segmento_pago",
        "segmento_credito",
        "segmento_principal",
        "potencial_crecimiento",
    )
    expected = (None, "Deficiente", "Mínimo", "Premium", "Bajo Potencial")
    assert values(
        segments.segment_customers(make_customers(spark, row)),
        "credit_utilization_pct",
        *segment_columns
    ) == [expected]


def test_get_active_customers_accepts_string_active_flag(spark):
    customers_df = make_customers(
        spark,
        {"created_ts": "2024-06-30 23:00"},
        {"active_flg": False},
        {"cust_code": None},
    )
    string_flag_df = customers_df.selectExpr(
        "* EXCEPT (active_flg)", "if(active_flg, 'Y', 'N') AS active_flg"
    )
    assert values(
        segments.get_active_customers(string_flag_df, JULY),
        "active_flg",
        "days_since_creation",
    ) == [(True, 1)]


def test_customer_without_activity_is_classified_as_risk(spark):
    assert values(
        build_profile(spark, {}),
        "* EXCEPT (cust_code, brand_name, corporative_segmentation)",
    ) == [(0, 0, "Sin Zona", 0, "RIESGO", "Sin Actividad", "INACTIVO")]


def test_profile_uses_latest_month_and_has_one_row_per_plant(spark):
    order_rows = [
        {"order_date": "2022-01-01"},
        {"order_date": "2023-02-01", "order_qty": 1000, "delv_qty": 905},
    ]
    ticket_rows = [{}, {"plant_name": "South", "on_job_time": None}]
    profile_df = build_profile(
        spark, {"corporative_segmentation": "PREMIUM"}, order_rows, ticket_rows
    )
    assert values(
        profile_df,
        "score_operacional",
        "clasificacion_cliente",
        "ultimo_periodo_activo",
    ) == [
        (27.2, "RIESGO", "2023"),
        (77.2, "VIP", "2023"),
    ]


def test_profile_is_sorted_by_class_priority_score_and_volume(spark, data_dir):
    sort_keys = [
        (
            profile.CLASS_PRIORITY.index(row.clasificacion_cliente),
            -row.score_operacional,
            -row.volumen_pedido_mes,
        )
        for row in queries.customer_profile(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_merge_snapshot_closes_and_opens_scd2_versions(spark, lake):
    def merge(snapshot_date, **credit_lines):
        snapshot_df = make_customers(
            spark,
            *(
                {"cust_code": code, "credit_line": line}
                for code, line in credit_lines.items()
            )
        )
        return values(
            merge_snapshot(lake, snapshot_df, snapshot_date),
            "cust_code",
            "valid_from",
            "valid_to",
            "credit_line",
        )

    june_history = merge(JUNE, changed=1, gone=1, same=None)
    july_history = merge(JULY, changed=2, new=1, same=None)
    assert july_history == [
        ("changed", JUNE, JULY, 1),
        ("changed", JULY, None, 2),
        ("gone", JUNE, JULY, 1),
        ("new", JULY, None, 1),
        ("same", JUNE, None, None),
    ]
    assert merge(JULY, changed=2, new=1, same=None) == july_history
    with pytest.raises(ValueError, match="later than"):
        merge(JUNE, same=None)
    assert merge(JULY, changed=1, gone=1, same=None) == june_history
    assert {valid_to for _, _, valid_to, _ in merge(AUGUST)} == {AUGUST}


def test_holding_rollup_stops_at_unknown_parents_and_cycles_have_no_root(spark):
    edges = [
        ("a", "b"),
        ("a", "z"),
        ("a", "a"),
        ("b", "outsider"),
        ("p", "q"),
        ("q", "p"),
        ("self", "self"),
    ]
    customers_df = make_customers(
        spark,
        *(
            {"cust_code": code, "client_parent_holding_id": parent}
            for code, parent in edges
        )
    )
    rollup_df = holding_rollup(
        customers_df, make_orders(spark, {"cust_code": "a"}, {"cust_code": "p"})
    )
    assert values(rollup_df, "*") == [
        ("a", "outsider", 2, False, 100, 2, 100),
        ("b", "outsider", 1, False, 0, 2, 100),
        ("p", None, None, True, 100, None, None),
        ("q", None, None, True, 0, None, None),
        ("self", "self", 0, False, 0, 1, 0),
    ]


def test_segment_summary_reports_counts_and_averages(spark):
    credit_rows = [{"credit_line": 1000, "available_credit": 250, "average_delay": 3}]
    credit_rows.append({"credit_line": 2001, "average_delay": 4})
    segmented_df = segments.segment_customers(
        make_customers(spark, *credit_rows, {"customer_behaviour_calification": "MALO"})
    )
    assert values(segments.summarize_segments(segmented_df), "*") == [
        ("Masivo A", 2, 25, 3.5, 1501, 66.67),
        ("Riesgo", 1, None, None, None, 33.33),
    ]


def test_service_subtotals_count_each_order_once_at_every_level(spark):
    late_ticket = {
        "order_code": 2,
        "plant_name": "South",
        "on_job_time": "2024-03-05 09:00",
    }
    otif_df = order_otif(
        make_tickets(spark, {}, late_ticket, {"order_code": 3, "cust_code": "unknown"})
    )
    subtotals_df = profile.service_by_segment(
        otif_df, segments.segment_customers(make_customers(spark, {}, {}))
    )
    assert values(subtotals_df.groupBy("total_level").sum("total_ordenes"), "*") == [
        (level, 3) for level in range(8)
    ]
    assert values(
        subtotals_df.filter("total_level IN (3, 7)"),
        "segmento_principal",
        "tasa_otif_pct",
    ) == [
        (None, 66.67),
        ("Masivo A", 50),
        ("Sin Cliente", 100),
    ]
