"""Tests for data contracts, reconciliations and audits."""

from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

from mixlake.plans.quality import audits, matching, queries
from mixlake.plans.quality.contracts import (
    DataContract,
    ContractError,
    check_contracts,
    raise_on_violations,
)
from mixlake.sources.feeds import TRIP_TIMESTAMP_COLUMNS
from mixlake.statements import load_statement
from tests.comparing import connect_duckdb
from tests.rows import make_customers, make_orders, make_tickets, values


def test_contract_checks_count_violations_and_fail_on_missing_columns(spark):
    # These email addresses are synthetic test data.
    emails = [
        "ana@example.com",
        "a@.b.c",
        None,
        "",
        "ana@example",
        "a b@example.com",
        "a@b.c\n",
        "a@.c",
        "a@b.",
    ]
    customers_df = make_customers(
        spark,
        *({"email_id": email, "created_ts": "2024-03-13 23:59"} for email in emails),
    )
    contract = DataContract(
        "p",
        "t",
        "updated_daily",
        ["email_id", "EMAIL_ID"],
        ["email_id"],
        ["created_ts", "no_cli"],
    )
    assert values(
        check_contracts(contract.frame(spark), {"t": customers_df}, date(2024, 3, 13)),
        "* EXCEPT (table_name)",
    ) == [
        ("p", "dob", "created_ts", 0, True),
        ("p", "dob", "no_cli", None, False),
        ("p", "email", "email_id", 6, False),
        ("p", "not_null", "EMAIL_ID", None, False),
        ("p", "not_null", "email_id", 1, False),
        ("p", "updated_daily", "file_date", 1, False),
    ]


def test_raise_on_violations_reports_failed_rule(spark):
    contract_df = DataContract("p", "t", "updated_monthly", ["cust_code"]).frame(spark)
    raise_on_violations(
        check_contracts(
            contract_df, {"t": make_customers(spark, {})}, date(2024, 4, 11)
        )
    )
    with pytest.raises(ContractError, match=r"not_null on t.cust_code \(1\)"):
        raise_on_violations(
            check_contracts(
                contract_df,
                {"t": make_customers(spark, {"cust_code": None})},
                date(2024, 4, 11),
            )
        )


def test_reconciliation_deduplicates_tickets_unless_code_is_null(spark):
    duplicates = [
        {"tkt_code": "a", "delv_qty": 90},
        {"tkt_code": "a", "delv_qty": 80, "file_date": "2024-03-18"},
    ]
    tickets_df = make_tickets(
        spark, *duplicates, *[{"delv_qty": 10}] * 2, {"order_code": 3}
    )
    reconciled_df = matching.reconcile_deliveries(
        make_orders(spark, {}, {"order_code": 2}), tickets_df
    )
    assert values(reconciled_df, "order_code", "tickets", "difference", "status") == [
        (1, 3, 0, "match"),
        (2, 0, -100, "no_tickets"),
        (3, 1, 100, "no_order"),
    ]


def test_unknown_customer_code_suggestions_ignore_padding(spark):
    orders_df = make_orders(
        spark, {"cust_code": " 007"}, {"cust_code": "7"}, {"cust_code": "70"}
    )
    customers_df = make_customers(spark, {"cust_code": "7"}, {"cust_code": "07"})
    unmatched_df = matching.find_unknown_customer_codes(
        orders_df, make_tickets(spark), customers_df
    )
    assert values(unmatched_df, "cust_code", "suggested_code") == [
        (" 007", "07"),
        ("70", None),
    ]


def test_leg_duration_audit_has_inclusive_one_minute_tolerance(spark):
    timestamps = {
        column: f"2024-03-05 {8 + i // 3:02}:{i % 3 * 20:02}"
        for i, column in enumerate(TRIP_TIMESTAMP_COLUMNS)
    }
    tickets_df = make_tickets(
        spark,
        *({**timestamps, "tiempo_espera": wait} for wait in (19, 21, 21.01, None)),
    )
    assert values(
        audits.ticket_time_audit(tickets_df),
        "leg_mismatch",
        "missing_leg",
        "clean_tickets",
    ) == [(1, 1, 2)]


def test_approx_column_profile_matches_exact_profile_within_tolerance(spark, odd_dir):
    exact = {
        row[:-1]: row[-1]
        for row in connect_duckdb(odd_dir)
        .sql(load_statement("exact_column_profile"))
        .fetchall()
    }
    approx = {
        row[:-1]: row[-1]
        for row in queries.approx_column_profile(spark, odd_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - expected) <= max(0.05 * expected, 2)
        for key, expected in exact.items()
    )


def test_all_null_column_has_zero_distinct_values(spark):
    profile_df = audits.profile_columns(
        {"t": make_customers(spark, {}).select("email_id")}
    )
    assert values(profile_df, "*") == [("t", "email_id", 1, 1, 0, 0)]


def test_audit_sample_is_uniform_within_each_stratum(spark, large_dir):
    strata = connect_duckdb(large_dir).sql(
        """SELECT plant_code, strftime(order_date, '%Y-%m'), list(DISTINCT tkt_code ORDER BY tkt_code)
           FROM raw_despachos WHERE plant_code || order_date || tkt_code IS NOT NULL GROUP BY ALL"""
    )
    codes_by_stratum = {row[:2]: row[2] for row in strata.fetchall()}
    weights_by_stratum = defaultdict(list)
    percentile_ranks = []
    for row in queries.ticket_audit_sample(spark, large_dir).collect():
        weights_by_stratum[row[:2]].append(row.weight)
        percentile_ranks.append(
            (codes_by_stratum[row[:2]].index(row.tkt_code) + 0.5) / row.stratum_tickets
        )
    for stratum, codes in codes_by_stratum.items():
        assert len(weights_by_stratum[stratum]) == min(len(codes), 25)
        assert sum(weights_by_stratum[stratum]) == pytest.approx(len(codes))
    assert mean(percentile_ranks) == pytest.approx(0.5, abs=0.02)


def test_rows_count_as_late_from_second_file_after_order_date(spark):
    orders_df = make_orders(
        spark,
        {},
        {"order_date": "2024-03-04"},
        {"order_date": "2024-03-03"},
        {"file_date": "2024-04-01"},
    )
    profile_df = audits.profile_late_rows({"pedidos": orders_df})
    assert values(profile_df, "weeks_late", "row_count", "arrived_pct") == [
        (0, 2, 50),
        (1, 1, 75),
        (3, 1, 100),
    ]
