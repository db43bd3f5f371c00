"""Check that queries return the same results as their reference SQL statements."""

import pytest

from mixlake.cli import QUERIES
from mixlake.statements import load_statement
from tests.comparing import assert_matches_sql

SQL_NAME_BY_QUERY = {
    "orders_current_upsert": "current_orders",
    "stream_order_otif": "order_otif",
    "stream_order_progress": "order_progress",
    "stream_plant_hourly": "plant_hourly",
    "stream_site_sessions": "site_sessions",
    "stream_ticket_dedup": "distinct_tickets",
}

# Approximations, samples and models are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_column_profile",
    "approx_leg_percentiles",
    "approx_plant_reach",
    "customer_churn_model",
    "dispatch_cycle_preview",
    "late_arrival_model",
    "payment_rating_model",
    "plant_volume_forecast",
    "ticket_audit_sample",
    "travel_time_model",
}

QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_statement(SQL_NAME_BY_QUERY.get(name, name)),
        data_dir,
    )


@pytest.mark.parametrize(
    "name", ["customer_profile", "plant_daily", "landing_misfit_values"]
)
def test_query_does_not_rely_on_ansi_mode(spark, configure, data_dir, name):
    configure({"spark.sql.ansi.enabled": False})
    check(spark, name, data_dir)
