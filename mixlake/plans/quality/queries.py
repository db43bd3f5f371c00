"""Data quality jobs that run on a dataset directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.quality import audits, contracts, matching
from mixlake.plans.runs import gold
from mixlake.sources.dataset import (
    REPORT_DATE,
    read_customers,
    read_orders,
    read_table,
    read_tickets,
)
from mixlake.sources.feeds import CUSTOMERS, DATED_FEEDS
from mixlake.sources.lake import Lake

CONTRACT_CHECK_DATE = REPORT_DATE + timedelta(days=1)


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed.bronze_name: read_table(spark, data_dir, feed.bronze_name)
        for feed in (*DATED_FEEDS, CUSTOMERS)
    }


def contract_check(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check the bronze tables against their owners' data contracts."""
    declared_contracts = read_table(spark, data_dir, "data_contracts")
    return contracts.check_contracts(
        declared_contracts, _read_bronze_tables(spark, data_dir), as_of
    )


def gold_contract_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    checked_on: date = CONTRACT_CHECK_DATE,
) -> DataFrame:
    """Publish the demand and punctuality tables, and check them against their owners' data contracts."""
    lake = Lake.scratch(spark)
    gold.publish_gold(
        lake, read_orders(spark, data_dir), read_tickets(spark, data_dir), as_of
    )
    return gold.check_declared_contracts(
        lake, read_table(spark, data_dir, "gold_contracts"), checked_on
    )


def order_ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order system's delivered quantities with the truck tickets."""
    return matching.reconcile_deliveries(
        read_orders(spark, data_dir), read_tickets(spark, data_dir)
    )


def unknown_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmatched customer codes that are dropped from the customer profile, and suggest corrections."""
    orders = read_orders(spark, data_dir)
    tickets = read_tickets(spark, data_dir)
    return matching.find_unknown_customer_codes(
        orders, tickets, read_customers(spark, data_dir)
    )


def ticket_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets whose recorded times and leg durations distort the cycle time metrics."""
    return audits.ticket_time_audit(read_tickets(spark, data_dir))


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze ingestion lag in weeks, to show when a month can be considered complete."""
    return audits.profile_late_rows(
        {
            feed.name: read_table(spark, data_dir, feed.bronze_name)
            for feed in DATED_FEEDS
        }
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column, as a basis for writing data contracts."""
    return audits.profile_columns(_read_bronze_tables(spark, data_dir))


def ticket_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample tickets from each plant and month to check against the paper waybills."""
    return audits.draw_audit_sample(read_tickets(spark, data_dir), size, seed)
