"""Customer jobs that read from a dataset directory. Jobs that persist a table write to a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.customers import holdings, products, profile, segments
from mixlake.plans.dispatches.otif import order_otif
from mixlake.plans.dispatches.punctuality import (
    customer_punctuality,
    compute_overall_service,
)
from mixlake.plans.orders.daily import compute_daily_measures
from mixlake.plans.orders.monthly import monthly_measures
from mixlake.sources.dataset import (
    REPORT_DATE,
    read_customers,
    read_orders,
    read_tickets,
)
from mixlake.sources.lake import Lake


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_customers(read_customers(spark, data_dir))


def _publish_profile(
    spark: SparkSession, data_dir: str, service: DataFrame
) -> DataFrame:
    monthly_demand = monthly_measures(
        compute_daily_measures(read_orders(spark, data_dir), variety=False)
    )
    profile_df = profile.customer_profile(
        _load_segments(spark, data_dir), monthly_demand, service
    )
    return profile.sort_by_class_priority(
        Lake.scratch(spark).publish(products.CUSTOMER_PROFILE, profile_df)
    )


def customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish each customer's score and class per serving plant, and return the rows in priority order."""
    return _publish_profile(
        spark,
        data_dir,
        customer_punctuality(order_otif(read_tickets(spark, data_dir)), as_of),
    )


def customer_profile_overall(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish one profile row per customer record, using service metrics aggregated across all plants."""
    return _publish_profile(
        spark,
        data_dir,
        compute_overall_service(order_otif(read_tickets(spark, data_dir)), as_of),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's payment, credit and main segment, growth potential and sales priority."""
    return Lake.scratch(spark).publish(
        products.CUSTOMER_SEGMENTS, _load_segments(spark, data_dir)
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean credit and mean payment delay for each main segment."""
    return segments.summarize_segments(_load_segments(spark, data_dir))


def active_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish the active customer directory."""
    active_df = segments.get_active_customers(read_customers(spark, data_dir), as_of)
    return Lake.scratch(spark).publish(products.ACTIVE_CUSTOMERS, active_df)


def segment_service_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OTIF metrics by segment, plant and month, with subtotals, to compare service across segments."""
    return profile.service_by_segment(
        order_otif(read_tickets(spark, data_dir)), _load_segments(spark, data_dir)
    )


def holding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's top-level holding company and aggregate demand per group."""
    return holdings.holding_rollup(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )
