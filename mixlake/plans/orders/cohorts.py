"""Customer retention by cohort, defined by the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import month_label, month_ordinal
from mixlake.functions.numbers import percent, total
from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.plans.orders.monthly import aggregate_customer_months


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort, through the last month with any order."""
    activity_df = aggregate(
        with_columns(
            aggregate_customer_months(orders),
            first_month="min(month) OVER (PARTITION BY cust_code)",
        ),
        ["first_month", f"{month_ordinal('month')} AS number"],
        customers="count(*)",
        volume=total("volume"),
    )
    # The data is small from here: one row per cohort month, with at most one map entry per activity month.
    cohorts_df = aggregate(
        activity_df,
        ["first_month"],
        first="min(number)",
        last="max(number)",
        months="map_from_entries(collect_list(struct(number, struct(customers, volume))))",
    )
    cohort_months_df = with_columns(
        with_columns(cohorts_df, last="max(last) OVER ()"),
        number="explode(sequence(first, last))",
    )
    active_customers_expr = "coalesce(months[number].customers, 0)"
    return project(
        cohort_months_df,
        cohort=month_label("first_month"),
        months_since="number - first",
        cohort_size="months[first].customers",
        ordering_customers=active_customers_expr,
        retention_pct=percent(active_customers_expr, "months[first].customers"),
        order_qty="coalesce(months[number].volume, 0)",
    )
