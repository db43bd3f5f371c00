"""Customer churn and payment risk models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from mixlake.functions.clock import start_of_day
from mixlake.functions.literals import literal
from mixlake.functions.numbers import safe_divide
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    project,
    filter_not_null,
    union_all,
)
from mixlake.plans.models.linear import (
    FeatureSpec,
    categorical_feature,
    clipped_feature,
    fit_classifier,
    with_probability,
)
from mixlake.plans.models.trips import IS_LATE
from mixlake.session import checkpoint

LOOKBACK_DAYS = 180
HORIZON_DAYS = 90

_PAYMENT_DELAY = clipped_feature("average_delay", 0, 120)

_CHURN_FEATURES = {
    "silence": "log1p(datediff(cut, last_order_day))",
    "silence_in_months": "datediff(cut, last_order_day) / 30",
    "tenure": "log1p(least(datediff(cut, first_order_day), 365))",
    "days_last_month": "log1p(days_30)",
    "days_last_quarter": "log1p(days_90)",
    "days_last_year": "log1p(days_365)",
    "volume": "log1p(greatest(double(recent_volume), 0))",
    "late_share": "(late_tickets + 1) / (timed_tickets + 8)",
    "tier": categorical_feature("corporative_segmentation"),
    "kind": categorical_feature("client_type"),
    "payment_delay": f"log1p({_PAYMENT_DELAY})",
}

_PAYMENT_FEATURES = {
    "payment_delay": f"log1p({_PAYMENT_DELAY})",
    "payment_delay_in_months": f"{_PAYMENT_DELAY} / 30",
    "has_delay": categorical_feature(f"{_PAYMENT_DELAY} IS NOT NULL"),
    "free_credit": clipped_feature(
        safe_divide("available_credit", "credit_line"), -0.5, 1.5
    ),
    "has_credit": categorical_feature(
        f"{safe_divide('available_credit', 'credit_line')} IS NOT NULL"
    ),
    "tier": categorical_feature("upper(trim(corporative_segmentation))"),
}


def predict_churn_risk(
    orders: DataFrame,
    tickets: DataFrame,
    customers: DataFrame,
    cutoff: date,
    num_training_cutoffs: int = 8,
) -> DataFrame:
    """Predict the probability of no orders in the 90 days from ``cutoff`` for customers who ordered in the prior 180.

    The model is trained on ``num_training_cutoffs`` earlier cutoff dates whose labels were all known by
    ``cutoff``. The returned ``churned`` column is the observed outcome and is not used in the prediction.
    """
    training_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS + step * HORIZON_DAYS // 2)
        for step in range(num_training_cutoffs)
    ]
    customer_attributes_df = aggregate(
        customers,
        ["cust_code"],
        **{
            name: f"max({name})"
            for name in ("corporative_segmentation", "client_type", "average_delay")
        },
    )
    examples_df = checkpoint(
        _build_churn_examples(orders, tickets, [cutoff, *training_cutoffs]).join(
            customer_attributes_df, "cust_code", "left"
        )
    )
    model = fit_classifier(
        examples_df.filter(f"cut < {literal(cutoff)}"),
        FeatureSpec(_CHURN_FEATURES),
        "churned",
        penalty=0.01,
    )
    scored_df = with_probability(
        model, examples_df.filter(f"cut = {literal(cutoff)}"), "p_churn"
    )
    return scored_df.select("cust_code", "last_order_day", "churned", "p_churn")


def _build_churn_examples(
    orders: DataFrame, tickets: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build historical features and a churn label for each recently active customer at each cutoff.

    Rows are aggregated by customer and day before being exploded across the cutoffs. Each ticket is dated
    by the latest of its timestamps.
    """
    events_df = union_all(
        [
            project(
                filter_not_null(orders, "cust_code", "order_date"),
                "cust_code",
                "order_qty",
                day="date(order_date)",
                ordered="true",
            ),
            project(
                filter_not_null(tickets, "cust_code", "order_date"),
                "cust_code",
                day="date(greatest(order_date, start_time, on_job_time))",
                is_late=IS_LATE,
            ),
        ]
    )
    daily_df = aggregate(
        events_df,
        ["cust_code", "day"],
        ordered="count(ordered) > 0",
        volume="sum(order_qty)",
        timed="count(is_late)",
        late="count_if(is_late)",
    )

    def in_lookback_expr(num_days: int) -> str:
        return f"datediff(cut, day) BETWEEN 1 AND {num_days}"

    examples_df = aggregate(
        with_columns(
            daily_df, cut=f"explode(array({', '.join(map(literal, cutoffs))}))"
        ),
        ["cust_code", "cut"],
        first_order_day="min(if(ordered AND day < cut, day, NULL))",
        last_order_day="max(if(ordered AND day < cut, day, NULL))",
        **{
            f"days_{num_days}": f"count_if(ordered AND {in_lookback_expr(num_days)})"
            for num_days in (30, 90, 365)
        },
        recent_volume=f"sum(if({in_lookback_expr(LOOKBACK_DAYS)}, volume, 0))",
        timed_tickets=f"sum(if({in_lookback_expr(LOOKBACK_DAYS)}, timed, 0))",
        late_tickets=f"sum(if({in_lookback_expr(LOOKBACK_DAYS)}, late, 0))",
        churned=f"count_if(ordered AND datediff(day, cut) BETWEEN 0 AND {HORIZON_DAYS - 1}) = 0",
    )
    return examples_df.filter(f"datediff(cut, last_order_day) <= {LOOKBACK_DAYS}")


def predict_bad_payer_risk(customers: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on rated customers created before ``training_cutoff`` and predict the probability of MALO for the rest."""
    labelled_df = with_columns(
        filter_not_null(customers, "cust_code"),
        is_bad="CASE customer_behaviour_calification WHEN 'MALO' THEN true WHEN 'BUENO' THEN false END",
    )
    is_training_row = f"(is_bad IS NOT NULL AND created_ts < {start_of_day(literal(training_cutoff))}) IS TRUE"
    model = fit_classifier(
        labelled_df.filter(is_training_row),
        FeatureSpec(_PAYMENT_FEATURES),
        "is_bad",
        penalty=0.01,
    )
    return with_probability(
        model, labelled_df.filter(f"NOT {is_training_row}"), "p_bad"
    ).select("cust_code", "is_bad", "p_bad")
