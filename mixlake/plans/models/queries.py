"""Run the models on a dataset directory. Each trains on rows before a cutoff date and scores the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.clock import start_of_day
from mixlake.functions.literals import literal
from mixlake.operators.frames import project, filter_not_null
from mixlake.plans.models import customers, trips, volume
from mixlake.sources.dataset import read_customers, read_orders, read_tickets

_TICKET_KEYS = ("tkt_code", "order_code", "start_time")


def _split_by_date(tickets: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = f"start_time < {start_of_day(literal(day))}"
    return tickets.filter(is_before_cutoff), tickets.filter(f"NOT {is_before_cutoff}")


def late_arrival_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2024, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a classifier for deliveries over 30 minutes late, then score tickets from ``score_from`` onwards."""
    train_df, test_df = _split_by_date(
        filter_not_null(read_tickets(spark, data_dir), "on_job_time"), score_from
    )
    scored_df = trips.with_late_probability(
        trips.fit_late_arrival(train_df, model_path), test_df
    )
    return project(scored_df, *_TICKET_KEYS, is_late=trips.IS_LATE, p_late="p_late")


def travel_time_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2024, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a plant-to-site travel time model, then score tickets from ``score_from`` onwards."""
    train_df, test_df = _split_by_date(
        read_tickets(spark, data_dir).filter("tiempo_a_obra > 0"), score_from
    )
    scored_df = trips.with_predicted_travel_time(
        trips.fit_travel_time(train_df, model_path), test_df
    )
    return scored_df.select(*_TICKET_KEYS, "tiempo_a_obra", "predicted_minutes")


def plant_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 6, 3)
) -> DataFrame:
    """Forecast each plant's daily volume for four weeks."""
    return volume.forecast_plant_volume(read_tickets(spark, data_dir), first_day)


def customer_churn_model(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict churn for recently active customers from demand, service and customer data."""
    orders = read_orders(spark, data_dir)
    tickets = read_tickets(spark, data_dir)
    return customers.predict_churn_risk(
        orders, tickets, read_customers(spark, data_dir), cut
    )


def payment_rating_model(
    spark: SparkSession, data_dir: str, proven_before: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on rated customers and predict bad-payer risk for newer or unrated customers."""
    return customers.predict_bad_payer_risk(
        read_customers(spark, data_dir), proven_before
    )
