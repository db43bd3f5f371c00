"""Tests for model performance on held-out data and for leakage of future data into predictions."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from mixlake.operators.frames import with_columns
from mixlake.plans.models import customers, queries, trips, volume
from mixlake.sources.dataset import read_customers, read_orders, read_tickets
from mixlake.sources.feeds import (
    TRIP_TIMESTAMP_COLUMNS,
    LEG_DURATION_COLUMNS,
    LINEAGE_COLUMNS,
)
from tests.comparing import connect_duckdb
from tests.rows import make_tickets, values

# Synthetic trips with null, zeroed, swapped and unsigned coordinates, and codes unseen in training.
EDGE_CASE_TRIPS = [
    {"obra_latitud": None, "plant_code": None, "start_time": None},
    {"obra_latitud": 0, "obra_longitud": 0, "load_num": "many"},
    {
        "obra_latitud": -77.05,
        "obra_longitud": -12.05,
        "plant_latitud": -12.1,
        "plant_longitud": -77,
    },
    {
        "obra_latitud": 12.05,
        "obra_longitud": 77.05,
        "plant_latitud": -12.1,
        "plant_longitud": -77,
    },
]


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def make_planned_trips(spark):
    return make_tickets(spark, *EDGE_CASE_TRIPS).drop(
        *TRIP_TIMESTAMP_COLUMNS, *LEG_DURATION_COLUMNS, *LINEAGE_COLUMNS, "delv_qty"
    )


def test_late_arrival_model_meets_auc_threshold_and_scores_planned_trips_after_reload(
    spark, large_dir, tmp_path
):
    scored = to_pandas(
        queries.late_arrival_model(spark, large_dir, model_path=str(tmp_path / "model"))
    )
    assert roc_auc(scored.is_late, scored.p_late) >= 0.75
    assert scored.p_late.mean() == pytest.approx(scored.is_late.mean(), abs=0.02)
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert all(
        0 < probability < 1
        for probability in values(
            trips.with_late_probability(loaded_model, make_planned_trips(spark)),
            "p_late",
        )
    )


def test_travel_time_model_beats_median_baseline_and_corrects_coordinates_after_reload(
    spark, large_dir, tmp_path
):
    scored = to_pandas(
        queries.travel_time_model(spark, large_dir, model_path=str(tmp_path / "model"))
    )
    actual = scored.tiempo_a_obra.astype(float)
    assert (actual - scored.predicted_minutes).abs().mean() <= 0.55 * (
        actual - actual.median()
    ).abs().mean()
    predictions = trips.with_predicted_travel_time(
        PipelineModel.load(str(tmp_path / "model")), make_planned_trips(spark)
    ).collect()
    assert all(5 < row.predicted_minutes < 200 for row in predictions)
    assert predictions[2].predicted_minutes == predictions[3].predicted_minutes


def test_trip_models_predict_with_empty_training_data(spark):
    late_probability_df = trips.with_late_probability(
        trips.fit_late_arrival(make_tickets(spark)), make_planned_trips(spark)
    )
    assert values(late_probability_df, "p_late") == [0.5] * len(EDGE_CASE_TRIPS)
    travel_time_df = trips.with_predicted_travel_time(
        trips.fit_travel_time(make_tickets(spark)), make_planned_trips(spark)
    )
    assert min(values(travel_time_df, "predicted_minutes")) > 0


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, large_dir):
    connection = connect_duckdb(large_dir)
    connection.register(
        "forecast", queries.plant_volume_forecast(spark, large_dir).toArrow()
    )
    errors = connection.sql(
        """SELECT count(*) / count(DISTINCT plant_code), sum((actual_qty - forecast_qty) ^ 2),
                  sum((actual_qty - ifnull(last_week, 0)) ^ 2)
           FROM (SELECT *, dayofweek(forecast_day) AS weekday FROM forecast)
           LEFT JOIN (SELECT plant_code, dayofweek(order_date) AS weekday, sum(delv_qty) AS last_week FROM raw_despachos
                      WHERE order_date >= '2024-05-27' AND order_date < '2024-06-03' GROUP BY ALL)
           USING (plant_code, weekday)"""
    )
    ((horizon_days, forecast_sse, baseline_sse),) = errors.fetchall()
    assert horizon_days == 28
    assert np.sqrt(forecast_sse / baseline_sse) <= 0.9


def test_constant_volume_forecast_ignores_data_after_cutoff(spark):
    monday_rows = [{"order_date": f"2024-05-{day:02}"} for day in (6, 13, 20, 27)]
    future_rows = [
        {"order_date": "2024-06-03", "delv_qty": 7},
        {"order_date": "2024-06-04", "plant_code": "new"},
    ]
    forecast_df = volume.forecast_plant_volume(
        make_tickets(spark, *monday_rows, *future_rows), date(2024, 6, 3), days=2
    )
    assert values(forecast_df, "actual_qty", "forecast_qty") == [
        (0, 0),
        (7, pytest.approx(100)),
    ]


def test_churn_model_meets_auc_threshold_without_temporal_leakage(spark, large_dir):
    scored = to_pandas(
        queries.customer_churn_model(spark, large_dir).orderBy("cust_code")
    )
    assert roc_auc(scored.churned, scored.p_churn) >= 0.8
    expected = connect_duckdb(large_dir).sql(
        """SELECT cust_code, max(order_date::DATE) FILTER (order_date < '2024-04-01') AS last_day,
                  NOT bool_or(order_date >= '2024-04-01' AND order_date < '2024-06-30')
           FROM raw_pedidos WHERE cust_code IS NOT NULL
           GROUP BY ALL HAVING last_day >= DATE '2024-04-01' - 180 ORDER BY ALL"""
    )
    assert (
        list(scored.drop(columns="p_churn").itertuples(index=False))
        == expected.fetchall()
    )

    history_dfs = [
        read(spark, large_dir).where("date(order_date) < '2024-04-01'")
        for read in (read_orders, read_tickets)
    ]
    history_scores_df = customers.predict_churn_risk(
        *history_dfs, read_customers(spark, large_dir), date(2024, 4, 1)
    )
    np.testing.assert_allclose(
        to_pandas(history_scores_df.orderBy("cust_code")).p_churn,
        scored.p_churn,
        atol=1e-9,
    )


def test_payment_rating_model_meets_auc_threshold_without_target_leakage(
    spark, large_dir
):
    scored = to_pandas(queries.payment_rating_model(spark, large_dir))
    labelled = scored.dropna(subset="is_bad")
    assert roc_auc(labelled.is_bad, labelled.p_bad) >= 0.8

    masked_df = with_columns(
        read_customers(spark, large_dir).drop("customer_behaviour_ranking"),
        customer_behaviour_calification="if(date(created_ts) < '2023-07-01', customer_behaviour_calification, NULL)",
    )
    masked_scores_df = customers.predict_bad_payer_risk(masked_df, date(2023, 7, 1))
    np.testing.assert_allclose(
        values(masked_scores_df, "p_bad"), sorted(scored.p_bad), atol=1e-9
    )
