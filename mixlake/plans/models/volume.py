"""Forecast daily plant volume as an exponentially weighted level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from mixlake.functions.literals import literal
from mixlake.functions.numbers import safe_divide, total
from mixlake.operators.frames import aggregate, with_columns, project, filter_not_null
from mixlake.session import checkpoint

# Exponential decay half-lives. The level tracks the season, while the weekday pattern is nearly constant.
LEVEL_HALF_LIFE_WEEKS = 8
PATTERN_HALF_LIFE_WEEKS = 52

# Weeks of history at which a plant's own weekday pattern and the global pattern are weighted equally.
PATTERN_PRIOR_WEEKS = 26


def forecast_plant_volume(
    tickets: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Compute each plant's ``forecast_qty`` for ``days`` days from ``start_date``, using only earlier data.

    After a plant's first ticket, days without tickets count as 0. ``actual_qty`` is the observed daily
    volume, included for forecast evaluation.
    """
    start_expr = literal(start_date)
    valid_df = filter_not_null(tickets, "plant_code", "order_date")
    daily_df = checkpoint(
        aggregate(
            valid_df,
            ["plant_code", "date(order_date) AS day"],
            volume=total("delv_qty"),
        )
    )
    history_df = with_columns(
        daily_df.filter(f"day < {start_expr}"),
        age=f"datediff({start_expr}, day)",
        load="greatest(double(volume), 0)",
    )

    def decayed_volume_expr(half_life_weeks: int) -> str:
        return f"load * pow(0.5, (age - 1) DIV 7 / {half_life_weeks})"

    pattern_volume_expr = decayed_volume_expr(PATTERN_HALF_LIFE_WEEKS)
    weekday_shares = (
        safe_divide(
            f"sum(if(weekday(day) = {weekday}, {pattern_volume_expr}, 0))",
            f"sum({pattern_volume_expr})",
        )
        for weekday in range(7)
    )
    pattern_expr = f"array({', '.join(weekday_shares)})"
    decay_factor = f"pow(0.5, 1 / {LEVEL_HALF_LIFE_WEEKS})"
    plant_stats_df = aggregate(
        history_df,
        ["plant_code"],
        per_week=f"sum({decayed_volume_expr(LEVEL_HALF_LIFE_WEEKS)}) * (1 - {decay_factor}) / (1 - pow({decay_factor}, max(age) / 7))",
        own_pattern=pattern_expr,
        trust=f"max(age) / (max(age) + {7 * PATTERN_PRIOR_WEEKS})",
    ).withColumn(
        "common_pattern", aggregate(history_df, [], pattern=pattern_expr).scalar()
    )

    horizon_df = with_columns(
        plant_stats_df,
        day=f"explode(sequence({start_expr}, date_add({start_expr}, {days - 1})))",
    )
    blended_share = (
        "trust * own_pattern[weekday(day)] + (1 - trust) * common_pattern[weekday(day)]"
    )
    return project(
        horizon_df.join(daily_df, ["plant_code", "day"], "left"),
        "plant_code",
        forecast_day="day",
        actual_qty="coalesce(volume, 0)",
        forecast_qty=f"coalesce(per_week * ({blended_share}), 0)",
    )
