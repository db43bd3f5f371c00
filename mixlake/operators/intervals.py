"""Skew-tolerant operators on time intervals defined by the ``starts`` and ``ends`` columns.

All operators except ``sessionize`` deduplicate identical input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from mixlake.functions.clock import start_of_day, to_whole_seconds
from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.operators.skew import GroupSpec, apply_with_skew_handling
from mixlake.operators.slices import ROWS_BEFORE_CURRENT
from mixlake.operators.windows import (
    with_preceding_max,
    with_lookback_columns,
    with_running_sums,
)

_SLOT_SECONDS = 900
_MAX_SLOTS = 1024


def daily_occupancy(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count concurrent intervals per key over each calendar ``work_day``. Interval ends are exclusive.

    Returns one row per ``instant`` at which the count can change. ``opened`` counts the intervals that start then
    or carry over midnight, ``level`` and ``level_before`` are the concurrency after and before that instant, and
    ``elapsed`` is the time since the previous one.
    """

    def sweep_events(daily_intervals_df: DataFrame, groups: GroupSpec) -> DataFrame:
        start_event = f"struct(greatest(starts, {start_of_day('work_day')}) AS instant, 1 AS step)"
        end_event = f"struct(least(ends, {start_of_day('date_add(work_day, 1)')}) AS instant, -1 AS step)"
        events_df = daily_intervals_df.distinct().selectExpr(
            *groups.keys, f"inline(array({start_event}, {end_event}))"
        )
        deltas_df = aggregate(
            events_df,
            [*groups.keys, "instant"],
            opened="count_if(step > 0)",
            step="sum(step)",
        )
        levels_df = with_columns(
            with_running_sums(deltas_df, groups, ["instant"], level="step"),
            level_before="level - step",
        )
        return with_lookback_columns(
            levels_df, groups, ["instant"], 1, _elapsed_since_previous
        )

    last_day = "date(ends - INTERVAL 1 MICROSECOND)"
    day_offsets_df = with_columns(
        intervals_df,
        work_day=f"explode(sequence(0, datediff({last_day}, date(starts))))",
    )
    return apply_with_skew_handling(
        with_columns(day_offsets_df, work_day="date_add(date(starts), work_day)"),
        [*keys, "work_day"],
        sweep_events,
    )


def _elapsed_since_previous(window: str) -> dict[str, str]:
    return {"elapsed": f"instant - lag(instant) OVER ({window})"}


def with_gaps(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap``, the time between the latest end of a key's earlier intervals and this interval's start.

    It is null for the key's first interval, or if an earlier interval overlaps or touches this one.
    """

    def with_preceding_max_end(df: DataFrame, groups: GroupSpec) -> DataFrame:
        return with_preceding_max(
            df.distinct(), "_reached", "ends", groups, ["starts", "ends"]
        )

    max_end_df = apply_with_skew_handling(intervals_df, keys, with_preceding_max_end)
    return with_columns(
        max_end_df, gap="if(starts > _reached, starts - _reached, NULL)"
    ).drop("_reached")


def find_overlapping_pairs(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pairs of overlapping intervals for each key, with the earlier one (by start, then end) first.

    Two intervals overlap if and only if the second starts within the first. Only an interval that ends after the
    next start can be first in a pair, and it is joined only to intervals starting in a time slot it covers. This
    yields each pair once, spreads a hot key across its slots, and scales with the number of actual overlaps.
    """
    return apply_with_skew_handling(
        intervals_df, keys, lambda df, groups: _pairs(df.distinct(), groups)
    )


def _pairs(intervals_df: DataFrame, groups: GroupSpec) -> DataFrame:
    def to_slot(timestamp_col: str) -> str:
        return f"({to_whole_seconds(timestamp_col)} DIV _width)"

    # Very long intervals use wider slots, so every start is replicated once per distinct slot width.
    slot_count_expr = f"greatest(bigint(ends - starts) / {_SLOT_SECONDS}, 1)"
    width_expr = f"{_SLOT_SECONDS} * bigint(pow({_MAX_SLOTS}, floor(log({_MAX_SLOTS}, {slot_count_expr}))))"
    distinct_widths = aggregate(
        intervals_df, [], widths=f"collect_set({width_expr})"
    ).scalar()
    join_keys = [*groups.keys, "_width"]

    latest_first = ["starts DESC", "ends DESC"]
    next_start_df = with_lookback_columns(
        intervals_df,
        groups,
        latest_first,
        1,
        lambda window: {"_next": f"lag(starts) OVER ({window})"},
    )
    left_df = project(
        with_columns(next_start_df.filter("_next < ends"), _width=width_expr),
        *join_keys,
        first_start="starts",
        first_end="ends",
        _slot=f"explode(sequence({to_slot('starts')}, {to_slot('ends')}))",
    )
    replicated_df = intervals_df.withColumn("_width", explode(distinct_widths))
    right_df = project(
        replicated_df,
        *join_keys,
        second_start="starts",
        second_end="ends",
        _slot=to_slot("starts"),
    )
    # Force a sort-merge join: Spark estimates size from compressed columns and would treat millions of intervals as small.
    candidates_df = left_df.join(right_df.hint("merge"), [*join_keys, "_slot"])
    order_condition = "second_start > first_start OR (second_start = first_start AND second_end > first_end)"
    return candidates_df.filter(
        f"second_start < first_end AND ({order_condition})"
    ).drop("_width", "_slot")


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    gap_minutes: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_minutes`` apart into sessions, summing ``sum_cols``.

    An interval may be a single event or an existing session. Intervals that start in the same ``gap_minutes`` slot
    always share a session, so they are pre-aggregated before the shuffle, leaving at most one row per key and slot.
    """
    agg_exprs = {
        "starts": "min(starts)",
        "ends": "max(ends)",
        **{name: f"sum({name})" for name in sum_cols},
    }
    slots_df = aggregate(
        intervals_df,
        [*keys, f"{to_whole_seconds('starts')} DIV {gap_minutes * 60} AS _slot"],
        **agg_exprs,
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY _slot"
    preceding_max_end = f"max(ends) OVER ({window} {ROWS_BEFORE_CURRENT})"
    flagged_df = with_columns(
        slots_df,
        _opens=f"if(starts > {preceding_max_end} + INTERVAL {gap_minutes} MINUTES, 1, 0)",
    )
    numbered_df = with_columns(flagged_df, _session=f"sum(_opens) OVER ({window})")
    return aggregate(numbered_df, [*keys, "_session"], **agg_exprs).drop("_session")
