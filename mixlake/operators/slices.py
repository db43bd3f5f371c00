"""Distributed window calculations for ordered groups that are too large for one task.

Rows are range-partitioned into equally sized slices, regardless of group boundaries. Each slice is processed
independently, and an offsets table with one row per slice and group supplies the aggregates of preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.operators.joins import broadcast_if_small, lookup_join
from mixlake.session import checkpoint

# Sort column names, each with an optional DESC suffix. Nulls sort as the lowest values.
Order = Sequence[str]

ROWS_THROUGH_CURRENT = "ROWS UNBOUNDED PRECEDING"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_sliced_row_number(
    df: DataFrame,
    name: str,
    group_keys: Sequence[str],
    order_by: Order,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``, and group sums of the columns in ``totals``."""
    sliced_df = _with_offsets(
        _sort_into_slices(df, [*group_keys, *order_by]),
        group_keys,
        "sum",
        {"_rows_before": "1"},
        totals,
    )
    return project(
        sliced_df,
        *df.columns,
        *totals,
        **{name: "coalesce(_rows_before, 0) + _serial - _first + 1"},
    )


def with_sliced_running_sums(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, sums: Mapping[str, str]
) -> DataFrame:
    """Add running ``sums`` of non-null columns per group, sorted by ``order_by`` and including the current row."""
    sliced_df = _with_offsets(
        _sort_into_slices(df, [*group_keys, *order_by]), group_keys, "sum", sums, {}
    )
    over_clause = f"OVER ({_slice_window_spec(group_keys)} {ROWS_THROUGH_CURRENT})"
    running_sum_exprs = {
        name: f"coalesce({name}, 0) + sum({column}) {over_clause}"
        for name, column in sums.items()
    }
    return project(sliced_df, *df.columns, **running_sum_exprs)


def with_sliced_preceding_max(
    df: DataFrame, name: str, column: str, group_keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the maximum of ``column`` over the group's preceding rows, sorted by ``order_by``."""
    sliced_df = _with_offsets(
        _sort_into_slices(df, [*group_keys, *order_by]),
        group_keys,
        "max",
        {name: column},
        {},
    )
    slice_max_expr = (
        f"max({column}) OVER ({_slice_window_spec(group_keys)} {ROWS_BEFORE_CURRENT})"
    )
    return project(
        sliced_df, *df.columns, **{name: f"greatest({name}, {slice_max_expr})"}
    )


def _slice_window_spec(group_keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*group_keys, '_slice'])} ORDER BY _serial"


def _sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID ``_slice`` and a ``_serial`` consecutive within it.

    Range boundaries are sampled, so a checkpoint fixes them before any downstream step depends on them.
    """
    sort_cols = [
        desc(name.removesuffix(" DESC")) if name.endswith(" DESC") else asc(name)
        for name in order_by
    ]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )


def _with_offsets(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    agg_func: str,
    offset_cols: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add ``offset_cols``, aggregated with ``agg_func`` over the group's preceding slices.

    Also adds the group's ``totals`` over all slices and ``_first``, its lowest ``_serial`` in the current slice.
    """
    slice_keys = [*group_keys, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    slice_stats_df = aggregate(
        sliced_df,
        slice_keys,
        _first="min(_serial)",
        **{name: f"{agg_func}({column})" for name, column in offset_cols.items()},
        **{name: f"sum({column})" for name, column in totals.items()},
    )
    offsets_df = with_columns(
        slice_stats_df,
        **{
            name: f"{agg_func}({name}) OVER ({partition_clause} ORDER BY _slice {ROWS_BEFORE_CURRENT})"
            for name in offset_cols
        },
        **{name: f"sum({name}) OVER ({partition_clause})" for name in totals},
    )
    return lookup_join(sliced_df, broadcast_if_small(offsets_df), slice_keys)
