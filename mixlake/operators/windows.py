"""Window calculations for groups of any size: a regular window if all are small, otherwise a distributed equivalent."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from mixlake.operators import slices
from mixlake.operators.frames import aggregate, with_columns
from mixlake.operators.joins import lookup_join
from mixlake.operators.skew import GroupSpec, group_limit
from mixlake.operators.slices import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT, Order
from mixlake.session import checkpoint


def with_group_totals(
    df: DataFrame, groups: GroupSpec, /, **agg_exprs: str
) -> DataFrame:
    """Add group-level aggregates to every row. Each must be a single function call, such as ``max(price)``."""
    if groups.are_small:
        return with_columns(
            df,
            **{
                name: f"{expr} OVER ({groups.window()})"
                for name, expr in agg_exprs.items()
            },
        )
    checkpointed_df = checkpoint(df)
    return lookup_join(
        checkpointed_df,
        aggregate(checkpointed_df, groups.keys, **agg_exprs),
        groups.keys,
    )


def with_running_sums(
    df: DataFrame, groups: GroupSpec, order_by: Order, /, **sums: str
) -> DataFrame:
    """Add running ``sums`` of non-null columns per group, sorted by ``order_by`` and including the current row."""
    if groups.are_small:
        over_clause = f"OVER ({groups.window(order_by)} {ROWS_THROUGH_CURRENT})"
        return with_columns(
            df,
            **{name: f"sum({column}) {over_clause}" for name, column in sums.items()},
        )
    return slices.with_sliced_running_sums(df, groups.keys, order_by, sums)


def with_preceding_max(
    df: DataFrame, name: str, column: str, groups: GroupSpec, order_by: Order
) -> DataFrame:
    """Add the maximum of ``column`` over the group's preceding rows, sorted by ``order_by``; null for the first row."""
    if groups.are_small:
        return with_columns(
            df,
            **{
                name: f"max({column}) OVER ({groups.window(order_by)} {ROWS_BEFORE_CURRENT})"
            },
        )
    return slices.with_sliced_preceding_max(df, name, column, groups.keys, order_by)


def with_lookback_columns(
    df: DataFrame,
    groups: GroupSpec,
    order_by: Order,
    lookback_rows: int,
    build_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Add window columns that depend on at most ``lookback_rows`` preceding rows.

    ``build_exprs`` returns the column expressions for a given window specification. Large groups are split
    into blocks by row number, and each block also receives the trailing rows of the previous block.
    """
    if groups.are_small:
        return with_columns(df, **build_exprs(groups.window(order_by)))
    block_size = max(group_limit(df.sparkSession), lookback_rows)
    numbered_df = slices.with_sliced_row_number(df, "_row", groups.keys, order_by, {})
    blocks_df = with_columns(
        numbered_df,
        _block=f"explode(sequence(_row DIV {block_size}, (_row + {lookback_rows}) DIV {block_size}))",
    )
    windowed_df = with_columns(
        blocks_df, **build_exprs(groups.split_by("_block").window(["_row"]))
    )
    return windowed_df.filter(f"_block = _row DIV {block_size}").drop("_row", "_block")
