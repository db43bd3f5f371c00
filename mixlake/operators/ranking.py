"""Exact row numbers and ranks within groups of any size.

A window function sorts each group in a single task, and a group such as one month's customers is a large
part of the table. Groups that are not known to be small therefore use a distributed sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.operators.joins import lookup_join
from mixlake.operators.skew import GroupSpec
from mixlake.operators.slices import (
    Order,
    with_sliced_running_sums,
    with_sliced_row_number,
)
from mixlake.session import checkpoint


class Ranking(NamedTuple):
    """A ranking on column ``by`` in the groups defined by ``within``, descending with nulls last.

    ``total`` optionally names an output column for the group's sum of ``by``, used to compute shares.
    """

    by: str
    within: GroupSpec
    total: str | None = None


def with_row_number(
    df: DataFrame, name: str, groups: GroupSpec, order_by: Order, /, **totals: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``, and group sums of the columns in ``totals``."""
    if not groups.are_small:
        return with_sliced_row_number(df, name, groups.keys, order_by, totals)
    window = groups.window(order_by)
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    total_exprs = {
        total_col: f"sum({column}) OVER ({unbounded_window})"
        for total_col, column in totals.items()
    }
    return with_columns(
        df, **total_exprs, **{name: f"bigint(row_number() OVER ({window}))"}
    )


def with_positions(
    df: DataFrame, rankings: Mapping[str, Ranking], keys: Sequence[str]
) -> DataFrame:
    """Add a 1-based position column per ranking. Ranked values must be numeric with at most six decimal places.

    ``keys`` uniquely identify a row and break ties in ascending order, nulls first.
    """
    if sum(not ranking.within.are_small for ranking in rankings.values()) > 1:
        return _positions_in_one_sort(checkpoint(df), rankings, keys)
    for name, (value_col, groups, total_col) in rankings.items():
        df = with_row_number(
            df,
            name,
            groups,
            [f"{value_col} DESC", *keys],
            **({total_col: value_col} if total_col else {}),
        )
    return df


def with_rank(df: DataFrame, name: str, value_col: str, groups: GroupSpec) -> DataFrame:
    """Add each row's rank in its group, descending with nulls last. Ties share a rank and leave a gap: 1, 1, 3.

    For large groups only the distinct values are sorted, so any number of rows may tie.
    """
    if groups.are_small:
        return with_columns(
            df, **{name: f"rank() OVER ({groups.window([f'{value_col} DESC'])})"}
        )
    checkpointed_df = checkpoint(df)
    keys = [*groups.keys, value_col]
    value_counts_df = aggregate(checkpointed_df, keys, _tied="count(*)")
    cumulative_df = with_sliced_running_sums(
        value_counts_df, groups.keys, [f"{value_col} DESC"], {"_so_far": "_tied"}
    )
    return lookup_join(
        checkpointed_df,
        project(cumulative_df, *keys, **{name: "_so_far - _tied + 1"}),
        keys,
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted by ``order_by`` (in SQL ``ORDER BY`` syntax).

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced on the map side.
    This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    numbered_df = with_columns(
        df,
        _place=f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by})",
    )
    return numbered_df.filter(f"_place <= {n}").drop("_place")


def _positions_in_one_sort(
    df: DataFrame, rankings: Mapping[str, Ranking], keys: Sequence[str]
) -> DataFrame:
    """Compute all rankings in one sort of narrow, unpivoted rows, so that the wide rows are shuffled only once."""
    struct_exprs, pivot_exprs = [], {}
    for index, (name, ranking) in enumerate(rankings.items()):
        group_key_exprs = ", ".join(
            f"string({column})" for column in ranking.within.keys
        )
        struct_exprs.append(
            f"struct({index} AS _ranking, CAST(array({group_key_exprs}) AS ARRAY<STRING>) AS _group,"
            f" CAST({ranking.by} AS DECIMAL(26, 6)) AS _value)"
        )
        if ranking.total:
            pivot_exprs[ranking.total] = f"max(if(_ranking = {index}, _total, NULL))"
        pivot_exprs[name] = f"max(if(_ranking = {index}, _position, NULL))"
    unpivoted_df = df.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")
    order_by = ["_value DESC", *keys]
    ranked_df = with_sliced_row_number(
        unpivoted_df,
        "_position",
        ["_ranking", "_group"],
        order_by,
        {"_total": "_value"},
    )
    return lookup_join(df, aggregate(ranked_df, keys, **pivot_exprs), keys)
