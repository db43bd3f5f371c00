"""Grouped aggregations that combine sums and means with exact distinct counts and lists of distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from mixlake.functions.literals import literal
from mixlake.operators.frames import aggregate, with_columns, filter_not_null, union_all
from mixlake.operators.ranking import top_n_per_group
from mixlake.operators.skew import split_skewed_groups
from mixlake.session import materialize

LIST_SEPARATOR = ", "


class ValueList(NamedTuple):
    """A sorted, delimited string of the distinct non-null values of ``column``, truncated to ``max_length`` if set."""

    column: str
    max_length: int | None = None

    def of(self, value_expr: str) -> str:
        """Return the aggregate expression that builds the list from the string expression ``value_expr``."""
        list_expr = f"array_join(sort_array(collect_set({value_expr})), {literal(LIST_SEPARATOR)})"
        return (
            list_expr
            if self.max_length is None
            else f"left({list_expr}, {self.max_length})"
        )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str] | None = None,
    distinct: Mapping[str, str] | None = None,
    lists: Mapping[str, ValueList] | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``, ``distinct`` counts and value ``lists``.

    In a single aggregation Spark would expand every row once per distinct count, with each copy carrying an
    aggregation buffer for all other measures. Instead, the three kinds are aggregated separately on one struct
    key, so the results are co-partitioned and join without another shuffle. Spark prunes any aggregation
    whose columns the caller does not select.
    """
    keyed_df = with_columns(df, _key=f"struct({', '.join(keys)})")
    agg_dfs = []
    if measures:
        agg_dfs.append(aggregate(keyed_df, ["_key"], **measures))
    if distinct:
        count_exprs = {
            name: f"count(DISTINCT {column})" for name, column in distinct.items()
        }
        agg_dfs.append(aggregate(keyed_df, ["_key"], **count_exprs))
    if lists:
        agg_dfs.append(_build_value_lists(keyed_df, lists))
    summary_df, *remaining_dfs = agg_dfs
    for agg_df in remaining_dfs:
        summary_df = summary_df.join(agg_df, "_key", "left")
    return summary_df.select("_key.*", "*").drop("_key")


def summarize_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    distinct: Mapping[str, str],
    lists: Mapping[str, ValueList],
    sized_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the same result as ``summarize``, but several times faster when most groups have few rows.

    Small groups are aggregated in a single pass. Only groups that a row count identifies as skewed fall back
    to ``summarize``. If given, ``sized_by`` is the subset of ``keys`` to use for that count.
    """
    small_groups_df, skewed_df = split_skewed_groups(df, sized_by or keys)
    summary_df = summarize_single_pass(small_groups_df, keys, measures, distinct, lists)
    if skewed_df is None:
        return summary_df
    return summary_df.unionByName(
        summarize(materialize(skewed_df), keys, measures, distinct, lists)
    )


def summarize_single_pass(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    distinct: Mapping[str, str],
    lists: Mapping[str, ValueList],
) -> DataFrame:
    """Compute the same result as ``summarize`` in a single aggregation, for groups known to be small."""
    return aggregate(
        df,
        keys,
        **measures,
        **{
            name: f"bigint(size(collect_set({column})))"
            for name, column in distinct.items()
        },
        **{name: spec.of(f"string({spec.column})") for name, spec in lists.items()},
    )


def _build_value_lists(
    keyed_df: DataFrame, lists: Mapping[str, ValueList]
) -> DataFrame:
    """Build the value lists for each ``_key``, capping the number of values collected for truncated lists."""
    specs_by_index = dict(enumerate(lists.values()))
    unbounded_specs = {
        index: spec for index, spec in specs_by_index.items() if spec.max_length is None
    }
    truncated_specs = {
        index: spec
        for index, spec in specs_by_index.items()
        if spec.max_length is not None
    }

    # Keep rows with only null values so that their group still appears, with empty lists.
    source_dfs = [
        keyed_df.selectExpr(
            "_key",
            *(
                f"string({spec.column}) AS _whole_{index}"
                for index, spec in unbounded_specs.items()
            ),
        )
    ]
    if truncated_specs:
        struct_exprs = ", ".join(
            f"struct({index} AS _list, string({spec.column}) AS _value)"
            for index, spec in truncated_specs.items()
        )
        values_df = filter_not_null(
            keyed_df.selectExpr("_key", f"inline(array({struct_exprs}))"), "_value"
        ).distinct()
        max_values = (
            max(spec.max_length for spec in truncated_specs.values())
            // len(LIST_SEPARATOR)
            + 2
        )
        source_dfs.append(
            top_n_per_group(values_df, ["_key", "_list"], "_value", max_values)
        )

    list_exprs = {
        name: spec.of(
            f"_whole_{index}"
            if index in unbounded_specs
            else f"if(_list = {index}, _value, NULL)"
        )
        for index, (name, spec) in enumerate(lists.items())
    }
    return aggregate(union_all(source_dfs), ["_key"], **list_exprs)
