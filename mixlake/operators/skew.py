"""Skew handling: separates groups that fit in one task from those that must be distributed across tasks.

Operators with a fast path for small groups use it only after a row count confirms that it is safe.
Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from mixlake.operators.frames import aggregate, with_columns
from mixlake.operators.joins import broadcast_if_small
from mixlake.session import materialize

GROUP_LIMIT_SETTING = "spark.mixlake.maxGroupRows"


class GroupSpec(NamedTuple):
    """Grouping ``keys``, and whether every group is known to fit in a single task."""

    keys: tuple[str, ...]
    are_small: bool = False

    def split_by(self, *keys: str) -> GroupSpec:
        """Return a spec with additional grouping ``keys``, preserving ``are_small``."""
        return GroupSpec((*self.keys, *keys), self.are_small)

    def window(self, order_by: Sequence[str] = ()) -> str:
        """Return a SQL window specification partitioned by the grouping keys."""
        return f"PARTITION BY {', '.join(self.keys)}" + (
            f" ORDER BY {', '.join(order_by)}" if order_by else ""
        )


GLOBAL_GROUP = GroupSpec(())


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "50000"))


class GroupStep(NamedTuple):
    """A grouped transformation: ``add`` derives new columns from the input columns ``reads``, grouped by ``keys``."""

    keys: Sequence[str]
    reads: Sequence[str]
    add: Callable[[DataFrame, GroupSpec], DataFrame]


def check_group_sizes(df: DataFrame, *keys: str) -> GroupSpec:
    """Eagerly count the rows per group and return a spec recording whether all groups are small."""
    return GroupSpec(keys, _find_hot_keys(df, keys).isEmpty())


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into small groups and skewed groups. The second result is ``None`` if there is no skew."""
    return _split_by_hot_keys(df, keys, _find_hot_keys(df, keys))


def split_by_subgroup_skew(
    df: DataFrame, keys: Sequence[str], *subgroupings: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with only small subgroups under all ``subgroupings``, and the rest (or ``None``)."""
    hash_exprs = ", ".join(_group_hash(subgroup_keys) for subgroup_keys in subgroupings)
    hashed_df = df.selectExpr(
        f"{_group_hash(keys)} AS _hot", f"explode(array({hash_exprs})) AS _part"
    )
    counts_df = aggregate(hashed_df, ["_hot", "_part"], rows="count(*)")
    return _split_by_hot_keys(
        df,
        keys,
        counts_df.filter(f"rows > {group_limit(df.sparkSession)}")
        .select("_hot")
        .distinct(),
    )


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the small and skewed groups separately and union the results.

    The small groups are first repartitioned by ``keys``, which is the only shuffle they need.
    """
    small_groups_df, skewed_df = split_skewed_groups(df, keys)
    result_df = transform(
        small_groups_df.repartition(*keys), GroupSpec(tuple(keys), are_small=True)
    )
    return (
        result_df
        if skewed_df is None
        else result_df.unionByName(transform(skewed_df, GroupSpec(tuple(keys))))
    )


def with_group_columns(df: DataFrame, *steps: GroupStep) -> DataFrame:
    """Materialize ``df``, check the group sizes of all ``steps`` in one job, and add each step's columns.

    A step without skewed groups uses a regular window. Other steps run on just their input columns, use the
    distributed path only for their skewed groups, and are joined back by row ID.
    """
    materialized_df = materialize(
        with_columns(df, _stored_row="monotonically_increasing_id()")
    )
    hashed_df = materialized_df.selectExpr(
        f"posexplode(array({', '.join(_group_hash(step.keys) for step in steps)}))"
    )
    hot_keys_df = aggregate(hashed_df, ["pos", "col"], rows="count(*)").filter(
        f"rows > {group_limit(df.sparkSession)}"
    )
    skewed_step_indices = hot_keys_df.agg(collect_set("pos")).first()[0]
    result_df = materialized_df
    for keys, input_cols, transform in (
        steps[index] for index in sorted(skewed_step_indices)
    ):
        step_df = apply_with_skew_handling(
            materialized_df.select("_stored_row", *input_cols), keys, transform
        )
        result_df = result_df.join(step_df.drop(*input_cols), "_stored_row")
    for keys, _, transform in (
        step for index, step in enumerate(steps) if index not in skewed_step_indices
    ):
        result_df = transform(result_df, GroupSpec(tuple(keys), are_small=True))
    return result_df.drop("_stored_row")


def _group_hash(keys: Sequence[str]) -> str:
    """Build a hash of ``keys``, which is cheaper to count by. A collision can at worst flag a small group as skewed."""
    return f"xxhash64({', '.join(keys)})"


def _split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    hot_keys_df = broadcast_if_small(hot_keys_df)
    if hot_keys_df.isEmpty():
        return df, None
    join_condition = expr(f"_hot = {_group_hash(keys)}")
    return df.join(hot_keys_df, join_condition, "left_anti"), df.join(
        hot_keys_df, join_condition, "left_semi"
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = aggregate(df, [f"{_group_hash(keys)} AS _hot"], rows="count(*)")
    return counts_df.filter(f"rows > {group_limit(df.sparkSession)}").select("_hot")
