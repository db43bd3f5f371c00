"""Deterministic sampling that is independent of row order, partitioning and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mixlake.operators.frames import aggregate, with_columns
from mixlake.operators.joins import lookup_join
from mixlake.operators.ranking import top_n_per_group, with_row_number
from mixlake.operators.skew import GroupSpec


def stratified_sample(
    df: DataFrame, strata: Sequence[str], member_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` distinct ``member_col`` values per stratum and add ``stratum_size``.

    The members with the lowest seeded hashes are selected. Smaller strata are returned in full.
    """
    members_df = df.select(*strata, member_col).distinct()
    hashed_df = with_columns(
        members_df, _lot=f"xxhash64({seed}L, {', '.join(strata)}, {member_col})"
    )
    if sample_size < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sampled_df = top_n_per_group(
            hashed_df, strata, f"_lot, {member_col}", sample_size
        )
    else:
        sampled_df = with_row_number(
            hashed_df, "_place", GroupSpec(tuple(strata)), ["_lot", member_col]
        ).filter(f"_place <= {sample_size}")
    return lookup_join(
        sampled_df.select(*strata, member_col),
        aggregate(members_df, strata, stratum_size="count(*)"),
        strata,
    )
