"""Join helpers for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from mixlake.operators.frames import create_local_df
from mixlake.session import materialize, make_scratch_path
from mixlake.sources.files import FileSystemClient

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 4 * 2**20


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``df`` to shared storage and add a broadcast hint if its row count and stored size are within limits.

    A larger DataFrame falls back to a shuffle join with the same result. Without the hint, Spark would only detect
    that an aggregate is small after it had started shuffling the large side of the join.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "side")
    materialized_df = materialize(df, path)
    is_small = (
        FileSystemClient(spark, path).size(path) <= max_bytes
        and materialized_df.count() <= max_rows
    )
    return broadcast(materialized_df) if is_small else materialized_df


def materialize_by_size(df: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Materialize ``df`` for reuse: as a local relation if it has at most ``max_rows``, otherwise to shared storage."""
    head_rows = df.take(max_rows + 1)
    return (
        create_local_df(df.sparkSession, head_rows, df.schema)
        if len(head_rows) <= max_rows
        else materialize(df)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    Also use this join when ``df`` may be heavily skewed. Adaptive query execution splits a skewed
    partition only if both sides come directly from a shuffle, but a regular join to an aggregate reuses
    that aggregate's partitioning. A null-safe join never reuses it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())
