"""Helpers for reading corpus tables and joining derived tables to wide tables that are expensive to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from mixlake.operators.frames import aggregate
from mixlake.operators.joins import broadcast_if_small
from mixlake.sources.dataset import get_table_path

BROADCAST_ROWS_SETTING = "spark.mixlake.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_BLOOM_FILTER_SLOTS = 2**19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def broadcast_ids_if_small(df: DataFrame) -> DataFrame:
    """Apply ``broadcast_if_small`` to a table of ids and hashes, using the session's broadcast row limit."""
    return broadcast_if_small(
        df,
        int(
            df.sparkSession.conf.get(
                BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
            )
        ),
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` (a 64-bit hash) may be in ``keys_df``.

    Uses a blocked Bloom filter in which each key sets three bits of one 64-bit slot. The slot count is fixed, so the
    filter can be broadcast regardless of the size of ``keys_df``. There are no false negatives, and the false positive
    rate is about 2% at three million keys.
    """
    slot = f"({key} & {_BLOOM_FILTER_SLOTS - 1})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = broadcast(
        aggregate(keys_df, [f"{slot} AS _slot"], _bits=f"bit_or({bits})")
    )
    return df.join(
        bloom_filter, expr(f"_slot = {slot} AND (_bits | {bits}) = _bits")
    ).drop("_slot", "_bits")
