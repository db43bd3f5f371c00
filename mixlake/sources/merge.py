"""Upsert into a partitioned Parquet table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mixlake.operators.frames import project
from mixlake.operators.joins import lookup_join
from mixlake.session import materialized
from mixlake.sources.tables import PartitionedTable

SINGLE_SLOT = "array(0)"


class MergeKey(NamedTuple):
    """The key for an upsert. Rows are only merged if they match on ``columns``.

    ``slots`` is required when the key does not determine the partition. It is an array expression whose values must
    also overlap for two rows to match: ``SINGLE_SLOT``, or time buckets that limit join fan-out on hot keys.
    """

    columns: Sequence[str]
    slots: str | None = None


def merge_into(
    table: PartitionedTable,
    updates_df: DataFrame,
    key: MergeKey,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Upsert ``updates_df`` into the open ``table``. The rows must be ready to write as is if the table is empty.

    An update affects its own partition and those of existing rows with the same key and slot; this lookup reads no
    other columns. ``merge_fn`` receives the updates together with the existing rows for their keys in the affected
    partitions, and returns the replacement rows. Other rows in those partitions are preserved.

    Repeating the latest ``batch_id`` is a no-op, which makes micro-batch replays idempotent.
    """
    last_batch_id = table.recover()
    if batch_id is not None and batch_id == last_batch_id:
        return
    if table.is_blank:
        table.add(table.clustered(updates_df), None, batch_id)
        return
    with materialized(updates_df) as source_df:
        partitions_df = source_df.select(table.column)
        if key.slots:
            target_slots_df = project(
                table.read(), table.column, *key.columns, _slot=f"explode({key.slots})"
            )
            source_slots_df = project(
                source_df, *key.columns, _slot=f"explode({key.slots})"
            )
            partitions_df = partitions_df.union(
                lookup_join(
                    target_slots_df,
                    source_slots_df,
                    source_slots_df.columns,
                    "left_semi",
                ).select(table.column)
            )
        if affected_partitions := table.partitions_in(partitions_df):
            keys_df = source_df.select(*key.columns)
            matched_df, unmatched_df = (
                lookup_join(table.read(affected_partitions), keys_df, key.columns, how)
                for how in ("left_semi", "left_anti")
            )
            table.rewrite(
                merge_fn(matched_df.unionByName(source_df)).unionByName(unmatched_df),
                affected_partitions,
                batch_id,
            )


def append_new_rows(
    table: PartitionedTable, df: DataFrame, key_columns: Sequence[str], hash_column: str
) -> None:
    """Append rows of ``df`` whose keys are not yet in the open ``table``. The keys must determine the partition.

    Only partitions present in ``df`` are scanned, and full keys are only compared for existing rows that match on
    ``hash_column``, a hash of the keys. Rows written by an interrupted attempt count as existing, so retries are safe.
    """
    if table.is_blank:
        table.append(df)
        return
    key_expr = f"struct({', '.join(key_columns)})"
    with materialized(df) as source_df:
        partitions = table.partitions_in(source_df)
        table.register_partitions(partitions)
        candidates_df = table.read(partitions).join(
            source_df.select(hash_column), hash_column, "left_semi"
        )
        table.append(
            source_df.join(
                project(candidates_df, _key=key_expr),
                expr(f"_key = {key_expr}"),
                "left_anti",
            )
        )
