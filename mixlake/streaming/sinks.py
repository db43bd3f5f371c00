"""Checkpointed streaming sinks that resume after a restart without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mixlake.sources.lake import Lake, DataProduct
from mixlake.sources.merge import MergeKey, merge_into
from mixlake.sources.tables import PartitionedTable


def start_stream(
    stream: DataFrame,
    table: PartitionedTable,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch, with ``every`` as the trigger interval or ``availableNow`` if unset."""
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{table.location}/_stream"
    ).start()


def start_incremental_aggregation(
    lake: Lake,
    product: DataProduct,
    partials: DataFrame,
    merge_key: MergeKey,
    combine: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``product`` as the result of ``combine`` over all ``partials`` received so far.

    ``combine`` must accept its own output as input and give the same result however the input is batched.
    It must never merge rows with different ``merge_key`` values.
    """
    table = lake.open(product)

    def combine_and_stamp(df: DataFrame) -> DataFrame:
        return product.stamped(combine(df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            table,
            combine_and_stamp(batch_df),
            merge_key,
            combine_and_stamp,
            batch_id=batch_id,
        )

    return start_stream(partials, table, write_batch, every)
