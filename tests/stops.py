"""Fault injection that simulates worst-case job failures during writes to a partitioned table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from mixlake.sources.tables import PartitionedTable

FAILURE_POINTS = ("before", "old partitions gone", "half written", "after")


@contextmanager
def stopped(moment: str, table_name: str = "") -> Iterator[None]:
    """Inject a write failure and assert that the block raises it.

    The first write to a table whose name ends in ``table_name`` fails at ``moment``, one of ``FAILURE_POINTS``.
    """
    original_write = PartitionedTable._write

    def failing_write(table: PartitionedTable, df: DataFrame, mode: str) -> None:
        if not table.name.endswith(table_name):
            return original_write(table, df, mode)
        if moment == "old partitions gone" and mode == "overwrite":
            table.clear(table.partitions_in(df))
        elif moment == "half written":
            original_write(table, df.limit(df.count() // 2), mode)
        elif moment == "after":
            original_write(table, df, mode)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(PartitionedTable, "_write", failing_write)
        yield
