"""Incrementally refresh a table whose partitions are each derived from a disjoint subset of a source table's rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from mixlake.functions.literals import is_in
from mixlake.operators.frames import aggregate, project
from mixlake.sources.lake import Lake, DataProduct
from mixlake.sources.tables import PartitionedTable


def _parse_dates(date_strings: Collection[str]) -> set[date]:
    return set(map(date.fromisoformat, date_strings))


@dataclass(frozen=True)
class VersionedSource:
    """Source ``rows`` with a version for each date in the partition ``column``.

    Without ``versions``, changes cannot be detected and every refresh is a full rebuild.
    """

    rows: DataFrame
    column: str = "file_date"
    versions: Mapping[str, str] | None = None

    @classmethod
    def stored(cls, table: PartitionedTable) -> VersionedSource:
        """Wrap an open table. Each partition's version is a hash of its file names and sizes, so any write changes it."""
        version_expr = "concat(count(*), ':', bit_xor(xxhash64(substring_index(path, '/', -1), length)))"
        versions_df = aggregate(
            table.data_files(), [f"string({table.column})"], version=version_expr
        )
        return cls(table.read(), table.column, dict(versions_df.collect()))

    def parts_fed(self, partitions: Collection[str], part: str) -> dict[str, list[str]]:
        """Map each of the source ``partitions`` to its target partition dates, computed by the expression ``part``."""
        if part == self.column or not partitions:
            return {partition: [partition] for partition in partitions}
        source_df = self.rows.filter(is_in(self.column, _parse_dates(partitions)))
        pairs_df = project(source_df, self.column, part=part).distinct()
        lineage = dict(
            aggregate(
                pairs_df, [f"string({self.column})"], parts="collect_list(string(part))"
            ).collect()
        )
        return {partition: lineage.get(partition, []) for partition in partitions}


def refresh(
    lake: Lake,
    product: DataProduct,
    source: VersionedSource,
    part: str,
    build: Callable[[DataFrame], DataFrame],
    run_ts: datetime | None = None,
    full_refresh: bool = False,
    is_clustered: bool = False,
) -> set[date]:
    """Refresh ``product`` to match ``build`` applied to all of ``source``, and return the rewritten partitions.

    ``part`` is an expression for a source row's target partition. The table's checkpoint records the processed source
    versions and the source-to-target partition lineage. Only targets of added, modified or deleted source partitions
    are recomputed; if there are none, no rows are read. ``full_refresh`` drops the table first; use it to backfill
    after changing ``build``. Set ``is_clustered`` if ``build`` already clusters its output by partition, to avoid
    an extra shuffle on write.
    """
    table = PartitionedTable(lake.spark, lake.table(product), product.partition.column)

    def rebuild_partitions(source_df: DataFrame) -> set[str | None]:
        output_df = product.stamped(build(source_df), run_ts)
        return table.replace(output_df if is_clustered else table.clustered(output_df))

    checkpoint = (
        None if full_refresh or source.versions is None else table.recover()
    ) or {}
    prev_versions = checkpoint.get("versions", {})
    prev_lineage = checkpoint.get("parts", {})
    if prev_versions or (table.is_blank and not full_refresh):
        table.open(product.schema, product.comment)
    else:
        table.recreate(product.schema, product.comment)
    if source.versions is None:
        return _parse_dates(rebuild_partitions(source.rows))

    changed_partitions = {
        partition for partition, _ in source.versions.items() ^ prev_versions.items()
    }
    lineage = {
        partition: prev_lineage[partition]
        for partition in source.versions.keys() - changed_partitions
    }
    lineage |= source.parts_fed(changed_partitions & source.versions.keys(), part)
    affected_lineage = {
        partition: [*lineage.get(partition, []), *prev_lineage.get(partition, [])]
        for partition in changed_partitions
    }
    if stale_targets := set().union(*affected_lineage.values()):
        table.set_mark(
            {
                "versions": prev_versions
                | dict.fromkeys(changed_partitions, "rewriting"),
                "parts": prev_lineage | affected_lineage,
            }
        )
        partitions_to_read = [
            partition
            for partition, targets in lineage.items()
            if stale_targets.intersection(targets)
        ]
        source_df = source.rows.filter(
            is_in(source.column, _parse_dates(partitions_to_read))
        ).filter(is_in(part, _parse_dates(stale_targets)))
        written_targets = rebuild_partitions(source_df)
        table.clear(
            _parse_dates(
                stale_targets.intersection(set().union(*prev_lineage.values()))
                - written_targets
            )
        )
    if changed_partitions:
        table.set_mark({"versions": dict(source.versions), "parts": lineage})
    return _parse_dates(stale_targets)
