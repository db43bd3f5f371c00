"""Load dated files into a bronze table partitioned by ``file_date``.

Each file is loaded in full or not at all, and each date is loaded from a single file. Regardless of the number
of new files, a load makes two passes: one to validate them and one to write the valid ones.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mixlake.functions.clock import resolve_run_timestamp
from mixlake.functions.fields import is_malformed
from mixlake.functions.literals import literal, is_in
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    project,
    union_all,
)
from mixlake.sources.feeds import LINEAGE_COLUMNS, Feed, to_ddl
from mixlake.sources.landing import Delivery, LandingArea
from mixlake.sources.tables import PartitionedTable, read_stored_table

log = logging.getLogger(__name__)

# The reason a file is skipped or rejected; null for accepted files.
_REASON_RULES = CaseRules(
    {
        "no_date": "file_date IS NULL",
        "already_loaded": "existing_records IS NOT NULL",
        "unfinished": "fault = 'unfinished'",
        "unreadable_name": "fault = 'unreadable_name'",
        "no_data": "row_count = 0",
        "missing_column": "lacks_column",
        "bad_value": "bad_rows > 0",
    },
    None,
)
_STATUS_RULES = CaseRules(
    {"success": "reason IS NULL", "skipped": "reason = 'already_loaded'"}, "failed"
)


@dataclass(frozen=True)
class Load:
    """The result of a load or dry run. ``report`` holds each file's status (success, skipped or failed) and reason."""

    report: DataFrame
    table_created: bool = False

    @property
    def dates(self) -> list[date]:
        """The file dates that were written."""
        return [
            row.file_date for row in self.report.filter("status = 'success'").collect()
        ]

    @property
    def totals(self) -> DataFrame:
        """The report totals, and whether the table was created."""
        return with_columns(
            summarize_load_report(self.report), table_created=str(self.table_created)
        )


def get_bronze_schema(feed: Feed) -> StructType:
    """Return a dated feed's bronze schema: its source columns plus the lineage columns."""
    return StructType.fromDDL(to_ddl({**feed.columns, **LINEAGE_COLUMNS}))


def open_bronze_table(
    spark: SparkSession, feed: Feed, table_name: str
) -> PartitionedTable:
    """Open a dated feed's table, creating it if missing and cleaning up after any interrupted load."""
    table = PartitionedTable(spark, table_name, "file_date")
    table.open(get_bronze_schema(feed), feed.description)
    return table


def read_bronze_table(spark: SparkSession, feed: Feed, table_name: str) -> DataFrame:
    """Read a dated feed's table, or return an empty DataFrame if it is missing. Safe to call during a load."""
    if PartitionedTable(spark, table_name, "file_date").is_blank:
        return create_local_df(spark, [], get_bronze_schema(feed))
    return read_stored_table(spark, table_name, get_bronze_schema(feed))


def load_dated_files(
    spark: SparkSession,
    feed: Feed,
    table_name: str,
    landing_path: str,
    run_ts: datetime | None = None,
    full_refresh: bool = False,
) -> Load:
    """Append every landed date that is not yet loaded, creating the table if needed.

    Idempotent, and safe to rerun after an interruption. With ``full_refresh``, the table is dropped first
    and rebuilt solely from the current contents of the landing area.
    """
    landing = LandingArea(spark, landing_path)
    deliveries = landing.deliveries(feed)
    table = PartitionedTable(spark, table_name, "file_date")
    if full_refresh:
        table.recreate(get_bronze_schema(feed), feed.description)
    created = table.open(get_bronze_schema(feed), feed.description) or full_refresh
    if created:
        log.info("Created %s", table_name)
    return Load(load_deliveries(landing, feed, deliveries, table, run_ts), created)


def load_deliveries(
    landing: LandingArea,
    feed: Feed,
    deliveries: Sequence[Delivery],
    table: PartitionedTable,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load ``deliveries`` with new dates into the open ``table`` and return a report covering all deliveries.

    Files for dates that are already loaded are never opened, so old files can stay in the landing area.
    """
    existing_counts = _count_rows_by_date(table.read(), deliveries)
    report, accepted = _evaluate_load_report(
        _validate_deliveries(
            landing, feed, deliveries, existing_counts, count_all=False
        ),
        deliveries,
    )
    if accepted:
        table.add(
            _build_bronze_rows(landing, feed, accepted, run_ts),
            [delivery.file_date for delivery in accepted],
        )
    return report


def reload_corrected_files(
    spark: SparkSession,
    feed: Feed,
    table_name: str,
    landing_path: str,
    run_ts: datetime | None = None,
    dates: Collection[date] | None = None,
) -> Load:
    """Overwrite each loaded partition with its first valid landed file, optionally restricted to ``dates``.

    A regular load skips dates that are already loaded, so corrected files must be applied with this function.
    """
    landing = LandingArea(spark, landing_path)
    table = open_bronze_table(spark, feed, table_name)
    selected = [
        delivery
        for delivery in landing.deliveries(feed)
        if dates is None or delivery.file_date in dates
    ]
    existing_counts = _count_rows_by_date(table.read(), selected)
    corrections = [
        delivery for delivery in selected if delivery.file_date in existing_counts
    ]
    report, accepted = _evaluate_load_report(
        _validate_deliveries(landing, feed, corrections, stored={}, count_all=True),
        corrections,
    )
    if accepted:
        table.rewrite(
            _build_bronze_rows(landing, feed, accepted, run_ts),
            [delivery.file_date for delivery in accepted],
        )
    return Load(report)


def preview_load(landing: LandingArea, feed: Feed, bronze: DataFrame) -> Load:
    """Dry-run a load into ``bronze``, including the row count of every landed file in the report."""
    deliveries = landing.deliveries(feed)
    existing_counts = _count_rows_by_date(bronze, deliveries)
    report, _ = _evaluate_load_report(
        _validate_deliveries(
            landing, feed, deliveries, existing_counts, count_all=True
        ),
        deliveries,
    )
    return Load(report)


def summarize_load_report(report: DataFrame) -> DataFrame:
    """Count the files found, processed, skipped and failed per feed, and the rows loaded."""
    return aggregate(
        report,
        ["entity"],
        total_found="count(*)",
        processed="count_if(status = 'success')",
        skipped="count_if(status = 'skipped')",
        failed="count_if(status = 'failed')",
        records_processed="coalesce(sum(records_processed), 0)",
    )


def _count_rows_by_date(
    bronze: DataFrame, deliveries: Sequence[Delivery]
) -> dict[date, int]:
    """Count the existing bronze rows for each delivery date, omitting dates with no rows."""
    dates = {delivery.file_date for delivery in deliveries} - {None}
    return dict(
        bronze.filter(is_in("file_date", dates)).groupBy("file_date").count().collect()
    )


def _validate_deliveries(
    landing: LandingArea,
    feed: Feed,
    deliveries: Sequence[Delivery],
    stored: Mapping[date, int],
    count_all: bool,
) -> DataFrame:
    """Build the validation report. Undated and already loaded files get a ``row_count`` only with ``count_all``."""
    file_rows, candidates, excluded = [], [], []
    for delivery in deliveries:
        is_new = delivery.file_date is not None and delivery.file_date not in stored
        fault = delivery.fault if is_new or count_all else None
        if should_read := (is_new or count_all) and not fault:
            (candidates if is_new else excluded).append(delivery)
        headers = (
            filter(None, delivery.headers.values()) if is_new and should_read else ()
        )
        has_missing_column = any(
            feed.columns.keys() - set(header) for header in headers
        )
        validation_fields = (
            stored.get(delivery.file_date),
            fault,
            has_missing_column,
            should_read,
        )
        file_rows.append((delivery.file_path, delivery.file_date, *validation_fields))

    has_malformed_value = (
        " OR ".join(
            is_malformed(name, sql_type)
            for name, sql_type in feed.typed_columns.items()
        )
        or "false"
    )
    line_dfs = [
        project(
            landing.read_text(candidates, list(feed.typed_columns)),
            "file_path",
            is_bad=has_malformed_value,
        )
    ]
    if count_all:
        line_dfs.append(landing.read_text(excluded, []))
    counts = aggregate(
        union_all(line_dfs),
        ["file_path"],
        row_count="count(*)",
        bad_rows="count_if(is_bad)",
    )
    schema = "file_path string, file_date date, stored_rows long, fault string, lacks_column boolean, is_read boolean"
    files = create_local_df(landing.spark, file_rows, schema).join(
        counts, "file_path", "left"
    )

    preceding_window = "OVER (PARTITION BY file_date ORDER BY file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_accepted_rows = f"first(if(bad_rows = 0 AND NOT lacks_column, row_count, NULL), true) {preceding_window}"
    file_stats = with_columns(
        files,
        row_count="if(is_read, coalesce(row_count, 0), NULL)",
        existing_records=f"if(file_date IS NULL, NULL, coalesce(stored_rows, {prior_accepted_rows}))",
    )
    return project(
        with_columns(file_stats, reason=_REASON_RULES.of()),
        "file_path",
        entity=literal(feed.name),
        file_date="file_date",
        row_count="row_count",
        status=_STATUS_RULES.of(),
        reason="reason",
        records_processed="if(reason IS NULL, row_count, NULL)",
        existing_records="existing_records",
    )


def _evaluate_load_report(
    report: DataFrame, deliveries: Sequence[Delivery]
) -> tuple[DataFrame, list[Delivery]]:
    """Collect and log the report (one row per file), and return it with the accepted deliveries."""
    results = sorted(report.collect())
    for result in results:
        level = logging.WARNING if result.status == "failed" else logging.INFO
        log.log(
            level,
            "%s: %s, %s",
            result.file_path,
            result.status,
            result.reason or f"{result.row_count} rows",
        )
    status_counts = Counter(result.status for result in results)
    log.info(
        "%d files: %d processed, %d skipped, %d failed",
        len(results),
        *(status_counts[s] for s in _STATUS_RULES.labels),
    )
    accepted_paths = {
        result.file_path for result in results if result.status == "success"
    }
    local_report = create_local_df(report.sparkSession, results, report.schema)
    return local_report, [
        delivery for delivery in deliveries if delivery.file_path in accepted_paths
    ]


def _build_bronze_rows(
    landing: LandingArea,
    feed: Feed,
    accepted: Sequence[Delivery],
    run_ts: datetime | None,
) -> DataFrame:
    """Return typed rows with lineage columns. Each task reads only a few files, so the write needs no shuffle."""
    date_string_expr = (
        f"regexp_extract(file_path, {literal(f'{feed.name}_([0-9]{{8}})[.]csv')}, 1)"
    )
    return project(
        landing.read(accepted, feed),
        *feed.columns,
        file_date=f"to_date({date_string_expr}, 'yyyyMMdd')",
        source_file_path="file_path",
        inserted_at=literal(resolve_run_timestamp(run_ts)),
    )
