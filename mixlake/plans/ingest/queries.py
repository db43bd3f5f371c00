"""Landing jobs that run on a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.ingest import diagnostics
from mixlake.plans.ingest.extracts import land_extracts
from mixlake.plans.ingest.reconciliation import summarize_landed_files
from mixlake.session import make_scratch_path
from mixlake.sources.dataset import REPORT_DATE, read_table_parallel, read_table
from mixlake.sources.feeds import CUSTOMERS, DATED_FEEDS, INVENTORY, Feed
from mixlake.sources.landing import LandingArea


def _read_archived_records(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> diagnostics.CsvRecords:
    files = read_table(spark, data_dir, "landing_files")
    lines = read_table_parallel(spark, data_dir, "landing_lines")
    return diagnostics.parse_archived_records(files, lines, feeds)


def land_dated_extracts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export orders and tickets as dated CSV files to a scratch landing area and return their control totals."""
    landing = LandingArea(spark, make_scratch_path(spark, "landing"))
    return summarize_landed_files(landing, land_extracts(landing, data_dir, as_of))


def landing_misfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid value that prevents an order or ticket file from loading."""
    return diagnostics.find_invalid_values(
        _read_archived_records(spark, data_dir, DATED_FEEDS)
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the customer and inventory extracts from all their values."""
    return diagnostics.infer_types(
        _read_archived_records(spark, data_dir, [CUSTOMERS, INVENTORY])
    )
