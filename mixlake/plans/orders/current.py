"""Incrementally maintain a table with the latest version of each order as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.clock import start_of_week
from mixlake.operators.frames import aggregate, with_columns, project, filter_not_null
from mixlake.sources.merge import SINGLE_SLOT, MergeKey, merge_into
from mixlake.sources.tables import PartitionedTable

# An order's current version is the row that sorts highest by these columns.
VERSION_COLUMNS = ("file_date", "delv_qty", "order_qty", "order_date", "cust_code")

_LATEST_VERSION = f"max(struct({', '.join(VERSION_COLUMNS)}))"


def upsert_orders(orders: DataFrame, table_name: str) -> None:
    """Upsert ``orders`` into the table. Batches may arrive in any order but must contain complete file dates.

    Row counts are tracked per order and file date, so reprocessing a date is idempotent. A late-arriving
    file increases the version count without overwriting a newer version.
    """
    per_file_date_df = aggregate(
        filter_not_null(orders, "order_code"),
        ["order_code", "file_date"],
        rows="count(*)",
        newest=_LATEST_VERSION,
    )
    updates_df = _merge_order_versions(
        project(
            per_file_date_df,
            "order_code",
            "newest.*",
            filings="array(struct(file_date, rows))",
        )
    )
    table = PartitionedTable(orders.sparkSession, table_name, "first_week")
    table.open(updates_df.schema, "The current version of each order")
    merge_into(
        table, updates_df, MergeKey(["order_code"], SINGLE_SLOT), _merge_order_versions
    )


def _merge_order_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per order. An order has at most two input rows and ``filings`` entries per file date."""
    latest_df = aggregate(
        versions,
        ["order_code"],
        newest=_LATEST_VERSION,
        seen="array_sort(flatten(collect_list(filings)))",
    )
    deduplicated_df = with_columns(
        latest_df,
        filings="filter(seen, (filing, at) -> NOT filing.file_date <=> get(seen, at + 1).file_date)",
    )
    return project(
        deduplicated_df,
        "order_code",
        "newest.*",
        "filings",
        first_file_date="filings[0].file_date",
        versions="aggregate(filings, 0L, (so_far, filing) -> so_far + filing.rows)",
        first_week=start_of_week("filings[0].file_date"),
    )


def current_orders(spark: SparkSession, table_name: str) -> DataFrame:
    """Read the current orders, excluding the internal merge columns."""
    return spark.table(table_name).select(
        "order_code", *VERSION_COLUMNS, "first_file_date", "versions"
    )
