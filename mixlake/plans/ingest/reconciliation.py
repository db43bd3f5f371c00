"""Control totals for verifying that a delivery, load, reload or compaction lost no data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from mixlake.functions.literals import literal, is_in
from mixlake.functions.numbers import total
from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    project,
    union_all,
)
from mixlake.sources.compaction import file_counts
from mixlake.sources.feeds import DATED_FEEDS, Feed
from mixlake.sources.landing import Delivery, LandingArea
from mixlake.sources.tables import PartitionedTable

_STATUS_RULES = CaseRules(
    {
        "no_file": "landed_files = 0",
        "not_loaded": "stored_rows = 0",
        "match": "source_rows = stored_rows",
    },
    "differs",
)


def reconcile_load(landing: LandingArea, feed: Feed, bronze: DataFrame) -> DataFrame:
    """Compare the row count of each date's first landed file with that date's row count in ``bronze``.

    ``not_loaded`` indicates a missing partition, and ``differs`` a file that changed after it was loaded.
    Deliveries that cannot be read in full are reported with zero source rows.
    """
    deliveries_by_date = {}
    for delivery in landing.deliveries(feed):
        if delivery.file_date is not None:
            deliveries_by_date.setdefault(delivery.file_date, []).append(delivery)
    file_rows = [
        (file_date, deliveries[0].file_path, len(deliveries))
        for file_date, deliveries in deliveries_by_date.items()
    ]
    lines = landing.read_text(
        [
            deliveries[0]
            for deliveries in deliveries_by_date.values()
            if not deliveries[0].fault
        ],
        [],
    )
    landed_counts = create_local_df(
        landing.spark, file_rows, "file_date date, file_path string, files bigint"
    ).join(aggregate(lines, ["file_path"], lines="count(*)"), "file_path", "left")
    # The unpartitioned window is cheap because there is only one row per file date.
    counts_by_date = project(
        landed_counts.join(
            aggregate(bronze, ["file_date"], stored="count(*)"), "file_date", "full"
        ),
        entity=literal(feed.name),
        file_date="file_date",
        landed_files="coalesce(files, 0)",
        source_rows="if(files > 0, coalesce(lines, 0), NULL)",
        stored_rows="coalesce(stored, 0)",
        table_rows="coalesce(sum(stored) OVER (), 0)",
    )
    return with_columns(counts_by_date, verdict=_STATUS_RULES.of())


def summarize_landed_files(
    landing: LandingArea, deliveries_by_feed: Mapping[str, Sequence[Delivery]]
) -> DataFrame:
    """Read back order and ticket deliveries and compute control totals per file, customer and site."""
    columns = (
        "file_path AS landed_path",
        "cust_code",
        "de_obr",
        "order_qty",
        "delv_qty",
        "start_time",
    )
    landed_df = union_all(
        landing.read(deliveries_by_feed[feed.name], feed).selectExpr(*columns)
        for feed in DATED_FEEDS
    )
    return aggregate(
        landed_df,
        ["landed_path", "cust_code", "de_obr"],
        landed_rows="count(*)",
        order_qty=total("order_qty"),
        delv_qty=total("delv_qty"),
        last_start="max(start_time)",
    )


def summarize_bronze(
    bronze: DataFrame, keys: Sequence[str], **distinct: str
) -> DataFrame:
    """Compute row counts, quantity totals and the named ``distinct`` counts for orders or tickets, grouped by ``keys``."""
    return aggregate(
        bronze,
        keys,
        stored_rows="count(*)",
        **{name: f"count(DISTINCT {column})" for name, column in distinct.items()},
        order_qty=total("order_qty"),
        delv_qty=total("delv_qty"),
    )


def summarize_reload(
    before: DataFrame, after: DataFrame, replaced_dates: Collection[date]
) -> DataFrame:
    """Compare row counts and delivered volume per file date before and after reloading ``replaced_dates``."""
    old = summarize_bronze(before, ["file_date"]).alias("old")
    new = summarize_bronze(after, ["file_date"]).alias("new")
    return project(
        old.join(new, "file_date", "full"),
        "file_date",
        replaced=is_in("file_date", replaced_dates),
        rows_before="old.stored_rows",
        rows_after="new.stored_rows",
        delv_qty_before="old.delv_qty",
        delv_qty_after="new.delv_qty",
    )


def summarize_compaction(
    table: PartitionedTable, counts_before: DataFrame, **distinct: str
) -> DataFrame:
    """Return the ``summarize_bronze`` totals per file date, with file counts before and after compaction."""
    before = project(counts_before, "file_date", files_before="files")
    after = project(file_counts(table), "file_date", files_after="files")
    return (
        summarize_bronze(table.read(), ["file_date"], **distinct)
        .join(before, "file_date")
        .join(after, "file_date")
    )
