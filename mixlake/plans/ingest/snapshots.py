"""Overwrite a bronze table with a full snapshot. No rows are rejected; invalid values go to ``rescued_data``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.clock import resolve_run_timestamp
from mixlake.functions.fields import safe_cast
from mixlake.functions.literals import quote_identifier, literal
from mixlake.operators.frames import with_columns, project
from mixlake.plans.ingest.diagnostics import infer_types, read_landed_records
from mixlake.sources.feeds import Feed
from mixlake.sources.landing import LandingArea
from mixlake.sources.tables import replace_table


def read_snapshot(
    landing: LandingArea, feed: Feed, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one row per data line in the feed's folder, cast to ``columns`` (default: the feed's schema).

    Values that fail to cast become null. Their raw text is stored in ``rescued_data`` as ``column=text``,
    one per line, along with values of unknown columns and extra fields. ``rescued_values`` counts these entries.
    """
    columns = feed.columns if columns is None else columns
    raw_df = landing.read_text(landing.deliveries(feed), list(columns), strays=True)
    cast_aliases = {name: f"_value_{position}" for position, name in enumerate(columns)}
    typed_df = with_columns(
        raw_df,
        **{
            cast_aliases[name]: safe_cast(quote_identifier(name), sql_type)
            for name, sql_type in columns.items()
        },
    )
    cast_failure_exprs = ", ".join(
        f"if({cast_aliases[name]} IS NULL, concat({literal(f'{name}=')}, {quote_identifier(name)}), NULL)"
        for name, sql_type in columns.items()
        if sql_type != "string"
    )
    rescued_df = project(
        typed_df,
        **cast_aliases,
        _rescued=f"array_compact(concat(array({cast_failure_exprs}), _strays))",
    )
    snapshot_df = with_columns(
        rescued_df,
        rescued_values="size(_rescued)",
        rescued_data=r"nullif(array_join(_rescued, '\n'), '')",
    )
    return snapshot_df.drop("_rescued")


def infer_snapshot_columns(landing: LandingArea, feed: Feed) -> dict[str, str]:
    """Map each column in the feed's file headers to the narrowest type that fits all its values."""
    inferred_types = {
        row.column_name: row.inferred_type
        for row in infer_types(read_landed_records(landing, [feed])).collect()
    }
    column_names = (
        name for delivery in landing.deliveries(feed) for name in delivery.columns
    )
    return {
        name: inferred_types[name].replace("timestamp", "timestamp_ntz")
        for name in column_names
    }


def load_snapshot(
    spark: SparkSession,
    feed: Feed,
    table_name: str,
    landing_path: str,
    as_of: date | None = None,
    run_ts: datetime | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Overwrite the table with the landed snapshot, setting ``file_date`` to ``as_of`` or the run date.

    With ``infer_schema``, the schema comes from the files instead of the feed definition. Returns the table.
    Raises ``DeliveryError`` and leaves the table unchanged if any part of the snapshot is incomplete or unreadable.
    """
    landing = LandingArea(spark, landing_path)
    run_ts = resolve_run_timestamp(run_ts)
    snapshot_df = read_snapshot(
        landing, feed, infer_snapshot_columns(landing, feed) if infer_schema else None
    )
    bronze_df = with_columns(
        snapshot_df,
        file_date=literal(as_of or run_ts.date()),
        inserted_at=literal(run_ts),
    )
    replace_table(bronze_df, table_name, feed.description)
    return spark.table(table_name)
