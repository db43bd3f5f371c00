"""Diagnostics for landed CSV files: invalid value detection and column type inference.

Both operate on ``CsvRecords``, read from a landing directory or from its archived copy in a dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from mixlake.functions.fields import is_malformed, safe_cast, split_csv_record
from mixlake.functions.literals import literal, is_in
from mixlake.functions.rules import CaseRules, map_labels
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    project,
    union_all,
)
from mixlake.operators.joins import broadcast_if_small, materialize_by_size
from mixlake.operators.ranking import with_row_number
from mixlake.operators.skew import check_group_sizes
from mixlake.session import materialize
from mixlake.sources.feeds import HEADER_TO_COLUMN, Feed
from mixlake.sources.landing import LandingArea

# The narrowest type of a single value. Y and N stay strings because many code columns contain only those values.
_VALUE_TYPE_RULES = CaseRules(
    {
        "int": "{as_int} IS NOT NULL",
        "bigint": "{as_bigint} IS NOT NULL",
        "double": "{as_double} IS NOT NULL",
        "timestamp": "{as_timestamp_ntz} IS NOT NULL",
        "boolean": "{value} IN ('true', 'false')",
    },
    "string",
).of(
    "value",
    **{
        f"as_{sql_type}": safe_cast("value", sql_type)
        for sql_type in ("int", "bigint", "double", "timestamp_ntz")
    },
)

# Column types, narrowest first, mapped to the value types they can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
    "boolean": ["boolean"],
}


class CsvRecords(NamedTuple):
    """The CSV files of ``feeds``, parsed into fields.

    ``files`` has the columns ``file_id``, ``file_path``, ``folder`` and ``header`` (the column names). ``lines`` has
    ``file_id``, ``fields`` and ``line_id``, which is unique within a file and defines its line order.
    """

    feeds: Sequence[Feed]
    files: DataFrame
    lines: DataFrame


def parse_archived_records(
    files: DataFrame, lines: DataFrame, feeds: Sequence[Feed]
) -> CsvRecords:
    """Parse the records of a landing area archived in the ``landing_files`` and ``landing_lines`` tables."""
    patterns = (
        f"{feed.name}/{feed.file_pattern}".replace("_", r"\_").replace("*", "%")
        for feed in feeds
    )
    normalized_name = f"coalesce({map_labels(HEADER_TO_COLUMN, None).of('name')}, name)"
    feed_files = project(
        materialize_by_size(
            files.filter(
                f"file_path LIKE ANY ({', '.join(map(literal, patterns))})"
            ).drop("landed_at")
        ),
        "file_id",
        "file_path",
        folder="substring_index(file_path, '/', 1)",
        header=f"transform({split_csv_record('header_text')}, name -> {normalized_name})",
    )
    feed_lines = lines.join(
        broadcast_if_small(feed_files.select("file_id")), "file_id", "left_semi"
    )
    return CsvRecords(
        feeds,
        feed_files,
        project(feed_lines, "file_id", "line_id", fields=split_csv_record("line_text")),
    )


def read_landed_records(landing: LandingArea, feeds: Sequence[Feed]) -> CsvRecords:
    """Read records from the readable landed files of ``feeds``, aligned to one column order per feed."""
    line_id_expr = "printf('%s %019d %019d', _metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"
    file_rows = []
    line_dfs = [
        create_local_df(
            landing.spark, [], "file_id string, line_id string, fields array<string>"
        )
    ]
    for feed in feeds:
        readable = [
            delivery for delivery in landing.deliveries(feed) if not delivery.fault
        ]
        column_names = list(
            dict.fromkeys(name for delivery in readable for name in delivery.columns)
        )
        file_rows += [
            (delivery.file_path, feed.name, column_names) for delivery in readable
        ]
        for header, scan in landing.scans(readable):
            fields = ", ".join(
                f"_c{header.index(name)}" if name in header else "string(NULL)"
                for name in column_names
            )
            line_dfs.append(
                project(
                    scan,
                    file_id="file_path",
                    line_id=line_id_expr,
                    fields=f"array({fields})",
                )
            )
    files = create_local_df(
        landing.spark,
        file_rows,
        "file_path string, folder string, header array<string>",
    )
    return CsvRecords(
        feeds, with_columns(files, file_id="file_path"), union_all(line_dfs)
    )


def find_invalid_values(records: CsvRecords) -> DataFrame:
    """Return every value that is invalid for its column type, with its source file and line number."""
    feeds, files, lines = records
    declared_types = [
        (feed.name, *column) for feed in feeds for column in feed.typed_columns.items()
    ]
    types = create_local_df(
        files.sparkSession,
        declared_types,
        "folder string, column_name string, sql_type string",
    )
    typed_columns = broadcast_if_small(
        _explode_header_columns(files).join(types, ["folder", "column_name"])
    )

    when_clauses = (
        f"WHEN {literal(sql_type)} THEN {is_malformed('value', sql_type)}"
        for sql_type in sorted({row[2] for row in declared_types})
    )
    values = _explode_non_empty_values(lines).join(
        typed_columns, ["file_id", "position"]
    )
    invalid_values = materialize(
        values.filter(f"CASE sql_type {' '.join(when_clauses)} END")
    )
    last_invalid_lines = broadcast_if_small(
        aggregate(invalid_values, ["file_id"], last_misfit="max(line_id)")
    )
    line_ids = (
        lines.join(last_invalid_lines, "file_id")
        .filter("line_id <= last_misfit")
        .select("file_id", "line_id")
    )
    line_numbers = with_row_number(
        line_ids, "data_line", check_group_sizes(line_ids, "file_id"), ["line_id"]
    )
    return project(
        invalid_values.join(line_numbers, ["file_id", "line_id"]),
        "line_id",
        "column_name",
        "file_path",
        line_number="data_line + 1",
        raw_value="value",
    )


def infer_types(records: CsvRecords) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column, per folder."""
    _, files, lines = records
    type_counts = aggregate(
        _explode_non_empty_values(lines),
        ["file_id", "position", f"{_VALUE_TYPE_RULES} AS value_type"],
        seen="count(*)",
    )
    column_type_rules = CaseRules(
        {
            name: f"bool_and({is_in('value_type', value_types)})"
            for name, value_types in _COMPATIBLE_TYPES.items()
        },
        "string",
    )
    columns = aggregate(
        _explode_header_columns(files).join(
            type_counts, ["file_id", "position"], "left"
        ),
        ["folder", "column_name"],
        inferred_type=column_type_rules.of(),
        filled_values="coalesce(sum(seen), 0)",
    )
    line_counts = aggregate(lines, ["file_id"], lines="count(*)").join(files, "file_id")
    column_stats = columns.join(
        aggregate(line_counts, ["folder"], lines="sum(lines)"), "folder", "left"
    )
    return with_columns(
        column_stats, empty_values="coalesce(lines, 0) - filled_values"
    ).drop("lines")


def _explode_non_empty_values(lines: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark would split each line twice, once just to check that the array is non-empty.
    return lines.selectExpr(
        "file_id", "line_id", "posexplode_outer(fields) AS (position, value)"
    ).filter("value != ''")


def _explode_header_columns(files: DataFrame) -> DataFrame:
    columns = files.selectExpr(
        "file_id",
        "file_path",
        "folder",
        "posexplode(header) AS (position, column_name)",
    )
    return columns.filter("column_name != ''")
