"""The landing area, where source systems deliver CSV files to one directory per feed.

A delivery is either a single file or a directory of part files, each read using its own header. A directory is
only complete once its ``_SUCCESS`` marker exists, which prevents partial reads of in-progress deliveries.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.fields import split_csv_record
from mixlake.functions.literals import quote_identifier, literal
from mixlake.operators.frames import project, union_all
from mixlake.sources.csv_files import (
    SUCCESS_MARKER,
    LINE_BREAKS_MARKER,
    read_fields,
    write_csv,
)
from mixlake.sources.feeds import COLUMN_TO_HEADER, HEADER_TO_COLUMN, Feed
from mixlake.sources.files import FileEntry, FileSystemClient


def parse_file_date(file_name: str, prefix: str) -> date | None:
    """Parse the date from the first ``<prefix>_YYYYMMDD.csv`` match, or return None if it is missing or invalid."""
    match = re.search(rf"{re.escape(prefix)}_([0-9]{{8}})\.csv", file_name)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


class DeliveryError(RuntimeError):
    """Raised when a required delivery cannot be read in full."""


@dataclass(frozen=True)
class Delivery:
    """A landed file or directory of part files. ``file_path`` is ``directory/name``, relative to the landing root."""

    file_path: str
    file_date: date | None
    entry: FileEntry
    _files: FileSystemClient = field(repr=False, compare=False)

    @cached_property
    def fault(self) -> str | None:
        """The validation error, if any: ``unfinished``, or ``unreadable_name`` for a path Spark would skip."""
        if self.entry.is_folder and not self._has_marker(SUCCESS_MARKER):
            return "unfinished"
        if self.entry.is_hidden or any(
            part_file.is_hidden or part_file.is_folder for part_file in self.pieces
        ):
            return "unreadable_name"
        return None

    @cached_property
    def pieces(self) -> list[FileEntry]:
        """The data files that make up the delivery."""
        return (
            self._files.entries(self.entry.path, hidden=True)
            if self.entry.is_folder
            else [self.entry]
        )

    @cached_property
    def has_line_breaks(self) -> bool:
        """Whether the writer marked the delivery as containing multiline fields."""
        return self.entry.is_folder and self._has_marker(LINE_BREAKS_MARKER)

    @cached_property
    def headers(self) -> dict[str, tuple[str, ...]]:
        """Headers by file path, normalized to table column names. An empty file has an empty header."""

        def parse_header(line: str) -> tuple[str, ...]:
            fields = next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]))
            return tuple(HEADER_TO_COLUMN.get(name, name) for name in fields)

        paths = [part_file.path for part_file in self.pieces]
        return dict(
            zip(paths, map(parse_header, self._files.first_lines(paths)), strict=True)
        )

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers, in order of first appearance."""
        return list(
            dict.fromkeys(
                name for header in self.headers.values() for name in header if name
            )
        )

    def _has_marker(self, name: str) -> bool:
        return self._files.exists(f"{self.entry.path}/{name}")


class LandingArea:
    """Lists, reads and writes the deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark, self.root)

    def deliveries(self, feed: Feed) -> list[Delivery]:
        """List the feed's deliveries in path order, including empty and invalid ones."""
        feed_dir = f"{self.root}/{feed.name}"
        if not self._files.exists(feed_dir):
            raise FileNotFoundError(f"The landing area has no folder {feed_dir}")
        return [
            Delivery(
                f"{feed.name}/{entry.name}",
                parse_file_date(entry.name, feed.name),
                entry,
                self._files,
            )
            for entry in self._files.entries(feed_dir, hidden=True)
            if fnmatchcase(entry.name, feed.file_pattern)
        ]

    def deliver(self, feed: Feed, df: DataFrame, file_date: date) -> Delivery:
        """Write the feed's columns of ``df`` to ``<feed>_YYYYMMDD.csv``, overwriting any delivery for that date."""
        name = f"{feed.name}_{file_date:%Y%m%d}.csv"
        output_dir = FileEntry(name, f"{self.root}/{feed.name}/{name}", is_folder=True)
        write_csv(
            project(
                df, **{COLUMN_TO_HEADER.get(name, name): name for name in feed.columns}
            ),
            output_dir.path,
        )
        return Delivery(f"{feed.name}/{name}", file_date, output_dir, self._files)

    def scans(
        self,
        deliveries: Iterable[Delivery],
        keep_ragged: bool = False,
        by_header: bool = True,
    ) -> Iterator[tuple[tuple[str, ...], DataFrame]]:
        """Group files by header and yield each header with a DataFrame of the raw fields and ``file_path``.

        Spark maps columns by position in a multi-file scan, so only files with identical headers can share a scan.
        Set ``by_header`` to False when only counting rows. An invalid delivery raises ``DeliveryError``, so that
        no output is built from partial data.
        """
        file_groups = defaultdict(list)
        for delivery in deliveries:
            if delivery.fault:
                raise DeliveryError(
                    f"{delivery.file_path} cannot be read whole: {delivery.fault}"
                )
            for part_file in delivery.pieces:
                header = delivery.headers[part_file.path] if by_header else ()
                file_groups[
                    header, delivery.entry.is_folder, delivery.has_line_breaks
                ].append(part_file.path)
        for (header, is_folder, multiline), paths in file_groups.items():
            raw_df = read_fields(
                self.spark, paths, max(len(header), 1), multiline, keep_ragged
            )
            encoded_path = f"substring_index(substring_index(_metadata.file_path, '/', {-3 if is_folder else -2}), '/', 2)"
            yield header, project(
                raw_df,
                "*",
                "_metadata",
                file_path=f"url_decode(replace({encoded_path}, '+', '%2B'))",
            )

    def read_text(
        self,
        deliveries: Iterable[Delivery],
        columns: Sequence[str],
        strays: bool = False,
    ) -> DataFrame:
        """Read ``file_path`` and ``columns`` as strings, resolving columns against each file's own header.

        Missing columns are null. If ``strays`` is set, unmapped fields are rescued into the ``_strays`` array.
        """
        null_exprs = dict.fromkeys(["file_path", *columns], "string(NULL)")
        if strays:
            null_exprs["_strays"] = "array(string(NULL))"
        dfs = []
        for header, raw_df in self.scans(
            deliveries, keep_ragged=strays, by_header=bool(columns) or strays
        ):
            column_exprs = {
                name: f"_c{header.index(name)}" for name in columns if name in header
            }
            if strays:
                column_exprs["_strays"] = _rescued_fields_expr(
                    header or ("",), taken=set(column_exprs.values())
                )
            dfs.append(
                project(
                    raw_df, **{**null_exprs, "file_path": "file_path", **column_exprs}
                )
            )
        return union_all(dfs or [project(self.spark.range(0), **null_exprs)])

    def read(self, deliveries: Iterable[Delivery], feed: Feed) -> DataFrame:
        """Read ``file_path`` and the feed's columns, cast to their declared types. Assumes all values are castable."""
        cast_exprs = {
            name: f"CAST({quote_identifier(name)} AS {sql_type})"
            for name, sql_type in feed.columns.items()
        }
        return project(
            self.read_text(deliveries, list(feed.columns)), "file_path", **cast_exprs
        )


def read_delivery(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read and cast ``columns`` from the file or directory at ``path``. Values that fail to cast become null."""
    fs = FileSystemClient(spark, path)
    name = path.rpartition("/")[2]
    delivery = Delivery(name, None, FileEntry(name, path, fs.is_folder(path)), fs)
    cast_exprs = {
        column: f"try_cast({quote_identifier(column)} AS {sql_type})"
        for column, sql_type in columns.items()
    }
    return project(
        LandingArea(spark, path).read_text([delivery], list(columns)), **cast_exprs
    )


def _rescued_fields_expr(header: Sequence[str], taken: set[str]) -> str:
    """Build a SQL array of ``name=text`` for non-empty unmapped or extra trailing fields; other elements are null."""
    unmapped_exprs = (
        f"concat({literal(f'{name}=')}, _c{i})"
        for i, name in enumerate(header)
        if f"_c{i}" not in taken
    )
    element_expr = f"if(at >= {len(header)} AND text != '', concat('field ', at + 1, '=', text), NULL)"
    extra_fields_expr = (
        f"transform({split_csv_record('_ragged')}, (text, at) -> {element_expr})"
    )
    return f"concat(array({', '.join(unmapped_exprs)}), coalesce({extra_fields_expr}, array()))"
