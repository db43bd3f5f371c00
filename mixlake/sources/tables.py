"""Manage Parquet tables in the session catalog. Each table assumes a single writer at a time."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Collection
from contextlib import suppress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from mixlake.functions.literals import Value, literal, is_in
from mixlake.operators.frames import create_local_df
from mixlake.sources.files import LISTING_SCHEMA, FileSystemClient, escape_glob

log = logging.getLogger(__name__)

# A writer-defined checkpoint identifying the input already applied to a table, such as a batch ID.
VersionMarker = int | dict | None

# Table path suffixes for blue-green swaps: the alternate directory and the marker file identifying the active one.
_ALTERNATE_SUFFIX = ".spare"
_IN_USE_MARKER = ".in-use"


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's location from the catalog, or resolve it under its database if it is not registered."""
    if spark.catalog.tableExists(name):
        return _describe_table(spark, name)["location"]
    database, _, table = name.rpartition(".")
    database_info = spark.sql(
        f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}"
    ).collect()
    base_path = f"{dict(database_info)['Location']}/{table.lower()}"
    fs = FileSystemClient(spark, base_path)
    return (
        base_path + fs.first_line(base_path + _IN_USE_MARKER)
        if fs.exists(base_path + _IN_USE_MARKER)
        else base_path
    )


def read_stored_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, falling back to its Parquet files if it is not registered in this session's catalog."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.read.load(get_table_location(spark, name), "parquet", schema)


def replace_table(
    df: DataFrame,
    name: str,
    comment: str = "",
    partition_by: str | None = None,
    validate: Callable[[DataFrame], None] | None = None,
    drop_first: bool = False,
) -> None:
    """Replace the data, schema and column comments of the table ``name`` with those of ``df``.

    Uses a blue-green swap: data is written to the inactive directory, and the table is repointed once the write
    completes and ``validate`` returns without raising. Readers see the old data until the swap or if the job fails,
    and in-flight reads remain valid until the next replacement. With ``drop_first``, the table is instead truncated
    up front and no previous data is retained.
    """
    spark = df.sparkSession
    active_path = get_table_location(spark, name)
    base_path = active_path.removesuffix(_ALTERNATE_SUFFIX)
    fs = FileSystemClient(spark, active_path)
    target_suffix = (
        _ALTERNATE_SUFFIX if active_path == base_path and fs.exists(base_path) else ""
    )

    def overwrite(output_df: DataFrame, path: str) -> None:
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_by
        )

    if drop_first and fs.exists(active_path):
        overwrite(create_local_df(spark, [], df.schema), active_path)
    overwrite(df, base_path + target_suffix)
    if validate:
        validate(spark.read.schema(df.schema).parquet(base_path + target_suffix))
    if active_path != base_path + target_suffix:
        fs.write_note(base_path + _IN_USE_MARKER, target_suffix)
    if not partition_by and _matches_catalog_definition(
        spark, name, df.schema, comment
    ):
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {literal(base_path + target_suffix)}"
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        _register_table(
            spark, name, df.schema, base_path + target_suffix, comment, partition_by
        )


def _matches_catalog_definition(
    spark: SparkSession, name: str, schema: StructType, comment: str
) -> bool:
    """Return whether a matching unpartitioned table is registered, so it can be repointed without being dropped."""
    if not spark.catalog.tableExists(name):
        return False
    metadata = _describe_table(spark, name)
    if metadata.get("partition_columns") or metadata.get("comment", "") != comment:
        return False
    return spark.table(name).schema.toDDL() == schema.toNullable().toDDL()


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def _register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    comment: str,
    partition_by: str | None,
) -> None:
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
        f" COMMENT {literal(comment)} LOCATION {literal(location)}"
    )
    if partition_by and FileSystemClient(spark, location).entries(location):
        spark.catalog.recoverPartitions(name)


class PartitionedTable:
    """A table updated at partition granularity using Spark's dynamic partition overwrite.

    The overwrite is not atomic: a failed job can leave only some partitions written or, on an object store,
    an incomplete partition. ``add`` and ``rewrite`` therefore write a transaction log entry before and after
    each change, and ``open`` rolls back or completes any uncommitted change.
    """

    def __init__(self, spark: SparkSession, name: str, partition_column: str) -> None:
        self.spark = spark
        self.name = name
        self.column = partition_column
        self.location = get_table_location(spark, name)
        self._files = FileSystemClient(spark, self.location)

    @property
    def is_blank(self) -> bool:
        """Whether the table has no partitions."""
        return not self._files.entries(self.location)

    def open(self, schema: StructType, comment: str = "") -> bool:
        """Initialize the table, recover any interrupted write and return whether the table was newly created.

        Partitions written by earlier sessions are registered again, so no data is lost with a non-persistent
        catalog.
        """
        created = not self._files.exists(self.location)
        self._files.make_folder(self.location)
        if not self.spark.catalog.tableExists(self.name):
            _register_table(
                self.spark, self.name, schema, self.location, comment, self.column
            )
        elif _describe_table(self.spark, self.name).get("partition_columns") != [
            self.column
        ]:
            raise ValueError(f"{self.name} is not partitioned by {self.column}")
        self.recover()
        return created

    def recreate(self, schema: StructType, comment: str = "") -> None:
        """Drop the table and recreate it empty."""
        replace_table(
            create_local_df(self.spark, [], schema),
            self.name,
            comment,
            self.column,
            drop_first=True,
        )
        self.location = get_table_location(self.spark, self.name)

    def read(self, partitions: Collection[Value] | None = None) -> DataFrame:
        """Read the given ``partitions``, or the whole table if None."""
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(is_in(self.column, partitions))

    def data_files(self) -> DataFrame:
        """List the partition value, ``path`` and ``length`` of each data file without opening it."""
        schema = (
            f"{LISTING_SCHEMA}, {self.column} {dict(self.read().dtypes)[self.column]}"
        )
        reader = (
            self.spark.read.format("binaryFile")
            .schema(schema)
            .option("pathGlobFilter", "*.parquet")
        )
        files_df = (
            create_local_df(self.spark, [], schema)
            if self.is_blank
            else reader.load(escape_glob(self.location))
        )
        return files_df.select(self.column, "path", "length")

    def partitions_in(self, df: DataFrame) -> set[Value]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.column).distinct().collect()}

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while splitting large partitions across tasks."""
        return df.hint("rebalance", self.column)

    def register_partitions(self, partitions: Collection[Value] | None = None) -> None:
        """Register ``partitions`` in the catalog, or discover all partitions from storage if None."""
        if partitions is None:
            self.spark.catalog.recoverPartitions(self.name)
        elif partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(self._named(partitions))}"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. An interrupted append may leave partial data."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> set[str | None]:
        """Overwrite or create the partitions present in ``df`` and return their values as strings.

        The caller must retry if the write is interrupted.
        """
        return self._write(df, "overwrite")

    def clear(self, partitions: Collection[Value]) -> None:
        """Truncate ``partitions`` and drop them from the catalog."""
        if not partitions:
            return
        nulls = ", ".join("NULL" for _ in self.read().columns[:-1])
        partition_specs = self._named(partitions)
        for spec in partition_specs:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {spec} SELECT {nulls} WHERE false"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_specs)}"
        )

    def add(
        self,
        df: DataFrame,
        partitions: Collection[Value] | None,
        mark: VersionMarker = None,
    ) -> None:
        """Write ``df`` to ``partitions``, which must be empty. Pass None for the initial load of an empty table."""
        self._note(
            state="adding",
            partitions=partitions and list(partitions),
            mark=self.recover(),
        )
        self.replace(df)
        self.set_mark(mark)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Value],
        mark: VersionMarker = None,
        num_files: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from those same partitions.

        The data is staged first because it cannot be recomputed after a partial overwrite. To control the
        file layout, pass ``num_files`` and put each row's file index in a ``_file`` column.
        """
        with self._files.own_folder(self._changes, "staged") as staging_path:
            (df if num_files else self.clustered(df)).write.parquet(staging_path)
            staged_df = self.spark.read.schema(df.schema).parquet(staging_path)
            partitions_to_clear = list(set(partitions) - self.partitions_in(staged_df))
            self._note(
                state="staged",
                staging=staging_path,
                emptied=partitions_to_clear,
                files=num_files,
                mark=mark,
            )
            self._publish(staged_df, partitions_to_clear, num_files, mark)

    def set_mark(self, mark: VersionMarker) -> None:
        """Record a commit in the transaction log, with ``mark`` as the table's checkpoint."""
        self._note(state="done", mark=mark)

    def recover(self) -> VersionMarker:
        """Roll back an interrupted add or complete a staged rewrite, and return the last committed checkpoint."""
        entry = self._last_note()
        if entry["state"] == "adding":
            self.register_partitions()
            self.clear(self.partitions_in(self.read(entry["partitions"])))
            self.set_mark(entry["mark"])
            log.warning("Undid a stopped addition to %s", self.name)
        elif entry["state"] == "staged":
            self._publish(
                self.spark.read.parquet(entry["staging"]),
                entry["emptied"],
                entry["files"],
                entry["mark"],
            )
            log.warning(
                "Finished a stopped rewrite of %s; %s is no longer needed",
                self.name,
                entry["staging"],
            )
        return entry["mark"]

    @property
    def _changes(self) -> str:
        return f"{self.location}/_changes"

    def _named(self, partitions: Collection[Value]) -> list[str]:
        return [f"PARTITION ({self.column} = {literal(value)})" for value in partitions]

    def _write(self, df: DataFrame, mode: str) -> set[str | None]:
        # Use a random attempt ID; with the default, an append would also commit task output left by a killed job.
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.job.application.attempt.id": secrets.randbits(30),
        }
        observation = Observation()
        observed_df = df.observe(
            observation,
            expr(f"to_json(collect_set(array({self.column}))) AS partitions"),
        )
        observed_df.write.options(**options).parquet(
            self.location, mode, partitionBy=self.column
        )
        written_partitions = {
            value for (value,) in json.loads(observation.get["partitions"])
        }
        self.register_partitions(written_partitions)
        return written_partitions

    def _publish(
        self,
        staged_df: DataFrame,
        partitions_to_clear: list[Value],
        num_files: int | None,
        mark: VersionMarker,
    ) -> None:
        self.replace(
            staged_df.repartitionById(num_files, "_file").drop("_file")
            if num_files
            else staged_df
        )
        self.clear(partitions_to_clear)
        self.set_mark(mark)

    def _note(self, **entry: object) -> None:
        """Write a log entry, alternating between two files so a partial write leaves the previous entry readable."""
        sequence_number = self._last_note()["number"] + 1
        payload = json.dumps({"number": sequence_number, **entry}, default=str)
        self._files.write_note(f"{self._changes}/note-{sequence_number % 2}", payload)

    def _last_note(self) -> dict:
        entries = [{"number": -1, "state": "done", "mark": None}]
        for path in filter(
            self._files.exists, (f"{self._changes}/note-{i}" for i in range(2))
        ):
            with suppress(json.JSONDecodeError):
                entries.append(json.loads(self._files.first_line(path)))
        return max(entries, key=lambda entry: entry["number"])
