"""Define data products and publish them to the bronze, silver and gold layers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mixlake.functions.clock import resolve_run_timestamp
from mixlake.functions.literals import literal
from mixlake.operators.frames import with_columns, project
from mixlake.session import make_scratch_path
from mixlake.sources.feeds import Feed
from mixlake.sources.files import FileSystemClient
from mixlake.sources.tables import (
    PartitionedTable,
    read_stored_table,
    replace_table,
    get_table_location,
)


class PartitionSpec(NamedTuple):
    """A table's partition column. A derived column also needs a ``sql_type`` and a ``value`` expression."""

    column: str
    sql_type: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class DataProduct:
    """A published table's definition: its owning domain, description, and column types and comments."""

    domain: str
    layer: str
    name: str
    comment: str
    columns: Mapping[str, tuple[str, str]]
    stamp: str = "created_at"
    partition: PartitionSpec | None = None

    @property
    def schema(self) -> StructType:
        """The table schema with comments: declared columns, the run timestamp and any derived partition column."""
        columns = {
            **self.columns,
            self.stamp: ("timestamp_ntz", "When the run that wrote the row began"),
        }
        if self.partition and self.partition.value:
            columns[self.partition.column] = (
                self.partition.sql_type,
                "The partition that holds the row",
            )
        fields = (
            f"{name} {sql_type} COMMENT {literal(comment)}"
            for name, (sql_type, comment) in columns.items()
        )
        return StructType.fromDDL(", ".join(fields))

    def shape(self, df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
        """Select the product's columns, or only ``columns``, and cast them to their declared types."""
        return project(
            df,
            **{
                name: f"CAST({name} AS {self.columns[name][0]})"
                for name in columns or self.columns
            },
        )

    def shape_part(self, df: DataFrame) -> DataFrame:
        """Select the product columns present in ``df`` and cast them to their declared types."""
        available_columns = set(df.columns)
        return self.shape(
            df, [name for name in self.columns if name in available_columns]
        )

    def stamped(self, df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
        """Add the run timestamp and any derived partition column, then conform ``df`` to ``schema``."""
        extra_columns = {self.stamp: literal(resolve_run_timestamp(run_ts))}
        if self.partition and self.partition.value:
            extra_columns[self.partition.column] = self.partition.value
        return with_columns(df, **extra_columns).to(self.schema)


@dataclass(frozen=True)
class Lake:
    """A data lake under ``root``, with tables named ``<prefix><domain>_<layer>.<name>``.

    Each domain has a bronze (typed raw), a silver (derived) and a gold (published) database, created on
    first use. ``table_names`` maps short table names to ``database.table`` overrides.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory to isolate ad hoc work from published tables."""
        return cls(
            spark, make_scratch_path(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def qualify(self, domain: str, layer: str, name: str) -> str:
        """Return the qualified table name, creating its database if needed."""
        table_name = self.table_names.get(name, f"{self.prefix}{domain}_{layer}.{name}")
        if database := table_name.rpartition(".")[0]:
            location = FileSystemClient(self.spark, self.root).absolute(
                f"{self.root}/{database}"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(location)}"
            )
        return table_name

    def bronze(self, feed: Feed) -> str:
        """Return the qualified bronze table name for ``feed``."""
        return self.qualify(feed.domain, "bronze", feed.bronze_name)

    def table(self, product: DataProduct) -> str:
        """Return the qualified table name for ``product``."""
        return self.qualify(product.domain, product.layer, product.name)

    def open(self, product: DataProduct) -> PartitionedTable:
        """Open the product's partitioned table, creating or recovering it if needed."""
        table = PartitionedTable(
            self.spark, self.table(product), product.partition.column
        )
        table.open(product.schema, product.comment)
        return table

    def publish(
        self,
        product: DataProduct,
        df: DataFrame,
        run_ts: datetime | None = None,
        approve: Callable[[DataFrame], None] | None = None,
        drop_first: bool = False,
    ) -> DataFrame:
        """Overwrite the product's table with ``df`` using ``replace_table`` and return the stored rows."""
        output_df = product.stamped(df, run_ts)
        partition_column = product.partition and product.partition.column
        rebalanced_df = (
            output_df.hint("rebalance", partition_column)
            if partition_column
            else output_df
        )
        replace_table(
            rebalanced_df,
            self.table(product),
            product.comment,
            partition_column,
            approve,
            drop_first,
        )
        return self.read(product)

    def has(self, product: DataProduct) -> bool:
        """Return whether the product's table exists in storage."""
        location = get_table_location(self.spark, self.table(product))
        return FileSystemClient(self.spark, location).exists(location)

    def publish_view(self, product: DataProduct, source: DataProduct) -> DataFrame:
        """Publish ``product`` as a view over ``source``, without copying data."""
        view_name = self.table(product)
        columns_ddl = ", ".join(
            f"{column.name} COMMENT {literal(column.metadata['comment'])}"
            for column in product.schema
        )
        query = f"SELECT {', '.join(product.schema.names)} FROM {self.table(source)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} ({columns_ddl}) COMMENT {literal(product.comment)} AS {query}"
        )
        return self.read(product)

    def read(self, product: DataProduct) -> DataFrame:
        """Read the product's table, selecting only its declared columns."""
        return self.read_stamped(product).selectExpr(*product.columns)

    def read_stamped(self, product: DataProduct) -> DataFrame:
        """Read the product's table, including the run timestamp and any derived partition column."""
        return read_stored_table(self.spark, self.table(product), product.schema)

    def read_bronze(self, feed: Feed) -> DataFrame:
        """Read the bronze table for ``feed``."""
        return read_stored_table(self.spark, self.bronze(feed))
