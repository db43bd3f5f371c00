"""A dataset is a directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.sources.feeds import (
    CUSTOMERS,
    INVENTORY,
    LINEAGE_COLUMNS,
    ORDERS,
    SALE_LINES,
    SALES,
    TICKETS,
    to_ddl,
)
from mixlake.sources.files import UNLIMITED_FILE_AGE, FileSystemClient, escape_glob

# The default as-of date for reports on a dataset.
REPORT_DATE = date(2024, 7, 1)

STREAM_BATCH_BYTES = 2**40

_ROW_GROUP_BYTES = 16 * 2**20

_CONTRACT_COLUMNS = {
    "data_product_name": "string",
    "catalog_name": "string",
    "schema_name": "string",
    "table_name": "string",
    "domain_name": "string",
    "owner_email": "string",
    "freshness": "string",
    "rules_field_not_null": "array<string>",
    "rules_field_email": "array<string>",
    "rules_field_dob": "array<string>",
}

TABLE_SCHEMAS = {
    "raw_pedidos": {**ORDERS.columns, **LINEAGE_COLUMNS},
    "raw_despachos": {**TICKETS.columns, **LINEAGE_COLUMNS},
    "raw_clientes": {
        **CUSTOMERS.columns,
        "file_date": "date",
        "inserted_at": "timestamp_ntz",
    },
    "inventario": INVENTORY.columns,
    "ventas": SALES.columns,
    "lineas_venta": SALE_LINES.columns,
    "landing_files": {
        "file_id": "bigint",
        "file_path": "string",
        "header_text": "string",
        "landed_at": "timestamp_ntz",
    },
    "landing_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "data_contracts": _CONTRACT_COLUMNS,
    "gold_contracts": {**_CONTRACT_COLUMNS, "freshness_column": "string"},
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_table_parallel(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small for one row group per core."""
    df = read_table(spark, data_dir, table_name)
    path = get_table_path(data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if FileSystemClient(spark, path).size(path) < num_cores * _ROW_GROUP_BYTES
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read a table's files as a stream, with a soft limit of ``batch_bytes`` per micro-batch."""
    path = get_table_path(data_dir, table_name)
    # The file stream source accepts a single file only as a glob pattern.
    pattern = (
        path
        if FileSystemClient(spark, path).is_folder(path)
        else f"{escape_glob(path[:-1])}[{path[-1]}]"
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(pattern)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze order lines."""
    return read_table(spark, data_dir, ORDERS.bronze_name)


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze truck tickets."""
    return read_table(spark, data_dir, TICKETS.bronze_name)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze customer snapshot."""
    return read_table(spark, data_dir, CUSTOMERS.bronze_name)
