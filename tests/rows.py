"""Builders for small test tables and landing files. Each row specifies only the values that override the defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mixlake.operators.frames import create_local_df
from mixlake.plans.ingest.dated import open_bronze_table
from mixlake.sources.dataset import TABLE_SCHEMAS, get_table_path
from mixlake.sources.feeds import COLUMN_TO_HEADER, LEG_DURATION_COLUMNS, Feed, to_ddl
from mixlake.sources.lake import Lake
from mixlake.sources.refresh import VersionedSource

_LINEAGE_DEFAULTS = {
    "file_date": "2024-03-11",
    "source_file_path": "made/up.csv",
    "inserted_at": "2024-03-11 12:00:00",
}
_ORDER_DEFAULTS = {
    "order_code": 1,
    "order_date": "2024-03-05 00:00:00",
    "start_time": "2024-03-05 08:00:00",
    "cust_code": "C1",
    "no_cli": "One",
    "co_obr": "S1",
    "obra_latitud": -12.05,
    "obra_longitud": -77.05,
    "order_qty": 100,
    "delv_qty": 100,
}
DEFAULT_ROWS = {
    "raw_pedidos": {
        **_ORDER_DEFAULTS,
        **_LINEAGE_DEFAULTS,
        **{f"promedio_{leg}": 20 for leg in LEG_DURATION_COLUMNS},
    },
    "raw_despachos": {
        **_ORDER_DEFAULTS,
        **_LINEAGE_DEFAULTS,
        **dict.fromkeys(LEG_DURATION_COLUMNS, 20),
        "plant_code": "P1",
        "plant_name": "North",
        "truck_code": "T1",
        "on_job_time": "2024-03-05 08:00:00",
    },
    "raw_clientes": {
        **_LINEAGE_DEFAULTS,
        "cust_code": "C1",
        "active_flg": True,
        "corporative_segmentation": "MASIVO",
        "customer_behaviour_calification": "BUENO",
    },
}


def _cast_value(value: object, sql_type: str) -> object:
    if value is None:
        return None
    if sql_type.startswith("decimal"):
        return Decimal(str(value))
    parsers = {
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
        "double": float,
    }
    return parsers[sql_type](value) if sql_type in parsers else value


def table(spark: SparkSession, name: str, *rows: Mapping[str, object]) -> DataFrame:
    """Build the source table ``name`` from ``rows``. Pass dates and timestamps as ISO strings, decimals as numbers."""
    schema = TABLE_SCHEMAS[name]
    assert all(row.keys() <= schema.keys() for row in rows)
    rows_with_defaults = ({**DEFAULT_ROWS.get(name, {}), **row} for row in rows)
    typed_rows = (
        [_cast_value(row.get(column), sql_type) for column, sql_type in schema.items()]
        for row in rows_with_defaults
    )
    return create_local_df(spark, typed_rows, to_ddl(schema))


def make_orders(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    return table(spark, "raw_pedidos", *rows)


def make_tickets(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    return table(spark, "raw_despachos", *rows)


def make_customers(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    return table(spark, "raw_clientes", *rows)


def write_bronze(
    lake: Lake, feed: Feed, *rows: Mapping[str, object], without: Sequence[date] = ()
) -> VersionedSource:
    """Overwrite or add a dated feed's ``file_date`` partitions with ``rows``, then drop those listed in ``without``."""
    bronze = open_bronze_table(lake.spark, feed, lake.bronze(feed))
    bronze.replace(table(lake.spark, feed.bronze_name, *rows))
    bronze.clear(without)
    return VersionedSource.stored(bronze)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    rows = df.selectExpr(*columns).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def csv_line(fields: Iterable[object]) -> str:
    texts = (
        (
            ""
            if field is None
            else str(field).lower() if isinstance(field, bool) else str(field)
        )
        for field in fields
    )
    return ",".join(
        '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        for text in texts
    )


def write_landing_csv(
    root: Path,
    feed: Feed,
    file_name: str,
    *rows: Mapping[str, object] | str,
    header: Sequence[str] = (),
) -> Path:
    """Write a CSV file to the feed's landing directory. Rows passed as strings are written verbatim."""
    header = header or list(feed.columns)
    defaults = DEFAULT_ROWS.get(feed.bronze_name, {})
    lines = [
        row if isinstance(row, str) else csv_line(map({**defaults, **row}.get, header))
        for row in rows
    ]
    path = root / feed.name / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    header_line = csv_line(COLUMN_TO_HEADER.get(column, column) for column in header)
    path.write_text(
        "".join(f"{line}\n" for line in [header_line, *lines]), encoding="utf-8"
    )
    return path


def append_parquet_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append ``rows`` to a dataset table as a new Parquet file."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def data_files(location: str) -> set[Path]:
    """Return the Parquet files in a local table's partitions. Rewriting a partition changes its file names."""
    return set(Path(location.removeprefix("file:")).glob("*=*/*.parquet"))
