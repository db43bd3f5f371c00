"""Feed definitions for source system extracts, with columns in source file order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Columns whose CSV header name differs from the table column name.
COLUMN_TO_HEADER = {"tamano_de_carga": "tamaño_de_carga"}
HEADER_TO_COLUMN = {header: name for name, header in COLUMN_TO_HEADER.items()}

# Lineage columns added to every row of a dated feed during ingestion.
LINEAGE_COLUMNS = {
    "file_date": "date",
    "source_file_path": "string",
    "inserted_at": "timestamp_ntz",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """A source extract delivered to the landing directory ``name``.

    A ``dated`` feed is incremental, with new rows arriving in files named ``<name>_YYYYMMDD.csv``. Otherwise,
    all files in the directory together form a full snapshot.
    """

    name: str
    domain: str
    description: str
    columns: Mapping[str, str]
    dated: bool = False

    @property
    def file_pattern(self) -> str:
        """The glob pattern matching the feed's files in its landing directory."""
        return f"{self.name}_*.csv" if self.dated else "*"

    @property
    def bronze_name(self) -> str:
        """The name of the feed's bronze table."""
        return f"raw_{self.name}"

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string columns, for which a cast from raw text can fail."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if sql_type != "string"
        }


ORDERS = Feed(
    name="pedidos",
    domain="comercial",
    description="Order lines as received from the order system",
    dated=True,
    columns={
        "proj_code": "bigint",
        "order_date": "timestamp_ntz",
        "order_code": "bigint",
        "cust_code": "string",
        "no_cli": "string",
        "co_obr": "string",
        "de_obr": "string",
        "obra_latitud": "decimal(12,8)",
        "obra_longitud": "decimal(12,8)",
        "start_time": "timestamp_ntz",
        "prod_code": "bigint",
        "short_prod_descr": "string",
        "elemento": "string",
        "frecuencia": "int",
        "tamano_de_carga": "decimal(10,2)",
        "order_qty": "decimal(10,2)",
        "delv_qty": "decimal(10,2)",
        "promedio_tiempo_a_obra": "decimal(12,2)",
        "promedio_tiempo_espera": "decimal(10,2)",
        "promedio_tiempo_vaciado": "decimal(10,2)",
        "promedio_tiempo_salida": "decimal(12,2)",
        "promedio_tiempo_a_planta": "decimal(12,2)",
    },
)

TICKETS = Feed(
    name="despachos",
    domain="operaciones",
    description="Truck tickets as received from the dispatch system, one per delivery",
    dated=True,
    columns={
        "proj_code": "bigint",
        "order_date": "timestamp_ntz",
        "order_code": "bigint",
        "order_code2": "bigint",
        "cust_code": "string",
        "no_cli": "string",
        "co_obr": "string",
        "de_obr": "string",
        "obra_latitud": "decimal(12,8)",
        "obra_longitud": "decimal(12,8)",
        "tkt_code": "string",
        "guia": "string",
        "pivot_plant_code": "string",
        "pivot_plant_name": "string",
        "pivot_plant_latitud": "decimal(12,8)",
        "pivot_plant_longitud": "decimal(12,8)",
        "plant_code": "string",
        "plant_name": "string",
        "plant_latitud": "decimal(12,8)",
        "plant_longitud": "decimal(12,8)",
        "truck_code": "string",
        "short_prod_descr": "string",
        "delv_qty": "decimal(10,2)",
        "descr": "string",
        "to_job_time": "timestamp_ntz",
        "on_job_time": "timestamp_ntz",
        "begin_unld_time": "timestamp_ntz",
        "end_unld_time": "timestamp_ntz",
        "to_plant_time": "timestamp_ntz",
        "at_plant_time": "timestamp_ntz",
        "tiempo_a_obra": "decimal(12,2)",
        "tiempo_espera": "decimal(10,2)",
        "tiempo_vaciado": "decimal(10,2)",
        "tiempo_salida": "decimal(10,2)",
        "tiempo_a_planta": "decimal(12,2)",
        "order_qty": "decimal(10,2)",
        "start_time": "timestamp_ntz",
        "frecuencia": "int",
        "prod_code": "bigint",
        "truck_type": "string",
        "load_num": "string",
        "tamano_de_carga": "string",
        "sched_num": "bigint",
    },
)

CUSTOMERS = Feed(
    name="clientes",
    domain="marketing",
    description="The latest full extract of the customer master",
    columns={
        "cust_code": "string",
        "no_cli": "string",
        "active_flg": "boolean",
        "available_credit": "double",
        "average_delay": "double",
        "brand_name": "string",
        "client_address": "string",
        "client_currency_code": "string",
        "client_desc": "string",
        "client_dimkey": "string",
        "client_fax": "string",
        "client_nature": "string",
        "client_origin": "string",
        "client_parent_holding_id": "string",
        "client_parent_holding_name": "string",
        "client_phone": "string",
        "client_source_name": "string",
        "client_type": "string",
        "co_cli_concremax": "string",
        "co_cli_unicon": "string",
        "corporative_segmentation": "string",
        "country_name": "string",
        "created_ts": "timestamp_ntz",
        "credit_line": "double",
        "customer_behaviour_calification": "string",
        "customer_behaviour_ranking": "int",
        "district_name": "string",
        "dwh_created_ts": "timestamp_ntz",
        "dwh_modified_ts": "timestamp_ntz",
        "effective_end_ts": "timestamp_ntz",
        "effective_start_ts": "timestamp_ntz",
        "email_id": "string",
        "last_modified_ts": "timestamp_ntz",
        "person_department_name": "string",
        "province_name": "string",
        "quadrant_name": "string",
        "region_name": "string",
        "salesforce_id": "string",
        "urbanization_name": "string",
        "zip_code": "string",
        "zone_name": "string",
    },
)

INVENTORY = Feed(
    name="inventario",
    domain="comercial",
    description="Closing stock of stocked goods per product and month",
    columns={
        "cod_mes": "string",
        "producto_id": "string",
        "producto_nombre": "string",
        "stock": "int",
    },
)

SALES = Feed(
    name="ventas",
    domain="comercial",
    description="Units of stocked goods sold or returned, one row per sale",
    columns={"cod_mes": "string", "producto_id": "string", "cantidad": "int"},
)

SALE_LINES = Feed(
    name="lineas_venta",
    domain="comercial",
    description="Sale lines with their unit prices",
    columns={
        "id": "bigint",
        "producto": "string",
        "cantidad": "int",
        "precio": "double",
    },
)

DATED_FEEDS = (ORDERS, TICKETS)
SNAPSHOT_FEEDS = (CUSTOMERS, INVENTORY, SALES, SALE_LINES)

# A ticket's six timestamps in trip order, and the durations in minutes of the five legs between them.
TRIP_TIMESTAMP_COLUMNS = (
    "to_job_time",
    "on_job_time",
    "begin_unld_time",
    "end_unld_time",
    "to_plant_time",
    "at_plant_time",
)
LEG_DURATION_COLUMNS = (
    "tiempo_a_obra",
    "tiempo_espera",
    "tiempo_vaciado",
    "tiempo_salida",
    "tiempo_a_planta",
)
