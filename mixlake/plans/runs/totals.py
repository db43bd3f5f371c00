"""Control totals computed from the stored tables, used to verify that a run lost no data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.clock import month_label, quarter_label
from mixlake.functions.literals import literal
from mixlake.functions.numbers import mean, total
from mixlake.operators.frames import (
    aggregate,
    with_columns,
    project,
    filter_not_null,
    union_all,
)
from mixlake.operators.joins import lookup_join
from mixlake.plans.customers.products import CUSTOMER_PROFILE
from mixlake.plans.dispatches.products import (
    CUSTOMER_PUNCTUALITY,
    DISPATCH_CYCLE,
    ORDER_OTIF,
    PLANT_DAILY,
    PLANT_OTIF_DAILY,
)
from mixlake.plans.orders.classes import ALERT
from mixlake.plans.orders.products import DEMAND_MONTHLY, DEMAND_QUARTERLY, ORDERS_DAILY
from mixlake.plans.stock.products import ROTATION_ALL, ROTATION_HISTORY, ROTATION_LATEST
from mixlake.plans.stock.sales import read_exported_totals
from mixlake.sources.feeds import INVENTORY, ORDERS, TICKETS
from mixlake.sources.lake import Lake


def _combine_totals_by_key(key: str, *totals: DataFrame) -> DataFrame:
    """Combine the columns of all ``totals`` into one row per ``key``, using 0 where a table has no row for it."""
    combined = union_all(totals)
    return aggregate(
        combined,
        [key],
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in combined.columns
            if name != key
        },
    )


def summarize_order_tables(lake: Lake) -> DataFrame:
    """Return quarterly row counts for each layer of the order domain, plus the order count and volume in gold."""
    quarter_column = "periodo_trimestre"
    bronze = filter_not_null(lake.read_bronze(ORDERS), "order_date")
    layer_totals = _combine_totals_by_key(
        quarter_column,
        aggregate(
            bronze,
            [f"{quarter_label('order_date')} AS {quarter_column}"],
            bronze_rows="count(*)",
        ),
        aggregate(
            lake.read(ORDERS_DAILY),
            [f"{quarter_label('fecha_pedido')} AS {quarter_column}"],
            daily_rows="count(*)",
            alert_rows=f"count_if(alerta_operacional != {literal(ALERT.otherwise)})",
        ),
        aggregate(lake.read(DEMAND_MONTHLY), [quarter_column], monthly_rows="count(*)"),
        aggregate(
            lake.read(DEMAND_QUARTERLY),
            [quarter_column],
            quarterly_rows="count(*)",
            total_pedidos="sum(total_pedidos_trimestre)",
            volume="sum(volumen_pedido_trimestre)",
        ),
    )
    count_columns = (
        "bronze_rows",
        "daily_rows",
        "monthly_rows",
        "quarterly_rows",
        "alert_rows",
        "total_pedidos",
    )
    return with_columns(
        layer_totals, volumen_pedido="CAST(volume AS DECIMAL(20, 2))"
    ).select(quarter_column, *count_columns, "volumen_pedido")


def summarize_dispatch_tables(lake: Lake) -> DataFrame:
    """Return the row count, ticket count and delivered volume for each table in the dispatch domain."""
    table_specs = {
        TICKETS.bronze_name: (lake.read_bronze(TICKETS), "1", "delv_qty"),
        DISPATCH_CYCLE.name: (lake.read(DISPATCH_CYCLE), "1", "delv_qty"),
        PLANT_DAILY.name: (
            lake.read(PLANT_DAILY),
            "total_despachos",
            "volumen_total_entregado",
        ),
        PLANT_OTIF_DAILY.name: (
            lake.read(PLANT_OTIF_DAILY),
            "total_despachos",
            "volumen_total",
        ),
        ORDER_OTIF.name: (lake.read(ORDER_OTIF), "total_despachos", "delv_qty"),
        CUSTOMER_PUNCTUALITY.name: (
            lake.read(CUSTOMER_PUNCTUALITY),
            "total_despachos",
            "volumen_entregado_total",
        ),
    }
    return union_all(
        aggregate(
            df,
            [],
            product=literal(name),
            row_count="count(*)",
            tickets=f"coalesce(sum({ticket_count_expr}), 0)",
            delivered_qty=total(volume_column),
        )
        for name, (df, ticket_count_expr, volume_column) in table_specs.items()
    )


def count_silver_rows_by_date(lake: Lake, tickets: DataFrame) -> DataFrame:
    """Count the rows in the incrementally refreshed tables for each file date in ``tickets``."""
    return _combine_totals_by_key(
        "file_date",
        tickets.select("file_date").distinct(),
        aggregate(lake.read(DISPATCH_CYCLE), ["file_date"], cycle_rows="count(*)"),
        aggregate(lake.read(PLANT_OTIF_DAILY), ["file_date"], plant_rows="count(*)"),
        aggregate(
            lake.read(ORDER_OTIF),
            ["file_date"],
            order_rows="count(*)",
            otif_orders="count_if(is_otif)",
        ),
    )


def summarize_silver_tables(lake: Lake) -> DataFrame:
    """Return the monthly row count, delivered volume and ``otif`` count for each silver order and dispatch table."""
    table_specs = (
        (ORDERS_DAILY, "fecha_pedido", "volumen_entregado_dia", "bigint(NULL)"),
        (DISPATCH_CYCLE, "fecha_despacho", "delv_qty", "bigint(NULL)"),
        (PLANT_DAILY, "fecha_analisis", "volumen_total_entregado", "bigint(NULL)"),
        (PLANT_OTIF_DAILY, "fecha_analisis", "volumen_total", "sum(despachos_otif)"),
        (ORDER_OTIF, "order_date", "delv_qty", "count_if(is_otif)"),
    )
    return union_all(
        aggregate(
            lake.read(product),
            [
                f"{literal(product.name)} AS product",
                f"{month_label(date_column)} AS periodo_mes",
            ],
            row_count="count(*)",
            delivered_qty=total(volume_column),
            otif=otif_expr,
        )
        for product, date_column, volume_column, otif_expr in table_specs
    )


def summarize_rebuild(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the post-rebuild result of ``summarize_silver_tables`` with the pre-rebuild OTIF counts."""
    join_keys = ["product", "periodo_mes"]
    joined = lookup_join(
        after, project(before, *join_keys, otif_before="otif"), join_keys
    )
    return project(
        joined,
        *join_keys,
        "row_count",
        "delivered_qty",
        "otif_before",
        otif_after="otif",
    )


def summarize_stock_tables(lake: Lake, output_dir: str) -> DataFrame:
    """Return monthly row and unit counts for each stock table, plus row counts and revenue for the sales exports."""

    def summarize_table(
        name: str, df: DataFrame, group_keys: list[str], **sum_columns: str
    ) -> DataFrame:
        measures = {
            alias: f"coalesce(sum({column}), 0)"
            for alias, column in sum_columns.items()
        }
        return with_columns(
            aggregate(df, group_keys, row_count="count(*)", **measures),
            product=literal(name),
        )

    rotation_measures = {
        "stock_units": "stock_actual",
        "sold_units": "total_ventas",
        "rank_sum": "ranking_rotacion",
    }
    summaries = [
        summarize_table(
            INVENTORY.bronze_name,
            lake.read_bronze(INVENTORY),
            ["cod_mes AS periodo"],
            stock_units="stock",
        )
    ]
    for product in (ROTATION_ALL, ROTATION_HISTORY, ROTATION_LATEST):
        summaries.append(
            summarize_table(
                product.name, lake.read(product), ["periodo"], **rotation_measures
            )
        )
    for name, df in read_exported_totals(lake.spark, output_dir).items():
        summaries.append(summarize_table(name, df, [], revenue="total"))
    return union_all(summaries).select(
        "product", "periodo", "row_count", *rotation_measures, "revenue"
    )


def summarize_customer_profile(lake: Lake) -> DataFrame:
    """Aggregate the published customer profile by classification, status and main zone."""
    return aggregate(
        lake.read(CUSTOMER_PROFILE),
        ["clasificacion_cliente", "estado_cliente", "zona_principal"],
        profile_rows="count(*)",
        customers="count(DISTINCT cust_code)",
        volumen_pedido=total("volumen_pedido_mes"),
        score_promedio=mean("score_operacional", per_unit=10),
    )
