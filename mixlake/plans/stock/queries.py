"""Stock jobs that run on a dataset directory. Their tables and exports are written to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.stock import sales
from mixlake.session import make_scratch_path
from mixlake.sources.dataset import read_table
from mixlake.sources.lake import Lake

CLOSING_DATE = date(2024, 2, 1)


def _read_stock_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "inventario"), read_table(
        spark, data_dir, "ventas"
    )


def priced_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total for each sale line."""
    return sales.with_line_total(read_table(spark, data_dir, "lineas_venta"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale line totals and revenue per product, and export both as CSV."""
    return sales.export_sales(
        read_table(spark, data_dir, "lineas_venta"), make_scratch_path(spark, "sales")
    )
