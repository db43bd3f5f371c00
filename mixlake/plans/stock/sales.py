"""Revenue from the priced sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlake.operators.frames import aggregate, with_columns, filter_not_null
from mixlake.session import checkpoint
from mixlake.sources.csv_files import write_csv
from mixlake.sources.landing import read_delivery

_LINES_FILE = "sale_lines.csv"
_SUMMARY_FILE = "sales_summary.csv"


def with_line_total(sale_lines: DataFrame) -> DataFrame:
    """Add each line's ``total``, which is null if the quantity or price is null."""
    return with_columns(sale_lines, total="cantidad * precio")


def compute_revenue_by_product(priced_lines: DataFrame) -> DataFrame:
    """Sum the line totals for each non-null product, returning 0 if all of its totals are null."""
    return aggregate(
        filter_not_null(priced_lines, "producto"),
        ["producto"],
        total="coalesce(sum(total), 0)",
    )


def export_sales(sale_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``sale_lines.csv`` and ``sales_summary.csv`` into ``folder``, over earlier ones. Returns the summary."""
    priced_lines = with_line_total(sale_lines)
    summary = checkpoint(compute_revenue_by_product(priced_lines))
    write_csv(priced_lines, f"{output_dir}/{_LINES_FILE}")
    write_csv(summary, f"{output_dir}/{_SUMMARY_FILE}")
    return summary


def read_exported_totals(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read back the ``total`` column of both CSV exports in ``output_dir``."""
    outputs = {"priced_sale_lines": _LINES_FILE, "sales_summary": _SUMMARY_FILE}
    return {
        name: read_delivery(spark, f"{output_dir}/{file_name}", {"total": "double"})
        for name, file_name in outputs.items()
    }
