"""Inventory turnover and sales tests with hand-computed expected values."""

from datetime import date

from mixlake.plans.stock import sales
from tests.rows import table, values


def make_stock_and_sales(spark, *products):
    """Build inventory and sales DataFrames from (month, product ID, units sold, units in stock) tuples."""
    inventory_rows = [
        {"cod_mes": month, "producto_id": product_id, "stock": stock}
        for month, product_id, _, stock in products
    ]
    sales_rows = [
        {"cod_mes": month, "producto_id": product_id, "cantidad": units}
        for month, product_id, units, _ in products
    ]
    return table(spark, "inventario", *inventory_rows), table(
        spark, "ventas", *sales_rows
    )


def test_export_sales_overwrites_existing_csv_files(spark, tmp_path):
    def read_export(filename):
        return values(
            spark.read.csv(str(tmp_path / filename), header=True), "producto", "total"
        )

    rows = [
        {"producto": "nails", "cantidad": 2, "precio": 1.5},
        {"producto": "gift"},
        {"cantidad": 1, "precio": 9},
    ]
    for _ in range(2):
        summary_df = sales.export_sales(
            table(spark, "lineas_venta", *rows), str(tmp_path)
        )
    assert values(summary_df, "*") == [("gift", 0), ("nails", 3)]
    assert read_export("sales_summary.csv") == [("gift", "0.0"), ("nails", "3.0")]
    assert read_export("sale_lines.csv") == [
        (None, "9.0"),
        ("gift", None),
        ("nails", "3.0"),
    ]
