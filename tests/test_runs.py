"""End-to-end pipeline and CLI tests, from landing files to gold tables."""

from datetime import date, datetime

import pytest

from mixlake.cli import main
from mixlake.plans.customers.products import CUSTOMER_HISTORY
from mixlake.plans.dispatches.products import DISPATCH_CYCLE, ORDER_OTIF
from mixlake.plans.dispatches.refresh import refresh_silver
from mixlake.plans.orders.products import ORDERS_DAILY
from mixlake.plans.quality.contracts import ContractError
from mixlake.plans.runs import domains, totals
from mixlake.sources.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    SALE_LINES,
    SALES,
    TICKETS,
)
from mixlake.sources.tables import PartitionedTable
from mixlake.streaming.deliveries import order_progress
from tests.rows import (
    append_parquet_file,
    data_files,
    write_landing_csv,
    make_orders,
    write_bronze,
    make_tickets,
    values,
)
from tests.stops import stopped

AS_OF = date(2024, 7, 1)


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    write_landing_csv(root, ORDERS, "pedidos_20240311.csv", {}, {"cust_code": None})
    write_landing_csv(root, TICKETS, "despachos_20240311.csv", {}, {"truck_code": None})
    write_landing_csv(
        root, CUSTOMERS, "clientes.csv", {}, {"cust_code": "C2", "active_flg": "N"}
    )
    return root


@pytest.fixture
def command(spark, lake, landing, tmp_path, tmp_path_factory, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns the output DataFrame, if any."""
    monkeypatch.setattr("mixlake.cli.build_session", lambda master: spark)
    placeholder_paths = {
        "LAKE": lake.root,
        "LANDING": str(landing),
        "DATA": str(tmp_path),
    }

    def run_cli(command_line):
        output_path = tmp_path_factory.mktemp("out") / "result"
        main(
            [
                "--prefix",
                lake.prefix,
                "--out",
                str(output_path),
                *(placeholder_paths.get(arg, arg) for arg in command_line.split()),
            ]
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_cli


def test_interrupted_pipeline_completes_on_rerun(lake, landing, command):
    with stopped("half written", "dispatch_cycle"):
        domains.run_all(lake, landing, AS_OF)
    profile_df = domains.run_all(lake, landing, AS_OF, datetime(2024, 7, 1, 6))

    assert values(
        profile_df,
        "cust_code",
        "score_operacional",
        "clasificacion_cliente",
        "estado_cliente",
    ) == [
        ("C1", 100, "REGULAR", "ACTIVO"),
        ("C2", 0, "RIESGO", "SUSPENDIDO"),
    ]
    assert values(totals.summarize_order_tables(lake), "*") == [
        ("2024-Q1", 2, 1, 1, 1, 0, 1, 100)
    ]
    assert values(totals.summarize_dispatch_tables(lake), "*") == [
        ("customer_punctuality", 1, 2, 200),
        ("dispatch_cycle", 1, 1, 100),
        ("order_otif", 1, 2, 200),
        ("plant_daily", 1, 2, 200),
        ("plant_otif_daily", 1, 2, 200),
        ("raw_despachos", 2, 2, 200),
    ]
    assert values(
        totals.count_silver_rows_by_date(lake, lake.read_bronze(TICKETS)), "*"
    ) == [(date(2024, 3, 11), 1, 1, 1, 1)]
    assert values(
        totals.summarize_customer_profile(lake).drop("zona_principal"), "*"
    ) == [
        ("REGULAR", "ACTIVO", 1, 1, 100, 100),
        ("RIESGO", "SUSPENDIDO", 1, 1, 0, 0),
    ]
    assert all(values(command("check --lake LAKE --as-of 2024-07-02"), "passed"))
    with pytest.raises(
        ContractError, match="updated_daily on demand_monthly"
    ) as exc_info:
        command("check --lake LAKE --as-of 2024-07-03")
    assert exc_info.match("updated_daily on customer_punctuality")


def test_rebuild_applies_changed_rule_to_unchanged_bronze(lake, command):
    write_bronze(lake, ORDERS, {})
    bronze = write_bronze(lake, TICKETS, {"on_job_time": "2024-03-05 08:20"})
    refresh_silver(lake, bronze, grace_minutes=15)
    refresh_silver(lake, bronze)
    stale_files = data_files(lake.open(ORDER_OTIF).location)
    assert values(lake.read(ORDER_OTIF), "is_otif") == [False]
    assert values(
        command("rebuild --lake LAKE"), "product", "row_count", "delivered_qty", "otif"
    ) == [
        ("dispatch_cycle", 1, 100, None),
        ("order_otif", 1, 100, 1),
        ("orders_daily", 1, 100, None),
        ("plant_daily", 1, 100, None),
        ("plant_otif_daily", 1, 100, 1),
    ]
    assert stale_files and not any(path.exists() for path in stale_files)


def test_late_arriving_file_is_reported_as_restatement(landing, command):
    assert values(command("restate --lake LAKE --landing LANDING"), "change_type") == [
        "added"
    ]
    write_landing_csv(
        landing,
        ORDERS,
        "pedidos_20240408.csv",
        {"order_qty": 50},
        {"order_date": "2024-04-02 00:00:00"},
    )
    changes_df = command("restate --lake LAKE --landing LANDING")
    assert values(
        changes_df, "periodo_mes", "change_type", "volumen_before", "volumen_after"
    ) == [
        ("2024-03", "restated", 100, 150),
        ("2024-04", "added", None, 100),
    ]


def test_initial_run_without_input_files_publishes_empty_tables(lake, tmp_path):
    for feed in (ORDERS, TICKETS, CUSTOMERS):
        (tmp_path / feed.name).mkdir()
    assert domains.run_all(lake, tmp_path, AS_OF).isEmpty()
    assert set(
        values(
            totals.summarize_dispatch_tables(lake),
            "row_count",
            "tickets",
            "delivered_qty",
        )
    ) == {(0, 0, 0)}


def test_cli_loads_and_maintains_bronze_tables(command):
    path_args = "--lake LAKE --landing LANDING"
    assert values(command(f"examine pedidos preview {path_args}"), "status") == [
        "success"
    ]
    assert values(command(f"load pedidos {path_args}"), "records_processed") == [2]
    assert values(
        command(f"reload pedidos {path_args} --dates 2024-03-11"), "status"
    ) == ["success"]
    assert values(command("compact pedidos --lake LAKE"), "files_after") == [1]
    command(f"watch despachos {path_args}")
    assert values(command(f"examine despachos reconcile {path_args}"), "verdict") == [
        "match"
    ]
    assert command("diagnose despachos misfits --landing LANDING").isEmpty()
    assert command(f"run dispatches {path_args} --as-of 2024-07-01").count() == 6


def test_cli_tracks_customer_history(lake, command):
    command("snapshot clientes --lake LAKE --landing LANDING")
    command("track-customers --lake LAKE --as-of 2024-07-01")
    assert values(lake.read(CUSTOMER_HISTORY), "cust_code", "valid_from") == [
        ("C1", AS_OF),
        ("C2", AS_OF),
    ]


def test_cli_processes_stock_and_sales_from_landing_files(landing, tmp_path, command):
    write_landing_csv(landing, INVENTORY, "june.csv", "202406,007,Nails,4")
    write_landing_csv(landing, SALES, "june.csv", "202406,007,12", "202406,007,-2")
    write_landing_csv(landing, SALE_LINES, "june.csv", "1,Nails,10,0.5")
    for _ in range(2):
        turnover_df = command(
            "run stock --lake LAKE --landing LANDING --as-of 2024-07-01"
        )
        assert values(turnover_df, "producto_id", "rotacion") == [("007", 2.5)]
    assert values(command("price-sales --landing LANDING --to DATA"), "*") == [
        ("Nails", 5)
    ]
    assert (tmp_path / "sale_lines.csv/_SUCCESS").exists()


def test_cli_exports_streams_and_queries_dataset(
    spark, lake, landing, tmp_path, command
):
    append_parquet_file(tmp_path, "raw_pedidos", make_orders(spark, {}).toArrow())
    append_parquet_file(tmp_path, "raw_despachos", make_tickets(spark, {}).toArrow())

    command("deliver --data DATA --landing LANDING --as-of 2024-07-01")
    assert (landing / "pedidos/pedidos_20240701.csv/_SUCCESS").exists()
    command("follow order-progress --lake LAKE --data DATA")
    assert values(order_progress(lake), "status") == ["complete"]
    assert command("query plant_recent --data DATA").isEmpty()
    assert command("query plant_recent --data DATA --as-of 2024-03-12").count() == 1
    with pytest.raises(SystemExit, match="does not depend on a report date"):
        command("query otif_summary --data DATA --as-of 2024-03-12")


def test_rebuild_limits_file_count_of_largest_tables_without_clustering(
    lake, monkeypatch
):
    for feed in (ORDERS, TICKETS):
        write_bronze(lake, feed, *({"cust_code": f"C{i}"} for i in range(20)))
    clustered_tables = []
    original_clustered = PartitionedTable.clustered

    def spy_on_clustered(table, df):
        clustered_tables.append(table.name)
        return original_clustered(table, df)

    monkeypatch.setattr(PartitionedTable, "clustered", spy_on_clustered)
    domains.rebuild_silver(lake)
    bronze = PartitionedTable(lake.spark, lake.bronze(TICKETS), "file_date")
    for product, max_files in (
        (ORDERS_DAILY, 1),
        (DISPATCH_CYCLE, len(data_files(bronze.location))),
    ):
        assert lake.table(product) not in clustered_tables
        assert lake.read(product).count() == 20
        assert len(data_files(lake.open(product).location)) <= max_files
