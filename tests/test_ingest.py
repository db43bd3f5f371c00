"""Tests for ingesting landed CSV files. The malformed files and values are synthetic."""

import logging
from datetime import date, datetime
from decimal import Decimal

import pytest

from mixlake.plans.ingest import dated, diagnostics
from mixlake.plans.ingest.extracts import land_extracts
from mixlake.plans.ingest.reconciliation import reconcile_load, summarize_reload
from mixlake.plans.ingest.snapshots import load_snapshot
from mixlake.sources.dataset import read_table
from mixlake.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, TICKETS
from mixlake.sources.landing import DeliveryError, LandingArea, read_delivery
from mixlake.sources.tables import get_table_location
from tests.rows import (
    append_parquet_file,
    data_files,
    write_landing_csv,
    make_orders,
    values,
)
from tests.stops import FAILURE_POINTS, stopped

RUN_TS = datetime(2024, 9, 2, 12)


@pytest.fixture
def load(spark, lake, tmp_path):
    return lambda **options: dated.load_dated_files(
        spark, ORDERS, lake.bronze(ORDERS), tmp_path, RUN_TS, **options
    )


def stored(lake, *columns):
    return values(lake.read_bronze(ORDERS), *columns or ["order_code"])


def test_load_reports_status_per_file_and_isolates_failures(
    spark, lake, load, tmp_path
):
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240101.csv", {}, {"order_qty": "abc"}
    )
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240108.csv")
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240115.csv").write_text("")
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240122.csv", {}, header=list(ORDERS.columns)[1:]
    )
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240129.csv.tmp", {})
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240231.csv", {})
    write_landing_csv(
        tmp_path,
        ORDERS,
        "pedidos_a [1]+%20_pedidos_20240101.csv",
        {"order_code": 2},
        {"order_code": 2},
    )
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_b_pedidos_20240101.csv", {"order_code": 3}
    )

    columns = ("status", "reason", "records_processed", "existing_records")
    preview = dated.preview_load(
        LandingArea(spark, tmp_path), ORDERS, make_orders(spark)
    )
    preview_rows = values(preview.report, "file_path", *columns)
    result = load()
    assert values(result.report, "file_path", *columns) == preview_rows
    assert [row[1:] for row in preview_rows] == [
        ("failed", "bad_value", None, None),
        ("failed", "no_data", None, None),
        ("failed", "no_data", None, None),
        ("failed", "missing_column", None, None),
        ("failed", "no_date", None, None),
        ("success", None, 2, None),
        ("skipped", "already_loaded", None, 2),
    ]
    assert values(result.totals, "*") == [("pedidos", 7, 1, 1, 5, 2, True)]
    lineage = (
        date(2024, 1, 1),
        "pedidos/pedidos_a [1]+%20_pedidos_20240101.csv",
        RUN_TS,
    )
    assert stored(lake, "file_date", "source_file_path", "inserted_at") == [lineage] * 2


def test_columns_are_mapped_by_header_per_file(lake, load, tmp_path):
    row = {"no_cli": ' Ñ, "x" \\', "tamano_de_carga": "7.005", "cust_code": "007"}
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240101.csv", row)
    path = write_landing_csv(
        tmp_path,
        ORDERS,
        "pedidos_20240108.csv",
        row,
        header=[*reversed(ORDERS.columns), "remark"],
    )
    path.write_text(
        "\N{BYTE ORDER MARK}" + path.read_text(encoding="utf-8"),
        encoding="utf-8",
        newline="\r\n",
    )
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240115.csv", "5", "6" + "," * 22 + "surplus"
    )
    load()
    assert (
        stored(lake, *row)
        == [(None, None, None)] * 2 + [(' Ñ, "x" \\', Decimal("7.01"), "007")] * 2
    )


def test_rerun_appends_only_late_arriving_dates_without_rewriting_files(
    spark, lake, load, tmp_path
):
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240108.csv", {})
    load()
    location = get_table_location(spark, lake.bronze(ORDERS))
    files_before = data_files(location)
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240108.csv", {"order_code": 9})
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240101.csv", {"order_code": 2})
    assert (load().dates, load().dates, load().table_created) == (
        [date(2024, 1, 1)],
        [],
        False,
    )
    assert stored(lake) == [1, 2]
    assert files_before < data_files(location)
    assert load(full_refresh=True).table_created
    assert stored(lake) == [2, 9]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_load_recovers_on_retry(lake, load, tmp_path, moment):
    write_landing_csv(
        tmp_path,
        ORDERS,
        "pedidos_20240101.csv",
        *({"order_code": code} for code in range(4)),
    )
    with stopped(moment):
        load()
    assert load().dates == [date(2024, 1, 1)]
    assert stored(lake) == [0, 1, 2, 3]


def test_full_refresh_with_missing_landing_path_preserves_table(
    spark, lake, load, tmp_path
):
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240101.csv", {})
    load()
    with pytest.raises(FileNotFoundError):
        dated.load_dated_files(
            spark, ORDERS, lake.bronze(ORDERS), tmp_path / "mistyped", full_refresh=True
        )
    assert stored(lake) == [1]


def test_corrected_files_are_detected_and_overwrite_only_their_dates(
    spark, lake, load, tmp_path
):
    for day in (1, 2, 3):
        write_landing_csv(
            tmp_path, ORDERS, f"pedidos_2024010{day}.csv", {"order_code": day}
        )
    load()
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240101.csv", {"order_code": 10}, {"order_code": 11}
    )
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240102.csv", {"order_code": "twenty"}
    )
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240104.csv", {"order_code": 4})
    reconciliation_df = reconcile_load(
        LandingArea(spark, tmp_path), ORDERS, lake.read_bronze(ORDERS)
    )
    assert dict(values(reconciliation_df, "day(file_date)", "verdict")) == {
        1: "differs",
        2: "match",
        3: "match",
        4: "not_loaded",
    }

    assert (
        dated.reload_corrected_files(
            spark, ORDERS, lake.bronze(ORDERS), tmp_path, dates=[date(2024, 1, 2)]
        ).dates
        == []
    )
    for _ in range(2):
        dated.reload_corrected_files(spark, ORDERS, lake.bronze(ORDERS), tmp_path)
        assert stored(lake) == [2, 3, 10, 11]


@pytest.mark.parametrize("feed", [ORDERS, TICKETS], ids=lambda feed: feed.name)
def test_landed_extract_round_trips(spark, lake, odd_dir, tmp_path, feed):
    for _ in range(2):
        land_extracts(LandingArea(spark, tmp_path), odd_dir, date(2024, 7, 1), [feed])
    (delivery,) = LandingArea(spark, tmp_path).deliveries(feed)
    landed_df = LandingArea(spark, tmp_path).read([delivery], feed)
    empty_to_null_exprs = (
        f"nullif({name}, '')" if sql_type == "string" else name
        for name, sql_type in feed.columns.items()
    )
    assert delivery.file_path == f"{feed.name}/{feed.name}_20240701.csv"
    assert values(landed_df, *feed.columns) == values(
        read_table(spark, odd_dir, feed.bronze_name), *empty_to_null_exprs
    )


def test_multipart_delivery_requires_success_marker(spark, lake, load, tmp_path):
    for part in (1, 2):
        write_landing_csv(
            tmp_path,
            ORDERS,
            f"pedidos_20240101.csv/part-{part}.csv",
            {"order_code": part},
        )
    assert values(load().report, "status", "reason") == [("failed", "unfinished")]
    assert values(
        reconcile_load(LandingArea(spark, tmp_path), ORDERS, make_orders(spark)),
        "verdict",
    ) == ["not_loaded"]
    (tmp_path / "pedidos/pedidos_20240101.csv/_SUCCESS").touch()
    load()
    assert stored(lake) == [1, 2]


def test_part_files_are_read_like_standalone_files(
    spark, lake, load, configure, tmp_path
):
    row = {"order_qty": 9, "delv_qty": 1}
    reversed_header = list(reversed(ORDERS.columns))
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240101.csv/part-0.csv", *[row] * 100
    ).with_name("_SUCCESS").touch()
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240101.csv/part-1.csv", row, header=reversed_header
    )
    path = write_landing_csv(tmp_path, ORDERS, "pedidos_20240101.csv/part-2.csv", row)
    path.write_text(path.read_text(encoding="utf-8"), encoding="utf-8", newline="\r\n")
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240108.csv/part-0.csv", row
    ).with_name("_SUCCESS").touch()
    write_landing_csv(
        tmp_path,
        ORDERS,
        "pedidos_20240108.csv/part-1.csv",
        row,
        header=reversed_header[1:],
    )
    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240115.csv/_part-0.csv", row
    ).with_name("_SUCCESS").touch()

    assert values(load().report, "reason") == [
        None,
        "missing_column",
        "unreadable_name",
    ]
    assert stored(lake, *row, "promedio_tiempo_a_planta") == [(9, 1, 20)] * 102
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    landing = LandingArea(spark, tmp_path)
    landed_df = landing.read(landing.deliveries(ORDERS)[:1], ORDERS)
    assert landed_df.selectExpr("spark_partition_id()").distinct().count() > 3


@pytest.mark.parametrize(
    ("name", "fault"),
    [("new.csv/part-0.csv", "unfinished"), ("_b.csv", "unreadable_name")],
)
def test_partially_unreadable_snapshot_preserves_existing_rows(
    spark, lake, tmp_path, name, fault
):
    write_landing_csv(tmp_path, INVENTORY, "a.csv", {"stock": 1})
    load_snapshot(spark, INVENTORY, lake.bronze(INVENTORY), tmp_path)
    write_landing_csv(tmp_path, INVENTORY, "a.csv", {"stock": 2})
    write_landing_csv(tmp_path, INVENTORY, name, {"stock": 3})
    with pytest.raises(DeliveryError, match=fault):
        load_snapshot(spark, INVENTORY, lake.bronze(INVENTORY), tmp_path)
    assert values(lake.read_bronze(INVENTORY), "stock") == [1]


def test_reload_summary_reports_before_and_after_totals_per_date(spark):
    unchanged_row = {"file_date": "2024-03-04"}
    before_df = make_orders(spark, unchanged_row, {}, {"delv_qty": None})
    after_df = make_orders(spark, unchanged_row, {"delv_qty": 7})
    assert values(summarize_reload(before_df, after_df, [date(2024, 3, 11)]), "*") == [
        (date(2024, 3, 4), False, 1, 1, 100, 100),
        (date(2024, 3, 11), True, 2, 1, 100, 7),
    ]


def test_missing_source_logs_warning(spark, tmp_path, caplog):
    append_parquet_file(tmp_path, ORDERS.bronze_name, make_orders(spark, {}).toArrow())
    with caplog.at_level(logging.WARNING):
        deliveries_by_feed = land_extracts(
            LandingArea(spark, tmp_path / "landing"), str(tmp_path), date(2024, 7, 1)
        )
    assert {
        name: len(deliveries) for name, deliveries in deliveries_by_feed.items()
    } == {"pedidos": 1, "despachos": 0}
    assert "despachos" in caplog.text


def test_snapshot_keeps_all_rows_and_rescues_schema_mismatches(spark, lake, tmp_path):
    header = ["credit_line", "cust_code", "active_flg", "remark"]
    write_landing_csv(
        tmp_path,
        CUSTOMERS,
        "one.csv",
        "1.5,007,Y,",
        'none,8,maybe,call,,"a, b"',
        "2",
        header=header,
    )
    for _ in range(2):
        snapshot_df = load_snapshot(
            spark, CUSTOMERS, lake.bronze(CUSTOMERS), tmp_path, run_ts=RUN_TS
        )
    assert values(
        snapshot_df,
        "cust_code",
        "credit_line",
        "active_flg",
        "rescued_values",
        "rescued_data",
    ) == [
        (None, 2, None, 0, None),
        ("007", 1.5, True, 0, None),
        (
            "8",
            None,
            None,
            4,
            "active_flg=maybe\ncredit_line=none\nremark=call\nfield 6=a, b",
        ),
    ]
    assert set(values(snapshot_df, "file_date", "inserted_at")) == {
        (RUN_TS.date(), RUN_TS)
    }


def test_snapshot_infers_schema_from_all_values(spark, lake, tmp_path):
    header = ["small", "large", "real", "seen", "flag", "code", "blank"]
    write_landing_csv(
        tmp_path,
        INVENTORY,
        "a.csv",
        "01,1,1,2024-01-01 00:00:00,true,Y,",
        header=header,
    )
    write_landing_csv(
        tmp_path, INVENTORY, "b.csv", "1.5,3000000000", header=["real", "large"]
    )
    snapshot_df = load_snapshot(
        spark, INVENTORY, lake.bronze(INVENTORY), tmp_path, infer_schema=True
    )
    expected_types = [
        "int",
        "bigint",
        "double",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
    ]
    assert snapshot_df.dtypes[:7] == list(zip(header, expected_types, strict=True))
    assert values(snapshot_df, "large", "rescued_values") == [
        (1, 0),
        (3_000_000_000, 0),
    ]


def test_invalid_values_report_line_numbers_across_file_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    rows = [{}] * 100
    rows[0], rows[77] = {"frecuencia": "1.5"}, {
        "tamano_de_carga": "7,5",
        "start_time": "soon",
    }
    write_landing_csv(tmp_path, ORDERS, "pedidos_x.csv", *rows)
    invalid_df = diagnostics.find_invalid_values(
        diagnostics.read_landed_records(LandingArea(spark, tmp_path), [ORDERS])
    )
    assert values(invalid_df, "line_number", "column_name", "raw_value") == [
        (2, "frecuencia", "1.5"),
        (79, "start_time", "soon"),
        (79, "tamano_de_carga", "7,5"),
    ]


def test_columns_are_mapped_by_header_across_many_part_files(spark, tmp_path):
    delivery_dir = tmp_path / "counts.csv"
    delivery_dir.mkdir()
    (delivery_dir / "_SUCCESS").touch()
    for part in range(70):
        text = (
            f"code,units\n{part},{part + 100}\n"
            if part % 3
            else f"units,code\n{part + 100},{part}\n"
        )
        (delivery_dir / f"part-{part}.csv").write_text(text)
    df = read_delivery(spark, str(delivery_dir), {"code": "int", "units": "int"})
    assert sorted(values(df, "code", "units")) == [
        (part, part + 100) for part in range(70)
    ]
