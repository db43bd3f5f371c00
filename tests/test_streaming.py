"""Check that streaming results match the batch SQL despite random micro-batches and injected failures."""

from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from mixlake.sources.dataset import stream_table, get_table_path
from mixlake.sources.feeds import ORDERS, TICKETS
from mixlake.statements import load_statement
from mixlake.streaming import deliveries, products
from mixlake.streaming.ingest import start_ingest_stream
from tests.comparing import assert_matches_sql
from tests.rows import (
    append_parquet_file,
    data_files,
    write_landing_csv,
    make_tickets,
    values,
)
from tests.stops import stopped

STREAMS = {
    "order_otif": (
        deliveries.follow_order_otif,
        [TICKETS],
        lambda lake: lake.read(products.LIVE_ORDER_OTIF),
    ),
    "plant_hourly": (
        deliveries.follow_plant_hours,
        [TICKETS],
        lambda lake: lake.read(products.PLANT_HOURLY),
    ),
    "site_sessions": (
        deliveries.follow_site_sessions,
        [TICKETS],
        lambda lake: lake.read(products.SITE_SESSIONS),
    ),
    "distinct_tickets": (
        deliveries.follow_distinct_tickets,
        [TICKETS],
        deliveries.distinct_tickets,
    ),
    "order_progress": (
        deliveries.follow_order_progress,
        [ORDERS, TICKETS],
        deliveries.order_progress,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql_after_random_batches_and_failures(
    spark, lake, odd_dir, tmp_path, name
):
    start_stream, feeds, read_result = STREAMS[name]

    def run_stream():
        start_stream(
            lake, *(stream_table(spark, tmp_path, feed.bronze_name) for feed in feeds)
        ).awaitTermination()

    for batch_index, failure_point in enumerate(
        ["half written", "old partitions gone", "after"]
    ):
        for feed in feeds:
            rows, rng = pq.read_table(
                get_table_path(odd_dir, feed.bronze_name)
            ), Random(feed.name)
            append_parquet_file(
                tmp_path,
                feed.bronze_name,
                rows.filter(
                    [rng.randrange(3) == batch_index for _ in range(len(rows))]
                ),
            )
        with stopped(failure_point):
            run_stream()
        run_stream()
    assert_matches_sql(read_result(lake), load_statement(name), odd_dir)


def test_late_ticket_merges_sessions_without_rewriting_other_partitions(
    spark, lake, tmp_path
):
    def process_arrivals(*timestamps):
        append_parquet_file(
            tmp_path,
            TICKETS.bronze_name,
            make_tickets(spark, *({"on_job_time": ts} for ts in timestamps)).toArrow(),
        )
        deliveries.follow_site_sessions(
            lake, stream_table(spark, tmp_path, TICKETS.bronze_name)
        ).awaitTermination()
        return data_files(lake.open(products.SITE_SESSIONS).location)

    files_before = process_arrivals(
        "2024-01-10 08:00",
        "2024-01-10 10:00:00.000001",
        "2024-03-31 23:00",
        "2024-04-01 03:00",
    )
    files_after = process_arrivals("2024-04-01 01:00")
    assert values(lake.read(products.SITE_SESSIONS), "first_arrival", "arrivals") == [
        (datetime(2024, 1, 10, 8), 1),
        (datetime(2024, 1, 10, 10, 0, 0, 1), 1),
        (datetime(2024, 3, 31, 23), 3),
    ]
    assert [path.parent.name for path in files_before & files_after] == [
        "week=2024-01-08"
    ]


def test_incremental_ticket_rewrites_one_partition_and_updates_one_timestamp(
    spark, lake, data_dir, tmp_path
):
    def process_batch(arrow_table):
        append_parquet_file(tmp_path, TICKETS.bronze_name, arrow_table)
        deliveries.follow_site_sessions(
            lake, stream_table(spark, tmp_path, TICKETS.bronze_name)
        ).awaitTermination()
        return data_files(lake.open(products.SITE_SESSIONS).location)

    files_before = process_batch(
        pq.read_table(get_table_path(data_dir, TICKETS.bronze_name))
    )
    new_files = process_batch(make_tickets(spark, {}).toArrow()) - files_before
    initial_update, latest_update = values(
        lake.read_stamped(products.SITE_SESSIONS).groupBy("updated_at").count(), "*"
    )
    assert {path.parent.name for path in new_files} == {"week=2024-03-04"}
    assert (
        sum(pq.read_metadata(path).num_rows for path in new_files)
        < initial_update[1] / 30
    )
    assert latest_update[1] == 1


def test_running_stream_processes_new_files(spark, lake, tmp_path):
    append_parquet_file(
        tmp_path, TICKETS.bronze_name, make_tickets(spark, {}).toArrow()
    )
    query = deliveries.follow_order_otif(
        lake, stream_table(spark, tmp_path, TICKETS.bronze_name), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(lake.read(products.LIVE_ORDER_OTIF), "otif_category") == [
            "Perfect"
        ]
        append_parquet_file(
            tmp_path,
            TICKETS.bronze_name,
            make_tickets(spark, {"on_job_time": "2024-03-05 09:00"}).toArrow(),
        )
        query.processAllAvailable()
        assert values(lake.read(products.LIVE_ORDER_OTIF), "otif_category") == ["Late"]
    finally:
        query.stop()


def test_ingest_stream_loads_each_date_once_from_first_valid_file(
    spark, lake, tmp_path
):
    def run_ingest():
        start_ingest_stream(
            spark, ORDERS, lake.bronze(ORDERS), tmp_path, files_per_batch=1
        ).awaitTermination()
        return values(lake.read_bronze(ORDERS), "order_code")

    write_landing_csv(
        tmp_path, ORDERS, "pedidos_copy_pedidos_20240101.csv", {"order_code": 9}
    )
    write_landing_csv(
        tmp_path,
        ORDERS,
        "pedidos_20240101.csv",
        {},
        {},
        header=list(reversed(ORDERS.columns)),
    )
    # The malformed value is synthetic test data.
    write_landing_csv(tmp_path, ORDERS, "pedidos_20240108.csv", {"order_code": "two"})
    with stopped("half written"):
        run_ingest()
    assert run_ingest() == [1, 1]

    write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240115.csv/part-0.csv", {"order_code": 3}
    )
    success_marker = write_landing_csv(
        tmp_path, ORDERS, "pedidos_20240115.csv/part-1.csv", {"order_code": 4}
    ).with_name("_SUCCESS")
    assert run_ingest() == [1, 1]
    success_marker.touch()
    assert run_ingest() == run_ingest() == [1, 1, 3, 4]
