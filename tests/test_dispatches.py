"""Hand-computed trip, OTIF, plant and fleet cases, plus tests for incremental refresh and approximate aggregates."""

import math
from collections import Counter
from datetime import date, datetime

from mixlake.plans.dispatches import fleet, otif, plants, punctuality, queries, trips
from mixlake.plans.dispatches.products import ORDER_OTIF, PLANT_DAYS
from mixlake.plans.dispatches.refresh import (
    get_file_date_transforms,
    refresh_plant_daily,
    refresh_silver,
)
from mixlake.plans.ingest.dated import open_bronze_table
from mixlake.sources.dataset import read_tickets
from mixlake.sources.feeds import LEG_DURATION_COLUMNS, TICKETS
from mixlake.sources.refresh import VersionedSource
from tests.comparing import connect_duckdb
from tests.rows import data_files, write_bronze, make_tickets, values
from tests.stops import stopped

AS_OF = date(2024, 7, 1)


def make_trip(start, end, **overrides):
    return {
        "to_job_time": f"2024-03-{start}",
        "at_plant_time": f"2024-03-{end}",
        **overrides,
    }


def test_otif_categories_at_time_and_quantity_thresholds(spark):
    cases = [
        ({"on_job_time": "2024-03-05 08:30:00.999", "delv_qty": 95}, "Perfect"),
        ({"on_job_time": "2024-03-05 08:30:01", "delv_qty": 95}, "Late"),
        ({"on_job_time": "2024-03-04 08:00:00", "delv_qty": 94.99}, "Short"),
        ({"on_job_time": None}, "Late&Short"),
        ({"order_qty": 0}, "Late&Short"),
    ]
    otif_df = otif.order_otif(
        make_tickets(
            spark, *({**row, "order_code": n} for n, (row, _) in enumerate(cases))
        )
    )
    assert values(otif_df, "order_code", "otif_category") == [
        (n, category) for n, (_, category) in enumerate(cases)
    ]


def test_plant_otif_counts_zero_order_quantity_as_in_full(spark):
    assert values(
        plants.plant_otif_daily(
            make_tickets(spark, {"order_qty": 0}, {"order_qty": None})
        ),
        "tasa_otif",
    ) == [50]


def test_repeated_order_quantity_supports_sum_and_max_aggregation(spark):
    tickets_df = make_tickets(
        spark, *({"order_qty": 16, "delv_qty": 8, "tkt_code": code} for code in "ab")
    )
    assert values(otif.order_otif(tickets_df), "qty_fill_rate") == [50]
    assert values(otif.order_otif(tickets_df, order_qty="max"), "qty_fill_rate") == [
        100
    ]
    consolidated_df = otif.compute_consolidated_otif(tickets_df.union(tickets_df))
    assert values(consolidated_df, "tickets", "fill_sum_pct", "fill_max_pct") == [
        (2, 50, 100)
    ]


def test_cycle_time_between_speed_bands_matches_no_band(spark):
    tickets_df = make_tickets(spark, {"tiempo_espera": 40.5})
    assert values(
        trips.dispatch_cycle(tickets_df), "despacho_id", "categoria_ciclo"
    ) == [("1_T1_202403050800", "Normal")]
    assert values(plants.plant_daily(tickets_df), *plants.SPEED_BANDS) == [(0, 0, 0, 0)]


def test_null_leg_durations_are_zero_in_dispatch_cycle_but_skipped_in_plant_otif(spark):
    tickets_df = make_tickets(spark, dict.fromkeys(LEG_DURATION_COLUMNS))
    assert values(
        trips.dispatch_cycle(tickets_df), "eficiencia_ciclo", "categoria_ciclo"
    ) == [(0, "Rápido")]
    assert values(plants.plant_otif_daily(tickets_df), "tiempo_ciclo_promedio") == [
        None
    ]


def test_overall_average_includes_tickets_excluded_from_plant_daily(spark):
    daily_df = plants.plant_daily(
        make_tickets(spark, {"delv_qty": 8}, {"delv_qty": None, "plant_code": None})
    )
    assert values(daily_df, "diferencia_volumen_vs_promedio_general") == [4]


def test_published_30_day_otif_rate_uses_full_year_denominator(spark):
    order_dates = ["2023-07-01", "2023-07-02", "2024-01-01", "2024-05-31", "2024-06-01"]
    otif_df = otif.order_otif(
        make_tickets(spark, *({"order_date": order_date} for order_date in order_dates))
    )
    assert values(
        punctuality.customer_punctuality(otif_df, AS_OF),
        "total_ordenes",
        "otif_ultimos_30_dias",
    ) == [(4, 25)]
    assert values(
        punctuality.compute_overall_service(otif_df, AS_OF), "tasa_otif_30_dias_pct"
    ) == [100]


def test_punctuality_groups_by_plant_unless_disabled(spark):
    otif_df = otif.order_otif(
        make_tickets(spark, {"plant_name": "South"}, {"plant_name": "North"})
    )
    columns = ("plantas_utilizadas", "planta_principal")
    assert (
        values(punctuality.customer_punctuality(otif_df, AS_OF), *columns)
        == [(1, "North")] * 2
    )
    assert values(
        punctuality.customer_punctuality(otif_df, AS_OF, per_plant=False), *columns
    ) == [(2, "North")]


def test_plant_recent_is_sorted_by_date_and_dispatch_count_descending(spark, data_dir):
    sort_keys = [
        (row.fecha_analisis, row.total_despachos)
        for row in queries.plant_recent(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_trips_are_split_at_midnight_and_overlaps_count_once(spark):
    duplicate_trips = [make_trip("05 20:00", "05 21:00")] * 2
    tickets_df = make_tickets(
        spark,
        *duplicate_trips,
        make_trip("05 20:30", "05 22:00"),
        make_trip("05 23:00", "06 01:00"),
    )
    utilisation_df = fleet.truck_daily_utilisation(tickets_df)
    assert values(
        utilisation_df, "day(work_day)", "trips", "busy_minutes", "idle_minutes"
    ) == [(5, 3, 180, 60), (6, 1, 60, 0)]
    expected_peaks = [(datetime(2024, 3, 5, 20, 30), 2), (datetime(2024, 3, 6), 1)]
    assert (
        values(fleet.compute_plant_peak_trucks(tickets_df), "peak_time", "peak_trips")
        == expected_peaks
    )
    assert values(fleet.find_truck_double_bookings(tickets_df), "overlap_minutes") == [
        30
    ]


def test_refresh_rewrites_only_changed_partitions_and_matches_full_rebuild(spark, lake):
    unchanged_row, reloaded_row, invalidated_row, deleted_row = (
        {"file_date": f"2024-03-{day}"} for day in ("04", "11", "18", "25")
    )
    lake.publish(ORDER_OTIF, otif.order_otif(make_tickets(spark, {"order_code": 99})))
    refresh_silver(
        lake, write_bronze(lake, TICKETS, unchanged_row, reloaded_row, invalidated_row)
    )
    bronze_before_delete = write_bronze(lake, TICKETS, deleted_row)
    with stopped("after", ORDER_OTIF.name):
        refresh_silver(lake, bronze_before_delete)
    location = lake.open(ORDER_OTIF).location
    files_before = data_files(location)

    # The corrected partitions have the same row count and load timestamp as the ones they replace.
    changes = [
        {**reloaded_row, "delv_qty": 1},
        {**invalidated_row, "order_code": None},
        {"file_date": "2023-01-02"},
    ]
    bronze = write_bronze(lake, TICKETS, *changes, without=[date(2024, 3, 25)])
    assert refresh_silver(lake, bronze) == {
        date(2023, 1, 2),
        *(date(2024, 3, day) for day in (11, 18, 25)),
    }
    assert [path.parent.name for path in files_before & data_files(location)] == [
        "file_date=2024-03-04"
    ]
    for product, transform in get_file_date_transforms():
        assert values(lake.read(product), "*") == values(transform(bronze.rows), "*")

    # Corrupt the bronze files, preserving their names and sizes, so that any scan would fail.
    files_after = data_files(location)
    bronze_table = open_bronze_table(spark, TICKETS, lake.bronze(TICKETS))
    for path in data_files(bronze_table.location):
        path.write_bytes(bytes(path.stat().st_size))
    assert refresh_silver(lake, VersionedSource.stored(bronze_table)) == set()
    assert data_files(location) == files_after


def test_plant_daily_partitions_are_not_rewritten_when_overall_average_changes(lake):
    refresh_plant_daily(lake, write_bronze(lake, TICKETS, {"delv_qty": 4}))
    march_files = data_files(lake.open(PLANT_DAYS).location)
    april_ticket = {
        "order_date": "2024-04-02",
        "file_date": "2024-04-08",
        "delv_qty": 10,
    }
    daily_df = refresh_plant_daily(
        lake,
        write_bronze(lake, TICKETS, april_ticket, {**april_ticket, "plant_code": None}),
    )
    assert values(daily_df, "mes", "diferencia_volumen_vs_promedio_general") == [
        (3, -4),
        (4, 2),
    ]
    assert march_files < data_files(lake.open(PLANT_DAYS).location)


def test_otif_summary_aggregates_orders_by_category(spark):
    late_ticket = {"order_code": 3, "on_job_time": "2024-03-05 08:45", "delv_qty": 96}
    within_tolerance_ticket = {
        "order_code": 2,
        "on_job_time": "2024-03-05 08:05",
        "delv_qty": 99,
    }
    otif_df = otif.order_otif(
        make_tickets(spark, {}, within_tolerance_ticket, late_ticket)
    )
    assert values(otif.summarize_otif(otif_df), "*") == [
        ("Late", 1, 96, 45, 33.33),
        ("Perfect", 2, 99.5, 2.5, 66.67),
    ]


def test_pour_gaps_count_only_when_no_truck_is_pouring(spark):
    intervals = [
        ("08:00", "08:40"),
        ("08:10", "08:20"),
        ("08:50", "09:00"),
        ("09:30", "09:45"),
    ]
    pours = [
        {"begin_unld_time": f"2024-03-05 {start}", "end_unld_time": f"2024-03-05 {end}"}
        for start, end in intervals
    ]
    gaps_df = fleet.pour_gaps(
        make_tickets(spark, *pours, {"frecuencia": 10}, {**pours[0], "order_code": 2})
    )
    columns = (
        "order_code",
        "pours",
        "gaps",
        "gap_minutes",
        "longest_gap_minutes",
        "gaps_over_spacing",
    )
    assert values(gaps_df, *columns) == [(1, 4, 2, 40, 30, 1)]


def test_dispatch_cycle_preview_returns_ten_rows_from_full_result(spark, odd_dir):
    preview_df = queries.dispatch_cycle_preview(spark, odd_dir)
    full_df = trips.dispatch_cycle(read_tickets(spark, odd_dir)).select(
        *preview_df.columns
    )
    row_counts = Counter(preview_df.collect())
    assert row_counts.total() == 10
    assert row_counts <= Counter(full_df.collect())


def test_reach_estimates_are_close_to_exact_counts(spark, large_dir):
    exact_result = connect_duckdb(large_dir).sql(
        """SELECT plant_code, strftime(order_date, '%Y-%m') AS month, count(*),
                  count(DISTINCT cust_code), count(DISTINCT co_obr), count(DISTINCT order_code)
           FROM raw_despachos WHERE plant_code IS NOT NULL AND order_date IS NOT NULL GROUP BY CUBE (1, 2)"""
    )
    exact_counts = {row[:2]: row[2:] for row in exact_result.fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_plant_reach(spark, large_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == row_count
        for estimate, expected in zip(estimates[key][1:], distinct_counts, strict=True):
            assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_leg_percentiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    exact_result = connect_duckdb(large_dir).sql(
        f"""SELECT plant_code, strftime(order_date, '%Y-%m'), leg, list(minutes ORDER BY minutes)
            FROM raw_despachos UNPIVOT (minutes FOR leg IN ({", ".join(LEG_DURATION_COLUMNS)}))
            WHERE plant_code IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    )
    durations_by_group = {row[:3]: row[3] for row in exact_result.fetchall()}
    estimates = queries.approx_leg_percentiles(spark, large_dir).collect()
    assert {row[:3]: row.value_count for row in estimates} == {
        key: len(durations) for key, durations in durations_by_group.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * row.value_count)
            max_rank = math.ceil((quantile + 0.005) * row.value_count)
            assert (
                estimate in durations_by_group[row[:3]][max(min_rank, 1) - 1 : max_rank]
            )
