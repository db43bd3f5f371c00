"""Hand-computed test cases for plant distances and site clusters."""

from pytest import approx

from mixlake.plans.geography import network, sites
from tests.rows import make_orders, make_tickets, values


def make_plant(code, lat, **overrides):
    return {
        "plant_code": code,
        "plant_latitud": lat,
        "plant_longitud": -77.05,
        **overrides,
    }


def test_nearest_plant_breaks_ties_by_lowest_code(spark):
    tickets_df = make_tickets(
        spark,
        make_plant("B", -12.02),
        make_plant("A", -12.08),
        make_plant("C", -12.15),
        make_plant("lost", 0),
    )
    assert values(
        network.compute_nearest_plant_savings(tickets_df),
        "plant_code",
        "nearest_plant_code",
        "driven_km",
        "extra_km",
    ) == [
        ("A", "A", approx(3.33), 0),
        ("B", "A", approx(3.33), 0),
        ("C", "A", approx(11.1), approx(7.77)),
    ]


def test_plant_moves_to_demand_weighted_centroid_only_if_it_has_demand(spark):
    demand_points = [(-12.0, 3), (-12.2, 1), (-12.9, 0)]
    orders_df = make_orders(
        spark,
        *(
            {"obra_latitud": lat, "order_qty": quantity}
            for lat, quantity in demand_points
        )
    )
    locations_df = network.optimize_plant_locations(
        orders_df,
        make_tickets(spark, make_plant("A", -12.1), make_plant("far", -13)),
        iterations=2,
    )
    assert values(locations_df, "plant_code", "latitud", "moved_km", "order_rows") == [
        ("A", approx(-12.05), approx(5.55), 2),
        ("far", -13, 0, 0),
    ]


def test_sites_cluster_transitively_by_most_frequent_position(spark):
    positions = [
        ("c", -12.0),
        ("b", -12.00027),
        ("a", -12.00054),
        ("d", -12.00082),
        ("c", -12.0),
        ("c", -12.5),
    ]
    clusters_df = sites.site_clusters(
        make_orders(
            spark, *({"co_obr": code, "obra_latitud": lat} for code, lat in positions)
        )
    )
    assert values(clusters_df, "*") == [
        ("a", "a", 3, 500),
        ("b", "a", 3, 500),
        ("c", "a", 3, 500),
        ("d", "d", 1, 100),
    ]
