"""Test the generic operators against brute-force results on random data where a third of the rows share one key."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from mixlake.functions.geo import PlanarProjection
from mixlake.operators import intervals, ranking, summaries, windows
from mixlake.operators.clusters import with_cluster
from mixlake.operators.frames import create_local_df
from mixlake.operators.hierarchy import find_roots
from mixlake.operators.joins import broadcast_if_small, lookup_join, materialize_by_size
from mixlake.operators.nearest import with_nearest
from mixlake.operators.sampling import stratified_sample
from mixlake.operators.skew import (
    GLOBAL_GROUP,
    GroupSpec,
    check_group_sizes,
    split_skewed_groups,
)
from tests.rows import values

PLANE = PlanarProjection(1.0, 1.0)
parametrize_skew = pytest.mark.parametrize(
    "groups",
    [GroupSpec(("key",), True), GroupSpec(("key",), False)],
    ids=["small", "hot"],
)


@pytest.fixture
def skewed(spark):
    rng = Random(3)
    keys = ["hot", "hot", "hot", "a", "b", "c", "d", "", None]
    scores = [1, 1, 1, 2, 5, -3, None]
    rows = [
        (n, rng.choice(keys), rng.choice(scores), rng.randrange(99)) for n in range(600)
    ]
    return create_local_df(
        spark, rows, "id int, key string, score int, amount int"
    ).repartition(5)


@pytest.fixture
def spans(configure):
    """Return intervals for four keys, the first of which exceeds the group row limit."""
    configure(
        {
            "spark.mixlake.maxGroupRows": 45,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = Random(4)
    starts = (
        datetime(2024, 3, 9) + timedelta(minutes=10 * rng.randrange(400))
        for _ in range(220)
    )
    durations = [10, 10, 30, 60, 120, 1500]
    keys = "a" * 8 + "bcd"
    random_spans = {
        (rng.choice(keys), start, start + timedelta(minutes=rng.choice(durations)))
        for start in starts
    }
    return sorted(random_spans | {("a", datetime(2024, 2, 20), datetime(2024, 3, 10))})


def make_intervals(spark, spans):
    return create_local_df(
        spark, spans, "key string, starts timestamp_ntz, ends timestamp_ntz"
    )


def test_skew_detection_uses_group_row_limit(skewed, configure):
    assert check_group_sizes(skewed, "key").are_small
    assert split_skewed_groups(skewed, ["key"])[1] is None
    configure({"spark.mixlake.maxGroupRows": 150})
    assert not check_group_sizes(skewed, "key").are_small
    small_df, hot_df = split_skewed_groups(skewed, ["key"])
    assert set(values(hot_df, "key")) == {"hot"}
    assert sorted(values(small_df, "id") + values(hot_df, "id")) == list(range(600))


@parametrize_skew
@pytest.mark.usefixtures("hot_groups")
def test_window_operators_match_native_window_functions(skewed, groups):
    actual_df = ranking.with_rank(skewed, "ranked", "score", groups)
    actual_df = windows.with_running_sums(actual_df, groups, ["id"], running="amount")
    actual_df = windows.with_lookback_columns(
        actual_df,
        groups,
        ["id"],
        12,
        lambda window_spec: {"back": f"lag(amount, 12) OVER ({window_spec})"},
    )
    actual_df = windows.with_group_totals(actual_df, groups, most="max(amount)")
    assert values(actual_df, "id", "ranked", "running", "back", "most") == values(
        skewed,
        "id",
        "rank() OVER (PARTITION BY key ORDER BY score DESC)",
        "sum(amount) OVER (PARTITION BY key ORDER BY id)",
        "lag(amount, 12) OVER (PARTITION BY key ORDER BY id)",
        "max(amount) OVER (PARTITION BY key)",
    )


@parametrize_skew
@pytest.mark.usefixtures("hot_groups")
def test_with_positions_matches_native_window_functions(skewed, groups):
    rankings = {
        "by_score": ranking.Ranking("score", groups, "scores"),
        "overall": ranking.Ranking("amount", GLOBAL_GROUP),
    }
    assert values(
        ranking.with_positions(skewed, rankings, ["id"]),
        "id",
        "by_score",
        "scores",
        "overall",
    ) == values(
        skewed,
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY score DESC, id)",
        "sum(score) OVER (PARTITION BY key)",
        "row_number() OVER (ORDER BY amount DESC, id)",
    )


@pytest.mark.parametrize(
    "summarize", [summaries.summarize, summaries.summarize_small_groups]
)
def test_summaries_match_brute_force(skewed, configure, summarize):
    configure({"spark.mixlake.maxGroupRows": 150})
    rows_by_key = defaultdict(list)
    for row in skewed.collect():
        rows_by_key[row.key].append(row)
    expected = {}
    for key, rows in rows_by_key.items():
        scores = sorted({str(row.score) for row in rows if row.score is not None})
        expected[key] = (
            len(rows),
            len(scores),
            ", ".join(scores),
            ", ".join(sorted(str(row.id) for row in rows))[:20],
        )
    value_lists = {
        "scores": summaries.ValueList("score"),
        "ids": summaries.ValueList("id", max_length=20),
    }
    actual_df = summarize(
        skewed, ["key"], {"rows": "count(*)"}, {"kinds": "score"}, value_lists
    )
    assert {row.key: row[1:] for row in actual_df.collect()} == expected


def test_lookup_matches_null_keys(spark, skewed):
    lookup_df = create_local_df(
        spark, [(None, "nobody"), ("", "blank")], "key string, name string"
    )
    assert set(
        values(lookup_join(skewed, lookup_df, ["key"], "inner"), "key", "name")
    ) == {(None, "nobody"), ("", "blank")}


def test_only_small_tables_are_materialized_locally(spark):
    df = spark.range(11)
    assert materialize_by_size(df, max_rows=11).isLocal()
    assert materialize_by_size(df, max_rows=10).inputFiles()
    assert (
        values(materialize_by_size(df, max_rows=10), "id")
        == values(broadcast_if_small(df), "id")
        == list(range(11))
    )


@pytest.mark.parametrize(
    ("limits", "is_broadcast"),
    [({"max_rows": 11}, True), ({"max_rows": 10}, False), ({"max_bytes": 100}, False)],
)
def test_join_side_is_materialized_but_broadcast_only_within_row_and_byte_limits(
    spark, configure, capsys, limits, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    right_df = broadcast_if_small(spark.range(11), **limits)
    joined_df = spark.range(5, 100).join(right_df, "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert right_df.inputFiles()
    assert sorted(values(joined_df, "id")) == list(range(5, 11))


def test_occupancy_matches_active_interval_count(spark, spans):
    steps = (
        intervals.daily_occupancy(make_intervals(spark, spans * 2), ["key"])
        .filter("elapsed IS NOT NULL")
        .collect()
    )
    for step in steps:
        assert step.level_before == sum(
            key == step.key and start < step.instant <= end for key, start, end in spans
        )
    total_duration = sum(
        (step.level_before * step.elapsed for step in steps), timedelta()
    )
    assert total_duration == sum((end - start for _, start, end in spans), timedelta())


def test_overlapping_pairs_match_brute_force(spark, spans):
    spans = sorted([*spans, ("b", datetime(1900, 1, 1), datetime(9999, 1, 1))])
    candidate_pairs = [
        (*first, *second[1:])
        for first, second in combinations(spans, 2)
        if first[0] == second[0]
    ]
    pairs_df = intervals.find_overlapping_pairs(
        make_intervals(spark, spans * 2), ["key"]
    )
    assert values(pairs_df, "*") == [
        pair for pair in candidate_pairs if pair[3] < pair[2]
    ]


def test_sessions_and_gaps_match_sequential_scan(spark, spans):
    sessions, gaps = [], []
    for key, start, end in spans:
        gap = start - sessions[-1][2] if sessions and sessions[-1][0] == key else None
        if gap is not None and gap > timedelta():
            gaps.append((key, gap))
        if gap is not None and gap <= timedelta(minutes=40):
            sessions[-1] = (
                key,
                sessions[-1][1],
                max(end, sessions[-1][2]),
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((key, start, end, 1))
    df = make_intervals(spark, spans)
    assert (
        values(
            intervals.sessionize(df.selectExpr("*", "1 AS n"), ["key"], 40, ["n"]), "*"
        )
        == sessions
    )
    assert values(
        intervals.with_gaps(df, ["key"]).filter("gap IS NOT NULL"), "key", "gap"
    ) == sorted(gaps)


def test_find_roots_matches_parent_traversal(spark):
    rng = Random(5)
    parents = {n: n - 1 for n in range(1, 130)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 210: 211, 211: 210, 220: None}
    parents |= {n: rng.choice([7, 7, 203, 220, 999, n - 1]) for n in range(300, 400)}

    def traverse_to_root(node):
        root, depth = node, 0
        while parents.get(root) is not None and depth <= len(parents):
            root, depth = parents[root], depth + 1
        return (node, root, depth) if depth <= len(parents) else (node, None, None)

    roots_df = find_roots(
        create_local_df(spark, parents.items(), "node int, parent int")
    )
    assert values(roots_df, "*") == [
        traverse_to_root(node) for node in parents if parents[node] is not None
    ]


@pytest.mark.parametrize("inline_up_to", [100, 3], ids=["inline", "grid"])
def test_nearest_centre_matches_brute_force(spark, inline_up_to):
    rng = Random(6)
    points = [
        (float(rng.randrange(-40, 40)), float(rng.randrange(40))) for _ in range(400)
    ]
    centres = [
        (f"c{n:02}", float(rng.randrange(-60, 60)), float(rng.randrange(40)))
        for n in range(30)
    ]
    centres.append(("a twin", *centres[0][1:]))
    points_df = create_local_df(spark, points, "x double, y double")
    centres_df = create_local_df(spark, centres, "centre string, x double, y double")
    expected = [
        (
            x,
            y,
            *min(
                (math.sqrt((x - cx) ** 2 + (y - cy) ** 2), name)
                for name, cx, cy in centres
            ),
        )
        for x, y in points
    ]
    assert values(
        with_nearest(points_df, centres_df, PLANE, inline_up_to), "*"
    ) == sorted(expected)
    assert with_nearest(points_df.limit(0), centres_df, PLANE, inline_up_to).isEmpty()
    assert with_nearest(points_df, centres_df.limit(0), PLANE, inline_up_to).isEmpty()


@pytest.mark.parametrize(("box_points", "tile_cells"), [(16, 256), (2, 4)])
def test_clusters_match_brute_force_single_linkage(spark, box_points, tile_cells):
    rng = Random(8)
    points = [(rng.uniform(-150, 150), rng.uniform(-150, 150)) for _ in range(300)]
    points += [(200 + 9.9 * n, 0.0) for n in range(60)]
    # Three dense vertical lines: the first two just beyond the distance threshold, the last two linked by a single pair.
    points += [(x, 200 + n / 20) for x in (0.0, 10.01, 20.02) for n in range(100)] + [
        (20.0, 202.5),
        (20.0, 202.5),
    ]

    cluster_by_point = {point: frozenset([point]) for point in points}
    for a, b in combinations(points, 2):
        if math.dist(a, b) <= 10 and b not in cluster_by_point[a]:
            merged = cluster_by_point[a] | cluster_by_point[b]
            cluster_by_point.update(dict.fromkeys(merged, merged))

    actual_clusters = defaultdict(set)
    rows = with_cluster(
        create_local_df(spark, points, "x double, y double"),
        PLANE,
        10,
        box_points,
        tile_cells,
    ).collect()
    for x, y, cluster in rows:
        actual_clusters[cluster].add((x, y))
    assert len(rows) == len(points)
    assert set(map(frozenset, actual_clusters.values())) == set(
        cluster_by_point.values()
    )


def test_stratified_sample_depends_only_on_distinct_ids_and_seed(skewed, configure):
    def collect_sample(df, seed=1):
        return values(stratified_sample(df, ["key"], "id", 70, seed), "*")

    sample = collect_sample(skewed)
    stratum_sizes = Counter(values(skewed, "key"))
    assert Counter((key, size) for key, _, size in sample) == {
        (key, n): min(n, 70) for key, n in stratum_sizes.items()
    }
    assert (
        collect_sample(skewed.union(skewed.filter("id < 99")).repartition(3)) == sample
    )
    assert collect_sample(skewed, seed=2) != sample
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    assert collect_sample(skewed) == sample
