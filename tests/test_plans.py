"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest

from mixlake.cli import QUERIES
from mixlake.operators.frames import aggregate
from mixlake.operators.joins import lookup_join
from mixlake.operators.ranking import top_n_per_group, with_row_number
from mixlake.operators.skew import GroupStep, with_group_columns
from mixlake.session import make_scratch_path, get_shared_dir
from mixlake.sources.dataset import read_orders


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("order_geo_labels", 0),
        ("order_otif_whole_quantity", 1),
        ("plant_daily_cycles", 1),
        ("daily_alerts", 1),
        ("daily_product_lists", 1),
        ("ticket_time_audit", 1),
        ("monthly_customer_health", 2),
        ("order_ticket_reconciliation", 3),
        ("truck_daily_utilisation", 1),
        ("pour_gaps", 2),
    ],
)
def test_query_plans_have_expected_shuffle_count_and_no_expensive_operators(
    spark, data_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def count_scanned_rows(spark, table_name, action):
    """Run ``action`` and return the number of rows scanned from the table, according to Spark SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id() + 1
    total_rows = 0
    action()
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if (
                node.name().startswith("Scan")
                and f"{table_name}.parquet" in node.desc()
            ):
                (row_metric,) = (
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                match = re.search(
                    rf"^{row_metric.accumulatorId()} -> ([\d,]+)",
                    metrics_text,
                    re.MULTILINE,
                )
                total_rows += int(match[1].replace(",", "")) if match else 0
    return total_rows


@pytest.mark.parametrize(
    ("name", "group_limit", "reads"),
    [
        ("orders_daily", 50_000, 2),
        ("orders_daily", 3, 3),
        ("demand_monthly", 3, 3),
        ("demand_quarterly", 50_000, 1),
    ],
)
def test_order_queries_have_expected_bronze_scan_count(
    spark, configure, data_dir, name, group_limit, reads
):
    configure(
        {
            "spark.mixlake.maxGroupRows": group_limit,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    row_count = read_orders(spark, data_dir).count()
    assert (
        count_scanned_rows(
            spark, "raw_pedidos", lambda: QUERIES[name](spark, data_dir).count()
        )
        == reads * row_count
    )


def test_skew_handling_applies_only_to_skewed_groups(spark, configure):
    configure({"spark.mixlake.maxGroupRows": 10})
    recorded_inputs = {}

    def record_and_number_rows(group_df, groups):
        recorded_inputs[groups.are_small] = (
            group_df.count(),
            "wide" in group_df.columns,
        )
        return with_row_number(group_df, "place", groups, ["id"])

    df = spark.range(90).selectExpr(
        "id", "if(id < 30, 0, id DIV 2) AS key", "uuid() AS wide"
    )
    numbered_df = with_group_columns(
        df, GroupStep(["key"], ["key", "id"], record_and_number_rows)
    )
    assert recorded_inputs == {True: (60, False), False: (30, False)}
    assert numbered_df.where("place = if(id < 30, id, id % 2) + 1").count() == 90


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, data_dir):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_physical_plan(QUERIES["daily_site_footprint"](spark, data_dir))
    assert "PushedFilters: [IsNotNull(cust_code), IsNotNull(order_date)]" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "cust_code",
        "no_cli",
        "order_date",
        "obra_latitud",
        "obra_longitud",
        "file_date",
    }


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 50,
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS text"
    )
    joined_df = lookup_join(df, aggregate(df, ["key"], rows="count(*)"), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"], "id", 5
        )
    )
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
