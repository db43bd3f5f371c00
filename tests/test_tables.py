"""Tests for table publishing, recovery from interrupted partition writes, and compaction."""

from dataclasses import replace
from datetime import datetime

import pytest

from mixlake.operators.frames import create_local_df
from mixlake.session import IterativeMaterializer
from mixlake.sources.files import FileSystemClient
from mixlake.sources.lake import Lake, PartitionSpec, DataProduct
from tests.rows import data_files, values
from tests.stops import FAILURE_POINTS, stopped

BOXES = DataProduct(
    domain="store",
    layer="silver",
    name="boxes",
    comment="What's in store",
    columns={
        "number": ("bigint", "The box's number"),
        "shelf": ("string", "Where it lies"),
    },
    partition=PartitionSpec("shelf"),
)
UNPARTITIONED_BOXES = replace(BOXES, partition=None)


def make_boxes(spark, *rows):
    return BOXES.stamped(create_local_df(spark, rows, "number bigint, shelf string"))


def drop_catalog_entry(lake):
    """Drop the table from the catalog but keep its files, simulating a new session without a metastore."""
    lake.spark.sql(f"DROP TABLE {lake.table(BOXES)}")


def test_publish_overwrites_rows_and_stores_comments_and_run_timestamp(spark, lake):
    lake.publish(BOXES, make_boxes(spark, (1, "a")))
    lake.publish(BOXES, make_boxes(spark, (2, "b")), datetime(2024, 7, 1, 6))
    table_name = lake.table(BOXES)
    assert values(spark.table(table_name), "number", "shelf", "created_at") == [
        (2, "b", datetime(2024, 7, 1, 6))
    ]
    assert spark.catalog.getTable(table_name).description == BOXES.comment
    assert spark.catalog.listColumns(table_name)[0].description == "The box's number"
    drop_catalog_entry(lake)
    assert values(lake.read(BOXES), "number") == [2]


@pytest.mark.parametrize(
    "product", [BOXES, UNPARTITIONED_BOXES], ids=["partitioned", "whole"]
)
def test_failed_refresh_preserves_published_rows(spark, lake, product):
    failing_df = spark.range(1).selectExpr(
        "id AS number", "string(raise_error('stopped by the test')) AS shelf"
    )
    for number in range(3):
        lake.publish(product, make_boxes(spark, (number, "a")))
        with pytest.raises(Exception, match="stopped by the test"):
            lake.publish(product, failing_df)
        assert values(lake.read(product), "number") == [number]
        drop_catalog_entry(lake)
        assert values(lake.read(product), "number") == [number]


def test_failed_validation_blocks_publish(spark, lake):
    def assert_all_odd(df):
        assert df.filter("number % 2 = 0").isEmpty(), "an even number"

    for number in (1, 3, 5):
        assert values(
            lake.publish(
                UNPARTITIONED_BOXES,
                make_boxes(spark, (number, "a")),
                approve=assert_all_odd,
            ),
            "number",
        ) == [number]
        with pytest.raises(AssertionError, match="an even number"):
            lake.publish(
                UNPARTITIONED_BOXES, make_boxes(spark, (2, "a")), approve=assert_all_odd
            )
        assert values(lake.read(UNPARTITIONED_BOXES), "number") == [number]


def test_publish_with_drop_first_deletes_old_data_files(spark, lake):
    for number in (1, 2, 3):
        lake.publish(
            BOXES, make_boxes(spark, (number, str(number))), drop_first=number == 3
        )
    assert values(
        spark.read.parquet(
            lake.root, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        ),
        "number",
    ) == [3]


def test_partition_overwrite_on_published_table_requires_matching_partitioning(
    spark, lake
):
    lake.publish(BOXES, make_boxes(spark, (1, "a")))
    assert lake.open(BOXES).replace(make_boxes(spark, (2, "b"), (3, None))) == {
        "b",
        None,
    }
    assert values(lake.read(BOXES), "number") == [1, 2, 3]
    lake.publish(UNPARTITIONED_BOXES, make_boxes(spark, (1, "a")))
    with pytest.raises(ValueError, match="not partitioned by shelf"):
        lake.open(BOXES)


def test_materializer_retains_only_latest_iteration(spark):
    materializer = IterativeMaterializer()
    first_df = materializer.store(spark.range(3))
    previous_file = first_df.inputFiles()[0]
    assert values(materializer.store(first_df.selectExpr("id + 1 AS id")), "id") == [
        1,
        2,
        3,
    ]
    assert not FileSystemClient(spark, previous_file).exists(previous_file)


def test_lake_supports_spaces_in_root_path(spark, lake):
    lake_with_spaces = Lake(spark, f"{lake.root}/our lake 100%", lake.prefix)
    lake_with_spaces.open(BOXES).add(make_boxes(spark, (1, "a")), None)
    lake_with_spaces.open(BOXES).rewrite(make_boxes(spark, (2, "b")), ["b"])
    assert values(
        lake_with_spaces.publish(BOXES, lake_with_spaces.read(BOXES)), "number"
    ) == [1, 2]


def test_table_name_can_be_overridden(spark, lake):
    table_name = f"{lake.prefix}elsewhere.crates"
    Lake(spark, lake.root, table_names={"boxes": table_name}).publish(
        BOXES, make_boxes(spark, (1, "a"))
    )
    assert spark.table(table_name).count() == 1


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_recovery_rolls_back_interrupted_add(spark, lake, moment):
    lake.open(BOXES).add(make_boxes(spark, (1, "a")), None, mark=1)
    with stopped(moment):
        lake.open(BOXES).add(make_boxes(spark, (2, "b"), (3, "b")), ["b"], mark=2)
    drop_catalog_entry(lake)
    assert lake.open(BOXES).recover() == 1
    assert values(lake.read(BOXES), "number") == [1]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_recovery_completes_interrupted_rewrite(spark, lake, moment):
    table = lake.open(BOXES)
    table.add(
        make_boxes(spark, (1, "kept"), (2, "changed"), (3, "changed"), (4, None)), None
    )
    updated_df = BOXES.stamped(
        table.read(["changed"]).selectExpr("number * 10 AS number", "shelf")
    )
    with stopped(moment):
        table.rewrite(updated_df, ["changed", None], mark=7)
    drop_catalog_entry(lake)
    assert lake.open(BOXES).recover() == 7
    assert values(lake.read(BOXES), "number") == [1, 20, 30]


def test_append_ignores_temporary_files_from_killed_job(spark, lake):
    table = lake.open(BOXES)
    make_boxes(spark, (1, "a")).write.parquet(
        f"{table.location}/_temporary/0/task_1_0001_m_000000", partitionBy="shelf"
    )
    table.append(make_boxes(spark, (1, "a")))
    assert values(table.read(), "number") == [1]


def test_truncated_journal_entry_is_treated_as_unwritten(spark, lake):
    table = lake.open(BOXES)
    table.add(make_boxes(spark, (1, "a")), None, mark=1)
    FileSystemClient(spark, table.location).write_note(
        f"{table.location}/_changes/note-1", '{"number": 1, "sta'
    )
    assert table.recover() is None
    assert table.is_blank


def test_completed_rewrites_retain_only_two_journal_files(spark, lake):
    table = lake.open(BOXES)
    for number in range(2):
        table.rewrite(make_boxes(spark, (number, "a")), ["a"])
    remaining_entries = FileSystemClient(spark, table.location).entries(
        f"{table.location}/_changes"
    )
    assert [entry.name for entry in remaining_entries] == ["note-0", "note-1"]
