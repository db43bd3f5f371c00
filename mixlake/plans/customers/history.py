"""SCD Type 2 history of customer tier, credit line and status, which each snapshot would otherwise overwrite."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from mixlake.functions.literals import literal
from mixlake.operators.frames import with_columns, project, filter_not_null
from mixlake.operators.ranking import top_n_per_group
from mixlake.plans.customers.products import CUSTOMER_HISTORY
from mixlake.sources.lake import Lake

TRACKED_COLUMNS = ("corporative_segmentation", "credit_line", "active_flg")


def merge_snapshot(
    lake: Lake,
    customers_df: DataFrame,
    snapshot_date: date,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Expire versions that changed or are missing in ``customers_df``, insert new ones, and return the history.

    The table is partitioned by ``valid_to``, so versions expired by earlier snapshots are never rewritten.
    Snapshots must be merged in date order. Rerunning the latest date replaces that date's previous changes.
    """
    history_table = lake.open(CUSTOMER_HISTORY)
    date_literal = literal(snapshot_date)
    if (
        not history_table.read()
        .filter(
            f"valid_to > {date_literal} OR (valid_to IS NULL AND valid_from > {date_literal})"
        )
        .isEmpty()
    ):
        raise ValueError(
            f"The history already holds a snapshot later than {snapshot_date}"
        )

    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    latest_first = ", ".join(
        f"{column} DESC" for column in ("last_modified_ts", *TRACKED_COLUMNS)
    )
    latest_df = top_n_per_group(
        filter_not_null(customers_df, "cust_code"), ["cust_code"], latest_first
    )
    affected_partitions = [None, snapshot_date]
    existing_df = project(
        history_table.read(affected_partitions).filter(f"valid_from < {date_literal}"),
        "cust_code",
        since="valid_from",
        old=tracked_struct,
    )
    joined_df = existing_df.join(
        project(latest_df, "cust_code", new=tracked_struct), "cust_code", "full"
    )

    existing_version_expr = f"struct(since AS valid_from, if(old <=> new, NULL, {date_literal}) AS valid_to, old AS version)"
    new_version_expr = f"struct({date_literal} AS valid_from, date(NULL) AS valid_to, if(old <=> new, NULL, new) AS version)"
    versions_df = filter_not_null(
        joined_df.selectExpr(
            "cust_code", f"inline(array({existing_version_expr}, {new_version_expr}))"
        ),
        "version",
    )
    merged_df = with_columns(
        versions_df.select("*", "version.*"), is_current="valid_to IS NULL"
    )
    history_table.rewrite(
        CUSTOMER_HISTORY.stamped(merged_df, run_ts), affected_partitions
    )
    return lake.read(CUSTOMER_HISTORY)
