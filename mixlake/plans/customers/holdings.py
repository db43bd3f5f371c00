"""Corporate groups: customers that share the same root holding company."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.numbers import total
from mixlake.operators.frames import aggregate, project, filter_not_null
from mixlake.operators.hierarchy import find_roots
from mixlake.operators.joins import lookup_join
from mixlake.session import checkpoint


def holding_rollup(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return each customer's root holding company, with that group's customer count and order volume.

    A customer with multiple parents is assigned to the one with the lowest code. The root need not be a customer.
    If the ownership chain contains a cycle, the root is null and ``in_loop`` is true.
    """
    edges_df = aggregate(
        filter_not_null(customers_df, "cust_code"),
        ["cust_code AS node"],
        parent="min(nullif(client_parent_holding_id, cust_code))",
    )
    order_volume_df = aggregate(
        filter_not_null(orders_df, "cust_code"),
        ["cust_code AS node"],
        volume=total("order_qty"),
    )
    hierarchy_df = project(
        edges_df.join(find_roots(edges_df), "node", "left").join(
            order_volume_df, "node", "left"
        ),
        cust_code="node",
        root_code="if(parent IS NULL, node, root)",
        depth="int(if(parent IS NULL, 0, depth))",
        in_loop="parent IS NOT NULL AND root IS NULL",
        own_order_qty="coalesce(volume, 0)",
    )
    members_df = checkpoint(hierarchy_df)
    group_totals_df = aggregate(
        filter_not_null(members_df, "root_code"),
        ["root_code"],
        group_customers="count(*)",
        group_order_qty=total("own_order_qty"),
    )
    return lookup_join(members_df, group_totals_df, ["root_code"])
