"""Change detection between versions of the monthly demand table, for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mixlake.functions.rules import CaseRules
from mixlake.operators.frames import with_columns, project, filter_not_null
from mixlake.operators.joins import lookup_join
from mixlake.plans.orders.products import (
    DEMAND_RESTATEMENTS,
    MONTH_KEYS,
    TRACKED_CLASSES,
    TRACKED_MEASURES,
)


def _any_changed_expr(tracked_columns: dict[str, str]) -> str:
    return " OR ".join(
        f"NOT {alias}_before <=> {alias}_after" for alias in tracked_columns
    )


_CHANGE_TYPE_RULES = CaseRules(
    {
        "added": "was_published IS NULL",
        "restated": _any_changed_expr(TRACKED_MEASURES),
        "reclassified": _any_changed_expr(TRACKED_CLASSES),
    },
    None,
)


def find_demand_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customer-months in ``after`` that were added, restated or only reclassified since ``before``.

    A row can be reclassified without new orders when other customers' ranks or the customer's earlier months change.
    """

    def select_tracked(df: DataFrame, suffix: str, **extra_columns: str) -> DataFrame:
        tracked_columns = {
            f"{alias}_{suffix}": column
            for alias, column in (TRACKED_MEASURES | TRACKED_CLASSES).items()
        }
        return project(df, *MONTH_KEYS, **tracked_columns, **extra_columns)

    joined_df = lookup_join(
        select_tracked(after, "after"),
        select_tracked(before, "before", was_published="true"),
        list(MONTH_KEYS),
    )
    return DEMAND_RESTATEMENTS.shape(
        filter_not_null(
            with_columns(joined_df, change_type=_CHANGE_TYPE_RULES.of()), "change_type"
        )
    )
