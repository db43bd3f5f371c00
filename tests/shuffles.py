"""Collect shuffle metrics from a DataFrame's executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and number of records written for each shuffle."""
    df.collect()
    metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metrics.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return metrics
