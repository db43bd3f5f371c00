"""Aggregates for low-cardinality columns with a known set of values.

They maintain a few counters per group. Unlike ``mode`` and ``count(DISTINCT)``, they run in a single code-generated
hash aggregate, support partial aggregation before the shuffle, and use constant memory per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from mixlake.functions.literals import literal
from mixlake.functions.rules import Label


def most_frequent(column: str, labels: Sequence[Label]) -> str:
    """Aggregate: return the most frequent of ``labels`` in ``column``, breaking ties by the lowest label."""
    sorted_labels = sorted(labels)
    counts = ", ".join(_count_label(column, label) for label in sorted_labels)
    return f"array({', '.join(map(literal, sorted_labels))})[array_position(array({counts}), greatest({counts}, 0)) - 1]"


def count_distinct_labels(column: str, labels: Sequence[Label]) -> str:
    """Aggregate: count how many of ``labels`` occur in ``column``."""
    return (
        "("
        + " + ".join(f"least({_count_label(column, label)}, 1)" for label in labels)
        + ")"
    )


def count_distinct_days(day: str) -> str:
    """Aggregate: count distinct days using a bitmask. Each group must fall within one calendar month."""
    return f"bigint(bit_count(bit_or(shiftleft(1L, day({day})))))"


def _count_label(column: str, label: Label) -> str:
    """Aggregate: count the rows where ``column`` equals ``label``.

    Avoids ``count_if``: Spark would turn each one into a column of a single projection, too large for the JVM to compile.
    """
    return f"count(if({column} = {literal(label)}, 1, NULL))"
