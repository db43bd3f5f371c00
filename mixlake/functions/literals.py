"""Render Python values and names as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

Value = str | int | float | Decimal | date | datetime | None

# Escape dollar signs because Spark substitutes ``${name}`` variables even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Render ``value`` as a SQL literal. Datetimes become timezone-naive ``TIMESTAMP_NTZ`` values."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Check whether ``column`` is in ``values``, which may be empty or contain None."""
    values = list(values)
    non_null_literals = ", ".join(
        literal(value) for value in values if value is not None
    )
    predicate = f"{column} IN ({non_null_literals})" if non_null_literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else predicate
