"""Date and time arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert naive timestamps through the session
time zone, which shifts times that fall in a daylight saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from mixlake.functions.literals import literal
from mixlake.functions.rules import map_labels

# Published weekday names, keyed by Spark's dayofweek value.
WEEKDAY_NAME = map_labels(
    {
        1: "Domingo",
        2: "Lunes",
        3: "Martes",
        4: "Miércoles",
        5: "Jueves",
        6: "Viernes",
        7: "Sábado",
    },
    None,
)

_MIN_TIMESTAMP = literal(datetime.min)


def resolve_run_timestamp(run_ts: datetime | None = None) -> datetime:
    """Return the audit timestamp for a run: ``run_ts`` if given, otherwise the current UTC time."""
    return run_ts or datetime.now(timezone.utc).replace(tzinfo=None)


def to_whole_seconds(ts: str) -> str:
    """Convert ``ts`` to whole seconds since ``datetime.min``, so the result is never negative."""
    return f"CAST({ts} - {_MIN_TIMESTAMP} AS BIGINT)"


def delay_minutes(planned: str, actual: str) -> str:
    """Return the minutes from ``planned`` to ``actual``, both truncated to seconds; negative if early."""
    return f"(({to_whole_seconds(actual)} - {to_whole_seconds(planned)}) / 60)"


def interval_to_minutes(duration: str) -> str:
    """Convert an interval to fractional minutes."""
    return f"(({duration}) DIV INTERVAL 1 MICROSECOND / 6e7)"


def start_of_day(day: str) -> str:
    """Return the midnight timestamp at the start of ``day``."""
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def start_of_hour(ts: str) -> str:
    """Truncate ``ts`` to the hour."""
    return f"({start_of_day(f'date({ts})')} + hour({ts}) * INTERVAL 1 HOUR)"


def start_of_week(ts: str) -> str:
    """Return the Monday of the week containing a date or timestamp."""
    return f"trunc(date({ts}), 'week')"


def start_of_month(ts: str) -> str:
    """Return the first day of the month containing ``ts``."""
    return f"trunc(date({ts}), 'month')"


def month_ordinal(ts: str) -> str:
    """Return an index that increases by one with each calendar month."""
    return f"(year({ts}) * 12 + month({ts}))"


def month_label(ts: str) -> str:
    """Format ``ts`` as a month label, e.g. ``2024-03``."""
    return f"date_format(date({ts}), 'yyyy-MM')"


def quarter_label(ts: str) -> str:
    """Format ``ts`` as a quarter label, e.g. ``2024-Q1``."""
    return f"concat(year({ts}), '-Q', quarter({ts}))"


def minute_label(ts: str) -> str:
    """Format ``ts`` as a minute label, e.g. ``202403311745``."""
    date_key = f"year({ts}) * 10000L + month({ts}) * 100 + day({ts})"
    return (
        f"lpad(string(({date_key}) * 10000 + hour({ts}) * 100 + minute({ts})), 12, '0')"
    )


def in_last_days(day: str, lookback_days: int, as_of: date) -> str:
    """Check whether ``day`` is on or after ``as_of`` minus ``lookback_days``. Dates after ``as_of`` also match."""
    return f"{day} >= {literal(as_of - timedelta(days=lookback_days))}"
