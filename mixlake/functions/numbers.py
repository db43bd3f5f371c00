"""Ratios, means and rounding that match exact arithmetic while using doubles for speed."""

from __future__ import annotations

# A few dozen ULPs: larger than a division's rounding error, smaller than the gap between distinct quotients.
_ROUNDING_CORRECTION = 1 + 1e-14
_ROUNDING_CORRECTION_LIMIT = 1e13


def round_half_up(value: str, places: int) -> str:
    """Round ``value`` to ``places`` decimals as a double, with ties rounded away from zero.

    A quotient that is an exact tie, such as 201 / 200, may fall just below the midpoint in floating point.
    Scaling by slightly more than the power of ten corrects this without affecting any other quotient
    whose numerator has fewer than 14 digits. Larger values are rounded without the correction.
    """
    scale = 10**places
    factor = f"if(abs(double({value})) < {_ROUNDING_CORRECTION_LIMIT / scale!r}D, {scale * _ROUNDING_CORRECTION!r}D, {scale}D)"
    return f"(rint(double({value}) * {factor}) / {scale} + 0D)"


def remove_float_noise(value: str, places: int) -> str:
    """Remove floating-point summation error by rounding to six decimals beyond the reported ``places``.

    The error depends on row order and must not affect threshold comparisons or rounding ties.
    """
    return round_half_up(value, places + 6)


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str, places: int | None = None) -> str:
    """Return the ratio as a percentage, rounded if ``places`` is given; null if the denominator is 0."""
    percentage = safe_divide(f"100 * double({numerator})", denominator)
    return percentage if places is None else round_half_up(percentage, places)


def zero_unless_positive(guard: str, value: str) -> str:
    """Return ``value`` if ``guard`` is positive, otherwise 0."""
    return f"if({guard} > 0, {value}, 0)"


def growth_percent(current: str, previous: str) -> str:
    """Return the percentage change from ``previous``, rounded to two decimals; null unless ``previous`` is positive."""
    return (
        f"if({previous} > 0, {percent(f'{current} - {previous}', previous, 2)}, NULL)"
    )


def mean(value: str, places: int | None = None, per_unit: int = 100) -> str:
    """Aggregate: average values that are integer multiples of 1 / ``per_unit``, ignoring nulls.

    Values are scaled to integers, so the sum is exact and independent of row order. Spark's built-in
    decimal average is slower and is reduced to six decimals before the final rounding can be applied.
    """
    unrounded = f"(avg(rint(double({value}) * {per_unit})) / {per_unit})"
    return unrounded if places is None else round_half_up(unrounded, places)


def percent_matching(condition: str, places: int | None = None) -> str:
    """Aggregate: return the percentage of all rows that satisfy ``condition``."""
    return percent(f"count_if({condition})", "count(*)", places)


def total(quantity: str) -> str:
    """Aggregate: return the exact sum of a two-decimal quantity, or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({quantity}), 0) AS DECIMAL(20, 2))"
