"""Numeric column builders: log transforms, report rounding and finiteness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_transform(c) -> Column:
    """ln(1 + x); null for x <= -1."""
    c = _col(c).cast("double")
    return F.when(c > -1, F.log1p(c))


def inverse_log(c) -> Column:
    """exp(x) - 1, not floored at 0."""
    return F.expm1(_col(c))


def is_finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_even(c, digits: int = 2) -> Column:
    """Round as NumPy does: scale in double, round half to even, scale back.

    1.015 * 100 is 101.49999999999999 in double, so 1.015 rounds to 1.01.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def format_fixed(c, digits: int = 2, missing: str = "N/A") -> Column:
    """Text with exactly ``digits`` decimals; null, NaN and infinite become ``missing``."""
    c = _col(c)
    return F.when(is_finite(c), F.format_string(f"%.{digits}f", round_half_even(c, digits))).otherwise(F.lit(missing))


def accuracy_band(c) -> Column:
    """Documented MAPE bands, half-open: below 10 Excellent, to 20 Good, to 50 Fair."""
    c = _col(c)
    finite = is_finite(c)
    return (
        F.when(finite & (c < 10), "Excellent")
        .when(finite & (c < 20), "Good")
        .when(finite & (c < 50), "Fair")
        .otherwise("Unrated")
    )
