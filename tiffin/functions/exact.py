"""Exact quotients, rounded half away from zero.

Averages and rates are reported to a fixed number of decimal places, rounded
from the exact quotient.  Floating-point division does not give that (for
example 23/160*100 to 2 places is 14.38, but doubles give 14.37), so the
quotient is formed with integer division on decimal(38,0) values:

    units = (2 * |a| * 10^k + |b|) div (2 * |b|),   sign from a and b

and returned as ``units / 10^k`` in a double, the double nearest the exact
decimal.  A zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.columns import as_column

_WIDE = "decimal(38,0)"


def quotient_units(num, den, places: int = 4) -> Column:
    """``num / den`` in units of ``10^-places``, rounded half away from zero, as bigint."""
    n = as_column(num).cast(_WIDE)
    d = as_column(den).cast(_WIDE)
    scale = 10**places
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d),
        F.nullif(F.abs(d) * F.lit(2).cast(_WIDE), F.lit(0).cast(_WIDE)),
    )
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def ratio(num, den, places: int = 4) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double."""
    return quotient_units(num, den, places).cast("double") / F.lit(float(10**places))


def mean(col, places: int = 4) -> Column:
    """Aggregate: the mean of the non-null values of ``col``, exactly rounded.

    Null when the group has no non-null value.
    """
    c = as_column(col)
    return ratio(F.sum(c), F.count(c), places)


def percent(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero to ``places`` decimals."""
    return ratio(as_column(num).cast(_WIDE) * 100, den, places)


def _fraction(limit) -> tuple[int, int]:
    from decimal import Decimal

    return Decimal(str(limit)).as_integer_ratio()


def at_most(num, den, limit) -> Column:
    """Exact test ``num / den <= limit`` without rounding; false when ``den`` is 0.

    The limit is taken as an exact fraction p/q and the test made in integers,
    ``num * q <= p * den``, so no decimal coercion can round either side.
    """
    p, q = _fraction(limit)
    n = as_column(num).cast(_WIDE) * F.lit(q).cast(_WIDE)
    return (as_column(den) > 0) & (n <= as_column(den).cast(_WIDE) * F.lit(p).cast(_WIDE))


def at_least(num, den, limit) -> Column:
    """Exact test ``num / den >= limit`` without rounding; false when ``den`` is 0."""
    p, q = _fraction(limit)
    n = as_column(num).cast(_WIDE) * F.lit(q).cast(_WIDE)
    return (as_column(den) > 0) & (n >= as_column(den).cast(_WIDE) * F.lit(p).cast(_WIDE))
