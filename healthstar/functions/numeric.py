"""Numeric column expressions: score coercion, clamping and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: sign, digits with optional point and fraction (or point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE = " \t\n\u000b\f\r"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def coerce_int(c: Column | str, default: int | None = 0) -> Column:
    """Text to int: a decimal number truncates toward zero; anything else gives ``default``.

    Numbers outside the int range also give ``default``. The pattern check runs before any
    cast, so Spark's lenient number parsing (e.g. a trailing ``d``) never applies.
    """
    t = strip_whitespace(c)
    as_double = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    in_range = (as_double > F.lit(_INT_MIN - 1.0)) & (as_double < F.lit(_INT_MAX + 1.0))
    value = F.when(in_range, as_double.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def clamp_min(c: Column | str, floor: int = 0) -> Column:
    """Raise values below ``floor`` to it; nulls stay null (``greatest`` would fill them)."""
    c = _col(c)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def round_half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero, as a double.

    Works on integer sums and counts, so no floating point error can move a value across a
    rounding boundary: with k = 10^places, the result is sign(s) * floor((2k|s| + n) / 2n) / k.
    Null when the denominator is null or 0.
    """
    k = 10**places
    s = numerator.cast("long")
    n = denominator.cast("long")
    x = F.lit(2 * k) * F.abs(s) + n
    y = F.lit(2) * n
    q = (x - F.pmod(x, y)) / y
    return F.when(n > 0, F.signum(s) * q / F.lit(float(k)))
