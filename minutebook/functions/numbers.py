"""Numbers: quantities with a decimal comma, prices, minutes and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal with at most one dot and an optional exponent.
# Anything else ('inf', 'nan', '1.5d', '1_000', '1 234,5') is refused, even
# where Spark's own cast would accept it.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Outer white space removed before reading a number.
_SPACE = " \t\n\x0b\f\r"

# Exact arithmetic for report totals: each line's minutes (a double product,
# as stored) is summed as a decimal, so totals do not depend on summation
# order or partitioning, and are rounded once.
EXACT = "decimal(38,10)"
HUGE = 1e15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_decimal(c) -> Column:
    """Text -> DOUBLE for a plain decimal (no comma rule), else NULL."""
    t = F.btrim(_col(c), F.lit(_SPACE))
    return F.when(t.rlike(_DECIMAL), _finite(t.try_cast("double")))


def parse_decimal_comma(c) -> Column:
    """Quantity text -> DOUBLE: every comma becomes a dot, then read as a decimal.

    '1,5' -> 1.5, ' 2,25 ' -> 2.25, ',5' -> 0.5, '1,234' -> 1.234, '1e3' -> 1000;
    '1,234.5', '1 234,5', 'abc', 'inf', 'nan', '1.5d', '1_000' -> NULL.
    """
    t = F.translate(F.btrim(_col(c), F.lit(_SPACE)), ",", ".")
    return F.when(t.rlike(_DECIMAL), _finite(t.try_cast("double")))


def line_minutes(quantity="quantity", minutes="minutes") -> Column:
    """Standard minutes of one ledger line: quantity x minutes (double, unrounded)."""
    return _col(quantity) * _col(minutes)


def is_huge(value: Column) -> Column:
    """Whether ``value`` is too large for exact sums (a mistyped quantity)."""
    return ~(F.abs(value) < HUGE)


def exact_sum(value: Column) -> Column:
    """The sum of ``value`` as a double: exact where every value fits a
    decimal; values beyond ``HUGE`` (a mistyped quantity) are added as doubles."""
    huge = is_huge(value)
    exact = F.sum(F.when(~huge, value.cast(EXACT))).cast("double")
    rest = F.sum(F.when(huge, value.cast("double")))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def round_half_away(c, scale: int = 3) -> Column:
    """Round to ``scale`` decimals, halves away from zero, returned as DOUBLE.

    The value is rounded as a decimal, so 0.3125 -> 0.313 and -0.3125 -> -0.313.
    """
    value = _col(c)
    return F.coalesce(F.round(value.try_cast(EXACT), scale).cast("double"), value.cast("double"))
