"""Money expressions: fee text as numbers, defaults, and cent rounding.

All of these are built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding happens in two steps: the double is first rounded to 8 decimals
# (so binary noise just below a half cent, as in 2.675 = 2.67499999..., does
# not decide the result), then to cents, halves away from zero.
EXACT_DECIMAL = "decimal(28,8)"
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
CENTS_IN_RULE = "decimal(10,2)"
CENTS_IN_FACT = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: Column | str) -> Column:
    """Read a fee field as a double.

    Text is parsed as a decimal number with surrounding white space ignored;
    text that is not a number fails the query instead of silently becoming
    NULL, whether or not the session runs in ANSI mode. Numeric input is
    widened; NULL stays NULL.
    """
    value = _col(c)
    text = value.cast("string")
    # a cast alone would take Java's spellings too, such as 12d or NaN
    good = value.isNull() | text.rlike(DECIMAL_NUMBER)
    return F.when(good, value.cast("double")).otherwise(F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    """``num(c)``, 0.0 when missing."""
    return F.coalesce(num(c), F.lit(0.0))


def one_if_null(c: Column | str) -> Column:
    """``num(c)``, 1.0 when missing (the neutral VAT multiplier)."""
    return F.coalesce(num(c), F.lit(1.0))


def exact(c: Column | str) -> Column:
    """The value rounded to 8 decimals as an exact decimal."""
    return _col(c).cast(EXACT_DECIMAL)


def to_cents(c: Column | str, precision: int = 10) -> Column:
    """Cents as ``decimal(precision, 2)``: 8 decimals first, then 2, halves away from zero."""
    return F.round(exact(c), 2).cast(f"decimal({precision},2)")


def to_money(c: Column | str) -> Column:
    """Reported money column of the fact: cents as ``decimal(18,2)``."""
    return to_cents(c, precision=18)
