"""Numeric parsing and ratio expressions.

Division always goes through ``try_divide`` so that a zero divisor gives null
instead of an error under ANSI mode, and NaN never survives ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import strip_spaces

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spelled-out infinities and NaN do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn a double NaN into null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: str | Column) -> Column:
    """Parse text as a double; unparseable or missing text gives null."""
    s = strip_spaces(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_count(c: str | Column) -> Column:
    """Parse text as a number truncated toward zero; missing or unparseable gives 0."""
    return F.coalesce(to_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def to_integer(c: str | Column) -> Column:
    """Parse text holding an optional sign and digits, surrounding white space allowed.

    Anything else (fractions, exponents, letters, blanks) gives null. This is
    Spark's own string-to-long cast, so it stays inside generated code; blank
    text skips the cast, because a failed cast costs tens of times a
    successful one.
    """
    c = _col(c)
    return F.when(F.trim(c.cast("string")) != "", c.try_cast("bigint"))


def share(part: str | Column, whole: str | Column) -> Column:
    """``part / whole``; null when either is null or ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def rate_per(count: str | Column, exposure: str | Column, per: float = 100000.0) -> Column:
    """Population-adjusted rate: divide first, then scale; null for a null or zero exposure."""
    exposure = _col(exposure).cast("double")
    return F.when(exposure != 0, F.try_divide(_col(count).cast("double"), exposure) * F.lit(per))


def ratio_index(a: str | Column, b: str | Column) -> Column:
    """``a / b`` when ``b > 0`` and ``a`` is present, else null."""
    a, b = _col(a), _col(b)
    return F.when((b > 0) & a.isNotNull(), a / b)


def two_way_share(a: str | Column, b: str | Column) -> Column:
    """``a / (a + b)``; null if either is null or the total is not positive."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.when(a.isNotNull() & b.isNotNull() & (a + b > 0), a / (a + b))


def log_target(c: str | Column) -> Column:
    """Natural log for positive values; null for zero, negative or null."""
    c = _col(c)
    return F.when(c > 0, F.log(c))


def round_report(c: str | Column, digits: int = 3) -> Column:
    """Round half to even, as report values are."""
    return F.bround(_col(c).cast("double"), digits)
