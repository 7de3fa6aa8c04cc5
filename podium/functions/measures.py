"""Column expressions that turn measurement text into numbers.

All of them stay inside Spark's JVM expressions (regex, trim, try_cast), so a
projection built from them is part of whole-stage code generation and never
fails on bad input: text that does not match gives NULL instead of raising the
ANSI cast error that a plain ``cast`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain non-negative decimal text: digits, optionally a dot and digits. Java's
# ``$`` also accepts one final line terminator, which the stream rule allows.
DIGITS_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Signed decimal number with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Special floating point words accepted by the lenient cast.
SPECIAL_FLOAT_PATTERN = r"^(?i)([+-]?(inf|infinity)|nan)$"

# Leading or trailing white space: space, tab, line feed, vertical tab, form
# feed and carriage return.
_OUTER_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c).cast("string"), _OUTER_WHITESPACE, "")


def decimal_text_value(c: str | Column) -> Column:
    """Number of a decimal text (sign, fraction, exponent allowed), else NULL.

    'nan', ranges such as '170-175' and any other text give NULL.
    """
    text = strip_whitespace(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_double(c: str | Column) -> Column:
    """Decimal text as double, also reading NaN and infinity words; else NULL."""
    text = strip_whitespace(c)
    return F.when(
        text.rlike(DECIMAL_PATTERN) | text.rlike(SPECIAL_FLOAT_PATTERN),
        text.try_cast("double"),
    )


def digits_text(c: str | Column) -> Column:
    """The value's text trimmed of spaces (U+0020 only)."""
    return F.trim(_col(c).cast("string"))


def is_digits_text(c: str | Column) -> Column:
    """True when the space-trimmed text is digits with an optional fraction."""
    return F.coalesce(digits_text(c).rlike(DIGITS_PATTERN), F.lit(False))


def digits_text_value(c: str | Column) -> Column:
    """Number of a plain digit text, else NULL (no sign, exponent or words)."""
    text = digits_text(c)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("double"))


def in_range(c: str | Column, low: float, high: float) -> Column:
    """Inclusive range test; NULL and NaN are outside every range."""
    col = _col(c)
    return F.coalesce(col.between(F.lit(low), F.lit(high)) & ~F.isnan(col), F.lit(False))

