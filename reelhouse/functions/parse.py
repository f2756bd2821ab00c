"""Strict parsers from raw text to typed values; anything else becomes NULL.

Spark's casts are more lenient than the feed's rules (``'1d'`` and ``'NaN'``
are doubles, ``'2020'`` is a date, ``'yes'`` is a boolean), so every parser
first checks the text against the grammar it accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.functions.text import strip

# An optionally signed decimal number with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An exponent of more than four digits.  Such numbers are zero or too large for any
# decimal, and casting their text to one takes very long or fails.
FAR_EXPONENT_PATTERN = r"[eE][+-]?0*[1-9][0-9]{4,}$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_number_text(c: Column) -> Column:
    """True when the stripped text is a decimal number by the feed's grammar."""
    return strip(c).rlike(NUMBER_PATTERN)


def is_integer_text(c: Column) -> Column:
    """True when the stripped text is an optional sign followed by digits."""
    return strip(c).rlike(INTEGER_PATTERN)


def parse_double(c: Column, stripped: bool = False) -> Column:
    """Number text to double; NULL for anything outside the grammar.

    ``stripped`` says the text has already had its edge white space removed.
    """
    s = c if stripped else strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_decimal(c: Column, precision: int = 20, scale: int = 2, stripped: bool = False) -> Column:
    """Number text to ``decimal(precision, scale)``, rounded half away from zero.

    Values whose integer part does not fit the precision become NULL.
    """
    s = c if stripped else strip(c)
    kind = DecimalType(precision, scale)
    far = s.rlike(FAR_EXPONENT_PATTERN)
    return F.when(s.rlike(NUMBER_PATTERN), F.when(far, s.try_cast("double").try_cast(kind)).otherwise(s.try_cast(kind)))


def parse_bigint(c: Column, stripped: bool = False) -> Column:
    """Number text to bigint; NULL when it has a non-zero fraction or is out of range.

    ``'12.0'`` and ``'1e3'`` are whole numbers and parse; ``'12.5'`` does not.
    Digits with or without a point are judged as text, at any length; only
    other number forms go through the decimal and double checks.
    """
    s = c if stripped else strip(c)
    exact = s.try_cast(DecimalType(38, 18))
    approx = s.try_cast("double")
    whole = (exact == F.floor(exact)) & (approx == F.floor(approx))
    plain = r"^([+-]?[0-9]+)\.([0-9]*)$"
    no_fraction = ~F.regexp_extract(s, plain, 2).rlike("[1-9]")
    zero = ~s.rlike("^[+-]?[0.]*[1-9]")
    return (
        F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
        .when(s.rlike(plain), F.when(no_fraction, F.regexp_extract(s, plain, 1).try_cast("bigint")))
        .when(s.rlike(FAR_EXPONENT_PATTERN), F.when(s.rlike(NUMBER_PATTERN) & zero, F.lit(0).cast("bigint")))
        .when(s.rlike(NUMBER_PATTERN), F.when(whole & ((exact != 0) | zero), exact.try_cast("bigint")))
    )


def parse_date(c: Column, pattern: str = "yyyy-MM-dd", stripped: bool = False) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date to a date; else NULL."""
    s = c if stripped else strip(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, pattern))


def parse_boolean(c: Column, stripped: bool = False) -> Column:
    """'true'/'1' to true and 'false'/'0' to false, ignoring case and edge spaces."""
    s = F.lower(c if stripped else strip(c))
    return F.when(s.isin("true", "1"), F.lit(True)).when(s.isin("false", "0"), F.lit(False))
