"""Rounding half away from zero on the decimal value of a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_up(c: Column, places: int, working: DecimalType = DecimalType(38, 18)) -> Column:
    """Round to ``places`` decimals, half away from zero, and return a double.

    The value is taken as a decimal first, so a mean of 7.125 rounds to 7.13
    even when the double sum landed a hair below it, and 18 decimals keep every
    digit that decides, so nothing rounds twice.  Values too large for the
    working decimal fall back to Spark's double rounding.
    """
    as_decimal = F.round(c.try_cast(working), places).cast("double")
    return F.coalesce(as_decimal, F.round(c.cast("double"), places))
