"""Column expressions shared by the operators: stripping, null tokens,
strict parsers for numbers, dates and flags, rounding, and list parsing.

All are built from Spark's own functions so they stay inside whole-stage
code generation (list parsing uses higher-order functions over variants)."""

from reelhouse.functions.lists import parse_name_list
from reelhouse.functions.parse import (
    parse_bigint,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_double,
    is_integer_text,
    is_number_text,
)
from reelhouse.functions.rounding import round_half_up
from reelhouse.functions.text import NULL_TOKENS, null_if_token, strip

__all__ = [
    "NULL_TOKENS",
    "is_integer_text",
    "is_number_text",
    "null_if_token",
    "parse_bigint",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_name_list",
    "round_half_up",
    "strip",
]
