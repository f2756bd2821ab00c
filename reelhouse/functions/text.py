"""Text helpers: Unicode-aware stripping and the reader's missing-value tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the feed's CSV reader, matched exactly and
# case-sensitively on the whole value (the empty string included).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unicode white space plus the ASCII separators \x1c-\x1f, which is the set a
# Python ``str.strip()`` removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip(c: Column) -> Column:
    """Remove white space (Unicode definition) at both ends of a string."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def null_if_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the whole value equals one of ``tokens``; otherwise unchanged."""
    return F.when(~c.isin(list(tokens)), c)
