"""Parsing of the feed's mixed-format list cells into arrays of member names.

A cell may hold a JSON array of names or of ``{"name": ...}`` objects, a
single such object, the same with single quotes, or a plain comma list.  The
rules, first match wins:

1. NULL or blank text gives an empty array.
2. If the stripped text is exactly one JSON value - as it is, or after
   replacing every ``'`` with ``"`` - then an empty array gives ``[]``; a
   non-empty array gives its stripped non-blank strings and the stripped
   non-blank string ``name`` of its objects, in order, if there are any; an
   object with a string ``name`` gives that name stripped, or ``[]`` if blank.
3. Otherwise the original text is split on commas, parts are stripped and
   blank parts dropped.

Order, repeats and letter case are kept.  Everything runs as Spark
expressions over the variant type; no Python runs per row.  JSON work is only
done for cells whose stripped text starts with ``[`` or ``{``, since no other
text can be a JSON array or object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import strip

_EMPTY = "array<string>"


def _exactly_one_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value and nothing after it.

    The length check is lenient about quoting, so callers also require a
    strict ``try_parse_json`` to succeed.  Spark's JSON readers stop after the first value and ignore what follows,
    so the text is wrapped twice: ``[text]`` must hold one element and
    ``[text,null]`` two.  A bracket inside the text that closed the wrapper
    early would leave the second wrapper with one element, so trailing text
    is always caught.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",null]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def _json_value(s: Column) -> Column:
    """Variant of the stripped text, or of it with ' replaced by ", if either is one JSON value."""
    jsonish = s.startswith("[") | s.startswith("{")
    swapped = F.translate(s, "'", '"')
    as_is = F.when(jsonish & _exactly_one_value(s), F.try_parse_json(s))
    quoted = F.when(jsonish & s.contains("'") & _exactly_one_value(swapped), F.try_parse_json(swapped))
    return F.coalesce(as_is, quoted)


def _string_name(v: Column) -> Column:
    """The stripped ``name`` of a JSON object variant when it is a string."""
    name = F.try_variant_get(v, "$.name", "variant")
    return F.when(F.schema_of_variant(name) == "STRING", strip(F.variant_get(name, "$", "string")))


def _array_names(arr: Column) -> Column:
    def member(e: Column) -> Column:
        kind = F.schema_of_variant(e)
        return (
            F.when(kind == "STRING", strip(F.variant_get(e, "$", "string")))
            .when(kind.startswith("OBJECT"), _string_name(e))
        )

    return F.filter(F.transform(arr, member), lambda x: x.isNotNull() & (x != ""))


def _comma_split(c: Column) -> Column:
    return F.filter(F.transform(F.split(c, ",", -1), strip), lambda x: x != "")


def _decide(c: Column, s: Column, arr: Column, names: Column, obj_name: Column) -> Column:
    empty = F.array().cast(_EMPTY)
    return (
        F.when(c.isNull() | (s == ""), empty)
        .when(arr.isNotNull() & (F.size(arr) == 0), empty)
        .when(arr.isNotNull() & (F.size(names) > 0), names)
        .when(obj_name.isNotNull(), F.when(obj_name == "", empty).otherwise(F.array(obj_name)))
        .otherwise(_comma_split(c))
    )


def parse_name_list(c: Column) -> Column:
    """Array of member names of one list cell, as a single expression.

    For whole tables prefer ``parse_name_lists``, which computes the shared
    intermediate values once per row instead of once per use.
    """
    s = strip(c)
    value = _json_value(s)
    arr = F.try_variant_get(value, "$", "array<variant>")
    obj_name = F.when(F.schema_of_variant(value).startswith("OBJECT"), _string_name(value))
    return _decide(c, s, arr, _array_names(arr), obj_name)


def parse_name_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each list column of ``df`` with its array of member names.

    The work is split into projections (strip, JSON parse, member
    extraction, decision) so each intermediate value is computed once per
    row; Spark keeps such projections apart when merging them would repeat
    an expensive expression.
    """
    # An object may repeat a key; its last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = list(columns)
    keep = [c for c in df.columns if c not in cols]
    tmp = {c: {k: f"__{c}_{k}" for k in ("s", "v", "a", "n", "o")} for c in cols}

    def carry(*names: str) -> list[str]:
        return [*keep, *cols, *[tmp[c][n] for c in cols for n in names]]

    def col(c: str, k: str) -> Column:
        return F.col(tmp[c][k])

    step = df.select(*keep, *cols, *[strip(F.col(c)).alias(tmp[c]["s"]) for c in cols])
    step = step.select(*carry("s"), *[_json_value(col(c, "s")).alias(tmp[c]["v"]) for c in cols])
    step = step.select(
        *carry("s"),
        *[
            F.when(col(c, "s").startswith("["), F.try_variant_get(col(c, "v"), "$", "array<variant>")).alias(
                tmp[c]["a"]
            )
            for c in cols
        ],
        *[F.when(col(c, "s").startswith("{"), _string_name(col(c, "v"))).alias(tmp[c]["o"]) for c in cols],
    )
    step = step.select(
        *carry("s", "a", "o"),
        *[F.when(F.size(col(c, "a")) > 0, _array_names(col(c, "a"))).alias(tmp[c]["n"]) for c in cols],
    )
    decided = {
        c: _decide(F.col(c), col(c, "s"), col(c, "a"), col(c, "n"), col(c, "o")).alias(c) for c in cols
    }
    return step.select(*[decided[c] if c in decided else F.col(c) for c in df.columns])
