"""Multi-valued list columns: parse into member arrays and explode to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import parse_name_lists
from reelhouse.schema import LIST_COLUMNS


def normalize_multivalue(df: DataFrame, columns: Sequence[str] = LIST_COLUMNS) -> DataFrame:
    """Replace each list column with its array of member names."""
    return parse_name_lists(df, columns)


def explode_multivalue(
    parsed: DataFrame,
    carry: Sequence[str],
    columns: Sequence[str] = LIST_COLUMNS,
) -> DataFrame:
    """One row per member: ``carry`` columns, field name, 1-based position, member.

    All list columns are exploded in one pass over the rows; an empty array
    emits nothing and repeated members each get a row.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("members")) for c in columns])
    per_field = parsed.select(*carry, F.explode(fields).alias("_f"))
    return per_field.select(
        *carry,
        F.col("_f.field").alias("field"),
        F.posexplode(F.col("_f.members")).alias("_pos", "member"),
    ).select(*carry, "field", (F.col("_pos") + 1).cast("int").alias("position"), "member")


def members(parsed: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """``carry`` columns and one ``member`` row per element of one list column."""
    return parsed.select(*carry, F.explode(F.col(column)).alias("member"))
