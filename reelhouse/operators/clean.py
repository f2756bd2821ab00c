"""Cleaning operators for raw catalogue rows and staged movies.

Order matters and follows the feed's loader: deduplicate on the raw id text,
then turn missing-value tokens into NULL, then coerce types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import (
    NULL_TOKENS,
    strip,
    null_if_token,
    parse_bigint,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_double,
)
from reelhouse.schema import CATALOG_COLUMNS, MONEY, PROFIT, STAGING_COLUMNS


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn whole-value missing tokens into NULL in the given text columns.

    By default every catalogue column present is normalized; other columns
    pass through.  Values are compared exactly, without trimming, so ``' '``
    and ``'none'`` survive.  Applying it twice equals applying it once.
    """
    targets = set(columns if columns is not None else CATALOG_COLUMNS)
    return df.select(
        *[null_if_token(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key group by ``order``; NULL keys form one group.

    Implemented as ``min_by`` over a struct of the whole row, so each map task
    first reduces its rows to one per key before the shuffle.  A key holding a
    large share of all rows therefore never lands in one task as raw rows, and
    the result does not depend on how the input is split or stored.
    ``order`` must identify a row within a key group.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


_NUMERIC_PARSERS = {
    "id": parse_bigint,
    "vote_count": parse_bigint,
    "runtime": parse_bigint,
    "vote_average": parse_double,
    "popularity": parse_double,
    "revenue": lambda c, stripped: parse_decimal(c, MONEY.precision, MONEY.scale, stripped=stripped),
    "budget": lambda c, stripped: parse_decimal(c, MONEY.precision, MONEY.scale, stripped=stripped),
}


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Parse id, vote_count, runtime (bigint), vote_average, popularity (double),
    revenue and budget (decimal(20,2)); unparseable text becomes NULL."""
    return _apply(df, _NUMERIC_PARSERS)


def coerce_date(df: DataFrame, column: str = "release_date") -> DataFrame:
    """Parse ``yyyy-MM-dd`` text into a date; anything else becomes NULL."""
    return _apply(df, {column: lambda c, stripped: parse_date(c, stripped=stripped)})


def coerce_boolean(df: DataFrame, column: str = "adult") -> DataFrame:
    """Make a flag column a nullable boolean; unknown text becomes NULL."""
    return _apply(df, {column: parse_boolean})


def coerce_catalog(df: DataFrame) -> DataFrame:
    """All silver coercions, with each column stripped once."""
    parsers = dict(_NUMERIC_PARSERS)
    parsers["release_date"] = lambda c, stripped: parse_date(c, stripped=stripped)
    parsers["adult"] = parse_boolean
    return _apply(df, parsers)


def _apply(df: DataFrame, parsers: dict) -> DataFrame:
    """Strip each target column once in its own projection, then parse it.

    Spark keeps the two projections apart because the stripped value is used
    several times by each parser, so the regular expression runs once per
    value.
    """
    targets = [c for c in df.columns if c in parsers]
    tmp = {c: f"__stripped_{c}" for c in targets}
    stripped = df.select(*df.columns, *[strip(F.col(c)).alias(tmp[c]) for c in targets])
    return stripped.select(
        *[parsers[c](F.col(tmp[c]), stripped=True).alias(c) if c in parsers else F.col(c) for c in df.columns]
    )


def profit_expr(revenue: Column | str = "revenue", budget: Column | str = "budget") -> Column:
    """revenue - budget as decimal(21,2); NULL when either side is NULL."""
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    b = F.col(budget) if isinstance(budget, str) else budget
    return (r.cast(MONEY) - b.cast(MONEY)).cast(PROFIT)


def derive_profit(df: DataFrame) -> DataFrame:
    """Add ``profit`` = revenue - budget to typed rows."""
    return df.withColumn("profit", profit_expr())


def project_staging(silver: DataFrame) -> DataFrame:
    """Shape silver rows into the staging movie layout, id renamed movie_id."""
    return derive_profit(silver).withColumnRenamed("id", "movie_id").select(*STAGING_COLUMNS)


# Loader defaults for missing movie attributes.
DEFAULT_TITLE = "Unknown Title"
ZERO_FILLED = ["revenue", "budget", "profit", "vote_average", "vote_count", "popularity"]


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL title becomes 'Unknown Title'; six NULL measures become 0.

    Profit is taken as it stands, so revenue with a NULL budget keeps profit 0.
    """
    fills = {"title": F.lit(DEFAULT_TITLE)}
    for c in ZERO_FILLED:
        fills[c] = F.lit(0).cast(df.schema[c].dataType)
    return df.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in df.columns])


def drop_null_keys(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """Rows whose key is not NULL, unchanged."""
    return df.where(F.col(key).isNotNull())


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Reference SQL (DuckDB, tables as views): null tokens of every catalogue column.
NORMALIZE_NULLS_SQL = "SELECT batch_id, line_no, " + ", ".join(
    f"CASE WHEN {c} IN ({_sql_list(NULL_TOKENS)}) THEN NULL ELSE {c} END AS {c}" for c in CATALOG_COLUMNS
) + " FROM catalog_rows"

# Reference SQL: first raw row of each raw id text (NULL ids form one group) in file order.
FIRST_ROW_PER_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS rn FROM catalog_rows
) WHERE rn = 1
"""

# Reference SQL: the adult flag as a nullable boolean after null tokens.
ADULT_FLAG_SQL = f"""
WITH n AS (
  SELECT batch_id, line_no,
         lower(regexp_replace(CASE WHEN adult IN ({_sql_list(NULL_TOKENS)}) THEN NULL ELSE adult END,
                              '^\\s+|\\s+$', '', 'g')) AS a
  FROM catalog_rows
)
SELECT batch_id, line_no,
       CASE WHEN a IN ('true', '1') THEN true WHEN a IN ('false', '0') THEN false END AS adult
FROM n
"""
