"""Integrity audit of the gold tables before they are published.

Plain Parquet has no constraints, so the checks a database would enforce
run as aggregations: NULL and repeated keys, repeated member names, and
bridge rows pointing at a missing movie or member.  Every check yields one
row, zero when clean, so the report has a fixed shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_SCHEMA = "table_name string, check_name string, violations bigint"


def _row(df: DataFrame, table: str, check: str, violations) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), violations.cast("bigint").alias("violations"))


def null_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    return _row(df.agg(F.count_if(F.col(key).isNull()).alias("_v")), table, "null_key", F.col("_v"))


def repeated(df: DataFrame, table: str, column: str, check: str, existing: DataFrame | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs more than once, in these rows or also in ``existing`` ones."""
    per = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    repeats = F.col("_n") > 1
    if existing is not None:
        # Of the existing rows, only values that were added again get past the first join.
        again = existing.select(column).join(per.select(column), column, "left_semi").distinct()
        per = per.join(again.withColumn("_again", F.lit(True)), column, "left")
        repeats = repeats | F.col("_again")
    total = per.agg(F.coalesce(F.sum(F.when(repeats, F.col("_n"))), F.lit(0)).alias("_v"))
    return _row(total, table, check, F.col("_v"))


def orphans(bridge: DataFrame, table: str, column: str, target: DataFrame, target_key: str, check: str) -> DataFrame:
    """Bridge rows whose ``column`` has no match in ``target``."""
    keys = target.select(F.col(target_key).alias(column))
    missing = bridge.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return _row(missing.agg(F.count(F.lit(1)).alias("_v")), table, check, F.col("_v"))


def integrity_audit(
    dims: dict[str, tuple[DataFrame, str, str]],
    movies: DataFrame,
    bridges: dict[str, tuple[DataFrame, str, str]],
    existing: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per (table, check).

    ``dims`` maps a dimension name to (table, key column, name column);
    ``bridges`` maps a bridge name to (table, member key column, dimension
    name).  The movie table is reported as ``dim_movies``.

    With ``existing``, the published tables by name, dimensions and bridges hold
    only rows that a load adds.  These are checked against the published ones,
    of which no more than a key or name column is read.
    """
    existing = existing or {}

    def targets(bridge: DataFrame, column: str, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Rows that a bridge may point at; beside published tables, only the keys that its new rows do point at."""
        if not existing:
            return rows
        keys = rows.select(key)
        if name in existing and name != "dim_movies":  # the movie table is written whole
            keys = keys.unionByName(existing[name].select(key))
        return keys.join(bridge.select(F.col(column).alias(key)).distinct(), key, "left_semi")

    parts = [null_keys(movies, "dim_movies", "movie_id"), repeated(movies, "dim_movies", "movie_id", "duplicate_key")]
    for name, (df, key, label) in dims.items():
        old = existing.get(name)
        parts += [null_keys(df, name, key), repeated(df, name, key, "duplicate_key", old), repeated(df, name, label, "duplicate_name", old)]
    for name, (df, member_key, dim_name) in bridges.items():
        dim_df, dim_key, _ = dims[dim_name]
        parts += [
            orphans(df, name, "movie_id", targets(df, "movie_id", "dim_movies", movies, "movie_id"), "movie_id", "orphan_movie"),
            orphans(df, name, member_key, targets(df, member_key, dim_name, dim_df, dim_key), dim_key, "orphan_member"),
        ]
    return reduce(DataFrame.unionByName, parts)


def assert_clean(report: DataFrame) -> None:
    """Raise when any check found violations (the report is a few dozen rows)."""
    bad = [r for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        details = ", ".join(f"{r['table_name']}.{r['check_name']}={r['violations']}" for r in bad)
        raise ValueError(f"gold integrity audit failed: {details}")
