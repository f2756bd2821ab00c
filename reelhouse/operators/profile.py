"""Profiling of a typed table: NULL shares, numeric summaries, skewness,
categorical columns and their most frequent values, and top-k rows.

Wide per-column metrics are computed by unpivoting the table to
``(column_name, value)`` pairs and aggregating once per metric family, so
the number of jobs does not grow with the number of columns.  Functions with a
parameter ``by`` profile each group of rows on its own, all groups at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ranking import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)

# Limits of a categorical column: distinct values per row and mean length.
MAX_DISTINCT_RATIO = 0.05
MAX_MEAN_LENGTH = 50.0


def _long(df: DataFrame, columns: Sequence[str], as_type: str, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value) rows, values cast to ``as_type``; ``by`` columns stay."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(as_type).alias("value")) for c in columns])
    return df.select(*by, F.inline(pairs))


def null_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """NULL count, share (2 places, half to even) and rank of every column."""
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
    long = counts.select(*by, "_rows", F.inline(pairs))
    out = long.select(
        *by,
        "column_name",
        "null_count",
        F.when(F.col("_rows") > 0, F.bround(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2)).alias(
            "null_percent"
        ),
    )
    # One row per column: a tiny window.
    order = Window.partitionBy(*by).orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return out.withColumn("rank", F.row_number().over(order).cast("int"))


def numeric_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    long = _long(df, columns, "double", by).select(F.struct(*by, "column_name").alias("_of"), "value")
    moments = long.groupBy("_of").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "_of", "value", QUARTILES)
    j = q.join(moments, "_of", "left")
    return j.select(
        "_of.*",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q_0").alias("q25"),
        F.col("q_1").alias("q50"),
        F.col("q_2").alias("q75"),
        "max",
    )


def median_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median of each column (mean of the middle two for an even count)."""
    q = exact_quantiles(_long(df, columns, "double"), "column_name", "value", (0.5,))
    return q.select("column_name", F.col("q_0").alias("median"))


def skew_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Bias-corrected sample skewness; NULL below 3 values, 0 for a constant column."""
    long = _long(df, columns, "double", by)
    stats = long.groupBy(*by, "column_name").agg(
        F.count("value").alias("n"),
        F.skewness("value").alias("g1"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    n = F.col("n").cast("double")
    corrected = F.sqrt(n * (n - 1)) / (n - 2) * F.col("g1")
    return stats.select(
        *by,
        "column_name",
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("lo") == F.col("hi"), F.lit(0.0))
        .otherwise(corrected)
        .alias("skew"),
    )


def categorical_columns(
    df: DataFrame,
    candidates: Sequence[str],
    max_ratio: float = MAX_DISTINCT_RATIO,
    max_mean_length: float = MAX_MEAN_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Candidate text columns with few distinct values and short values.

    distinct_ratio divides distinct non-NULL values by all rows, NULLs
    included; mean_length is the mean character count of non-NULL values.
    Distinct values are counted by a grouped aggregation over the unpivoted
    pairs, which pre-aggregates before the shuffle.
    """
    per_value = _long(df, candidates, "string", by).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.when(F.col("value").isNotNull(), F.col("_n"))
    stats = per_value.groupBy(*by, "column_name").agg(
        F.count("value").alias("distinct_count"),
        F.sum("_n").alias("_rows"),
        (F.sum(F.col("_n") * F.length("value")) / F.sum(filled)).alias("mean_length"),
    )
    ratio = (F.col("distinct_count") / F.col("_rows")).alias("distinct_ratio")
    out = stats.select(*by, "column_name", "distinct_count", ratio, "mean_length")
    return out.where(
        (F.col("distinct_count") > 0) & (F.col("distinct_ratio") <= max_ratio) & (F.col("mean_length") <= max_mean_length)
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column; ties by value (binary order).

    The per-column limit is planned as a group limit, so each task keeps at
    most ``k`` values per column before the final shuffle.
    """
    if not columns:
        none = df.sparkSession.createDataFrame([], "column_name string, rank int, value string, count bigint")
        return df.select(*by).limit(0).crossJoin(none) if by else none
    long = _long(df, columns, "string", by).where(F.col("value").isNotNull())
    counts = long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*by, "column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, "column_name", "rank", "value", "count")


def top_rows(df: DataFrame, order: Sequence[Column], columns: Sequence[str], k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``."""
    if by:
        ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
        return ranked.where(F.col("rank") <= k).select(*by, "rank", *columns)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *columns)


def frequency_rank(df: DataFrame, column: str, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column``; ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(column).asc()]
    return top_rows(counts, order, [column, "count"], k, by)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per column (rank error about 1/accuracy)."""
    long = _long(df, columns, "double")
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(probs), accuracy).alias("_q"),
    )
    return agg.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)],
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct non-NULL values per column."""
    long = _long(df, columns, "string")
    rows = df.count()
    agg = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return agg.select("column_name", F.lit(rows).cast("bigint").alias("rows"), F.col("approx_distinct").cast("bigint"))
