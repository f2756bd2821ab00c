"""Dashboard and documented report queries over the star model.

Every query takes the ``fact_movies`` table and, where it needs one, the
language or status dimension.  Zero and NULL measures mean "unknown" for
revenue and rating and are filtered before aggregating.  Top-k queries break
ties by movie id so their output is deterministic; ranks are 1-based.
Dimension lookups broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import round_half_up
from reelhouse.schema import MONEY_TOTAL

# Languages need this many rated movies before their mean rating is shown.
MIN_RATED_MOVIES = 50
TOP_PROFIT = 10
TOP_LANGUAGES = 15
TOP_POPULAR = 10


def _with_language(fact: DataFrame, dim_language: DataFrame) -> DataFrame:
    lang = dim_language.select(F.col("id").alias("dim_language_id"), "language_code")
    return fact.join(lang, "dim_language_id", "inner")


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _mean_rating(c: Column) -> Column:
    """Mean rounded half away from zero on its decimal value to 2 places; with values of 1e18 or more, the mean of the doubles."""
    exact = c.try_cast("decimal(28,10)")
    return F.when(F.count(exact) == F.count(c), round_half_up(F.avg(exact), 2)).otherwise(round_half_up(F.avg(c), 2))


def total_movies(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("value"))


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("revenue") > 0).agg(F.sum("revenue").cast(MONEY_TOTAL).alias("value"))


def average_rating(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("vote_average") > 0).agg(_mean_rating(F.col("vote_average")).alias("value"))


def total_languages(dim_language: DataFrame) -> DataFrame:
    return dim_language.agg(F.count(F.lit(1)).alias("value"))


def dashboard_kpis(fact: DataFrame, dim_language: DataFrame) -> DataFrame:
    """The four dashboard tiles in one row, from one pass over the facts."""
    tiles = fact.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))).cast(MONEY_TOTAL).alias("total_revenue"),
        _mean_rating(F.when(F.col("vote_average") > 0, F.col("vote_average"))).alias("average_rating"),
    )
    languages = dim_language.agg(F.count(F.lit(1))).scalar()
    return tiles.select("*", languages.alias("total_languages"))


def top_profit(fact: DataFrame, n: int = TOP_PROFIT) -> DataFrame:
    known = fact.where(F.col("profit").isNotNull())
    return _ranked(known, [F.col("profit").desc(), F.col("movie_id").asc()], n).select("rank", "title", "profit")


def top_profit_unfiltered(fact: DataFrame, n: int = TOP_PROFIT) -> DataFrame:
    order = [F.col("profit").desc_nulls_first(), F.col("movie_id").asc()]
    return _ranked(fact, order, n).select("rank", "title", "profit")


def revenue_by_language(fact: DataFrame, dim_language: DataFrame, n: int = TOP_LANGUAGES) -> DataFrame:
    joined = _with_language(fact.where(F.col("revenue") > 0), dim_language)
    sums = joined.groupBy("language_code").agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"))
    return sums.orderBy(F.col("total_revenue").desc(), F.col("language_code").asc()).limit(n)


def revenue_by_language_all(fact: DataFrame, dim_language: DataFrame) -> DataFrame:
    joined = _with_language(fact, dim_language)
    sums = joined.groupBy("language_code").agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"))
    return sums.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("language_code").asc())


def rating_by_language(fact: DataFrame, dim_language: DataFrame, min_rated: int = MIN_RATED_MOVIES) -> DataFrame:
    joined = _with_language(fact.where(F.col("vote_average") > 0), dim_language)
    stats = joined.groupBy("language_code").agg(
        _mean_rating(F.col("vote_average")).alias("avg_rating"), F.count(F.lit(1)).alias("_n")
    )
    return stats.where(F.col("_n") >= min_rated).orderBy(F.col("avg_rating").desc(), "language_code").drop("_n")


def revenue_by_genre(fact: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Total positive revenue and mean rating per genre; a movie counts in full under each of its genres."""
    linked = bridge.join(fact.select("movie_id", "revenue", "vote_average"), "movie_id").join(dim_genre, "genre_id")
    return linked.groupBy("genre_name").agg(
        F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))).cast(MONEY_TOTAL).alias("total_revenue"),
        _mean_rating(F.when(F.col("vote_average") > 0, F.col("vote_average"))).alias("avg_rating"),
    )


def top_popularity(fact: DataFrame, n: int = TOP_POPULAR) -> DataFrame:
    known = fact.where(F.col("popularity").isNotNull())
    top = _ranked(known, [F.col("popularity").desc(), F.col("movie_id").asc()], n)
    return top.select(
        "rank",
        "title",
        round_half_up(F.col("popularity"), 1).alias("popularity"),
        round_half_up(F.col("vote_average"), 2).alias("rating"),
        F.col("vote_count").alias("votes"),
        F.year("release_date").alias("release_year"),
        round_half_up(F.col("revenue") / F.lit(1_000_000), 1).alias("revenue_musd"),
    )


def status_distribution(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    status = dim_status.select(F.col("id").alias("dim_status_id"), "status")
    counts = fact.join(status, "dim_status_id", "inner").groupBy("status").agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy(F.col("total").desc(), "status")


def movies_by_year(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("release_date").isNotNull())
    counts = dated.groupBy(F.year("release_date").alias("release_year")).agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy("release_year")
