"""Dashboard numbers kept as stored sums that each load changes by what it replaces.

A cell holds the sums of all movies with one language, status and release
year, so its table stays small however many movies there are.  A movie whose
state changes leaves its old cell and enters its new one; the tiles and charts
add up cells and read neither catalogue rows nor movies.  The same sums per
capture day give the history of the tiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.analytics import MIN_RATED_MOVIES, TOP_LANGUAGES
from reelhouse.plans.dashboard import panel_rows
from reelhouse.plans.gold import current_movie_rows
from reelhouse.schema import MONEY_TOTAL
from reelhouse.session import stored
from reelhouse.sources.gold_store import GoldStore

#: What a movie's cell and sums depend on.
STATE_COLUMNS = ["id", "original_language", "status", "release_date", "revenue", "vote_average"]
CELL = ["language_code", "status", "release_year"]
#: Sums and their types.  Ratings of 1e18 or more don't fit the exact sum and have their own.
SUMS = {
    "movies": "bigint", "paid": "bigint", "revenue": "decimal(38,2)",
    "rated": "bigint", "rating": "decimal(38,10)", "huge": "bigint", "huge_rating": "double",
}


def movie_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of movie states per key; rows whose ``weight`` is -1 are taken off instead of added."""
    revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    rating = F.when(F.col("vote_average") > 0, F.col("vote_average"))
    exact = rating.try_cast("decimal(28,10)")
    huge = F.when(exact.isNull(), rating)
    count = lambda c: F.when(c.isNotNull(), F.lit(1))
    parts = [F.lit(1), count(revenue), revenue, count(rating), exact, count(huge), huge]
    signed = [F.sum(F.when(F.col("weight") > 0, p).otherwise(-p)) for p in parts]
    return rows.groupBy(*keys).agg(*_typed(signed))


def _typed(sums: list[Column]) -> list[Column]:
    return [F.coalesce(s, F.lit(0)).cast(kind).alias(name) for s, (name, kind) in zip(sums, SUMS.items(), strict=True)]


def _added(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(*_typed([F.sum(name) for name in SUMS]))


def total_revenue() -> Column:
    """Revenue of a row of sums; NULL without a movie that earned anything."""
    return F.when(F.col("paid") > 0, F.col("revenue")).cast(MONEY_TOTAL)


def mean_rating() -> Column:
    """Mean rating of a row of sums, rounded half up to 2 places in whole numbers; NULL without a rated movie."""
    exact = F.expr("(try_cast(rating AS decimal(32,10)) * 200 + rated) div (2 * rated)").cast("double") / 100
    rough = F.round((F.col("rating").cast("double") + F.col("huge_rating")) / F.col("rated"), 2)
    return F.when(F.col("rated") > 0, F.when(F.col("huge") == 0, F.coalesce(exact, rough)).otherwise(rough))


# ---- cells that loads keep current ---------------------------------------------
def _cells(movies: DataFrame) -> DataFrame:
    named = movies.withColumn("language_code", F.col("original_language")).withColumn("release_year", F.year("release_date"))
    return movie_sums(named, CELL)


def load_cells(store: GoldStore, silver: DataFrame, prior_languages: DataFrame) -> None:
    """Load silver rows of one or more capture days into ``store``, which replaces whole tables.

    A movie takes its state from the newest day that has it, so days may come
    late or again.  Only movies of this load are compared; their old states
    leave the cells and their new ones enter.  Movie states, cells and language
    codes are published together or not at all.
    """
    rows = silver.select("ingest_date", "batch_id", "line_no", *STATE_COLUMNS)
    loaded = current_movie_rows(rows, ["ingest_date", *STATE_COLUMNS]).select("ingest_date", *STATE_COLUMNS)
    codes = rows.select(F.col("original_language").alias("language_code")).where("language_code is not null")
    movies = store.read("movies")
    if movies is None:
        movies = stored(loaded, "movie-states")
        cells = _cells(movies.withColumn("weight", F.lit(1)))
        codes = codes.unionByName(prior_languages.select("language_code"))
    else:
        seen = movies.select("id", F.col("ingest_date").alias("_seen"))
        newer = stored(loaded.join(seen, "id", "left").where("_seen is null or ingest_date >= _seen").select(*loaded.columns), "movie-states")
        replaced = movies.join(newer, "id", "left_semi")
        change = newer.withColumn("weight", F.lit(1)).unionByName(replaced.withColumn("weight", F.lit(-1)))
        cells = _added(store.read("cells").unionByName(_cells(change)), CELL).where("movies > 0")
        movies = movies.join(newer, "id", "left_anti").unionByName(newer)
        codes = codes.unionByName(store.read("languages"))
    store.publish({"movies": movies, "cells": cells, "languages": codes.distinct()})


def cell_panels(cells: DataFrame, languages: DataFrame) -> DataFrame:
    """The dashboard's tiles and charts from stored cells, laid out like ``dashboard_panels``; rankings need the movies."""
    tiles = _added(cells, [])
    language = _added(cells.where("language_code is not null"), ["language_code"])
    top = language.where("paid > 0").select("language_code", total_revenue().alias("total_revenue"))
    rated = language.where(F.col("rated") >= MIN_RATED_MOVIES).select("language_code", mean_rating().alias("avg_rating"))
    panels = [
        panel_rows("total_movies", tiles.select(F.col("movies").alias("value")), ["value"]),
        panel_rows("total_revenue", tiles.select(total_revenue().alias("value")), ["value"]),
        panel_rows("average_rating", tiles.select(mean_rating().alias("value")), ["value"]),
        panel_rows("total_languages", languages.agg(F.count("*").alias("value")), ["value"]),
        panel_rows("revenue_by_language", top.orderBy(F.desc("total_revenue"), "language_code").limit(TOP_LANGUAGES), ["total_revenue"], "language_code"),
        panel_rows("rating_by_language", rated, ["avg_rating"], "language_code"),
        panel_rows("status_distribution", cells.where("status is not null").groupBy("status").agg(F.sum("movies").alias("total")), ["total"], "status"),
        panel_rows("movies_by_year", cells.where("release_year is not null").groupBy("release_year").agg(F.sum("movies").alias("total")), ["total"], "release_year"),
    ]
    return reduce(DataFrame.unionByName, panels)


# ---- history of the tiles -------------------------------------------------------
def dashboard_history(periods: DataFrame, silver: DataFrame, prior_languages: DataFrame) -> DataFrame:
    """The four dashboard tiles as they stood after every capture day with silver rows.

    ``periods`` is the result of ``movie_history``.  A state adds to the day it
    begins and is taken off on the day the next one does; running totals then
    need one row per day.  A language counts from the first day that names it.
    """
    change = F.array(F.struct(F.col("valid_from").alias("ingest_date"), F.lit(1).alias("weight")), F.struct(F.col("valid_to").alias("ingest_date"), F.lit(-1).alias("weight")))
    changes = periods.select("revenue", "vote_average", F.inline(change)).where("ingest_date is not null")
    first_seen = silver.groupBy(F.col("original_language").alias("language_code")).agg(F.min("ingest_date").alias("ingest_date"))
    new = first_seen.where("language_code is not null").join(prior_languages, "language_code", "left_anti")
    days = (
        silver.select("ingest_date").distinct()
        .join(movie_sums(changes, ["ingest_date"]), "ingest_date", "left")
        .join(new.groupBy("ingest_date").agg(F.count("*").alias("new_languages")), "ingest_date", "left")
    )
    so_far = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per capture day
    totals = days.select(
        "ingest_date", *_typed([F.sum(name).over(so_far) for name in SUMS]), F.coalesce(F.sum("new_languages").over(so_far), F.lit(0)).alias("new_languages")
    )
    known = prior_languages.agg(F.count("*")).scalar()
    return totals.select(
        "ingest_date",
        F.col("movies").alias("total_movies"),
        total_revenue().alias("total_revenue"),
        mean_rating().alias("average_rating"),
        (F.col("new_languages") + known).alias("total_languages"),
    )
