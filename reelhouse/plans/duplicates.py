"""Films that the catalogue carries under several movie ids."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import strip
from reelhouse.operators.clean import profit_expr
from reelhouse.operators.components import connected_components
from reelhouse.plans.gold import current_movie_rows
from reelhouse.session import stored


def comparable_title(title: Column) -> Column:
    """Titles in composed Unicode form and lower case, with single spaces; Spark has no function for the composition."""

    @F.arrow_udf("string")
    def composed(titles: pa.Array) -> pa.Array:
        return pa.array([t and " ".join(unicodedata.normalize("NFC", t).lower().split()) for t in titles.to_pylist()], pa.string())

    return composed(title)


def duplicate_movies(silver: DataFrame) -> DataFrame:
    """Movies that share a film with another movie id, named by the film's smallest id.

    Two movies match on the same ``imdb_id``, or on the same title and release
    year; matches chain.  NULL and blank values match nothing.  Each movie is
    linked to the smallest id with its value, never to every other one, so a
    title that very many movies share costs one link per movie.
    """
    current = stored(current_movie_rows(silver, ["id", "title", "release_date", "imdb_id"]), "current-movies")
    by_id = current.where(strip(F.col("imdb_id")) != "").select("id", F.col("imdb_id").alias("value"), F.lit(None).cast("int").alias("year"))
    by_title = current.where("title is not null and release_date is not null").select(
        "id", comparable_title(F.col("title")).alias("value"), F.year("release_date").alias("year")
    )
    marks = stored(by_id.unionByName(by_title.where("value <> ''")), "film-marks")
    shared = (
        marks.groupBy(F.col("value").alias("_value"), F.col("year").alias("_year"))
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    same = F.expr("value = _value and year <=> _year")
    films = connected_components(marks.join(shared, same).select(F.col("id").alias("a"), F.col("first").alias("b")))
    return current.join(films, F.col("id") == F.col("node")).select(
        F.col("component").alias("film_id"), F.col("id").alias("movie_id"), "title"
    )


def merge_films(fact: DataFrame, films: DataFrame) -> DataFrame:
    """The fact table with one row per film instead of one per movie id.

    ``films`` is the result of ``duplicate_movies``.  Each attribute comes from
    the movie with the most votes that has it, and measures prefer one above
    zero, since zero means unknown.  ``movie_ids`` lists the film's movies.
    """
    order = [F.col("vote_count").isNull(), F.bitwise_not("vote_count"), F.col("movie_id")]

    def first(column: str, measure: bool = False) -> Column:
        rank = F.struct(*([~(F.col(column) > 0)] if measure else []), *order)
        return F.min_by(column, F.when(F.col(column).isNotNull(), rank)).alias(column)

    names = fact.join(films.select("movie_id", "film_id"), "movie_id", "left").withColumn("film_id", F.coalesce("film_id", "movie_id"))
    merged = names.groupBy("film_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        *[first(c) for c in ("title", "release_date", "dim_language_id", "dim_status_id")],
        *[first(c, measure=True) for c in ("revenue", "budget", "vote_average", "vote_count", "popularity")],
    )
    return merged.withColumn("profit", profit_expr()).select(
        "film_id", "movie_ids", "title", "release_date", "revenue", "budget", "profit", "vote_average", "vote_count",
        "popularity", "dim_language_id", "dim_status_id",
    )
