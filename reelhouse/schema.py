"""Column layouts of the catalogue feed and of the silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
)

# The 24 catalogue columns in the order the feed documents them.
CATALOG_COLUMNS = [
    "id", "title", "vote_average", "vote_count", "status", "release_date", "revenue", "runtime", "adult",
    "backdrop_path", "budget", "homepage", "imdb_id", "original_language", "original_title", "overview",
    "popularity", "poster_path", "tagline", "genres", "production_companies", "production_countries",
    "spoken_languages", "keywords",
]

# Columns that identify one data line of one snapshot file.
ROW_KEY = ["batch_id", "line_no"]

MONEY = DecimalType(20, 2)
PROFIT = DecimalType(21, 2)
MONEY_TOTAL = DecimalType(30, 2)

# Silver types of the coerced columns; every other catalogue column stays text.
SILVER_TYPES: dict[str, DataType] = {
    "id": LongType(),
    "vote_average": DoubleType(),
    "vote_count": LongType(),
    "release_date": DateType(),
    "revenue": MONEY,
    "runtime": LongType(),
    "adult": BooleanType(),
    "budget": MONEY,
    "popularity": DoubleType(),
}

NUMERIC_COLUMNS = ["id", "vote_average", "vote_count", "revenue", "runtime", "budget", "popularity"]

TEXT_COLUMNS = [c for c in CATALOG_COLUMNS if c not in SILVER_TYPES]

# Free-text or identifier columns never treated as categories by the profile.
NON_CATEGORICAL = [
    "title", "original_title", "overview", "tagline", "homepage", "imdb_id", "poster_path", "backdrop_path",
]

# Multi-valued list columns parsed into member arrays.
LIST_COLUMNS = ["genres", "production_companies", "production_countries"]

# Movie attributes overwritten by an upsert, and the movie table layout.
MOVIE_ATTRIBUTES = [
    "title", "release_date", "revenue", "budget", "profit", "vote_average", "vote_count", "popularity",
]
MOVIE_COLUMNS = ["movie_id", *MOVIE_ATTRIBUTES]
MOVIE_TABLE_COLUMNS = [*MOVIE_COLUMNS, "updated_at"]

STAGING_COLUMNS = [
    "batch_id", "line_no", "movie_id", "title", "release_date", "revenue", "budget", "profit",
    "vote_average", "vote_count", "popularity", "original_language", "status",
]


def silver_type(column: str) -> DataType:
    return SILVER_TYPES.get(column, StringType())
