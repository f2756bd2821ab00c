"""Stored dashboard sums, their history, film merging and row accounts; all catalogue rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import duplicates, history, reconcile, tiles
from reelhouse.plans.dashboard import dashboard_panels
from reelhouse.plans.gold import GoldBuild
from reelhouse.session import scratch_path, stored
from reelhouse.sources.gold_store import GoldStore

DAYS = [dt.date(2024, 1, d) for d in range(1, 5)]
SILVER = (
    "ingest_date date, batch_id string, line_no long, id long, title string, status string, original_language string, "
    "release_date date, revenue decimal(20,2), budget decimal(20,2), vote_average double, vote_count long, popularity double"
)
STORED_PANELS = [
    "total_movies", "total_revenue", "average_rating", "total_languages", "revenue_by_language", "rating_by_language",
    "status_distribution", "movies_by_year",
]


def catalogue(spark, movies=400, huge=False):
    draw = random.Random(5)
    rows = []
    for n in range(movies * 3):
        day = draw.randrange(4)
        rating = draw.choice([None, 0.0, 5.5, 7.125, 8.333, *([3e19] if huge else [])])
        rows.append((
            DAYS[day], f"b{day}", n, draw.choice([None, *range(movies)]), "t", draw.choice([None, "Released", "Planned"]),
            draw.choice(["en", "en", "fr", None, "xx"]), draw.choice([None, dt.date(draw.randrange(1990, 2000), 1, 1)]),
            draw.choice([None, Decimal(0), Decimal(-5), Decimal(draw.randrange(10**9))]), None, rating, None, None,
        ))
    return stored(spark.createDataFrame(rows, SILVER), "test-silver")


def panels(df):
    rows = df.where(F.col("panel").isin(STORED_PANELS)).collect()
    return {(r.panel, r.position, r.measure, r.label): r.value for r in rows}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1, 3]])
def test_stored_sums_equal_a_full_computation_after_every_load(spark, order):
    """Also when days come late or twice."""
    silver = catalogue(spark)
    languages = spark.createDataFrame([(1, "en"), (2, "unused")], "language_id long, language_code string")
    store = GoldStore(spark, scratch_path(spark, "test-tiles"), rebuilt=True)
    for n, day in enumerate(order):
        tiles.load_cells(store, silver.where(F.col("ingest_date") == F.lit(DAYS[day])), languages)
        if n in (0, len(order) - 1):
            loaded = silver.where(F.col("ingest_date").isin([DAYS[d] for d in order[: n + 1]]))
            build = GoldBuild(loaded, prior_languages=languages)
            want = panels(dashboard_panels(build.fact_movies, build.dim_language, build.dim_status))
            assert panels(tiles.cell_panels(store.read("cells"), store.read("languages"))) == want
    assert {k[0] for k in want} == set(STORED_PANELS)


def test_tiles_read_neither_movies_nor_catalogue_rows(spark):
    store = GoldStore(spark, scratch_path(spark, "test-tiles"), rebuilt=True)
    tiles.load_cells(store, catalogue(spark, 5), spark.createDataFrame([], "language_id long, language_code string"))
    files = tiles.cell_panels(store.read("cells"), store.read("languages")).inputFiles()
    assert files and all("/cells/" in f or "/languages/" in f for f in files)


def test_history_survives_huge_ratings_that_went_away(spark):
    row = lambda day, movie, rating: (DAYS[day], f"b{day}", movie, movie, "t", None, "en", None, None, None, rating, None, None)
    silver = spark.createDataFrame([row(0, 1, 5.0), row(1, 2, 1e19), row(2, 2, 6.25), row(3, None, 9.0)], SILVER)
    languages = spark.createDataFrame([(1, "fr")], "language_id long, language_code string")
    got = tiles.dashboard_history(history.movie_history(silver), silver, languages).orderBy("ingest_date").collect()
    assert [tuple(r) for r in got] == [
        (DAYS[0], 1, None, 5.0, 2), (DAYS[1], 2, None, 5e18, 2), (DAYS[2], 2, None, 5.63, 2), (DAYS[3], 2, None, 5.63, 2),
    ]


def test_newest_history_row_equals_the_tiles(spark, small):
    newest = jobs.dashboard_history(spark, small).orderBy(F.desc("ingest_date")).first()
    assert tuple(newest)[1:] == tuple(jobs.dashboard_kpis(spark, small).first())


def test_update_of_stored_sums_equals_the_dashboard(spark, small):
    assert panels(jobs.dashboard_update(spark, small)) == panels(jobs.dashboard_refresh(spark, small))


def test_films_take_each_value_from_the_most_voted_movie_that_has_it(spark):
    fact = spark.createDataFrame(
        [
            (5, None, None, Decimal(0), Decimal(7), None, 0.0, 90, 1.0, None, 1),
            (3, "few votes", dt.date(2001, 1, 1), Decimal(20), None, None, 6.0, 10, None, 4, 2),
            (4, "no votes", dt.date(2002, 1, 1), Decimal(30), Decimal(9), None, 7.0, None, 2.0, 5, 3),
            (9, "alone", None, Decimal(-1), None, None, None, None, 0.0, None, None),
        ],
        "movie_id long, title string, release_date date, revenue decimal(20,2), budget decimal(20,2), profit decimal(21,2), "
        "vote_average double, vote_count long, popularity double, dim_language_id long, dim_status_id long",
    )
    films = spark.createDataFrame([(3, 3), (3, 4), (3, 5)], "film_id long, movie_id long")
    both = {r.film_id: tuple(r)[1:] for r in duplicates.merge_films(fact, films).collect()}
    assert both == {
        3: ([3, 4, 5], "few votes", dt.date(2001, 1, 1), Decimal(20), Decimal(7), Decimal(13), 6.0, 90, 1.0, 4, 1),
        9: ([9], "alone", None, Decimal(-1), None, None, None, None, 0.0, None, None),
    }


def test_every_row_of_a_file_is_accounted_for(spark):
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("20240101_a", at(1)), ("20240101_b", at(1)), ("20240102_c", at(2)), ("20240103_empty", at(3))], "batch_id string, captured_at timestamp")
    rows = spark.createDataFrame(
        [
            ("20240101_a", 1, "7", "x"), ("20240101_a", 2, "7", "1"), ("20240101_a", 3, "junk", None), ("20240101_b", 1, " 7", "nan"),
            ("20240101_b", 2, "8", "2"), ("20240102_c", 1, "7", "3"), ("20240102_c", 2, None, "4"), ("20240102_c", 3, None, "5"),
        ],
        "batch_id string, line_no long, id string, runtime string",
    )
    got = {r.batch_id: tuple(r)[1:] for r in reconcile.load_reconciliation(rows, files).collect()}
    assert got == {  # rows, repeated, keyless, shadowed, superseded, current, lost values
        "20240101_a": (3, 1, 1, 0, 1, 0, 2), "20240101_b": (2, 0, 0, 1, 0, 1, 0),
        "20240102_c": (3, 1, 1, 0, 0, 1, 0), "20240103_empty": (0, 0, 0, 0, 0, 0, 0),
    }
