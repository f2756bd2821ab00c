"""Merging of differently spelled dimension members; all names are made up."""

import datetime as dt

from reelhouse.plans.conform import conform_dimensions, repointed, spellings
from reelhouse.plans.gold import GoldBuild
from reelhouse.plans.silver import clean_and_type, ensure_catalog_columns
from reelhouse.session import scratch_path
from reelhouse.sources.gold_store import GoldStore


def test_spellings_differ_in_accents_case_and_spaces_only(spark):
    names = ["Café  Noir", "Café noir ", "Cafe Noir", "CAFÉ NOIR", "Café-Noir"]
    found = spellings(spark.createDataFrame(list(enumerate(names, 3)), "id long, name string"), "id", "name").collect()
    assert {r.member_key: (r.surviving_key, r.spellings) for r in found} == {3: (3, 3), 4: (3, 3), 6: (3, 3), 5: (5, 1), 7: (7, 1)}
    links = spark.createDataFrame([(1, 4), (2, 5), (3, None)], "movie_id long, k long")
    members = spark.createDataFrame([(4, 3), (3, 3), (5, 5)], "member_key long, surviving_key long")
    assert {tuple(r) for r in repointed(links, "k", members).collect()} == {(1, 3), (2, 5), (3, None)}


def test_merged_members_leave_no_link_behind(spark):
    day = dt.date(2024, 1, 1)
    rows = [("1", "Drama, drama, War", "en", "Released"), ("2", "drama", "EN", "released"), ("3", "War", "fr", None)]
    raw = spark.createDataFrame([(day, "b", n, *r) for n, r in enumerate(rows)], "ingest_date date, batch_id string, line_no long, id string, genres string, original_language string, status string")
    store = GoldStore(spark, scratch_path(spark, "test-conform"), rebuilt=True)
    report = conform_dimensions(GoldBuild(clean_and_type(ensure_catalog_columns(raw))), store)
    got = {(r.dimension, r.member): (r.movies, r.merged_movies) for r in report.collect()}
    assert got == {
        ("dim_genre", "Drama"): (1, 2), ("dim_genre", "drama"): (2, 2), ("dim_language", "EN"): (1, 2), ("dim_language", "en"): (1, 2),
        ("dim_status", "Released"): (1, 2), ("dim_status", "released"): (1, 2),
    }
    assert store.read("bridge_movie_genre").count() == 4 and store.read("dim_genre").count() == 2
    assert store.read("fact_movies").select("dim_language_id").distinct().count() == 2
