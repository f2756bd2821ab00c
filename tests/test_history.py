import datetime as dt
from dataclasses import dataclass

import duckdb
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.lists import parse_name_lists
from reelhouse.operators import quality
from reelhouse.operators.ranking import running_totals
from reelhouse.plans import duplicates, history
from reelhouse.plans import warehouse_sql as W
from reelhouse.plans.silver import clean_and_type, ensure_catalog_columns
from reelhouse.session import scratch_path
from reelhouse.sources.gold_store import GoldStore

DAYS = [dt.date(2024, 1, d) for d in range(1, 5)]


def _silver(spark, rows):
    """Made-up catalogue rows ``(day number, columns)`` as silver rows, one file a day."""
    names = sorted({c for _, values in rows for c in values})
    data = [(DAYS[d], f"b{d}", n, *[v.get(c) for c in names]) for n, (d, v) in enumerate(rows)]
    raw = spark.createDataFrame(data, "ingest_date date, batch_id string, line_no long, " + ", ".join(f"{c} string" for c in names))
    return clean_and_type(ensure_catalog_columns(raw))


def test_returning_state_opens_a_new_period(spark):
    silver = _silver(spark, [
        (0, {"id": "1", "title": "A"}), (0, {"id": " 1", "title": "later row of the day"}), (1, {"id": "1", "title": "A"}),
        (2, {"id": "1", "title": None}), (3, {"id": "1", "title": "A"}), (1, {"id": None, "title": "no id"}),
    ])
    got = [(r.valid_from, r.valid_to, r.title) for r in history.movie_history(silver).orderBy("valid_from").collect()]
    assert got == [(DAYS[0], DAYS[2], "A"), (DAYS[2], DAYS[3], None), (DAYS[3], None, "A")]


def test_rows_without_members_make_no_link_stale(spark):
    silver = _silver(spark, [
        (0, {"id": "1", "genres": "Drama, War", "original_language": "en"}),
        (1, {"id": "1", "genres": "drama, War", "original_language": "fr"}),
        (2, {"id": "1", "genres": "[]"}),
    ])
    got = {(r.bridge, r.member, r.last_seen) for r in history.stale_links(silver).collect()}
    assert got == {("bridge_movie_genre", "Drama", DAYS[0]), ("bridge_movie_language", "en", DAYS[0])}


def test_drift_of_numbers_text_and_missing_values(spark):
    silver = _silver(spark, [
        (0, {"id": "1", "status": "x"}), (0, {"id": "2", "status": "y"}),
        (2, {"id": "2", "status": "x"}), (2, {"id": "3", "status": "x", "runtime": "5"}),
    ])
    got = {r.column_name: (r.previous_date, r.null_percent, r.shift) for r in history.profile_drift(silver, ["id", "status", "runtime"]).collect()}
    assert got == {"id": (DAYS[0], 0.0, 0.5), "status": (DAYS[0], 0.0, 0.5), "runtime": (DAYS[0], 50.0, None)}


def test_films_chain_over_ids_and_titles(spark):
    silver = _silver(spark, [
        (0, {"id": "5", "title": "Café  Noir", "release_date": "2001-01-01", "imdb_id": "tt1"}),
        (0, {"id": "3", "title": "CAFÉ noir ", "release_date": "2001-12-31"}),
        (0, {"id": "9", "title": "other", "imdb_id": "tt1"}),
        (0, {"id": "7", "title": "Café Noir", "release_date": "2002-01-01", "imdb_id": " "}),
        (0, {"id": "8", "title": " ", "release_date": "2002-01-01", "imdb_id": " "}),
        (0, {"id": "6", "title": " ", "release_date": "2002-01-01"}),
    ])
    assert {(r.film_id, r.movie_id) for r in duplicates.duplicate_movies(silver).collect()} == {(3, 3), (3, 5), (3, 9)}


def test_running_totals_over_many_ranges(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("n"))
    got = running_totals(df, ["g"], ["id"], "n").collect()
    assert len(got) == 1000 and all(r.total == r.id // 3 + 1 for r in got)


@dataclass(frozen=True)
class BrokenRule(quality.Rule):
    def unexpected(self, c):
        return F.when(c == "bad", F.raise_error(F.lit("cannot judge"))).isNotNull()


def test_file_that_cannot_be_evaluated_leaves_others_alone(spark):
    files = spark.createDataFrame([(f"b{i}", ["id"]) for i in range(4)], "batch_id string, header array<string>")
    rows = spark.createDataFrame([("b0", None), ("b1", "bad"), ("b3", "1")], "batch_id string, id string")
    suite = [quality.Rule(2, "not_null", "id", required=True), BrokenRule(7, "type", "id")]
    got = {r.batch_id: r for r in quality.validation_history(quality.every_file_results(rows, files, suite)).collect()}
    assert [got[f"b{i}"].success for i in range(4)] == [False, False, True, True]
    assert got["b0"].newly_failed == [2] and got["b2"].recovered == []
    assert "cannot judge" in got["b1"].error and got["b1"].evaluated is None and got["b1"].message == "Validation failed"


def test_last_value_of_a_repeated_key_counts(spark):
    df = spark.createDataFrame([('{"name": "a", "name": "b"}',), ("[{'name': 'a', 'name': 'c'}]",)], "genres string")
    assert [r.genres for r in parse_name_lists(df, ["genres"]).collect()] == [["b"], ["c"]]


def test_failed_check_keeps_whole_tables_current(spark):
    store = GoldStore(spark, scratch_path(spark, "star-test"), rebuilt=True)
    store.publish({"t": spark.range(2)})
    store.publish({"t": spark.range(3)})

    def refuse(tables):
        raise ValueError(tables["t"].count())

    with pytest.raises(ValueError, match="5"):
        store.publish({"t": spark.range(5)}, check=refuse)
    assert store.read("t").count() == 3


def test_dashboard_panels_equal_their_queries(spark, small):
    con = duckdb.connect()
    for t in ("catalog_rows", "snapshot_files", "warehouse_languages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    got = jobs.dashboard_refresh(spark, small).toPandas().sort_values("position")
    for panel in got.panel.unique():
        want = con.execute(getattr(W, f"{panel.upper()}_SQL")).fetchdf()
        for measure, rows in got[got.panel == panel].groupby("measure"):
            assert sorted(rows.position) == list(range(1, len(want) + 1))
            assert sorted(rows.value.dropna()) == pytest.approx(sorted(want[measure].dropna().astype(float)))
    assert got.panel.nunique() == 10 - (con.execute(W.RATING_BY_LANGUAGE_SQL).fetchdf().empty)
