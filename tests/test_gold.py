import datetime as dt

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.dimensional import extend_dimension
from reelhouse.plans import analytics
from reelhouse.plans.pipeline import PriorTables, Warehouse, gold_load
from reelhouse.schema import CATALOG_COLUMNS
from reelhouse.session import scratch_path


def test_new_keys_follow_max_in_binary_order(spark):
    prior = spark.createDataFrame([(3, "Drama"), (7, "Action")], "genre_id long, genre_name string")
    cand = spark.createDataFrame([(n,) for n in ["drama", "Comedy", "Drama", "Ärger", None, "Zoo", "Comedy"]], "genre_name string")
    got = dict((r.genre_name, r.genre_id) for r in extend_dimension(prior, cand, "genre_name", "genre_id").collect())
    assert got == {"Drama": 3, "Action": 7, "Comedy": 8, "Zoo": 9, "drama": 10, "Ärger": 11}


def _silver(spark, rows):
    # Two made-up snapshot batches of the same capture day.
    cols = ["ingest_date", "batch_id", "line_no", *CATALOG_COLUMNS]
    full = []
    for r in rows:
        d = dict.fromkeys(CATALOG_COLUMNS)
        d.update(r["v"])
        full.append((dt.date(2024, 1, 1), r["b"], r["n"], *[d[c] for c in CATALOG_COLUMNS]))
    raw = spark.createDataFrame(full, ", ".join(f"{c} {'date' if c == 'ingest_date' else 'long' if c == 'line_no' else 'string'}" for c in cols))
    from reelhouse.plans.silver import clean_and_type

    return clean_and_type(raw)


def test_two_batch_load_and_repeat(spark):
    b1 = _silver(spark, [
        {"b": "b1", "n": 1, "v": {"id": "1", "title": "Alpha", "revenue": "100", "budget": "40", "original_language": "en", "genres": "Drama, Comedy"}},
        {"b": "b1", "n": 2, "v": {"id": "2", "revenue": "50", "original_language": "fr", "genres": "Drama"}},
    ])
    b2 = _silver(spark, [
        {"b": "b2", "n": 1, "v": {"id": "1", "title": "Alpha II", "revenue": "120", "budget": "40", "original_language": "en", "genres": "Action"}},
        {"b": "b2", "n": 2, "v": {"id": "3", "title": "Gamma", "revenue": "0", "budget": "10", "original_language": "de"}},
    ])
    empty_movies = spark.createDataFrame([], "movie_id long, title string, release_date date, revenue decimal(20,2), budget decimal(20,2), profit decimal(21,2), vote_average double, vote_count long, popularity double, updated_at timestamp")
    wh = Warehouse(spark, scratch_path(spark, "test-gold"))
    prior = PriorTables(movies=empty_movies)
    ts = F.lit(dt.datetime(2024, 2, 1)).cast("timestamp")
    gold_load(wh, b1, prior, ts, tag="b1")
    movies = gold_load(wh, b2, prior, ts, tag="b2")
    got = {r.movie_id: (r.title, float(r.profit)) for r in movies.collect()}
    assert got == {1: ("Alpha II", 80.0), 2: ("Unknown Title", 0.0), 3: ("Gamma", -10.0)}
    genres = {r.genre_name: r.genre_id for r in wh.gold.read("dim_genre").collect()}
    assert genres == {"Comedy": 1, "Drama": 2, "Action": 3}
    langs = {r.language_code: r.id for r in wh.gold.read("dim_language").collect()}
    assert langs == {"en": 1, "fr": 2, "de": 3}
    pairs = sorted(tuple(r) for r in wh.gold.read("bridge_movie_genre").collect())
    assert pairs == [(1, 1), (1, 2), (1, 3), (2, 2)]
    version = wh.gold.current_version()
    gold_load(wh, b2, prior, ts, tag="b2")
    assert wh.gold.current_version() == version
    again = gold_load(wh, b2, prior, ts, tag="b2-again")
    assert again.exceptAll(movies).count() == 0 and movies.exceptAll(again).count() == 0


def test_dashboard_queries_on_fact(spark, small):
    g = jobs.gold_build(spark, small)
    fact = g.fact_movies.toPandas()
    kpi = analytics.dashboard_kpis(g.fact_movies, g.dim_language).first()
    assert kpi.total_movies == len(fact) == fact.movie_id.nunique()
    pos = fact[fact.revenue > 0]
    assert float(kpi.total_revenue) == float(pos.revenue.sum())
    top = [r.profit for r in analytics.top_profit(g.fact_movies).orderBy("rank").collect()]
    want = fact[fact.profit.notna()].sort_values(["profit", "movie_id"], ascending=[False, True]).profit.head(10)
    assert [float(x) for x in top] == [float(x) for x in want]
    unf = analytics.top_profit_unfiltered(g.fact_movies).orderBy("rank").collect()
    assert len(unf) == min(10, len(fact))
    years = {r.release_year: r.total for r in analytics.movies_by_year(g.fact_movies).collect()}
    dated = fact[fact.release_date.notna()]
    assert sum(years.values()) == len(dated)


def test_upsert_changes_classify(spark):
    from reelhouse.operators.dimensional import upsert_changes

    cols = "movie_id long, title string, release_date date, revenue decimal(20,2), budget decimal(20,2), profit decimal(21,2), vote_average double, vote_count long, popularity double"
    prior = spark.createDataFrame([(1, "a", None, None, None, None, 1.0, 1, 1.0), (2, "b", None, None, None, None, 1.0, 1, 1.0), (3, "c", None, None, None, None, 1.0, 1, 1.0)], cols)
    batch = spark.createDataFrame([(1, "a", None, None, None, None, 1.0, 1, 1.0), (2, "B", None, None, None, None, 1.0, 1, 1.0), (4, "d", None, None, None, None, 1.0, 1, 1.0)], cols)
    got = {r.movie_id: r.change for r in upsert_changes(prior, batch).collect()}
    assert got == {1: "unchanged", 2: "updated", 3: "kept", 4: "inserted"}
