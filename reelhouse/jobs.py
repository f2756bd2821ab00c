"""Ready-to-run jobs over a folder of feed tables.

Each function takes a session and the folder holding the input Parquet
tables (``catalog_rows``, ``snapshot_files``, ``load_runs``,
``warehouse_movies``, ``warehouse_genres``, ``warehouse_languages``) and
returns the job's result as a DataFrame.  Jobs that write (raw, silver and
gold storage, stream state) write below a fresh folder of the session's
shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import audit, clean, dimensional, multivalue, profile, quality, runlog
from reelhouse.plans import analytics, conform, dashboard, duplicates, history, pipeline, raw, reconcile, tiles
from reelhouse.plans.gold import GOLD_SOURCE_COLUMNS, GoldBuild, default_run_ts, dim_movies_rows
from reelhouse.plans.silver import latest_silver, silver_rows
from reelhouse.schema import CATALOG_COLUMNS, LIST_COLUMNS, NON_CATEGORICAL, NUMERIC_COLUMNS, ROW_KEY, STAGING_COLUMNS, TEXT_COLUMNS
from reelhouse.session import materialize, scratch_path, stored
from reelhouse.sources import raw_store, silver_store
from reelhouse.sources.gold_store import GoldStore
from reelhouse.sources.tables import FeedTables

log = logging.getLogger(__name__)

# Catalogue columns that a staged movie row is made of.
MOVIE_SOURCE = [c for c in CATALOG_COLUMNS if c in STAGING_COLUMNS]

# Silver text columns that may be categorical.
CATEGORY_CANDIDATES = [c for c in TEXT_COLUMNS if c not in NON_CATEGORICAL]


# ---- cleaning of raw rows -----------------------------------------------
def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value tokens of every catalogue column become NULL."""
    return clean.normalize_nulls(FeedTables(spark, folder).catalog_rows.select(*ROW_KEY, *CATALOG_COLUMNS))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First raw row of each raw id text, in file order over the whole table."""
    rows = FeedTables(spark, folder).catalog_rows.select(*ROW_KEY, *CATALOG_COLUMNS)
    return clean.dedup_keep_first(rows, ["id"], ROW_KEY)


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_nulls(FeedTables(spark, folder).catalog_rows)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The seven numeric columns parsed to bigint, double and decimal(20,2)."""
    cols = ["id", "vote_average", "vote_count", "revenue", "runtime", "budget", "popularity"]
    return clean.coerce_numeric(_normalized(spark, folder).select(*ROW_KEY, *cols))


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Release dates in yyyy-MM-dd form parsed to dates."""
    return clean.coerce_date(_normalized(spark, folder).select(*ROW_KEY, "release_date"))


def coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The adult flag as a nullable boolean."""
    return clean.coerce_boolean(_normalized(spark, folder).select(*ROW_KEY, "adult"))


def derive_profit(spark: SparkSession, folder: str) -> DataFrame:
    """revenue - budget for every row, with both coerced."""
    typed = clean.coerce_numeric(_normalized(spark, folder).select(*ROW_KEY, "revenue", "budget"))
    return clean.derive_profit(typed)


def normalize_multivalue(spark: SparkSession, folder: str) -> DataFrame:
    """Genre, company and country cells parsed into member arrays."""
    return multivalue.normalize_multivalue(_normalized(spark, folder).select(*ROW_KEY, *LIST_COLUMNS))


def explode_multivalue(spark: SparkSession, folder: str) -> DataFrame:
    """One row per parsed list member with its field, position and movie id."""
    rows = _normalized(spark, folder).select(*ROW_KEY, "id", *LIST_COLUMNS)
    parsed = multivalue.normalize_multivalue(clean.coerce_numeric(rows)).withColumnRenamed("id", "movie_id")
    return multivalue.explode_multivalue(parsed, [*ROW_KEY, "movie_id"]).select(
        *ROW_KEY, "field", "position", "movie_id", "member"
    )


# ---- silver and staging -------------------------------------------------
def _latest_silver(spark: SparkSession, folder: str, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    t = FeedTables(spark, folder)
    return latest_silver(t.catalog_rows, t.snapshot_files, columns)


def project_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Latest day's silver rows in the staging movie layout."""
    return clean.project_staging(_latest_silver(spark, folder, MOVIE_SOURCE))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with the loader's defaults filled in."""
    return clean.fill_defaults(clean.project_staging(_latest_silver(spark, folder, MOVIE_SOURCE)))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that have a movie key."""
    return clean.drop_null_keys(clean.project_staging(_latest_silver(spark, folder, MOVIE_SOURCE)))


def dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Latest day's movies prepared for the upsert: one per id, defaults filled."""
    return dim_movies_rows(_latest_silver(spark, folder, MOVIE_SOURCE))


# ---- gold model over every capture day ------------------------------------
def gold_build(spark: SparkSession, folder: str, columns: Sequence[str] = GOLD_SOURCE_COLUMNS, reused: bool = True) -> GoldBuild:
    """Gold tables over the silver rows of every capture day, on the prior dimensions.

    ``columns`` are the silver columns that the wanted tables are built from.
    """
    t = FeedTables(spark, folder)
    return GoldBuild(
        silver_rows(t.catalog_rows, t.snapshot_files, columns=columns),
        prior_languages=t.warehouse_languages,
        prior_genres=t.warehouse_genres,
        run_ts=default_run_ts(t.snapshot_files),
        reused=reused,
    )


def dim_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language dimension: prior codes with their keys plus every new code, numbered in binary order."""
    return gold_build(spark, folder, ["original_language"], reused=False).dim_language


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status dimension: distinct statuses as they are, keyed 1, 2, ... in binary order."""
    return gold_build(spark, folder, ["status"], reused=False).dim_status


def dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Genre dimension: prior genres plus every new parsed genre name."""
    return gold_build(spark, folder, ["genres"], reused=False).dim_genre


def dim_production_company(spark: SparkSession, folder: str) -> DataFrame:
    """Production company dimension from every parsed company name."""
    return gold_build(spark, folder, ["production_companies"], reused=False).dim_production_company


def dim_production_country(spark: SparkSession, folder: str) -> DataFrame:
    """Production country dimension from every parsed country name."""
    return gold_build(spark, folder, ["production_countries"], reused=False).dim_production_country


def bridge_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (movie, genre key) pairs of every keyed silver row."""
    return gold_build(spark, folder, ["id", "genres"], reused=False).bridge_movie_genre


def bridge_movie_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (movie, language key) pairs of every keyed silver row."""
    return gold_build(spark, folder, ["id", "original_language"]).bridge_movie_language


def bridge_movie_production_company(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (movie, company key) pairs of every keyed silver row."""
    return gold_build(spark, folder, ["id", "production_companies"], reused=False).bridge_movie_production_company


def bridge_movie_production_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (movie, country key) pairs of every keyed silver row."""
    return gold_build(spark, folder, ["id", "production_countries"], reused=False).bridge_movie_production_country


def fact_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Star-model facts: one row per catalogue movie with language and status keys.

    The star model is audited and published as a whole, with its dimensions, and read back.
    """
    return _published_star(spark, folder).read("fact_movies")


def _published_star(spark: SparkSession, folder: str) -> GoldStore:
    store = GoldStore(spark, scratch_path(spark, "star"), rebuilt=True)
    dashboard.publish_star(gold_build(spark, folder), store)
    return store


# ---- dashboard and report queries ---------------------------------------
def _star(spark: SparkSession, folder: str, *columns: str) -> tuple[DataFrame, GoldBuild]:
    """The facts with what ``columns`` of the silver rows give, and the build that has the dimensions."""
    g = gold_build(spark, folder, ["id", *columns], reused=bool({"original_language", "status", "genres"} & set(columns)))
    return g.fact_movies, g


def total_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: number of facts."""
    fact, _ = _star(spark, folder)
    return analytics.total_movies(fact)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: exact sum of positive revenue."""
    fact, _ = _star(spark, folder, "revenue")
    return analytics.total_revenue(fact)


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: mean positive rating, to two places."""
    fact, _ = _star(spark, folder, "vote_average")
    return analytics.average_rating(fact)


def total_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: rows of the language dimension, used or not."""
    return analytics.total_languages(dim_language(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard tiles in one row."""
    fact, g = _star(spark, folder, "revenue", "vote_average", "original_language")
    return analytics.dashboard_kpis(fact, g.dim_language)


def top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most profitable movies."""
    fact, _ = _star(spark, folder, "title", "revenue", "budget")
    return analytics.top_profit(fact)


def top_profit_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies by profit with missing profit first."""
    fact, _ = _star(spark, folder, "title", "revenue", "budget")
    return analytics.top_profit_unfiltered(fact)


def revenue_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Positive revenue per language, top fifteen."""
    fact, g = _star(spark, folder, "revenue", "original_language")
    return analytics.revenue_by_language(fact, g.dim_language)


def revenue_by_language_all(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per language, no filter or limit, missing totals first."""
    fact, g = _star(spark, folder, "revenue", "original_language")
    return analytics.revenue_by_language_all(fact, g.dim_language)


def rating_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per language with at least fifty rated movies."""
    fact, g = _star(spark, folder, "vote_average", "original_language")
    return analytics.rating_by_language(fact, g.dim_language)


def revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Total positive revenue and mean rating per genre."""
    fact, g = _star(spark, folder, "revenue", "vote_average", "genres")
    return analytics.revenue_by_genre(fact, g.bridge_movie_genre, g.dim_genre)


def top_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most popular movies with rounded rating, votes, year and revenue in millions."""
    fact, _ = _star(spark, folder, "title", "release_date", "revenue", "vote_average", "vote_count", "popularity")
    return analytics.top_popularity(fact)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per release status."""
    fact, g = _star(spark, folder, "status")
    return analytics.status_distribution(fact, g.dim_status)


def movies_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated movies per release year."""
    fact, _ = _star(spark, folder, "release_date")
    return analytics.movies_by_year(fact)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every number of the ten dashboard panels, read from a star model that is built and published once."""
    store = _published_star(spark, folder)
    return dashboard.dashboard_panels(*[store.read(t) for t in ("fact_movies", "dim_language", "dim_status")])


# ---- data quality ---------------------------------------------------------
def _suite_frame(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_nulls(FeedTables(spark, folder).catalog_rows)


def _rules(spark: SparkSession, folder: str, ids: set[int]) -> DataFrame:
    suite = [r for r in quality.DEFAULT_SUITE if r.rule_id in ids]
    return quality.evaluate(_suite_frame(spark, folder), suite)


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 19 default rules on the whole raw table, one row per rule; the overall result is logged."""
    results = materialize(quality.evaluate(_suite_frame(spark, folder)))
    passed = quality.overall_success(results).first()["success"]
    log.info("validation suite %s", "passed" if passed else "failed")
    return results


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 2, 5 and 14: NULL counts of the required columns."""
    return _rules(spark, folder, {2, 5, 14})


def expect_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3: every occurrence of a repeated raw id."""
    return _rules(spark, folder, {3})


def expect_between(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 6, 9, 10 and 13: inclusive ranges of dates, ratings, vote counts and budgets."""
    return _rules(spark, folder, {6, 9, 10, 13})


def expect_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 7, 8, 11, 12 and 17-19: raw text parses as the declared type."""
    return _rules(spark, folder, {7, 8, 11, 12, 17, 18, 19})


def expect_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 15: language codes are two lower-case letters."""
    return _rules(spark, folder, {15})


def expect_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 16: release statuses belong to the allowed set."""
    return _rules(spark, folder, {16})


def expect_column_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot file and suite column, whether the file's header names it."""
    files = FeedTables(spark, folder).snapshot_files
    names = F.array(*[F.lit(c) for c in quality.suite_columns()])
    return files.select("batch_id", "header", F.explode(names).alias("column_name")).select(
        "batch_id", "column_name", F.array_contains("header", F.col("column_name")).alias("present")
    )


def unexpected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row breaking a value rule of the suite, with the offending value."""
    return quality.unexpected_rows(_suite_frame(spark, folder), ROW_KEY)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file pass/fail of the suite; failed files are warned about, never dropped."""
    t = FeedTables(spark, folder)
    _, report = quality.quality_gate(t.catalog_rows, t.snapshot_files)
    quality.warn_failures(report)
    return report


def validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Overall validation result of every snapshot file and the rules that changed since the file before it."""
    t = FeedTables(spark, folder)
    return quality.validation_history(stored(quality.every_file_results(t.catalog_rows, t.snapshot_files), "rule-results"))


# ---- profile of the silver snapshot ---------------------------------------
def _all_silver(spark: SparkSession, folder: str, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    t = FeedTables(spark, folder)
    return silver_rows(t.catalog_rows, t.snapshot_files, columns=columns)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count, share and rank of every catalogue column of the newest silver day."""
    return profile.null_profile(_latest_silver(spark, folder), CATALOG_COLUMNS)


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    return profile.numeric_profile(_latest_silver(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def profile_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each numeric column."""
    return profile.median_profile(_latest_silver(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def profile_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected sample skewness of each numeric column."""
    return profile.skew_profile(_latest_silver(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def profile_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns with few distinct and short values."""
    return profile.categorical_columns(materialize(_latest_silver(spark, folder, CATEGORY_CANDIDATES)), CATEGORY_CANDIDATES)


def profile_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent values of each categorical column."""
    silver = materialize(_latest_silver(spark, folder, CATEGORY_CANDIDATES))
    chosen = [r[0] for r in profile.categorical_columns(silver, CATEGORY_CANDIDATES).select("column_name").collect()]
    return profile.top_values(silver, chosen)


def profile_top_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten silver rows with the highest revenue."""
    silver = _latest_silver(spark, folder, ["title", "revenue"]).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("batch_id").asc(), F.col("line_no").asc()]
    return profile.top_rows(silver, order, ["title", "revenue"])


def profile_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The ten silver rows with the highest rating."""
    silver = _latest_silver(spark, folder, ["title", "vote_average"]).where(F.col("vote_average").isNotNull())
    order = [F.col("vote_average").desc(), F.col("batch_id").asc(), F.col("line_no").asc()]
    return profile.top_rows(silver, order, ["title", "vote_average"])


def profile_language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent original languages."""
    return profile.frequency_rank(_latest_silver(spark, folder, ["original_language"]), "original_language", 10)


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts and approximate quartiles of each numeric column over every day."""
    return profile.approx_quantiles(_all_silver(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and approximate distinct values of each text column over every day."""
    return profile.approx_distinct(_all_silver(spark, folder), TEXT_COLUMNS)


# ---- history of the catalogue ------------------------------------------------
def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each movie with the days it was valid, written as a table."""
    return stored(history.movie_history(_all_silver(spark, folder, history.HISTORY_ATTRIBUTES)), "movie-history")


def stale_links(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge links that a movie's newest catalogue data no longer names."""
    return history.stale_links(_all_silver(spark, folder, list(history.BRIDGE_COLUMNS)))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share and shift of each column on each capture day against the day before it."""
    columns = [c for c in CATALOG_COLUMNS if c not in NON_CATEGORICAL]
    return history.profile_drift(_all_silver(spark, folder, columns), columns)


def duplicate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Films that the catalogue carries under several movie ids."""
    return duplicates.duplicate_movies(_all_silver(spark, folder, ["title", "release_date", "imdb_id"]))


def merge_duplicate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table with one row per film, however many movie ids carry it, written as a table."""
    silver = stored(_all_silver(spark, folder, [*MOVIE_SOURCE, "original_language", "status", "imdb_id"]), "film-sources")
    t = FeedTables(spark, folder)
    fact = GoldBuild(silver, prior_languages=t.warehouse_languages, run_ts=default_run_ts(t.snapshot_files), reused=False).fact_movies
    return stored(duplicates.merge_films(fact, duplicates.duplicate_movies(silver)), "films")


def conform_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension members that spell one name differently, after merging them in all gold tables."""
    return conform.conform_dimensions(gold_build(spark, folder), GoldStore(spark, scratch_path(spark, "conformed"), rebuilt=True))


def dashboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard tiles as they stood after every capture day."""
    silver = stored(_all_silver(spark, folder, history.HISTORY_ATTRIBUTES), "silver-states")
    return tiles.dashboard_history(history.movie_history(silver), silver, FeedTables(spark, folder).warehouse_languages)


def dashboard_update(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tiles and charts after the newest day's load changed the stored sums of all earlier days."""
    t = FeedTables(spark, folder)
    store = GoldStore(spark, scratch_path(spark, "dashboard"), rebuilt=True)
    silver = stored(_all_silver(spark, folder, tiles.STATE_COLUMNS), "silver-states")
    newest = F.col("ingest_date") == silver.agg(F.max("ingest_date")).scalar()
    for load in (silver.where(~newest), silver.where(newest)):
        tiles.load_cells(store, load, t.warehouse_languages)
    return tiles.cell_panels(store.read("cells"), store.read("languages"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every raw row of every file, and how many values typing lost."""
    t = FeedTables(spark, folder)
    return reconcile.load_reconciliation(t.catalog_rows, t.snapshot_files)


# ---- run log ----------------------------------------------------------------
def layer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, outcomes and duration median/max per layer of the run log."""
    return runlog.layer_latency(FeedTables(spark, folder).load_runs)


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files without a successful gold run, with their attempt history."""
    t = FeedTables(spark, folder)
    return runlog.pending_batches(t.snapshot_files, t.load_runs)


# ---- storage and worker pipelines -------------------------------------------
def _warehouse(spark: SparkSession) -> pipeline.Warehouse:
    return pipeline.Warehouse(spark, scratch_path(spark, "warehouse"))


def _prior(t: FeedTables) -> pipeline.PriorTables:
    return pipeline.PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)


def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot file validated and stored as text under its day and batch; read back."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    raw.raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    return raw_store.read_raw(spark, wh.raw)


def raw_snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Raw storage after storing every file once and the newest day's files again."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    stored = raw.raw_rows(t.catalog_rows, t.snapshot_files)
    raw_store.write_raw(stored, wh.raw)
    newest = raw_store.latest_day(spark, wh.raw)
    raw_store.write_raw(stored.where(F.col("ingest_date") == F.lit(newest)), wh.raw)
    return raw_store.read_raw(spark, wh.raw)


def latest_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest capture day of raw storage, read with partition pruning."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    raw_store.write_raw(raw.raw_rows(t.catalog_rows, t.snapshot_files), wh.raw)
    return raw_store.read_latest_day(spark, wh.raw)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver snapshot of the newest capture day, written with its profile; read back."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    raw.raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    return pipeline.silver_refresh(wh)


def parquet_partition_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Silver storage after writing every day once and the newest day again."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    every_day = silver_rows(t.catalog_rows, t.snapshot_files)
    silver_store.write_silver(every_day, wh.silver)
    newest = latest_silver(t.catalog_rows, t.snapshot_files)
    silver_store.write_silver(newest, wh.silver)
    return silver_store.read_silver(spark, wh.silver)


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Movie table after loading the newest silver day onto the prior warehouse."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    raw.raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    silver = pipeline.silver_refresh(wh, with_profile=False)
    return pipeline.gold_load(wh, silver, _prior(t), default_run_ts(t.snapshot_files), tag="latest")


def catalog_refresh(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """One worker run for the newest file (by default), after its day's earlier files."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    days = pipeline.file_days(t.snapshot_files)
    batch_id = batch_id or days[-1][0]
    day = dict(days)[batch_id]
    earlier = [b for b, d in days if d == day and b < batch_id]
    if earlier:
        raw.raw_ingest(t.catalog_rows.where(F.col("batch_id").isin(earlier)), t.snapshot_files, wh.raw, wh.quality)
    return pipeline.catalog_refresh(
        wh, t.catalog_rows, t.snapshot_files, batch_id, _prior(t), default_run_ts(t.snapshot_files)
    )


def catalog_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Movie table after replaying every file in capture order from the prior warehouse."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    return pipeline.catalog_history_load(
        wh, t.catalog_rows, t.snapshot_files, _prior(t), default_run_ts(t.snapshot_files)
    )


def resume_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Movie table after loading only the files without a successful gold run."""
    t = FeedTables(spark, folder)
    wh = _warehouse(spark)
    pending = [r[0] for r in runlog.pending_batches(t.snapshot_files, t.load_runs).select("batch_id").collect()]
    pipeline.ingest_days(wh, t.catalog_rows, t.snapshot_files, pending)
    return pipeline.replay(wh, t.snapshot_files, pending, _prior(t), default_run_ts(t.snapshot_files))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, name and foreign-key checks over the dimensions, bridges and history movie table."""
    g = gold_build(spark, folder)
    movies = catalog_history_load(spark, folder)

    def once(table: str) -> DataFrame:  # several checks read each table
        return stored(getattr(g, table), table)

    dims = {
        "dim_language": (once("dim_language"), "id", "language_code"),
        "dim_status": (once("dim_status"), "id", "status"),
        "dim_genre": (once("dim_genre"), "genre_id", "genre_name"),
        "dim_production_company": (once("dim_production_company"), "company_id", "company_name"),
        "dim_production_country": (once("dim_production_country"), "country_id", "country_name"),
    }
    bridges = {
        "bridge_movie_genre": (once("bridge_movie_genre"), "genre_id", "dim_genre"),
        "bridge_movie_language": (once("bridge_movie_language"), "language_id", "dim_language"),
        "bridge_movie_production_company": (once("bridge_movie_production_company"), "production_company_id", "dim_production_company"),
        "bridge_movie_production_country": (once("bridge_movie_production_country"), "production_country_id", "dim_production_country"),
    }
    return audit.integrity_audit(dims, movies, bridges)


# ---- load review ------------------------------------------------------------
def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the newest capture day would do to the movie table.

    Counts movies inserted, updated (any of the eight attributes differs),
    unchanged and kept (not in the day) when the day's movies are upserted
    onto the prior warehouse - a review step before running the gold load.
    """
    t = FeedTables(spark, folder)
    batch = dim_movies_rows(_latest_silver(spark, folder, MOVIE_SOURCE))
    changes = dimensional.upsert_changes(t.warehouse_movies, batch)
    return changes.groupBy("change").agg(F.count(F.lit(1)).alias("movies")).orderBy("change")
