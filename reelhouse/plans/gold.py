"""Gold layer: dimensions, bridges, the movie table and the star schema.

Two gold models are built from the same silver rows:

* the bridge model - ``dim_movies`` (upserted movie table), ``dim_language``,
  ``dim_genre``, ``dim_production_company``, ``dim_production_country`` and
  one bridge table per dimension, grown incrementally;
* the star model - ``fact_movies`` with foreign keys to ``dim_language`` and
  ``dim_status``, which the dashboard queries read.

``GoldBuild`` derives every table from one silver DataFrame, storing the
silver rows and the parsed list members once, so each table costs one pass
over already reduced data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.clean import dedup_keep_first, derive_profit, fill_defaults, profit_expr
from reelhouse.operators.dimensional import bridge_pairs, extend_dimension
from reelhouse.operators.multivalue import explode_multivalue, normalize_multivalue
from reelhouse.schema import LIST_COLUMNS, MOVIE_ATTRIBUTES, MOVIE_COLUMNS, MOVIE_TABLE_COLUMNS, ROW_KEY
from reelhouse.session import stored

# (dimension, key column, name column, list field, bridge key column)
LIST_DIMENSIONS = {
    "genres": ("dim_genre", "genre_id", "genre_name", "genre_id"),
    "production_companies": ("dim_production_company", "company_id", "company_name", "production_company_id"),
    "production_countries": ("dim_production_country", "country_id", "country_name", "production_country_id"),
}


def default_run_ts(files: DataFrame) -> Column:
    """Load time used when none is given: the arrival of the newest file.

    A scalar subquery, evaluated inside the plans that use it.
    """
    newest = F.coalesce(F.max("arrived_at"), F.timestamp_micros(F.lit(0)))
    return files.agg(newest).scalar()


# Silver columns a movie row is built from.  Rows are pruned to these before
# deduplication: the whole row travels inside the aggregate, where column
# pruning cannot reach.
MOVIE_SOURCE_COLUMNS = [
    "ingest_date", *ROW_KEY, "id", "title", "release_date", "revenue", "budget", "vote_average", "vote_count",
    "popularity", "original_language", "status",
]


# Silver columns any gold table is built from.
GOLD_SOURCE_COLUMNS = [*MOVIE_SOURCE_COLUMNS, *LIST_COLUMNS]


#: Columns of the star model's fact table.
FACT_COLUMNS = [
    "movie_id", "title", "release_date", "revenue", "budget", "profit", "vote_average", "vote_count", "popularity",
    "dim_language_id", "dim_status_id", "updated_at",
]


def movie_rows(silver: DataFrame) -> DataFrame:
    """One row per movie id of one day's silver rows: the first by batch and line."""
    keyed = silver.select(*MOVIE_SOURCE_COLUMNS).where(F.col("id").isNotNull())
    return dedup_keep_first(keyed, ["id"], ROW_KEY)


def dim_movies_rows(silver_day: DataFrame) -> DataFrame:
    """The day's movies as the upsert receives them: first row per id, defaults filled."""
    first = derive_profit(movie_rows(silver_day)).withColumnRenamed("id", "movie_id")
    return fill_defaults(first.select(*MOVIE_COLUMNS))


def movie_day_rows(silver: DataFrame) -> DataFrame:
    """First row of each (movie, capture day) with the loader's defaults, and its position."""
    keyed = silver.select(*MOVIE_SOURCE_COLUMNS).where(F.col("id").isNotNull())
    firsts = dedup_keep_first(keyed, ["ingest_date", "id"], ROW_KEY)
    staged = derive_profit(firsts).withColumnRenamed("id", "movie_id")
    return fill_defaults(staged.select("ingest_date", *ROW_KEY, *MOVIE_COLUMNS))


def movies_from_state(state: DataFrame, prior: DataFrame, run_ts: Column) -> DataFrame:
    """Movie rows of every movie in ``state``, from its day sequence and prior row.

    A movie's days are a bounded sequence (one row per capture day), so the
    window per movie is small even for the most frequent movie.
    """
    w = Window.partitionBy("movie_id").orderBy("ingest_date")
    attrs = F.struct(*[F.col(c) for c in MOVIE_ATTRIBUTES])
    seq = state.select("movie_id", "ingest_date", attrs.alias("_a"))
    seq = seq.withColumn("_prev", F.lag("_a").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    p = prior.select("movie_id", F.struct(*[F.col(c) for c in MOVIE_ATTRIBUTES]).alias("_p"), "updated_at")
    j = seq.join(p, "movie_id", "left")
    before = F.when(F.col("_first"), F.col("_p")).otherwise(F.col("_prev"))
    step_changed = (F.col("_first") & F.col("_p").isNull()) | ~before.eqNullSafe(F.col("_a"))
    per_movie = j.groupBy("movie_id").agg(
        F.max_by("_a", "ingest_date").alias("_cur"),
        F.bool_or(step_changed).alias("_changed"),
        F.first("updated_at", ignorenulls=True).alias("_prior_ts"),
    )
    return per_movie.select(
        "movie_id",
        *[F.col(f"_cur.{c}").alias(c) for c in MOVIE_ATTRIBUTES],
        F.when(F.col("_changed"), run_ts.cast("timestamp")).otherwise(F.col("_prior_ts")).alias("updated_at"),
    )


def upsert_movie_days(movies: DataFrame, silver: DataFrame, run_ts: Column) -> DataFrame:
    """The movie table after upserting the silver rows of several days, one day after the other."""
    state = stored(movie_day_rows(silver), "movie-days")
    others = movies.select(*MOVIE_TABLE_COLUMNS).join(state.select("movie_id").distinct(), "movie_id", "left_anti")
    return others.unionByName(movies_from_state(state, movies, run_ts).select(*MOVIE_TABLE_COLUMNS))


def current_movie_rows(silver_all: DataFrame, columns: Sequence[str] = MOVIE_SOURCE_COLUMNS) -> DataFrame:
    """Per movie id, its first silver row within the latest capture day holding it."""
    keyed = (
        silver_all.select(*dict.fromkeys(["ingest_date", *ROW_KEY, *columns]))
        .where(F.col("id").isNotNull())
        .withColumn("_neg_day", -F.unix_date("ingest_date"))
    )
    return dedup_keep_first(keyed, ["id"], ["_neg_day", *ROW_KEY]).drop("_neg_day")


class GoldBuild:
    """All gold tables derived from silver rows of one or more capture days.

    ``silver`` holds the silver rows (with ``ingest_date``); ``prior_*`` are
    the dimensions before this load (None builds from scratch).  Tables need
    only the silver columns that they are built from, and facts have the
    attributes whose columns are there.  With a column ``step``, new members
    get their keys step by step, as if each step were a load.  ``reused`` stores the silver rows,
    for builds that read them more than once.
    """

    def __init__(
        self,
        silver: DataFrame,
        *,
        prior_languages: DataFrame | None = None,
        prior_genres: DataFrame | None = None,
        prior_companies: DataFrame | None = None,
        prior_countries: DataFrame | None = None,
        run_ts: Column | None = None,
        reused: bool = True,
    ):
        self.order = [c for c in ("step",) if c in silver.columns]
        silver = silver.select(*self.order, *[c for c in GOLD_SOURCE_COLUMNS if c in silver.columns])
        self.silver = stored(silver, "silver-rows") if reused else silver
        self.prior_languages = prior_languages
        self.prior = {
            "genres": prior_genres,
            "production_companies": prior_companies,
            "production_countries": prior_countries,
        }
        self.run_ts = run_ts if run_ts is not None else F.current_timestamp()
        self._members: dict[str, DataFrame] = {}
        self._dims: dict[str, DataFrame] = {}

    def list_members(self, field: str) -> DataFrame:
        """(id, field, position, member) for every member of one list column.

        Each column is parsed once per build and stored, since its
        dimension and its bridge both read it.
        """
        if field not in self._members:
            parsed = normalize_multivalue(self.silver.select("id", *self.order, field), [field])
            self._members[field] = stored(explode_multivalue(parsed, ["id", *self.order], [field]), "list-members")
        return self._members[field]

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def dim_language(self) -> DataFrame:
        prior = None
        if self.prior_languages is not None:
            key, name = self.prior_languages.columns[:2]
            prior = self.prior_languages.select(F.col(key).alias("id"), F.col(name).alias("language_code"))
        codes = self.silver.select(*self.order, F.col("original_language").alias("language_code"))
        return extend_dimension(prior, codes, "language_code", "id", self.order)

    @cached_property
    def dim_status(self) -> DataFrame:
        statuses = self.silver.select("status")
        return extend_dimension(None, statuses, "status", "id")

    def list_dimension(self, field: str) -> DataFrame:
        """The dimension of one list column, extended with its new members."""
        if field not in self._dims:
            _, key, name, _ = LIST_DIMENSIONS[field]
            names = self.list_members(field).select(*self.order, F.col("member").alias(name))
            prior = self.prior[field]
            if prior is not None:
                prior = prior.select(F.col(prior.columns[0]).alias(key), F.col(prior.columns[1]).alias(name))
            self._dims[field] = extend_dimension(prior, names, name, key, self.order)
        return self._dims[field]

    @property
    def dim_genre(self) -> DataFrame:
        return self.list_dimension("genres")

    @property
    def dim_production_company(self) -> DataFrame:
        return self.list_dimension("production_companies")

    @property
    def dim_production_country(self) -> DataFrame:
        return self.list_dimension("production_countries")

    # ---- bridges ----------------------------------------------------------
    def list_bridge(self, field: str) -> DataFrame:
        _, key, name, bridge_key = LIST_DIMENSIONS[field]
        links = self.list_members(field).select(
            F.col("id").alias("movie_id"), F.col("member").alias(name)
        )
        return bridge_pairs(links, self.list_dimension(field), "movie_id", name, key, bridge_key)

    @property
    def bridge_movie_genre(self) -> DataFrame:
        return self.list_bridge("genres")

    @property
    def bridge_movie_production_company(self) -> DataFrame:
        return self.list_bridge("production_companies")

    @property
    def bridge_movie_production_country(self) -> DataFrame:
        return self.list_bridge("production_countries")

    @property
    def bridge_movie_language(self) -> DataFrame:
        links = self.silver.select(F.col("id").alias("movie_id"), "original_language")
        return bridge_pairs(
            links,
            self.dim_language.withColumnRenamed("language_code", "original_language"),
            "movie_id",
            "original_language",
            "id",
            "language_id",
        )

    # ---- star model -------------------------------------------------------
    @property
    def fact_movies(self) -> DataFrame:
        known = set(self.silver.columns)
        facts = current_movie_rows(self.silver, [c for c in MOVIE_SOURCE_COLUMNS if c in known])
        if "original_language" in known:
            lang = self.dim_language.select(F.col("id").alias("dim_language_id"), "language_code")
            facts = facts.join(lang, F.col("original_language") == F.col("language_code"), "left")
        if "status" in known:
            status = self.dim_status.select(F.col("id").alias("dim_status_id"), F.col("status").alias("_st"))
            facts = facts.join(status, F.col("status") == F.col("_st"), "left")
        if {"revenue", "budget"} <= known:
            facts = facts.withColumn("profit", profit_expr())
        facts = facts.withColumn("updated_at", self.run_ts.cast("timestamp")).withColumnRenamed("id", "movie_id")
        return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])
