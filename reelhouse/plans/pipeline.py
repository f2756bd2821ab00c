"""Worker pipelines: raw ingest, silver refresh and gold load, chained.

Layers hand over only through written data: raw CSV, silver Parquet and
versioned gold tables under one warehouse root.  Every layer attempt is
recorded in a run log (start, end, outcome), and every gold load is
committed under a tag (its batch id), so a rerun skips finished steps and a
stopped run resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import logging
import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import audit, profile
from reelhouse.operators.clean import dedup_keep_first
from reelhouse.operators.dimensional import max_key, upsert_movies
from reelhouse.plans.gold import LIST_DIMENSIONS, GoldBuild, dim_movies_rows, upsert_movie_days
from reelhouse.plans.raw import raw_ingest
from reelhouse.plans.silver import capture_days, clean_and_type, restrict_to_batches
from reelhouse.schema import CATALOG_COLUMNS, MOVIE_TABLE_COLUMNS, NON_CATEGORICAL, NUMERIC_COLUMNS, ROW_KEY, TEXT_COLUMNS
from reelhouse.session import materialize
from reelhouse.sources.gold_store import GoldStore
from reelhouse.sources.raw_store import RAW_COLUMNS, latest_day, read_day, read_raw, stored_days
from reelhouse.sources.silver_store import read_silver, write_day_tables, write_silver

log = logging.getLogger(__name__)

GOLD_TABLES = [
    "dim_movies", "dim_language", "dim_genre", "dim_production_company", "dim_production_country",
    "bridge_movie_genre", "bridge_movie_language", "bridge_movie_production_company",
    "bridge_movie_production_country",
]


class Warehouse:
    """The folders of one warehouse below a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.quality = f"{self.root}/quality"
        self.silver = f"{self.root}/silver"
        self.profile = f"{self.root}/profile"
        self.run_log = f"{self.root}/run_log"
        self.gold = GoldStore(spark, f"{self.root}/gold")


@dataclass
class PriorTables:
    """Warehouse tables as they were before the first load into this root."""

    movies: DataFrame
    languages: DataFrame | None = None
    genres: DataFrame | None = None


# ---- silver ---------------------------------------------------------------
def silver_refresh(
    wh: Warehouse,
    day: dt.date | None = None,
    upto_batch: str | None = None,
    with_profile: bool = True,
) -> DataFrame:
    """Build, write and return the silver snapshot of one capture day.

    The day defaults to the newest stored raw day; ``upto_batch`` limits it
    to files whose batch id is not greater.  Rewriting a day replaces only
    that day.  The day's profile tables are written beside it.
    """
    spark = wh.spark
    day = day or latest_day(spark, wh.raw)
    rows = read_day(spark, wh.raw, day)
    if upto_batch is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(upto_batch))
    if rows.limit(1).count() == 0:
        raise FileNotFoundError(f"raw partition {day} holds no snapshot file to refresh")
    silver = clean_and_type(dedup_keep_first(rows, ["ingest_date", "id"], ROW_KEY))
    write_silver(silver, wh.silver)
    written = read_silver(spark, wh.silver).where(F.col("ingest_date") == F.lit(day))
    if with_profile:
        write_day_tables(profile_tables(written), wh.profile, [day])
    return written


def day_steps(wh: Warehouse, steps: dict[str, dt.date]) -> DataFrame:
    """(ingest_date, steps): the batch ids in ``steps`` of each capture day, in order; one short row for each day."""
    days: dict[dt.date, list[str]] = {}
    for batch in sorted(steps):
        days.setdefault(steps[batch], []).append(batch)
    return F.broadcast(wh.spark.createDataFrame([*days.items()], "ingest_date date, steps array<string>"))


def refresh_days(wh: Warehouse, steps: dict[str, dt.date], with_profile: bool = True) -> DataFrame:
    """What ``silver_refresh`` leaves after all files in ``steps`` (batch id and capture day), for all their days at once."""
    days = set(steps.values())
    if missing := days - set(stored_days(wh.spark, wh.raw)):
        raise FileNotFoundError(f"raw partition {min(missing)} holds no snapshot file to refresh")
    rows = read_raw(wh.spark, wh.raw).where(F.col("ingest_date").isin(*days)).join(day_steps(wh, steps), "ingest_date")
    rows = rows.where(F.col("batch_id") <= F.element_at("steps", -1)).select(*RAW_COLUMNS)
    write_silver(clean_and_type(dedup_keep_first(rows, ["ingest_date", "id"], ROW_KEY)), wh.silver)
    written = read_silver(wh.spark, wh.silver).where(F.col("ingest_date").isin(*days))
    if with_profile:
        write_day_tables(profile_tables(written), wh.profile, days)
    return written


def profile_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The profile of each day's silver snapshot, one table per section."""
    by = ["ingest_date"]
    candidates = [c for c in TEXT_COLUMNS if c not in NON_CATEGORICAL]
    chosen = materialize(profile.categorical_columns(silver, candidates, by=by))
    names = [r[0] for r in chosen.select("column_name").distinct().collect()]
    numeric = materialize(profile.numeric_profile(silver, NUMERIC_COLUMNS, by))
    return {
        "profile_nulls": profile.null_profile(silver, CATALOG_COLUMNS, by),
        "profile_numeric": numeric,
        # The median is the 0.5 quantile of the numeric summary.
        "profile_median": numeric.select(*by, "column_name", F.col("q50").alias("median")),
        "profile_skew": profile.skew_profile(silver, NUMERIC_COLUMNS, by),
        "profile_categorical_columns": chosen,
        "profile_top_categories": profile.top_values(silver, names, by=by).join(chosen, [*by, "column_name"], "left_semi"),
        "profile_top_revenue": profile.top_rows(
            silver.where(F.col("revenue").isNotNull()),
            [F.col("revenue").desc(), F.col("batch_id"), F.col("line_no")],
            ["title", "revenue"],
            by=by,
        ),
        "profile_top_rated": profile.top_rows(
            silver.where(F.col("vote_average").isNotNull()),
            [F.col("vote_average").desc(), F.col("batch_id"), F.col("line_no")],
            ["title", "vote_average"],
            by=by,
        ),
        "profile_language_distribution": profile.frequency_rank(silver, "original_language", 10, by),
    }


# ---- gold -----------------------------------------------------------------
def gold_additions(
    silver_day: DataFrame,
    current: dict[str, DataFrame | None],
    prior: PriorTables,
    run_ts: Column,
) -> dict[str, DataFrame]:
    """What loading one silver day, or several with a column ``step``, writes to each gold table.

    Dimensions gain new members and bridges new pairs; the movie table is
    written whole.  The first load adds the prior tables too.
    """
    first = current.get("dim_movies") is None
    movies, languages, genres = (
        (prior.movies, prior.languages, prior.genres) if first else (current["dim_movies"], current["dim_language"], current["dim_genre"])
    )
    build = GoldBuild(
        silver_day,
        prior_languages=languages,
        prior_genres=genres,
        prior_companies=current.get("dim_production_company"),
        prior_countries=current.get("dim_production_country"),
        run_ts=run_ts,
    )
    if "step" in build.silver.columns:
        added = {"dim_movies": upsert_movie_days(movies, build.silver, run_ts)}
    else:
        added = {"dim_movies": upsert_movies(movies.select(*MOVIE_TABLE_COLUMNS), dim_movies_rows(build.silver), run_ts)}
    for name in GOLD_TABLES[1:]:
        rows, old = getattr(build, name), current.get(name)
        if old is not None and name.startswith("dim_"):
            # Keys of new members follow the greatest one, so the filter leaves old members unread.
            key = rows.columns[0]
            rows = rows.where(F.col(key) > max_key(old, key))
        elif old is not None:
            rows = rows.join(old, rows.columns, "left_anti")
        added[name] = rows
    return added


def audit_tables(tables: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None) -> DataFrame:
    """Integrity report of a set of gold tables (bridge model), or of what a load adds to ``existing`` ones."""
    dims = {"dim_language": (tables["dim_language"], "id", "language_code")}
    for _, (dim, key, name, _) in LIST_DIMENSIONS.items():
        dims[dim] = (tables[dim], key, name)
    bridges = {"bridge_movie_language": (tables["bridge_movie_language"], "language_id", "dim_language")}
    for _, (dim, _, _, bkey) in LIST_DIMENSIONS.items():
        bridges["bridge_movie_" + dim[len("dim_"):]] = (tables["bridge_movie_" + dim[len("dim_"):]], bkey, dim)
    return audit.integrity_audit(dims, tables["dim_movies"], bridges, existing)


def check_additions(current: dict[str, DataFrame | None]) -> Callable[[dict[str, DataFrame]], None]:
    """A check for what a load writes beside the ``current`` tables; it raises when the integrity report shows a violation."""
    existing = {name: rows for name, rows in current.items() if rows is not None}
    return lambda written: audit.assert_clean(audit_tables(written, existing))


def gold_load(wh: Warehouse, silver_day: DataFrame, prior: PriorTables, run_ts: Column, tag: str = "") -> DataFrame:
    """Load one silver day into the gold model, all or nothing; returns the movie table.

    Dimensions gain new members with stable keys, movies are upserted,
    bridges gain new pairs.  What the load adds is audited before the commit;
    a failure anywhere leaves the previous committed version in place.
    """
    if tag and wh.gold.tag(tag):
        log.info("gold load %s already committed; skipping", tag)
        return wh.gold.read("dim_movies")
    current = {name: wh.gold.read(name) for name in GOLD_TABLES}
    wh.gold.publish(gold_additions(silver_day, current, prior, run_ts), tag, check_additions(current))
    return wh.gold.read("dim_movies")


def load_days(wh: Warehouse, silver: DataFrame, steps: dict[str, dt.date], prior: PriorTables, run_ts: Column) -> None:
    """Load the files in ``steps`` as ``gold_load`` would one by one, with the same keys, and publish all of them at once.

    ``silver`` holds their days as ``refresh_days`` left them.  A row takes
    part from the first of its day's loads that isn't before its own file.
    """
    step = F.array_min(F.filter("steps", lambda s: s >= F.col("batch_id")))
    rows = silver.join(day_steps(wh, steps), "ingest_date").withColumn("step", step).drop("steps")
    current = {name: wh.gold.read(name) for name in GOLD_TABLES}
    wh.gold.publish(gold_additions(rows, current, prior, run_ts), sorted(steps), check_additions(current))


# ---- run log and worker runs ------------------------------------------------
class RunLog:
    """Log of layer attempts: (run_id, batch_id, layer, started_at, finished_at, outcome, message).

    An attempt is written when it starts and again when it ends, so an attempt
    whose worker was stopped stays visible without an end.
    """

    SCHEMA = "run_id bigint, batch_id string, layer string, started_at timestamp, finished_at timestamp, outcome string, message string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """One row per attempt; an empty table before the first one."""
        try:
            rows = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.SCHEMA)
        ends = [F.max(c).alias(c) for c in ("finished_at", "outcome", "message")]
        return rows.groupBy("run_id", "batch_id", "layer", "started_at").agg(*ends)

    def next_run_id(self) -> int:
        v = self.read().agg(F.max("run_id")).first()[0]
        return int(v) + 1 if v is not None else 1

    def record(self, run_id, batches, layer, started, finished=None, outcome=None, message=None) -> None:
        rows = [(run_id, batch, layer, started, finished, outcome, message) for batch in batches]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _now() -> dt.datetime:
    return dt.datetime.now()


def run_layer(runlog: RunLog, run_id: int, batches: list[str], layer: str, fn):
    """Run one layer for some files, logging its start, end and outcome; failures are re-raised."""
    started = _now()
    runlog.record(run_id, batches, layer, started)
    try:
        result = fn()
    except Exception as exc:
        runlog.record(run_id, batches, layer, started, _now(), "failed", "".join(traceback.format_exception_only(exc)))
        raise
    runlog.record(run_id, batches, layer, started, _now(), "succeeded")
    return result


def file_days(files: DataFrame) -> list[tuple[str, dt.date]]:
    """(batch_id, capture day) of every file in batch order; one row per file."""
    return [(r[0], r[1]) for r in capture_days(files).orderBy("batch_id").collect()]


def catalog_refresh(
    wh: Warehouse,
    rows: DataFrame,
    files: DataFrame,
    batch_id: str,
    prior: PriorTables,
    run_ts: Column,
) -> DataFrame:
    """One worker run for a newly arrived file: raw, then silver of its day, then gold."""
    runlog = RunLog(wh.spark, wh.run_log)
    run_id = runlog.next_run_id()
    day = dict(file_days(files))[batch_id]
    mine = rows.where(F.col("batch_id") == F.lit(batch_id))
    run_layer(runlog, run_id, [batch_id], "raw", lambda: raw_ingest(mine, files, wh.raw, wh.quality))
    silver = run_layer(runlog, run_id, [batch_id], "silver", lambda: silver_refresh(wh, day, batch_id))
    return run_layer(runlog, run_id, [batch_id], "gold", lambda: gold_load(wh, silver, prior, run_ts, tag=batch_id))


def ingest_days(wh: Warehouse, rows: DataFrame, files: DataFrame, batches: list[str]) -> None:
    """Store every file of the capture days that ``batches`` belong to, as one logged raw layer."""
    days = file_days(files)
    wanted = {day for batch, day in days if batch in set(batches)}
    if not wanted:
        return
    mine = restrict_to_batches(rows, capture_days(files).where(F.col("ingest_date").isin(*wanted))).drop("ingest_date")
    runlog = RunLog(wh.spark, wh.run_log)
    stored = [batch for batch, day in days if day in wanted]
    run_layer(runlog, runlog.next_run_id(), stored, "raw", lambda: raw_ingest(mine, files, wh.raw, wh.quality))


def replay(
    wh: Warehouse,
    files: DataFrame,
    batches: list[str],
    prior: PriorTables,
    run_ts: Column,
    with_profile: bool = True,
) -> DataFrame:
    """Silver and gold steps for ``batches`` in batch order over stored raw files.

    The result is that of refreshing each file's day up to that file and
    loading it, file after file, but each layer handles all files at once.
    Files already committed are skipped, so a stopped replay can be rerun.
    """
    done, days = wh.gold.tags(), dict(file_days(files))
    steps = {batch: days[batch] for batch in sorted(batches) if batch not in done}
    if steps:
        runlog = RunLog(wh.spark, wh.run_log)
        run_id = runlog.next_run_id()
        silver = run_layer(runlog, run_id, list(steps), "silver", lambda: refresh_days(wh, steps, with_profile))
        run_layer(runlog, run_id, list(steps), "gold", lambda: load_days(wh, silver, steps, prior, run_ts))
    movies = wh.gold.read("dim_movies")
    return movies if movies is not None else prior.movies.select(*MOVIE_TABLE_COLUMNS)


def catalog_history_load(
    wh: Warehouse,
    rows: DataFrame,
    files: DataFrame,
    prior: PriorTables,
    run_ts: Column,
    with_profile: bool = True,
) -> DataFrame:
    """Ingest every file, then replay all of them in capture order; returns the movie table."""
    batches = [b for b, _ in file_days(files)]
    ingest_days(wh, rows, files, batches)
    return replay(wh, files, batches, prior, run_ts, with_profile)
