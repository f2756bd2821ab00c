"""Keep the gold movie table current from a stream of snapshot files.

Files may arrive days late, after newer ones.  The result must not depend on
arrival order: a late file never replaces attributes taken from a later
capture day, and within one day the earlier file's row wins.  The stream
therefore keeps, as state, the first row of every (movie, capture day) -
one row per movie and day - and derives each affected movie's row from it:

* attributes come from the movie's latest capture day;
* ``updated_at`` is the load time when the movie is new or any two
  consecutive values in its day sequence (starting from the prior
  warehouse row) differ, and the prior value otherwise.

This equals replaying all files in capture order one by one.  A row whose raw
id an earlier file of its day already supplied is dropped, as in a replay; the
place of the first row of each (day, raw id) is kept for that.  Each
micro-batch publishes what it adds to the state, movies, dimensions and
bridges as one audited version tagged with the batch id of the epoch; a
replayed epoch finds its tag and does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.clean import dedup_keep_first
from reelhouse.plans.gold import movie_day_rows, movies_from_state
from reelhouse.plans.pipeline import GOLD_TABLES, PriorTables, Warehouse, check_additions, gold_additions
from reelhouse.plans.silver import clean_and_type, ensure_catalog_columns, with_ingest_date
from reelhouse.schema import CATALOG_COLUMNS, MOVIE_TABLE_COLUMNS, ROW_KEY
from reelhouse.session import materialize

STATE = "movie_days"
FIRST_ROWS = "first_rows"


def drop_displaced(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """``firsts`` without rows that come after an already seen row of their day and raw id."""
    best = seen.groupBy(F.col("ingest_date").alias("_day"), F.col("id").alias("_id")).agg(F.min(F.struct(*ROW_KEY)).alias("_seen"))
    same = firsts["ingest_date"].eqNullSafe(best["_day"]) & firsts["id"].eqNullSafe(best["_id"])
    joined = firsts.join(best, same, "left")
    return joined.where(F.col("_seen").isNull() | (F.struct(*ROW_KEY) <= F.col("_seen"))).select(*firsts.columns)


def merge_state(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Keep the earliest row per (movie, day) over the old state and new rows."""
    both = fresh if state is None else state.unionByName(fresh)
    return dedup_keep_first(both, ["movie_id", "ingest_date"], ROW_KEY)


def run_catalog_stream(
    spark: SparkSession,
    landing: str,
    files: DataFrame,
    wh: Warehouse,
    prior: PriorTables,
    run_ts: Column,
    checkpoint: str,
    schema,
    fmt: str = "parquet",
    bytes_per_batch: int = 1 << 30,
) -> DataFrame:
    """Process every landed file (then stop) and return the current movie table.

    A micro-batch takes all files that wait, up to about ``bytes_per_batch``,
    so its fixed cost doesn't come with every file.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        tag = f"epoch-{epoch_id}"
        if wh.gold.tag(tag):
            return
        rows = with_ingest_date(ensure_catalog_columns(batch), files).select("ingest_date", *ROW_KEY, *CATALOG_COLUMNS)
        firsts = dedup_keep_first(rows, ["ingest_date", "id"], ROW_KEY)
        seen, state = wh.gold.read(FIRST_ROWS), wh.gold.read(STATE)
        if seen is not None:
            firsts = drop_displaced(firsts, seen)
        firsts = materialize(firsts)
        silver = clean_and_type(firsts)
        fresh = movie_day_rows(silver)
        affected = fresh.select("movie_id").distinct()
        if state is not None:
            state = state.join(affected, "movie_id", "left_semi")
        movies = movies_from_state(merge_state(state, fresh), prior.movies, run_ts).select(*MOVIE_TABLE_COLUMNS)
        current = {name: wh.gold.read(name) for name in GOLD_TABLES}
        added = gold_additions(silver, current, prior, run_ts)
        before = prior.movies if current["dim_movies"] is None else current["dim_movies"]
        movies = before.select(*MOVIE_TABLE_COLUMNS).join(affected, "movie_id", "left_anti").unionByName(movies)
        added |= {"dim_movies": movies, STATE: fresh, FIRST_ROWS: firsts.select("ingest_date", "id", *ROW_KEY)}
        wh.gold.publish(added, tag, check_additions(current))

    stream = spark.readStream.schema(schema).format(fmt).option("maxBytesPerTrigger", bytes_per_batch).load(landing)
    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    movies = wh.gold.read("dim_movies")
    return movies if movies is not None else prior.movies.select(*MOVIE_TABLE_COLUMNS)
