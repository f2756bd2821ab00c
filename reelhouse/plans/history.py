"""What the catalogue said over time: movie history, links it dropped, and drift of its columns.

All three read the silver rows of every capture day.  The overwriting movie
table and the growing bridges keep only part of this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.clean import dedup_keep_first
from reelhouse.operators.multivalue import normalize_multivalue
from reelhouse.operators.ranking import running_totals
from reelhouse.schema import LIST_COLUMNS, ROW_KEY, SILVER_TYPES
from reelhouse.session import stored

# Attributes whose change starts a new period of a movie.
HISTORY_ATTRIBUTES = [
    "title", "status", "original_language", "release_date", "revenue", "budget", "vote_average", "vote_count",
    "popularity",
]

# The bridge that each silver column feeds.
BRIDGE_COLUMNS = {
    "genres": "bridge_movie_genre",
    "original_language": "bridge_movie_language",
    "production_companies": "bridge_movie_production_company",
    "production_countries": "bridge_movie_production_country",
}


def movie_history(silver: DataFrame) -> DataFrame:
    """One row per movie and unbroken run of equal states, with the days it was valid.

    A movie's state on a day is its first row of that day; on days without the
    movie its last state goes on.  ``valid_to`` is the day the next state
    begins, NULL for the current one.  The windows hold one row per movie and
    day, however often a day's files repeat the movie.
    """
    rows = silver.select("ingest_date", *ROW_KEY, "id", *HISTORY_ATTRIBUTES).where("id is not null")
    days = dedup_keep_first(rows, ["id", "ingest_date"], ROW_KEY)
    by_day = Window.partitionBy("id").orderBy("ingest_date")
    same = F.lag(F.lit(True)).over(by_day).isNotNull()
    for name in HISTORY_ATTRIBUTES:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(by_day))
    starts = days.withColumn("_same", same).where("not _same")
    return starts.select(
        F.col("id").alias("movie_id"),
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(by_day).alias("valid_to"),
        *HISTORY_ATTRIBUTES,
    )


def stale_links(silver: DataFrame) -> DataFrame:
    """Movie links in the bridges that the movie's newest data no longer names.

    The bridges link a movie to every member that any of its silver rows
    named.  Its current members are those of one row: the first, by batch and
    line, of the newest day on which the movie has members for that bridge.
    ``last_seen`` is the newest day on which a row named the member.
    """
    keyed = silver.where("id is not null").select("ingest_date", *ROW_KEY, "id", *BRIDGE_COLUMNS)
    lists = normalize_multivalue(keyed, LIST_COLUMNS).withColumn(
        "original_language", F.array_compact(F.array("original_language"))
    )
    fields = [F.struct(F.lit(bridge).alias("bridge"), F.col(c).alias("members")) for c, bridge in BRIDGE_COLUMNS.items()]
    named = stored(
        lists.select("id", (-F.unix_date("ingest_date")).alias("age"), *ROW_KEY, F.inline(F.array(*fields))).where(F.size("members") > 0),
        "named-members",
    )
    current = dedup_keep_first(named, ["bridge", "id"], ["age", *ROW_KEY]).select("bridge", "id", F.col("members").alias("current"))
    links = named.select("bridge", "id", "age", F.explode("members").alias("member")).groupBy("bridge", "id", "member").agg(
        F.date_from_unix_date(-F.min("age")).alias("last_seen")
    )
    stale = links.join(current, ["bridge", "id"]).where(~F.array_contains("current", F.col("member")))
    return stale.select("bridge", F.col("id").alias("movie_id"), "member", "last_seen")


def _value(column: str) -> Column:
    """A silver value in the field of its kind, so that all columns share one table without losing digits."""
    kind = SILVER_TYPES.get(column)
    whole = real = word = F.lit(None)
    if kind is None or kind.typeName() == "boolean":
        word = F.col(column)
    elif kind.typeName() == "double":
        real = F.col(column)
    else:
        whole = F.unix_date(column) if kind.typeName() == "date" else F.col(column)
    return F.struct(
        F.lit(column).alias("column_name"),
        whole.cast("decimal(22,2)").alias("whole"),
        real.cast("double").alias("real"),
        word.cast("string").alias("word"),
    )


def profile_drift(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL share and shift of each column on each capture day against the day before it.

    ``shift`` is between 0 and 1.  For ordered columns it is the greatest
    difference between the two days' shares of values up to any value; for
    text and flags it is half the sum of the differences of each value's
    shares.  It is NULL when a day has only NULLs.  Counts are weighed with
    the other day's size instead of divided, so sums stay exact.
    """
    value = ["whole", "real", "word"]
    counts = stored(
        silver.select("ingest_date", F.inline(F.array(*[_value(c) for c in columns])))
        .groupBy("ingest_date", "column_name", *value)
        .agg(F.count("*").alias("n")),
        "value-counts",
    )
    known = F.expr("whole is not null or real is not null or word is not null")
    sizes = counts.groupBy("ingest_date", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("filled")
    )
    by_day = Window.partitionBy("column_name").orderBy("ingest_date")
    days = stored(
        sizes.select(
            "ingest_date",
            "column_name",
            "filled",
            F.bround(100.0 * (F.col("rows") - F.col("filled")) / F.col("rows"), 2).alias("null_percent"),
            F.lag("ingest_date").over(by_day).alias("previous_date"),
            F.lag("filled").over(by_day).alias("previous_filled"),
            F.lead("ingest_date").over(by_day).alias("next_date"),
            F.lead("filled").over(by_day).alias("next_filled"),
        ).withColumn("previous_null_percent", F.lag("null_percent").over(by_day)),
        "profile-days",
    )
    # Each count adds to its own day's comparison and is taken off the next day's.
    exact = F.col("n").cast("decimal(19,0)")
    parts = F.array(
        F.struct(F.col("previous_date").isNotNull().alias("used"), F.col("ingest_date").alias("day"), (exact * F.col("previous_filled")).alias("part")),
        F.struct(F.col("next_date").isNotNull().alias("used"), F.col("next_date").alias("day"), (-exact * F.col("next_filled")).alias("part")),
    )
    moved = (
        counts.where(known)
        .join(days.select("ingest_date", "column_name", "previous_date", "previous_filled", "next_date", "next_filled"), ["ingest_date", "column_name"])
        .select("column_name", *value, F.inline(parts))
        .where("used")
        .groupBy("day", "column_name", *value)
        .agg(F.sum("part").cast("decimal(38,0)").alias("part"))
    )
    ordered = [c for c in columns if c in SILVER_TYPES and SILVER_TYPES[c].typeName() != "boolean"]
    is_ordered = F.col("column_name").isin(ordered)
    steps = running_totals(moved.where(is_ordered), ["day", "column_name"], ["whole", "real"], "part")
    shifts = (
        steps.groupBy("day", "column_name")
        .agg(F.max(F.abs("total")).cast("double").alias("distance"))
        .unionByName(
            moved.where(~is_ordered)
            .groupBy("day", "column_name")
            .agg((F.sum(F.abs("part")).cast("double") / 2).alias("distance"))
        )
        .withColumnRenamed("day", "ingest_date")
    )
    pairs = F.col("filled").cast("double") * F.col("previous_filled")
    return (
        days.where("previous_date is not null")
        .join(shifts, ["ingest_date", "column_name"], "left")
        .select(
            "ingest_date",
            "column_name",
            "previous_date",
            "null_percent",
            "previous_null_percent",
            F.when(pairs > 0, F.round(F.col("distance") / pairs, 6)).alias("shift"),
        )
    )
