"""What became of every raw row between its file and the fact table."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.clean import coerce_catalog, normalize_nulls
from reelhouse.plans.silver import ensure_catalog_columns, silver_rows
from reelhouse.schema import SILVER_TYPES
from reelhouse.session import stored


def load_reconciliation(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, its rows by what became of them, and the cells that lost their value in typing.

    A row is ``repeated`` (not the first of its day with its raw id text),
    ``keyless`` (no usable id), ``shadowed`` (an earlier row of the day has the
    same id), ``superseded`` (a later day has the movie) or ``current`` (the
    movie's row in the fact table).  The five add up to ``row_count``.  Only
    counts per file and the first places of ids are shuffled, so a movie that
    fills a large part of all files costs one row per map task.
    """
    typed = list(SILVER_TYPES)
    text = normalize_nulls(ensure_catalog_columns(rows).select("batch_id", *typed)).withColumns({f"_{c}": F.col(c) for c in typed})
    lost = reduce(add, [(F.col(f"_{c}").isNotNull() & F.col(c).isNull()).cast("long") for c in typed])
    read = coerce_catalog(text).groupBy("batch_id").agg(F.count("*").alias("row_count"), F.sum(lost).alias("lost_values"))

    silver = stored(silver_rows(rows, files, columns=["id"]).select("ingest_date", "batch_id", "line_no", "id"), "silver-places")
    firsts = silver.where("id is not null").groupBy("id", "ingest_date").agg(F.min(F.struct("batch_id", "line_no")).alias("place"))
    movies = firsts.groupBy("id").agg(F.max_by("place", "ingest_date").alias("place"))
    per_file = lambda places, name: places.groupBy("place.batch_id").agg(F.count("*").alias(name))
    kept = silver.groupBy("batch_id").agg(F.count("*").alias("kept"), F.count("id").alias("keyed"))
    parts = [read, kept, per_file(firsts, "first"), per_file(movies, "current")]
    joined = reduce(lambda a, b: a.join(b, "batch_id", "left"), parts, files.select("batch_id")).na.fill(0)
    return joined.select(
        "batch_id",
        "row_count",
        (F.col("row_count") - F.col("kept")).alias("repeated"),
        (F.col("kept") - F.col("keyed")).alias("keyless"),
        (F.col("keyed") - F.col("first")).alias("shadowed"),
        (F.col("first") - F.col("current")).alias("superseded"),
        "current",
        "lost_values",
    )
