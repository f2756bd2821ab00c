"""Dimensional loading: stable surrogate keys, dimension growth, bridge
pairs and the movie upsert, all on plain Parquet tables.

Surrogate keys are never recomputed for existing members.  New members get
consecutive keys after the current maximum in ascending binary order of
their text.  Numbering uses a global sort: the sorted members are
materialized once, each partition counts its rows, and a partition's start
key is the sum of the counts before it.  Only one row per partition reaches
the driver side of the plan, so the dimension can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.schema import MOVIE_ATTRIBUTES, MOVIE_COLUMNS
from reelhouse.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_keys(members: DataFrame, name: str, key: str, start: int, order: Sequence[str] = ()) -> DataFrame:
    """Number distinct ``members[name]`` from ``start`` by the ``order`` columns, then in ascending binary order."""
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (
        members.select(*order, name)
        .orderBy(*order, name)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    # One row per partition of the sorted members: a bounded broadcast.
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.lit(start) + F.col("_before") + local).cast("bigint").alias(key),
        F.col(name),
    )


def max_key(prior: DataFrame, key: str) -> int:
    value = prior.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def extend_dimension(
    prior: DataFrame | None,
    candidates: DataFrame,
    name: str,
    key: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Prior members with their keys plus every new non-NULL candidate name.

    Names compare exactly (case, spaces and Unicode form count).  ``prior``
    may be None for a dimension built from scratch.  New members are numbered
    by the least values of their ``order`` columns first.
    """
    spark = candidates.sparkSession
    if prior is None:
        prior = spark.createDataFrame([], f"{key} bigint, {name} string")
    prior = prior.select(F.col(key).cast("bigint").alias(key), F.col(name).cast("string").alias(name))
    named = candidates.select(*order, name).where(F.col(name).isNotNull())
    names = named.groupBy(name).agg(*[F.min(c).alias(c) for c in order]) if order else named.distinct()
    new = names.join(prior.select(name), name, "left_anti")
    keyed = assign_keys(new, name, key, max_key(prior, key) + 1, order)
    return prior.unionByName(keyed)


def bridge_pairs(
    links: DataFrame,
    dim: DataFrame,
    movie: str,
    name: str,
    dim_key: str,
    bridge_key: str,
) -> DataFrame:
    """Distinct (movie, member key) pairs; names match the dimension exactly.

    Links are reduced to distinct (movie, name) pairs before the lookup so a
    frequent member costs one row per movie, not one per source row.
    """
    pairs = links.select(movie, name).where(F.col(movie).isNotNull() & F.col(name).isNotNull()).distinct()
    lookup = dim.select(F.col(name), F.col(dim_key).alias(bridge_key))
    return pairs.join(lookup, name, "inner").select(movie, bridge_key).distinct()


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def upsert_movies(prior: DataFrame, batch: DataFrame, run_ts: Column) -> DataFrame:
    """Insert new movie ids, overwrite all attributes of matched ones, keep the rest.

    ``updated_at`` becomes ``run_ts`` for inserted rows and for rows where any
    attribute changed (NULL-safe comparison); otherwise the prior value stays.
    Both sides hold one row per movie id, so the full outer join has no skew.
    """
    p = prior.select(*[F.col(c).alias(f"p_{c}") for c in [*MOVIE_COLUMNS, "updated_at"]])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in MOVIE_COLUMNS])
    j = p.join(b, F.col("p_movie_id") == F.col("b_movie_id"), "full_outer")
    in_batch = F.col("b_movie_id").isNotNull()
    changed = F.col("p_movie_id").isNull()
    for c in MOVIE_ATTRIBUTES:
        changed = changed | _differs(F.col(f"p_{c}"), F.col(f"b_{c}"))
    out = [F.coalesce(F.col("b_movie_id"), F.col("p_movie_id")).alias("movie_id")]
    out += [F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"p_{c}")).alias(c) for c in MOVIE_ATTRIBUTES]
    out.append(
        F.when(in_batch & changed, run_ts.cast("timestamp")).otherwise(F.col("p_updated_at")).alias("updated_at")
    )
    return j.select(*out)


def upsert_changes(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """How an upsert of ``batch`` onto ``prior`` would change each movie.

    One row per movie id of either side with ``change`` = inserted, updated,
    unchanged (in the batch, attributes equal NULL-safely) or kept (not in
    the batch).  Both sides hold one row per id.
    """
    p = prior.select(*[F.col(c).alias(f"p_{c}") for c in MOVIE_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in MOVIE_COLUMNS])
    j = p.join(b, F.col("p_movie_id") == F.col("b_movie_id"), "full_outer")
    differs = F.lit(False)
    for c in MOVIE_ATTRIBUTES:
        differs = differs | _differs(F.col(f"p_{c}"), F.col(f"b_{c}"))
    change = (
        F.when(F.col("b_movie_id").isNull(), F.lit("kept"))
        .when(F.col("p_movie_id").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(F.coalesce(F.col("b_movie_id"), F.col("p_movie_id")).alias("movie_id"), change.alias("change"))
