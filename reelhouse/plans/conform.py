"""One dimension member for each name, however its spellings differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import audit
from reelhouse.plans.duplicates import comparable_title
from reelhouse.plans.gold import LIST_DIMENSIONS, GoldBuild
from reelhouse.session import stored
from reelhouse.sources.gold_store import GoldStore

#: (dimension, its key, its name, table with its links, key column of the links)
LINKED = [
    ("dim_language", "id", "language_code", "bridge_movie_language", "language_id"),
    *[(dim, key, name, dim.replace("dim_", "bridge_movie_"), link) for dim, key, name, link in LIST_DIMENSIONS.values()],
    ("dim_status", "id", "status", "fact_movies", "dim_status_id"),
]


def spellings(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Each member with the smallest key among the spellings of its name, and how many there are.

    Composed and decomposed accents, letter case and white space make no
    difference; punctuation and accents do.
    """
    members = dimension.select(F.col(key).alias("member_key"), F.col(name).alias("member"), comparable_title(F.col(name)).alias("plain"))
    same = members.groupBy("plain").agg(F.min("member_key").alias("surviving_key"), F.count("*").alias("spellings"))
    return members.join(same, "plain").drop("plain")


def repointed(links: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Links with the keys of merged members replaced by their survivors' keys; other and NULL keys stay."""
    moved = members.where("member_key <> surviving_key").select(F.col("member_key").alias(column), "surviving_key")
    return links.join(moved, column, "left").withColumn(column, F.coalesce("surviving_key", column)).select(*links.columns)


def conform_dimensions(build: GoldBuild, store: GoldStore) -> DataFrame:
    """Merge members that spell one name differently, and publish the repaired tables together.

    ``store`` replaces whole tables.  Nothing is published if a link to a
    merged member is left.  The result has a row for each member with another
    spelling: the movies linked to it before, and those of its survivor after.
    """
    before = {"fact_movies": stored(build.fact_movies, "facts")}
    members, tables = {}, {"fact_movies": before["fact_movies"]}
    for dim, key, name, links, column in LINKED:
        members[dim] = stored(spellings(getattr(build, dim), key, name), "members")
        tables[dim] = members[dim].where("member_key = surviving_key").select(F.col("member_key").alias(key), F.col("member").alias(name))
        if links != "fact_movies":
            before[links] = stored(getattr(build, links), "links")
            tables[links] = repointed(before[links], column, members[dim]).distinct()
    for dim in ("dim_language", "dim_status"):
        tables["fact_movies"] = repointed(tables["fact_movies"], f"{dim}_id", members[dim])

    def check(written: dict[str, DataFrame]) -> None:
        references = [*[(links, column, dim, key) for dim, key, _, links, column in LINKED], ("fact_movies", "dim_language_id", "dim_language", "id")]
        orphans = [audit.orphans(written[t], t, column, written[dim], key, f"orphan_{column}") for t, column, dim, key in references]
        audit.assert_clean(reduce(DataFrame.unionByName, orphans))

    store.publish(tables, check=check)

    def report(dim: str, links: str, column: str) -> DataFrame:
        count = lambda table, key, name: table.groupBy(F.col(column).alias(key)).agg(F.count("*").alias(name))
        several = members[dim].where("spellings > 1").withColumn("dimension", F.lit(dim))
        counted = several.join(count(before[links], "member_key", "movies"), "member_key", "left")
        return counted.join(count(store.read(links), "surviving_key", "merged_movies"), "surviving_key", "left")

    merged = reduce(DataFrame.unionByName, [report(dim, links, column) for dim, _, _, links, column in LINKED])
    return merged.na.fill(0, ["movies", "merged_movies"]).select("dimension", "member_key", "member", "surviving_key", "movies", "merged_movies")
