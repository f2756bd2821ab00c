"""Gold storage as plain Parquet tables, published all or nothing.

A load writes one folder ``<root>/versions/v=<n>/<table>`` per table.  After
they are written and checked, a commit record appended to ``<root>/_commits``
makes them visible.  Loads published together share the last one's folder.  Tables that only grow hold in each version the rows that
its load added, and Spark reads all versions' folders as one table.  Tables
whose rows change are written whole, and the newest version is the table.  A
load that fails part way is never visible, and its version number and folders
are used again by the next one.  One writer per root is assumed, as for the
worker that runs the loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables whose rows change, so that every version holds them whole.
WHOLE_TABLES = {"dim_movies"}


class GoldStore:
    """Committed rows of the gold tables under one root folder.

    With ``rebuilt``, every table is written whole, as for a model that is
    rebuilt rather than extended.
    """

    def __init__(self, spark: SparkSession, root: str, rebuilt: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rebuilt = rebuilt

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.commits_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        c = self.commits()
        if c is None:
            return None
        v = c.agg(F.max("version")).first()[0]
        return int(v) if v is not None else None

    def table_path(self, version: int, name: str) -> str:
        return f"{self.root}/versions/v={version}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as of the given (default: current) version, or None when nothing is committed."""
        c = self.commits()
        if c is None:
            return None
        written = c.groupBy("committed_at").agg(F.max("version").alias("version")).orderBy("version").collect()
        folders = [r["version"] for r in written if version is None or r["version"] <= version]
        if not folders:
            return None
        if self.rebuilt or name in WHOLE_TABLES:
            folders = folders[-1:]
        return self.spark.read.parquet(*[self.table_path(v, name) for v in folders])

    def tag(self, key: str) -> bool:
        """True when a version was committed under ``key`` (a step or batch id)."""
        c = self.commits()
        return c is not None and c.where(F.col("tag") == key).limit(1).count() > 0

    def tags(self) -> set[str]:
        """Keys of all committed loads."""
        c = self.commits()
        return set() if c is None else {r["tag"] for r in c.select("tag").collect()}

    def publish(self, rows: dict[str, DataFrame], tag: str | Sequence[str] = "", check: Callable[[dict[str, DataFrame]], None] | None = None) -> int:
        """Write what a load adds to each table, or the whole table, check it, then commit; returns the version.

        Every load into one root names the same tables.  ``check`` receives the
        written rows and raises to keep them unpublished.  Rows of several loads
        come with all their tags: each gets a version, all at the same instant.
        """
        current = self.current_version()
        tags = [tag] if isinstance(tag, str) else tag
        first = 0 if current is None else current + 1
        version = first + len(tags) - 1
        for name, df in rows.items():
            df.write.mode("overwrite").parquet(self.table_path(version, name))
        if check is not None:
            check({name: self.spark.read.parquet(self.table_path(version, name)) for name in rows})
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame(
            [(first + i, t, now) for i, t in enumerate(tags)],
            "version int, tag string, committed_at timestamp_ntz",
        )
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version
