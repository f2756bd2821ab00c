"""Reading the input tables of a catalogue feed.

The feed's inputs are Parquet tables named after what they hold
(``catalog_rows``, ``snapshot_files``, ``load_runs``, ``warehouse_movies``,
``warehouse_genres``, ``warehouse_languages``) in one folder.  Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class FeedTables:
    """Lazy handles on the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def catalog_rows(self) -> DataFrame:
        return self._t("catalog_rows")

    @property
    def snapshot_files(self) -> DataFrame:
        return self._t("snapshot_files")

    @property
    def load_runs(self) -> DataFrame:
        return self._t("load_runs")

    @property
    def warehouse_movies(self) -> DataFrame:
        return self._t("warehouse_movies")

    @property
    def warehouse_genres(self) -> DataFrame:
        return self._t("warehouse_genres")

    @property
    def warehouse_languages(self) -> DataFrame:
        return self._t("warehouse_languages")
