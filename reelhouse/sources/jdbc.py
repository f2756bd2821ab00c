"""Export of a gold table to a relational database through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table``'s content with ``df``.

    Text columns get the database's default text type, which is unbounded in
    most databases; ``truncate`` keeps the table definition and its grants.
    """
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})
