"""Silver storage: typed Parquet partitioned by capture day.

Rewriting a day replaces only that day's partition (dynamic overwrite).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from reelhouse.session import materialize


def write_silver(silver: DataFrame, root: str) -> None:
    """Write silver rows; the days present in ``silver`` are replaced, others stay.

    Rows are split by day, batch and line before writing, so even one large
    snapshot file is spread over many tasks.
    """
    (
        silver.repartitionByRange("ingest_date", "batch_id", "line_no")
        .sortWithinPartitions("batch_id", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(root)
    )


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """All stored silver days; fails clearly when there is none."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no silver partition exists under {root}") from exc
    return df.select("ingest_date", *[c for c in df.columns if c != "ingest_date"])


def write_day_tables(tables: dict[str, DataFrame], root: str, days: Iterable[dt.date]) -> None:
    """Write report tables with an ``ingest_date`` (such as the profile) under ``root/<name>/ingest_date=<day>``.

    Each of the ``days`` is replaced, also by an empty table.
    """
    for name, df in tables.items():
        df = materialize(df)
        out = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date")
        out.parquet(f"{root}/{name}")
        filled = {r[0] for r in df.select("ingest_date").distinct().collect()}
        for day in set(days) - filled:
            df.drop("ingest_date").limit(0).write.mode("overwrite").parquet(f"{root}/{name}/ingest_date={day.isoformat()}")
