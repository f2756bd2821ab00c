"""Raw storage: every ingested snapshot as text, partitioned by capture day
and batch.

Writing uses dynamic partition overwrite: the batches being written replace
their own folders and every other batch of the day stays, so re-sending a
file replaces it and earlier snapshots are kept.  Values are stored with the
same CSV conventions as the feed, so NULL and empty text stay distinct and
quotes, line breaks and edge spaces survive.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from reelhouse.schema import CATALOG_COLUMNS
from reelhouse.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS

RAW_SCHEMA = StructType(
    [StructField("line_no", LongType(), True)]
    + [StructField(c, StringType(), True) for c in CATALOG_COLUMNS]
    + [StructField("ingest_date", DateType(), True), StructField("batch_id", StringType(), True)]
)
RAW_COLUMNS = ["ingest_date", "batch_id", "line_no", *CATALOG_COLUMNS]

_DAY = re.compile(r"ingest_date=(\d{4}-\d{2}-\d{2})")


def write_raw(rows: DataFrame, root: str) -> None:
    """Store rows (with ``ingest_date``) under their day and batch, replacing re-sent batches.

    A large batch is split by line over several tasks and files.
    """
    out = rows.select("line_no", *CATALOG_COLUMNS, "ingest_date", "batch_id")
    (
        out.repartitionByRange("ingest_date", "batch_id", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy("ingest_date", "batch_id")
        .csv(root)
    )


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every stored raw row, with its day and batch from the folder names."""
    try:
        df = spark.read.options(**READ_OPTIONS).schema(RAW_SCHEMA).csv(root)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no raw partition exists under {root}") from exc
    return df.select(*RAW_COLUMNS)


def stored_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Capture days present, from the names of the day folders alone."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{root}/ingest_date=*")
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    names = [_DAY.search(status.getPath().getName()) for status in found or []]
    return sorted(dt.date.fromisoformat(m[1]) for m in names if m)


def latest_day(spark: SparkSession, root: str) -> dt.date:
    """Greatest stored capture day, compared as dates; fails clearly when none."""
    days = stored_days(spark, root)
    if not days:
        raise FileNotFoundError(f"raw storage {root} holds no capture-day partition")
    return days[-1]


def read_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Rows of one capture day; the day filter prunes partitions at the scan."""
    return read_raw(spark, root).where(F.col("ingest_date") == F.lit(day))


def read_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest capture day only."""
    return read_day(spark, root, latest_day(spark, root))
