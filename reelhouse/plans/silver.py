"""Silver layer: the cleaned, typed snapshot of one capture day.

A capture day is the UTC date of a snapshot file's capture time.  For a day,
the rows of all its files are ordered by batch id and line number and only
the first row of each raw id text is kept (before any cleaning, so ``'123'``
and ``' 123'`` are different ids and all NULL ids form one group).  Then the
missing-value tokens become NULL and nine columns are coerced to their types.

``silver_rows`` computes this for one day or for every day at once; for
every day the deduplication groups by (day, id) in one aggregation, so the
cost does not grow with the number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.clean import coerce_catalog, dedup_keep_first, normalize_nulls
from reelhouse.schema import CATALOG_COLUMNS, ROW_KEY, silver_type

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def batch_id_date(batch_id: Column) -> Column:
    """Capture date encoded in the ``YYYYMMDD`` prefix of a batch id."""
    return F.try_to_date(F.substring(batch_id, 1, 8), "yyyyMMdd")


def capture_days(files: DataFrame) -> DataFrame:
    """(batch_id, ingest_date) of every snapshot file."""
    return files.select("batch_id", utc_date(F.col("captured_at")).alias("ingest_date"))


def with_ingest_date(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's capture day from its file's capture time.

    A row whose file is not listed falls back to the date in its batch id.
    """
    days = capture_days(files).withColumnRenamed("ingest_date", "_day")
    joined = rows.join(days, "batch_id", "left")
    return joined.withColumn("ingest_date", F.coalesce(F.col("_day"), batch_id_date(F.col("batch_id")))).drop("_day")


def latest_capture_day(files: DataFrame) -> dt.date:
    """Greatest capture day among the files; fails clearly when there is none."""
    day = capture_days(files).agg(F.max("ingest_date")).first()[0]
    if day is None:
        raise FileNotFoundError("no snapshot file is present, so there is no capture day to refresh")
    return day


def day_batches(files: DataFrame, day: dt.date, upto_batch: str | None = None) -> DataFrame:
    """Files captured on ``day``, optionally only those up to ``upto_batch``."""
    sel = capture_days(files).where(F.col("ingest_date") == F.lit(day))
    if upto_batch is not None:
        sel = sel.where(F.col("batch_id") <= F.lit(upto_batch))
    return sel


def restrict_to_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the listed batches (with their ``ingest_date``).

    Batch ids sort in capture order, so the first and last one bound what the
    Parquet scan reads; the join then picks the listed batches exactly.
    """
    first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    near = rows.where(F.col("batch_id").between(F.lit(first), F.lit(last)))
    return near.join(batches.select("batch_id", "ingest_date"), "batch_id")


def clean_and_type(rows: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Null tokens, then coercions, in the silver column order (limited to ``columns``)."""
    typed = coerce_catalog(normalize_nulls(rows))
    return typed.select("ingest_date", *ROW_KEY, *[F.col(c).cast(silver_type(c)).alias(c) for c in columns])


def ensure_catalog_columns(rows: DataFrame) -> DataFrame:
    """Add any catalogue column the rows lack as NULL text."""
    missing = [c for c in CATALOG_COLUMNS if c not in rows.columns]
    for c in missing:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    return rows


def silver_rows(
    rows: DataFrame,
    files: DataFrame,
    *,
    day: dt.date | None = None,
    upto_batch: str | None = None,
    columns: Sequence[str] = CATALOG_COLUMNS,
) -> DataFrame:
    """Silver rows of one capture day, or of every day when ``day`` is None.

    ``upto_batch`` limits the day to files whose batch id is not greater,
    as a worker run sees the day when it processes that file.  ``columns``
    limits the catalogue columns kept (``id`` is always kept); pruning before
    the deduplication keeps unused long text out of the shuffle.
    """
    columns = [c for c in CATALOG_COLUMNS if c in set(columns) | {"id"}]
    rows = ensure_catalog_columns(rows)
    if day is not None:
        dated = restrict_to_batches(rows, day_batches(files, day, upto_batch))
    else:
        dated = with_ingest_date(rows, files)
        if upto_batch is not None:
            dated = dated.where(F.col("batch_id") <= F.lit(upto_batch))
    raw = dated.select("ingest_date", *ROW_KEY, *columns)
    firsts = dedup_keep_first(raw, ["ingest_date", "id"], ROW_KEY)
    return clean_and_type(firsts, columns)


def latest_silver(rows: DataFrame, files: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Silver rows of the greatest capture day, limited to ``columns``."""
    return silver_rows(rows, files, day=latest_capture_day(files), columns=columns)
