"""Helpers that several corpus operators use."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import reelhouse
from reelhouse.sources.tables import read_table


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, for work in Python tasks.

    Tasks look for this package where the driver found it, unless the session
    already names a place.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(reelhouse.__file__).parent.parent))
    return read_table(spark, folder, name)


def fold(key: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row, from the CRC-32 of its key as text; NULL keys fall in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def lower_codes(text: str) -> np.ndarray:
    """Code points of a text in lower case, one for each of its characters."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have a longer lower case
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
