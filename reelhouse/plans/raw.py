"""Raw layer: validate each snapshot file and store it as text.

Validation never blocks: a file that fails the suite is stored too, with a
warning, and its per-rule results are kept as a table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from reelhouse.operators import clean, quality
from reelhouse.plans.silver import ensure_catalog_columns, with_ingest_date
from reelhouse.session import materialize
from reelhouse.sources.raw_store import RAW_COLUMNS, write_raw

log = logging.getLogger(__name__)


def raw_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Scanned snapshot rows as raw storage keeps them, with their capture day."""
    return with_ingest_date(ensure_catalog_columns(rows), files).select(*RAW_COLUMNS)


def raw_ingest(rows: DataFrame, files: DataFrame, raw_root: str, results_root: str | None = None) -> DataFrame:
    """Validate every file, store its rows under day and batch, return the stored rows.

    The suite runs on a null-normalized view per file; the stored values are
    exactly as read.  Re-ingesting a batch replaces it.  When the suite cannot
    be evaluated, its files count as failed and are stored all the same.
    """
    stored = raw_rows(rows, files)
    try:
        results = materialize(quality.per_file_results(clean.normalize_nulls(stored), files))
    except Exception as exc:
        log.warning("the quality suite could not be evaluated: %s", exc)
        results = materialize(quality.failed_results(stored))
    if results_root is not None:
        (
            results.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(results_root)
        )
    quality.warn_failures(quality.overall_success(results, ["batch_id"]))
    write_raw(stored, raw_root)
    return stored
