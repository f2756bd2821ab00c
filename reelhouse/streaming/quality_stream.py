"""Validate each arriving snapshot file and keep a table of per-file rule results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import clean, quality
from reelhouse.plans.silver import ensure_catalog_columns


def run_quality_stream(
    spark: SparkSession,
    landing: str,
    files: DataFrame,
    results_root: str,
    checkpoint: str,
    schema,
    fmt: str = "parquet",
    bytes_per_batch: int = 1 << 30,
) -> DataFrame:
    """Process every file that has landed (then stop) and return all results so far.

    Each micro-batch evaluates the suite per file on that file's rows alone
    (columns missing from its header count as absent) and replaces that
    file's result partition, so replaying a micro-batch changes nothing.  It
    takes all files that wait, up to about ``bytes_per_batch``.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        rows = clean.normalize_nulls(ensure_catalog_columns(batch))
        results = quality.per_file_results(rows, files)
        (
            results.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(results_root)
        )

    stream = spark.readStream.schema(schema).format(fmt).option("maxBytesPerTrigger", bytes_per_batch).load(landing)
    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = spark.read.parquet(results_root)
    return out.select("batch_id", *quality.RESULT_COLUMNS)
