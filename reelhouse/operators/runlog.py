"""Summaries of the worker run log: per-layer latency and pending batches.

The log holds one row per layer attempt of a worker run; some rows are
shipped twice, so identical rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import exact_quantiles

SUCCEEDED = "succeeded"
FAILED = "failed"


def layer_latency(runs: DataFrame) -> DataFrame:
    """Attempts, outcomes, clock-skewed rows and duration median/max per layer.

    A duration exists for a succeeded attempt whose end is known and not
    before its start.  The median is exact and found by distributed ranks, so
    no task holds all durations of a layer.
    """
    r = runs.distinct()
    ok = F.col("outcome") == SUCCEEDED
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    valid = ok & F.col("finished_at").isNotNull() & (F.col("finished_at") >= F.col("started_at"))
    dur = F.when(valid, seconds)
    median = exact_quantiles(r.select("layer", dur.alias("seconds")), "layer", "seconds", (0.5,))
    counts = r.groupBy("layer").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("outcome") == FAILED).alias("failed"),
        F.count_if(F.col("outcome").isNull()).alias("unfinished"),
        F.count_if(ok & (F.col("finished_at") < F.col("started_at"))).alias("skewed"),
        F.max(dur).cast("double").alias("max_seconds"),
    )
    return counts.join(median.select("layer", F.col("q_0").alias("median_seconds")), "layer", "left").select(
        "layer", "attempts", "succeeded", "failed", "unfinished", "skewed", "median_seconds", "max_seconds"
    )


def pending_batches(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files without a successful gold run, with their attempt history."""
    r = runs.distinct()
    done = r.where((F.col("layer") == "gold") & (F.col("outcome") == SUCCEEDED)).select("batch_id").distinct()
    history = r.groupBy("batch_id").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.max("started_at").alias("last_started_at"),
        F.bool_or(F.col("finished_at").isNull()).alias("stopped"),
    )
    pending = files.select("batch_id").join(done, "batch_id", "left_anti")
    return pending.join(history, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_started_at",
        F.coalesce(F.col("stopped"), F.lit(False)).alias("stopped"),
    )


# Reference SQL (DuckDB, tables as views) stating the two summaries above.
LAYER_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs),
d AS (
  SELECT *, CASE WHEN outcome = 'succeeded' AND finished_at IS NOT NULL AND finished_at >= started_at
                 THEN epoch(finished_at) - epoch(started_at) END AS dur
  FROM r
)
SELECT layer,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE outcome = 'succeeded')::BIGINT AS succeeded,
       count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE outcome IS NULL)::BIGINT AS unfinished,
       count(*) FILTER (WHERE outcome = 'succeeded' AND finished_at < started_at)::BIGINT AS skewed,
       median(dur)::DOUBLE AS median_seconds,
       max(dur)::DOUBLE AS max_seconds
FROM d GROUP BY layer
"""

PENDING_BATCHES_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs),
done AS (SELECT DISTINCT batch_id FROM r WHERE layer = 'gold' AND outcome = 'succeeded'),
h AS (
  SELECT batch_id, count(DISTINCT run_id) AS attempts, max(started_at) AS last_started_at,
         bool_or(finished_at IS NULL) AS stopped
  FROM r GROUP BY batch_id
)
SELECT f.batch_id, coalesce(h.attempts, 0)::BIGINT AS attempts, h.last_started_at,
       coalesce(h.stopped, false) AS stopped
FROM snapshot_files f LEFT JOIN h USING (batch_id)
WHERE f.batch_id NOT IN (SELECT batch_id FROM done)
"""
