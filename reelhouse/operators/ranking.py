"""Exact global ranks without a single-partition window.

``positions`` sorts a long table by (group, value) across the cluster,
materializes it once, counts rows per (sorted partition, group), and turns
those counts - one row per partition and group - into start offsets.  Each
row's rank within its group is its partition's offset plus its index inside
the partition.  Only the small offset table is broadcast.

Exact quantiles then pick the rows at the needed ranks and interpolate, so
no task ever holds a whole group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """``df`` with ``_pos``: the 0-based rank of ``value`` within ``group``.

    Equal values get consecutive positions in an unspecified but fixed order;
    the order is fixed by materializing the sorted rows once.
    """
    # The tie-breaker lets the range partitioner split a value shared by many
    # rows (such as a zero placeholder) across tasks.
    tied = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id(), F.spark_partition_id()))
    ordered = materialize(
        tied.orderBy(group, value, "_tie").drop("_tie").withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    per_part = ordered.groupBy(part.alias("_part"), F.col(group)).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first")
    )
    # One row per (partition, group): a bounded table, broadcast to the rows.
    offsets = per_part.select(
        "_part",
        group,
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    ranked = ordered.withColumn("_part", part).join(F.broadcast(offsets), ["_part", group])
    return ranked.select(
        *[c for c in df.columns],
        (F.col("_before") + local - F.col("_first")).alias("_pos"),
    )


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Per group: ``count`` and ``q_<i>`` for each probability, exactly.

    Quantiles interpolate linearly between order statistics at position
    ``p * (n - 1)`` (counted from 0), as numpy and pandas do.  NULL values
    are ignored; a group without values gets NULL quantiles.
    """
    values = long.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    counts = long.groupBy(group).agg(F.count(F.col(value)).alias("count"))
    wanted = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("count") - 1)
        wanted.append(F.struct(F.lit(i).alias("_q"), F.floor(at).alias("_lo"), F.ceil(at).alias("_hi"), (at - F.floor(at)).alias("_frac")))
    targets = counts.where(F.col("count") > 0).select(group, F.explode(F.array(*wanted)).alias("_t")).select(
        group, "_t.*"
    )
    # Needed ranks: at most two per group and probability.
    needed = targets.select(group, F.col("_lo").alias("_pos")).union(targets.select(group, F.col("_hi").alias("_pos"))).distinct()
    ranked = positions(values, group, "_v")
    picked = ranked.join(F.broadcast(needed), [group, "_pos"])
    lo = picked.select(group, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(group, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    solved = targets.join(lo, [group, "_lo"]).join(hi, [group, "_hi"]).select(
        group, "_q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_x")
    )
    pivoted = solved.groupBy(group).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(f"q_{i}") for i in range(len(probs))]
    )
    return counts.join(pivoted, group, "left")


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], amount: str) -> DataFrame:
    """``df`` with ``total``: the sum of ``amount`` over its group's rows up to each row by ``order``.

    ``groups`` and ``order`` together must identify a row.  Each window holds
    one range of the sorted rows; the ranges' sums carry over, so a group of
    any size is spread over tasks.
    """
    ordered = materialize(df.orderBy(*groups, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("_part", *groups).agg(F.sum(amount).alias("_sum"))
    carried = ranges.select("_part", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("_part", *groups).orderBy(*order))
    totals = ordered.withColumn("_within", within).join(carried, ["_part", *groups])
    return totals.select(*df.columns, (F.col("_before") + F.col("_within")).alias("total"))
