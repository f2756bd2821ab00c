"""Exact nearest neighbours by cosine with a quantised block join.

Queries and candidates are cut into blocks, and every pair of blocks is one
unit of work.  Within a pair, products of int8 codes give every cosine up to a
known error.  Only pairs that may still be among the nearest are computed
again in double precision, and heaps merge the results of the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

#: Rows of a block of queries and of candidates: two blocks of 1,000 components stay below 100 MB.
QUERY_ROWS, CANDIDATE_ROWS = 1 << 11, 1 << 13
#: Queries compared with a candidate block at once.
TILE = 64


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as int8 codes (in float32 for the product) with the length of each row's rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = np.rint(unit * 127).astype(np.int8).astype(np.float32)
    return codes, np.linalg.norm(unit - codes / 127.0, axis=1)


def exact_cosines(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Cosines in double precision; each depends on its own two vectors alone, so equal pairs tie exactly."""
    dots = (candidates * query).sum(1)
    return dots / (np.sqrt((query * query).sum()) * np.sqrt((candidates * candidates).sum(1)))


def block_nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query within one pair of blocks, as (query id, id, cosine)."""
    codes, errors = quantise(vectors)
    query_codes, query_errors = quantise(queries)
    for start in range(0, len(queries), TILE):
        part = slice(start, start + TILE)
        near = query_codes[part] @ codes.T / 127.0**2
        # |q.c - Q.C| <= |q - Q| |c| + |Q| |c - C|, with |c| = 1 and |Q| <= 1 + |q - Q|; the rest covers float32 sums.
        slack = query_errors[part, None] + (1 + query_errors[part, None]) * errors + 1e-4
        for row, query_id in enumerate(query_ids[part]):
            other = ids != query_id
            low = np.where(other, near[row] - slack[row], -np.inf)
            floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            left = np.flatnonzero(other & (near[row] + slack[row] >= floor))
            cosines = exact_cosines(queries[start + row], vectors[left])
            best = heapq.nsmallest(k, zip(-cosines, ids[left].tolist(), strict=True))
            yield from ((int(query_id), i, -float(c)) for c, i in best)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of each row where ``is_query`` holds.

    Ties go to the smaller id; fewer candidates give fewer rows.  Vectors that
    are NULL, zero or hold a NULL or a non-finite component take no part, nor do
    rows without an id, and only vectors of equal length are compared.  Rows
    that repeat an id count once, with the first of their vectors in order.
    """
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable & F.exists("v", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))
    # Of equal vectors only the k + 1 smallest ids can be in an answer, so a vector that everybody has stays small.
    alike = Window.partitionBy("v").orderBy("id")
    firsts = rows.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    candidates = stored(firsts.select("id", "v"), "candidates")
    queries = stored(rows.where("is_query").select("id", "v"), "queries")

    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    across, down = blocks(queries, QUERY_ROWS), blocks(candidates, CANDIDATE_ROWS)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", "v"), F.lit(own_blocks)).cast("int").alias(own)
        return df.select("id", "v", mine, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        sizes = [np.diff(t["v"].combine_chunks().offsets.to_numpy()) if t.num_rows else np.empty(0, int) for t in (left, right)]
        for size in np.intersect1d(*sizes):
            sides = []
            for table, widths in zip((left, right), sizes, strict=True):
                part = table.filter(pa.array(widths == size))
                sides += [part["id"].to_numpy(), part["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)]
            out += block_nearest(*sides, k)
        ids, others, scores = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})

    found = (
        dealt(queries, "i", across, "j", down)
        .groupBy("i", "j")
        .cogroup(dealt(candidates, "j", down, "i", across).groupBy("i", "j"))
        .applyInArrow(join, "query_id long, vec_id long, score double")
    )

    def merge(batch: pa.Table) -> pa.Table:
        top = heapq.nsmallest(k, ((-s, i) for i, s in zip(batch["vec_id"].to_pylist(), batch["score"].to_pylist(), strict=True)))
        return pa.table(
            {
                "query_id": pa.array([batch["query_id"][0].as_py()] * len(top), pa.int64()),
                "rank": pa.array(range(1, len(top) + 1), pa.int32()),
                "vec_id": pa.array([i for _, i in top], pa.int64()),
                "score": pa.array([-s for s, _ in top], pa.float64()),
            }
        )

    return found.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")
