"""Find benchmark items that leaked into documents, small edits included.

If a document repeats an item of m characters with at most k edits, the two
share at least m + 1 - q (k + 1) of their q-grams, all on nearby diagonals.
Counting shared q-grams in overlapping bands of diagonals therefore finds
every such place, and a banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.shared import lower_codes
from reelhouse.session import stored

Q = 10
#: Edits allowed per character of an item.
EDIT_RATE = 0.08
#: Characters of benchmark text that one index holds (16 bytes each); larger benchmarks get several indexes.
INDEX_CHARS = 1 << 21
FILTER_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
LEAK = pa.struct([("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with runs of white space as one space, and the place of each in the text."""
    codes = lower_codes(text).copy()
    space = (codes <= 32) | (codes == 160)
    codes[space] = 32
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    place = np.flatnonzero(keep)
    return codes[place], place


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of Q code points."""
    h = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    power, length, total, size = 0xD6E8FEB86659FD93, 1, None, 0
    need = Q
    while need:  # runs of 1, 2, 4, ... are joined to runs of Q
        if need & 1:
            if total is None:
                total, size = h, length
            else:
                n = len(total) - length
                total, size = total[:n] * np.uint64(pow(0xD6E8FEB86659FD93, length, 1 << 64)) + h[size : size + n] if n > 0 else total[:0], size + length
        need >>= 1
        if need:
            h = h[:-length] * np.uint64(power) + h[length:] if len(h) > length else h[:0]
            power, length = power * power % (1 << 64), length * 2
    return (total ^ (total >> np.uint64(29))) * _MIX


def edit_budget(length: int) -> int:
    """Edits allowed in an item, so that at least one shared q-gram is certain."""
    return min(int(length * EDIT_RATE), max(0, length // Q - 1))


@dataclass
class BenchmarkIndex:
    """Q-grams of some benchmark items: distinct hashes in order, and where each occurs."""

    ids: list[int]
    items: list[np.ndarray]
    length: np.ndarray
    budget: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> BenchmarkIndex:
        """Index of (id, text) rows; items of fewer than Q characters prove nothing and are left out."""
        pairs = [(i, codes) for i, text in rows if len(codes := _trimmed(normalised(text)[0])) >= Q]
        grams = [gram_hashes(codes) for _, codes in pairs]
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        owner = np.repeat(np.arange(len(pairs)), [len(g) for g in grams])[order]
        offset = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        distinct, many = np.unique(hashes, return_counts=True)
        first = np.concatenate([[0], np.cumsum(many)])
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - FILTER_BITS)] = True
        length = np.array([len(codes) for _, codes in pairs], int)
        budget = np.array([edit_budget(n) for n in length.tolist()], int)
        return cls([i for i, _ in pairs], [c for _, c in pairs], length, budget, distinct, first, owner, offset, present)

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """Leaks ``(item, start, end, edits)`` in a text, one per item and place, positions in code points."""
        codes, place = normalised(text)
        if len(codes) < Q or not len(self.hashes):
            return []
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.present.take((grams >> np.uint64(64 - FILTER_BITS)).view(np.int64)))
        grams = grams[at]
        near = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
        same = self.hashes[near] == grams
        at, near = at[same], near[same]
        if not len(at):
            return []
        first, many = self.first[near], self.first[near + 1] - self.first[near]
        entry = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        item, diagonal = self.owner[entry], np.repeat(at, many) - self.offset[entry]
        length, budget = self.length, self.budget
        # Bands are twice as wide as the spread of a leak's diagonals and start every half width.
        half = 2 * budget[item] + 1
        band = (diagonal + length[item]) // half
        key, count = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1) & ((1 << 40) - 1)]), return_counts=True)
        item, band = key >> 40, key & ((1 << 40) - 1)
        enough = count >= np.maximum(1, length[item] + 1 - Q * (budget[item] + 1))
        found, until = [], {}
        for i, b in zip(item[enough].tolist(), band[enough].tolist(), strict=True):
            if b == (1 << 40) - 1:
                b = -1
            width = 2 * int(budget[i]) + 1
            low = b * width - int(length[i])
            start, stop = max(0, low - int(budget[i])), min(len(codes), low + 2 * width + int(length[i] + budget[i]))
            begin, end, edits = align(self.items[i], codes[start:stop], int(budget[i]))
            if edits <= budget[i] and start + begin >= until.get(i, 0):
                until[i] = start + end
                found.append((self.ids[i], int(place[start + begin]), int(place[start + end - 1]) + 1, edits))
        return sorted(found, key=lambda f: (f[1], f[0]))


def _trimmed(codes: np.ndarray) -> np.ndarray:
    """Code points without leading and trailing spaces."""
    solid = np.flatnonzero(codes != 32)
    return codes[solid[0] : solid[-1] + 1] if len(solid) else codes[:0]


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Best place ``(start, end, edits)`` of the whole item in a region; edits beyond ``budget`` mean none.

    The fewest edits win, then the latest start.  The band first allows few
    edits and grows until it finds a place, so slightly edited items are quick.
    """
    exact = region.tobytes().find(item.tobytes())
    while exact >= 0 and exact % item.itemsize:
        exact = region.tobytes().find(item.tobytes(), exact + 1)
    if exact >= 0:
        return exact // item.itemsize, exact // item.itemsize + len(item), 0
    limit = min(budget, 8)
    while (found := banded(item, region, limit)) is None and limit < budget:
        limit = min(budget, 4 * limit)
    return found or (0, 0, budget + 1)


def banded(item: np.ndarray, region: np.ndarray, limit: int) -> tuple[int, int, int] | None:
    """Best place of the item with at most ``limit`` edits, from the diagonals that so few edits can reach.

    Cell d of a row stands for the diagonal d - limit.  Only the stretch
    between the outermost diagonals still within the limit is computed.
    """
    m, n = len(item), len(region)
    width = n - m + 2 * limit + 1
    if width <= limit:
        return None
    # A cell is edits * big - start.
    big = np.int64(1) << 32
    column = np.arange(width + 1) - limit
    row = np.where((column >= 0) & (column <= n), -column, (limit + 1) * big)
    row[width] = (limit + 1) * big
    steps = np.arange(width) * big
    outside = np.full(limit, 0xFFFFFFFF, np.uint32)
    text = np.concatenate([outside, region, outside, outside[:1]])
    low, high = 0, width
    for i, code in enumerate(item.tolist()):
        change = np.minimum(row[low:high] + big * (text[i + low : i + high] != code), row[low + 1 : high + 1] + big)
        change -= steps[: high - low]
        np.minimum.accumulate(change, out=change)
        change += steps[: high - low]
        row[low:high] = change
        within = np.flatnonzero(change <= limit * big)
        if not len(within):
            return None
        low, high = max(0, low + int(within[0]) - 1), min(width, low + int(within[-1]) + 1 + limit)
    ends = row[: n - m + limit + 1]
    best = int(ends.argmin())
    if ends[best] > limit * big:
        return None
    edits = -(-int(ends[best]) // int(big))
    return edits * int(big) - int(ends[best]), m + best - limit, edits


def benchmark_indexes(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[BenchmarkIndex]:
    """Indexes that together hold the whole benchmark, each of about INDEX_CHARS characters or one longer item.

    They come one at a time, so that neither Spark's driver nor a task has to
    hold more than one.  Repeated rows count once; items with a NULL id or
    text are left out.
    """
    items = benchmark.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna().distinct()
    items = stored(items, "benchmark-items")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // INDEX_CHARS + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    for p in range(parts):
        yield BenchmarkIndex.build([(r["id"], r["text"]) for r in items.where(part == p).orderBy("id").collect()])


def leaks_in(text: Column, index: BenchmarkIndex) -> Column:
    """Leaks of an index's items in each whole text as an array of structs (item, start, end, edits); NULL texts have none."""
    kind = T.ArrayType(T.StructType().add("item", "long").add("start", "long").add("end", "long").add("edits", "integer"))

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        rows = [index.leaks(t.as_py() or "") for t in texts]
        return pa.array([[dict(zip(LEAK.names, leak, strict=True)) for leak in row] for row in rows], pa.list_(LEAK))

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(key, item_id, start, end, edits)``, one for each place where a text repeats a benchmark item.

    The documents are read once for each index of the benchmark, and each
    pass writes what it finds.  Empty tables give no rows.
    """
    found = []
    for index in benchmark_indexes(benchmark):
        leaks = docs.select(key, F.explode(leaks_in(F.col(text), index)).alias("leak"))
        found.append(stored(leaks.select(key, F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits"), "leaks"))
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that repeat no benchmark item; those with a NULL text stay.

    Each further index of the benchmark reads only what the one before left.
    """
    indexes = benchmark_indexes(benchmark)
    clean = docs.where(F.size(leaks_in(F.col(text), next(indexes))) == 0)
    for index in indexes:
        clean = stored(clean, "leak-free-documents").where(F.size(leaks_in(F.col(text), index)) == 0)
    return clean
