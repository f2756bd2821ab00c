"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in at most ``distance`` bits differ in at most one
bit within one of ``distance // 2 + 1`` parts.  For each part a vantage-point
tree deals the fingerprints out to shards by their Hamming distance from
chosen points; those just beyond a boundary visit the inner side too, so every
pair meets in some shard.  Within a shard the triangle inequality leaves only
fingerprints at similar distances from a local vantage point to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.session import stored

SEED = 42
SPACES = bytes([9, 10, 11, 12, 13])
#: Fingerprints in the sample that the trees are grown from, and those a shard should hold.
TREE_SAMPLE, SHARD_ROWS = 20_000, 2_000


def fingerprint(text: str, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words; 0 for a text without words."""
    parts = text.encode().lower().translate(bytes.maketrans(SPACES, b" " * len(SPACES))).split(b" ")
    parts = [p for p in parts if p]
    if not parts:
        return 0
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    first = np.concatenate([[0], ends[:-1] + 1])[: len(last)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)])
    bits = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):  # unpacked bits take 64 bytes a shingle
        part = np.frombuffer(hashes, np.uint8)[at * 8 : (at + (1 << 16)) * 8]
        bits += np.unpackbits(part.reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(last)).tobytes(), "big")


def simhash(text: Column, words: int) -> Column:
    """Fingerprint of each whole text as a signed 64-bit integer; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


class VantageTree:
    """Shards of 64-bit values by Hamming distance within the bits of ``mask``."""

    def __init__(self, sample: np.ndarray, mask: int, rows: float, radius: int):
        self.mask, self.radius = np.uint64(mask), radius
        self.scale = rows / max(1, len(sample))
        self.pieces: list[int] = []
        self.random = np.random.default_rng(mask % 2**32)
        self.root = self._grow(sample)

    def _grow(self, sample: np.ndarray):
        if len(sample) * self.scale > SHARD_ROWS and len(sample) > 8:
            for point in self.random.choice(sample, 4):
                near = np.bitwise_count((sample ^ point) & self.mask)
                bound = int(np.median(near))
                bound -= (near <= bound).mean() > 0.75
                inner, outer = near <= bound + self.radius, near > bound
                if 0 < outer.sum() and inner.mean() < 0.9:
                    return point, bound, self._grow(sample[inner]), self._grow(sample[outer])
        # Values that no distance separates share a shard, which is dealt out in pieces.
        self.pieces.append(max(1, int(-(-len(sample) * self.scale // (2 * SHARD_ROWS)))))
        return len(self.pieces) - 1

    def deal(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Shards with the places of the values that belong to or visit them."""
        waiting = [(self.root, np.arange(len(values)))]
        while waiting:
            node, here = waiting.pop()
            if not len(here):
                continue
            if isinstance(node, int):
                yield node, here
                continue
            point, bound, inner, outer = node
            near = np.bitwise_count((values[here] ^ point) & self.mask)
            waiting += [(inner, here[near <= bound + self.radius]), (outer, here[near > bound])]


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the groups of linked members; ``root`` holds each member's smallest linked member."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (shorter := root[root]).tobytes() != root.tobytes():
            root[:] = shorter


def link_shard(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within ``distance`` bits, directly or over others: one per member of a group."""
    values = np.unique(values)
    near = np.bitwise_count(values ^ values[:1])
    order = np.argsort(near, kind="stable")
    values, near = values[order], near[order]
    root = np.arange(len(values))
    # Values further apart in distance from the vantage point than ``distance`` cannot be close.
    until = np.searchsorted(near, near + distance, "right")
    for start in range(0, len(values), 512):
        stop = min(len(values), start + 512)
        others = slice(start, int(until[stop - 1]))
        close = np.bitwise_count(values[start:stop, None] ^ values[None, others]) <= distance
        rows, columns = np.nonzero(close)
        merge_roots(root, rows + start, columns + start)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return values[moved], values[root[moved]]


def part_masks(distance: int) -> list[int]:
    """Bit masks that cut 64 bits into ``distance // 2 + 1`` even parts."""
    parts = distance // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits (column ``fingerprint``).

    The trees are grown from a sample of about TREE_SAMPLE fingerprints; every
    fingerprint is dealt out and compared, and the sample only sets how evenly.
    """
    total = fingerprints.count()
    drawn = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < (1 << 30) * TREE_SAMPLE // max(1, total))
    sample = np.sort(drawn.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    masks = part_masks(distance)
    trees = [VantageTree(sample, m, total, distance // len(masks)) for m in masks]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                for shard, here in tree.deal(values):
                    pieces = tree.pieces[shard]
                    own = (values[here] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % pieces
                    for other in range(pieces):  # each pair of pieces meets once
                        low, high = np.minimum(own, other), np.maximum(own, other)
                        cell = ((number << 28 | shard) << 32) + low * pieces + high
                        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(values[here].view(np.int64))], ["cell", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        a, b = link_shard(shard["fingerprint"].to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return fingerprints.mapInArrow(deal, "cell long, fingerprint long").groupBy("cell").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)``, one per input row.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach.  Texts without words
    share fingerprint 0.  A NULL id never becomes a component's name unless
    the component has no other.
    """
    marked = stored(docs.select(F.col(key).alias("doc_id"), simhash(F.col(text), words).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(connected_components(fingerprint_links(distinct.select("fingerprint"), distance)), "fingerprint-groups")
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(names, "component").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
