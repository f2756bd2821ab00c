"""Groups of near-duplicate vectors by product quantisation.

Each vector is kept in the inverted list of its nearest coarse centre, with a
code for every subspace of what remains.  It also visits the lists in which a
partner may lie.  Within a list, distances come from tables of a vector's
parts to the codewords; pairs that the rounding error leaves open are compared
by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.simhash import merge_roots
from reelhouse.operators.components import connected_components
from reelhouse.session import stored

#: Vectors that the index is trained on at most, most lists, components of a subspace and codewords for each.
SAMPLE, MOST_LISTS, SUBSPACE, CODEWORDS = 20_000, 4096, 4, 256
#: Vectors of a list that one task compares with each other or with as many others, and those of a table at once.
PIECE_ROWS, TILE = 4096, 256
#: A partner crosses into another list by so many standard deviations at most, if directions are random.
DEVIATIONS = 4.0


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(1)


def cluster(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``count`` clusters of rows (k-means)."""
    random = np.random.default_rng(1)
    centres = rows[random.permutation(len(rows))[:count]]
    for _ in range(rounds):
        own = squared_distances(rows, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(size)
        centres = centres.copy()
        centres[used] = np.add.reduceat(rows[order], (np.cumsum(size) - size)[used]) / size[used, None]
    return centres


@dataclass
class Index:
    """Coarse centres, codewords of each subspace, and how far beyond its list a vector looks for partners."""

    centres: np.ndarray
    codewords: np.ndarray
    reach: float

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def flat(self, units: np.ndarray) -> np.ndarray:
        """As many components as the index has: longer vectors lose some, which only makes distances smaller."""
        rows = np.zeros((len(units), self.width), np.float32)
        rows[:, : units.shape[1]] = units[:, : self.width]
        return rows

    def lists(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """List of each row, and the others that it visits: those whose border lies within reach."""
        far = squared_distances(rows, self.centres)
        own = far.argmin(1)
        apart = np.sqrt(np.maximum(squared_distances(self.centres[own], self.centres), 1e-12))
        border = (far - far[np.arange(len(rows)), own, None]) / (2 * apart)
        border[np.arange(len(rows)), own] = np.inf
        return own, [np.flatnonzero(row) for row in border <= self.reach]

    def parts(self, rows: np.ndarray, centre: int) -> np.ndarray:
        """What remains of rows beside a centre, by subspace."""
        return (rows - self.centres[centre]).reshape(len(rows), -1, SUBSPACE)

    def tables(self, parts: np.ndarray) -> np.ndarray:
        """Squared distances of each row's parts to the codewords of their subspace, as (subspace, row, codeword)."""
        return np.stack([squared_distances(parts[:, s], words) for s, words in enumerate(self.codewords)])

    def encode(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (subspace, row) and the length of what they miss."""
        codes, missed = [], np.zeros(len(parts), np.float32)
        for s, words in enumerate(self.codewords):
            codes.append(squared_distances(parts[:, s], words).argmin(1))
            missed += ((parts[:, s] - words[codes[-1]]) ** 2).sum(1)
        return np.stack(codes), np.sqrt(missed)


def train_index(vectors: np.ndarray, rows: int, similarity: float) -> Index:
    """An index for ``rows`` vectors, from a sample of them.

    Two vectors at distance d whose lists differ lie d / 2 or less from the
    border for one of them at least.  That reach would visit most lists where
    vectors have many components, but d has only a small part in any one
    direction: about d divided by the root of the number of directions that
    the sample spreads over.
    """
    units = unit(vectors).astype(np.float32)
    units = np.pad(units, ((0, 0), (0, -units.shape[1] % SUBSPACE)))
    centres = cluster(units, min(MOST_LISTS, max(1, math.isqrt(rows) // 4), max(1, len(units) // 8)))
    spread = np.linalg.eigvalsh(np.cov(units.T)) if len(units) > 1 else np.ones(1)
    directions = max(1.0, float(spread.sum() ** 2 / max((spread**2).sum(), 1e-12)))
    distance = math.sqrt(2 - 2 * similarity)
    reach = distance / 2 * min(1.0, DEVIATIONS / math.sqrt(directions))
    left = (units - centres[squared_distances(units, centres).argmin(1)]).reshape(len(units), -1, SUBSPACE)
    words = [cluster(left[:, s], CODEWORDS, 4) for s in range(left.shape[1])]
    return Index(centres, np.stack(words), reach)


def linked_pairs(index: Index, home: int, seekers: np.ndarray, entries: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of unit vectors (seeker, entry) with a cosine of ``similarity`` or more; entries belong to list ``home``."""
    codes, missed = index.encode(index.parts(index.flat(entries), home))
    most = (math.sqrt(2 - 2 * similarity) + missed + 1e-3) ** 2
    for start in range(0, len(seekers), TILE):
        tables = index.tables(index.parts(index.flat(seekers[start : start + TILE]), home))
        near = np.zeros((tables.shape[1], len(entries)), np.float32)
        for table, code in zip(tables, codes, strict=True):
            near += table[:, code]
        open_pairs = near <= most
        left = np.flatnonzero(open_pairs.any(0))
        cosines = seekers[start : start + TILE] @ entries[left].T
        i, j = np.nonzero((cosines >= similarity) & open_pairs[:, left])
        yield i + start, left[j]


FOUND = "node long, other long, links long"


def compare_list(index: Index, similarity: float):
    """Function for one pair of pieces of a list: how many links each node gets there, and links that connect the same nodes."""

    def compare(block: pa.Table) -> pa.Table:
        low, high, home = (block[c][0].as_py() for c in ("low", "high", "list"))
        node, copies, own, piece = (block[c].to_numpy() for c in ("node", "copies", "own", "piece"))
        units = unit(np.stack([np.frombuffer(v, np.float64) for v in block["vector"].to_pylist()]))
        visits = block["visits"].to_pylist()
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for seeking, kept in {(low, high), (high, low)}:
            seekers, entries = np.flatnonzero(piece == seeking), np.flatnonzero((piece == kept) & (own == home))
            if not len(seekers) or not len(entries):
                continue
            for i, j in linked_pairs(index, home, units[seekers], units[entries], similarity):
                i, j = seekers[i], entries[j]
                # Two of this list meet twice, once from each side; two of different lists may meet in both, where the smaller counts.
                both = own[i] == home
                once = np.where(both, node[i] < node[j], True)
                again = np.flatnonzero(~both & (own[i] < home))
                if len(again):
                    back = {k: set(visits[k]) for k in np.unique(j[again]).tolist()}
                    once[again] = [own[a] not in back[b] for a, b in zip(i[again].tolist(), j[again].tolist(), strict=True)]
                i, j = i[once], j[once]
                links += np.bincount(i, copies[j], len(node)).astype(np.int64) + np.bincount(j, copies[i], len(node)).astype(np.int64)
                merge_roots(root, i, j)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "other": node[root[found]], "links": links[found]})

    return compare


def vector_groups(vectors: DataFrame, similarity: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Rows ``(vec_id, n_links, component_id, kept)``, one per input row.

    Vectors of one label with a cosine of ``similarity`` or more are linked:
    ``n_links`` counts a vector's partners, ``component_id`` is the smallest id
    that links reach, and only its vector is ``kept``.  Vectors that are NULL,
    zero or hold a NULL or non-finite component link with nothing, nor do
    those without a label or of different lengths.  Equal vectors are compared
    once and counted in full; a repeated row counts once.  A row without an id
    never names a group with others.

    The index is trained on SAMPLE vectors at most and holds all.  A pair is
    missed only if both its vectors lie further from the border between their
    lists than DEVIATIONS allow, which some in a million pairs do.
    """
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    rows = stored(rows.withColumn("usable", F.coalesce(usable & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))), "vectors")
    different = rows.where("usable").distinct().groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(different.withColumn("node", F.monotonically_increasing_id()), "different-vectors")
    total = nodes.count()
    drawn = nodes.where(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < (1 << 30) * SAMPLE // max(1, total)).select("v").limit(2 * SAMPLE).toPandas()["v"]
    if total:
        sizes = drawn.map(len)
        sample = np.stack(drawn[sizes == sizes.mode()[0]]) if len(drawn) else np.ones((1, 1))
        found = stored(list_links(nodes, train_index(sample, total, similarity), similarity), "vector-links")
    else:
        found = nodes.sparkSession.createDataFrame([], FOUND)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = named.join(names, "component").select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    grouped = rows.where("usable").join(answers, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def list_links(nodes: DataFrame, index: Index, similarity: float) -> DataFrame:
    """Rows of FOUND: links of every node (label, v, copies, node) by the lists that it meets others in."""
    kind = nodes.schema["label"].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["v"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = part["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                own, visits = index.lists(index.flat(unit(vectors)))
                row = np.repeat(np.arange(len(own)), [1 + len(v) for v in visits])
                lists = np.concatenate([np.append(v, o) for v, o in zip(visits, own, strict=True)])
                columns = {
                    "label": part["label"].take(row),
                    "size": np.full(len(row), size, np.int32),
                    "list": lists.astype(np.int32),
                    "own": own[row].astype(np.int32),
                    "node": part["node"].take(row),
                    "copies": part["copies"].take(row),
                    "visits": pa.array(visits, pa.list_(pa.int32())).take(row),
                    "vector": pa.array([v.tobytes() for v in vectors], pa.binary()).take(row),
                }
                yield pa.RecordBatch.from_pydict(columns)

    posted = nodes.select("label", "v", "copies", "node").mapInArrow(
        post, f"label {kind}, size int, list int, own int, node long, copies long, visits array<int>, vector binary"
    )
    posted = stored(posted, "inverted-lists")
    groups = ["label", "size", "list"]
    # A long list is cut into pieces, and every two of them meet in a task of their own.
    pieces = posted.groupBy(*groups).agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    dealt = posted.join(pieces, groups).withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    met = met.withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other")).drop("other", "pieces")
    return met.groupBy(*groups, "low", "high").applyInArrow(compare_list(index, similarity), FOUND)
