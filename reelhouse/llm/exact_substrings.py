"""Remove byte strings that already occur earlier in the corpus.

As in building a suffix array by doubling, Spark sorts places by the rank of a
short string and of what follows it, and ranks again at a greater length only
where that does not decide.  The first round looks at anchors alone, places
that the bytes around them choose, so that equal strings have equal anchors.
Places with a unique rank leave; where neighbours differ, the second round
ranks small blocks of start bytes and the third single start bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that the first rank of an anchor covers.
ANCHOR = 32
#: Start bytes that later rounds rank together.
BLOCKS = (8, 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
PLACES = "key long, rest long, doc long, start int, size int, lead int, known boolean"


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start bytes whose ``length``-byte strings share an anchor, as (anchor, first start, last start + 1).

    The anchor of a string is its ANCHOR-byte piece with the smallest hash,
    the leftmost among equals, so it depends on the string alone.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    h = (data.astype(np.uint64) + np.uint64(1)) * _MIX
    power, size = 0xD6E8FEB86659FD93, 1
    while size < ANCHOR:
        h = h[:-size] * np.uint64(power) + h[size:]
        power, size = power * power % (1 << 64), size * 2
    h = (h ^ (h >> np.uint64(31))) * _MIX
    low = (h >> np.uint64(31) << np.uint64(31)) | np.arange(len(h), dtype=np.uint64)
    window, size = length - ANCHOR + 1, 1
    while size * 2 <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if window > size:
        low = np.minimum(low[: size - window], low[window - size :])
    anchor = (low & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return anchor[first], first, np.append(first[1:], n)


def settled(
    key: np.ndarray, rest: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, lead: np.ndarray
) -> pa.RecordBatch:
    """A batch of places, in order of document and start, that marks those with an equal, earlier place in the batch.

    Marked places are known to repeat and need no comparison any more, so a
    string that everybody repeats leaves a batch once.  Neighbours among them
    become one place, and they get a key of their own to spread them.
    """
    order = np.lexsort((start, doc, rest, key))
    head = np.ones(len(key), bool)
    head[1:] = (key[order][1:] != key[order][:-1]) | (rest[order][1:] != rest[order][:-1])
    first = np.empty(len(key), int)
    first[order] = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    known = (doc != doc[first]) | (start != start[first])
    alone = np.ones(len(key), bool)
    alone[1:] = ~(known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (start[:-1] + size[:-1] == start[1:]))
    if len(key):
        size = np.add.reduceat(size, np.flatnonzero(alone))
    key, rest, doc, start, lead, known = (c[alone] for c in (key, rest, doc, start, lead, known))
    spread = (doc.astype(np.uint64) * _MIX + start.astype(np.uint64)).view(np.int64)
    small = [c.astype(np.int32) for c in (start, size, lead)]
    columns = np.where(known, spread, key), np.where(known, 0, rest), doc, *small, known
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "rest", "doc", "start", "size", "lead", "known"])


def blocks(raw: bytes, run: dict, length: int, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Blocks of up to ``width`` start bytes of an anchor's run, as (key, rest, start, size, lead).

    Blocks lie on a grid that starts at the anchor, so equal strings fall in
    equal blocks.  The key hashes the bytes that all strings of a whole block
    have in common; where keys differ, no string is equal.  The rest hashes
    all bytes of the strings that are there.
    """
    digest, anchor = xxhash.xxh64_intdigest, run["start"] + run["lead"]
    start, stop = run["start"], run["start"] + run["size"]
    while start < stop:
        last = anchor - (anchor - start) // width * width
        end = min(stop, last + 1)
        key = digest(raw[last : last - width + 1 + length])
        yield key, digest(raw[start : end - 1 + length], anchor - start) if width > 1 else 0, start, end - start, anchor - start
        start = end


def _joined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return settled(*[np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*parts, strict=True) if parts else [()] * 6)])


def _bytes(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
        yield doc, text.as_py().encode()


def _runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, bytes, list[dict]]]:
    """Each document with its runs in order; runs beyond its end belong to another text with the same id."""
    for (doc, raw), runs in zip(_bytes(batch), batch["runs"].to_pylist(), strict=True):
        inside = [r for r in runs or [] if r["start"] + r["size"] + length - 1 <= len(raw)]
        yield doc, raw, sorted(inside, key=lambda r: r["start"])


def reranked(places: DataFrame) -> DataFrame:
    """Adds ``repeats`` (an equal place lies earlier) and ``open`` (others share only the first rank) to places."""
    same = Window.partitionBy("key", "rest").orderBy("doc", "start")
    rank = Window.partitionBy("key")
    return (
        places.repartition("key")
        .withColumn("repeats", F.col("known") | (F.rank().over(same) > 1))
        .withColumn("open", ~F.col("repeats") & (F.min("rest").over(rank) != F.max("rest").over(rank)))
    )


def remove_earlier_substrings(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(doc_id, n_bytes, spans, kept)``, one per input row.

    A byte of a text (as UTF-8, NULL as empty) goes if a string of ``length``
    bytes that covers it also starts earlier: in a document with a smaller id,
    or in the same document further left, overlaps included.  ``spans`` are
    the maximal removed runs (start, end) and ``kept`` the other bytes.
    Repeated rows of one id count as one document and are cut alike; rows
    without an id are never cut.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            parts = []
            for doc, raw in _bytes(batch):
                anchor, start, stop = anchored_runs(np.frombuffer(raw, np.uint8), length)
                if not len(anchor):
                    continue
                view = memoryview(raw)
                keys = [digest(view[a : a + ANCHOR]) for a in anchor.tolist()]
                rest = [digest(view[a : b + length - 1], 1) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                parts.append((np.array(keys, np.uint64).view(np.int64), np.array(rest, np.uint64).view(np.int64), np.full(len(keys), doc), start, stop - start, anchor - start))
            yield _joined(parts)

    def split(width: int):
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = []
                for doc, raw, runs in _runs(batch, length):
                    found = [b for run in runs for b in blocks(raw, run, length, width)]
                    if not found:
                        continue
                    key, rest, start, size, lead = zip(*found, strict=True)
                    ranks = [np.array(c, np.uint64).view(np.int64) for c in (key, rest)]
                    parts.append((*ranks, np.full(len(key), doc), *map(np.array, (start, size, lead))))
                yield _joined(parts)

        return places

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for _, raw, runs in _runs(batch, length):
                steps = np.zeros(len(raw) + 1, np.int32)
                for run in runs:
                    steps[run["start"]] += 1
                    steps[run["start"] + run["size"] + length - 1] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                sizes.append(len(raw))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"],
                    pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    def runs(places: DataFrame) -> DataFrame:
        return places.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "lead")).alias("runs"))

    # Every join below reads the same shuffled texts.
    known = texts.where("doc is not null")
    places = reranked(known.mapInArrow(anchors, PLACES))
    repeats = places.where("repeats")
    for width in BLOCKS:
        undecided = known.join(runs(places.where("open")), "doc").select("doc", "text", "runs")
        places = reranked(undecided.mapInArrow(split(width), PLACES))
        repeats = repeats.unionByName(places.where("repeats"))
    marked = known.join(runs(repeats), "doc", "left").select("doc", "text", "runs")
    without_id = texts.where("doc is null").withColumn("runs", F.lit(None).cast(marked.schema["runs"].dataType))
    return marked.unionByName(without_id).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
