"""Byte-level BPE encoding and decoding with a given public vocabulary.

A text is split by the vocabulary's pattern.  A minimal perfect hash over the
vocabulary resolves pre-tokens that are entries themselves; all others merge
their bytes, lowest rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task remembers the ids of the pre-tokens it met lately: of so many distinct ones at least, and twice as many at most.
REMEMBERED = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries in rank order, from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    entries = [b""] * len(pairs)
    for entry, rank in pairs:
        entries[int(rank)] = base64.b64decode(entry)
    return entries


class PerfectHash:
    """Minimal perfect hash from each of ``entries`` to its place in the list.

    Entries fall into buckets by a first hash.  Starting with the largest, each
    bucket takes the first seed that sends its entries to free slots; buckets
    of one entry come last and name one of the slots left as a negative seed.
    """

    def __init__(self, entries: list[bytes]):
        n = self.size = len(entries)
        self.buckets = n // 2 + 1
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, entry in enumerate(entries):
            members[xxhash.xxh64_intdigest(entry) % self.buckets].append(i)
        self.seeds = [0] * self.buckets
        self.slots = [-1] * n
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            seed = 1
            while len(members[bucket]) > 1:
                places = {xxhash.xxh64_intdigest(entries[i], seed) % n: i for i in members[bucket]}
                if len(places) == len(members[bucket]) and all(self.slots[p] < 0 for p in places):
                    for place, i in places.items():
                        self.slots[place] = i
                    break
                seed += 1
            self.seeds[bucket] = seed
        free = (place for place, i in enumerate(self.slots) if i < 0)
        for bucket, alone in enumerate(members):
            if len(alone) == 1:
                place = next(free)
                self.slots[place], self.seeds[bucket] = alone[0], -1 - place
        self.entries = entries

    def get(self, entry: bytes) -> int:
        """The entry's place, or -1 if it is not one of the entries."""
        seed = self.seeds[xxhash.xxh64_intdigest(entry) % self.buckets]
        place = self.slots[-1 - seed if seed < 0 else xxhash.xxh64_intdigest(entry, seed) % self.size]
        return place if self.entries[place] == entry else -1


class Codec:
    """Encoder for one vocabulary."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.whole = PerfectHash(entries)
        self.single = [self.whole.get(bytes([b])) for b in range(256)]
        ranks = {entry: i for i, entry in enumerate(entries)}
        #: Rank of the entry that two neighbouring entries form, by both ranks in one integer.
        self.merged = {
            ranks[e[:cut]] << 32 | ranks[e[cut:]]: i
            for i, e in enumerate(entries)
            for cut in range(1, len(e))
            if e[:cut] in ranks and e[cut:] in ranks
        }
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece by merging neighbours, lowest rank first and leftmost among equals."""
        rank_of, push, pop = self.merged.get, heapq.heappush, heapq.heappop
        single = self.single
        ids = [single[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        #: Rank of the entry that each place forms with the next one, None if there is none.
        pairs = [rank_of(a << 32 | b) for a, b in zip(ids, ids[1:], strict=False)]
        pairs.append(None)
        # Heap entries hold the rank above the place, so ties go to the leftmost pair.
        bits = n.bit_length()
        place = (1 << bits) - 1
        heap = [r << bits | i for i, r in enumerate(pairs) if r is not None]
        heapq.heapify(heap)
        while heap:
            top = pop(heap)
            i, rank = top & place, top >> bits
            if pairs[i] != rank:
                continue  # one of the two has merged since
            j = after[i]
            ids[i], ids[j], pairs[j] = rank, -1, None
            k = after[i] = after[j]
            r = None
            if k < n:
                before[k] = i
                r = rank_of(rank << 32 | ids[k])
                if r is not None:
                    push(heap, r << bits | i)
            pairs[i] = r
            h = before[i]
            if h >= 0:
                r = pairs[h] = rank_of(ids[h] << 32 | rank)
                if r is not None:
                    push(heap, r << bits | h)
        return [i for i in ids if i >= 0]

    def resolve(self, piece: str) -> bytes:
        """Ids of one pre-token as little-endian unsigned 32-bit integers."""
        found = self.older.get(piece)
        if found is None:
            raw = piece.encode()
            whole = self.whole.get(raw)
            found = np.array([whole] if whole >= 0 else self.merge(raw), "<u4").tobytes()
        if len(self.seen) >= REMEMBERED:
            self.older, self.seen = self.seen, {}
        if len(piece) < 100:
            self.seen[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        resolve = self.resolve
        return b"".join([self.seen.get(p) or resolve(p) for p in self.pattern.findall(text)])


def decode_ids(ids: bytes, entries: list[bytes]) -> bytes:
    """Bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(entries: tuple[bytes, ...]) -> Codec:
    return Codec(list(entries))


def bpe_encode(text: Column, entries: list[bytes]) -> Column:
    """Token ids of each whole text as binary, four little-endian bytes an id; NULL counts as empty."""
    vocabulary = tuple(entries)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


ROUND_TRIP = T.StructType().add("ids", "binary").add("decoded", "binary")


def bpe_round_trip(text: Column, entries: list[bytes]) -> Column:
    """Token ids of each whole text, as ``bpe_encode`` gives them, and the bytes that they decode to.

    A column of its own, because Spark would encode a text again for every use
    of ids that it also hands to ``bpe_decode``.
    """
    vocabulary = tuple(entries)

    @F.arrow_udf(ROUND_TRIP)
    def convert(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        decoded = [decode_ids(i, codec.entries) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return convert(text)


def bpe_decode(ids: Column, entries: list[bytes]) -> Column:
    """The bytes that binary token ids stand for; NULL counts as no ids."""

    @F.arrow_udf("binary")
    def decode(encoded: pa.Array) -> pa.Array:
        return pa.array([decode_ids(i.as_py() or b"", entries) for i in encoded], pa.binary())

    return decode(ids)
