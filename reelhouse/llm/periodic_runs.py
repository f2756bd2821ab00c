"""Find stretches of a text that repeat the same few words, and collapse them.

Every maximal repetition (run) contains a Lyndon word of its period, under the
order of the words or under the reverse order.  The first phase of Baier's
suffix sorting groups suffixes by their longest Lyndon prefix, so doing it
under both orders gives all candidate roots; common extensions to the left and
right turn a root into its run.  Only stretches whose pieces of eight words
recur are sorted, since every run that counts lies within one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the pieces that recur throughout a run: the first and the last half of it overlap by as many.
PIECE = 8
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of a sequence.

    Suffixes start out in groups of equal first words.  Groups are taken from
    the greatest down; each hands its Lyndon prefix to the nearest place on the
    left of each member that is still waiting, which moves to a new group just
    above its old one, the higher the more often it got that prefix in a row.
    """
    n = len(ranks)
    members: list[list[int]] = []
    length = [1] * n
    by_rank = defaultdict(list)
    for i, rank in enumerate(ranks):
        by_rank[rank].append(i)
    for rank in sorted(by_rank):
        members.append(by_rank[rank])
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    group = [0] * n
    for number, places in enumerate(members):
        for i in places:
            group[i] = number
    left = list(range(-1, n - 1))  # a waiting place on the left, or a shortcut towards it
    waiting = [True] * n
    now = len(members) - 1
    while now >= 0:
        done = [i for i in members[now] if group[i] == now]
        for i in done:
            waiting[i] = False
        times: dict[int, int] = {}
        for i in done:
            j = left[i]
            while j >= 0 and not waiting[j]:
                j = left[j]
            k = i
            while k != j and left[k] != j:  # shorten the way for others
                left[k], k = j, left[k]
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if times:
            width = length[done[0]]
            moves = defaultdict(list)
            for j, count in times.items():
                moves[group[j], -count].append(j)
            for old, count in sorted(moves):
                new, top = len(members), above[old]
                for j in moves[old, count]:
                    group[j] = new
                    length[j] -= count * width
                members.append(moves[old, count])
                below.append(old)
                above.append(top)
                above[old] = below[top] = new
        now = below[now]
    return length


def common_extension(total: np.ndarray, powers: np.ndarray, left: np.ndarray, right: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words, ``room`` at most, go on alike from (or before) two places, by halving over prefix hashes."""
    found = np.zeros(len(left), np.int64)
    step = 1 << max(0, int(room.max(initial=1)).bit_length() - 1)
    while step:
        fits = found + step <= room
        size = np.where(fits, found + step, 0)
        a, b = (left - size, right - size) if back else (left, right)
        # Both sides are brought to the same power: equal pieces give equal differences.
        same = (total[a + size] - total[a]) * powers[b - a] == total[b + size] - total[b]
        found = np.where(fits & same, size, found)
        step >>= 1
    return found


def runs_within(words: np.ndarray) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) of a sequence of word numbers that are long enough."""
    n = len(words)
    numbers = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    numbers ^= numbers >> np.uint64(29)
    powers = np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, _BASE))])
    total = np.concatenate([[np.uint64(0)], np.cumsum(numbers * powers[:n], dtype=np.uint64)])
    found = set()
    for ranks in (words, -words):
        period = np.array(lyndon_lengths(ranks.tolist()), np.int64)
        start = np.flatnonzero(period <= n // LEAST_PERIODS)
        start = start[start + period[start] < n]
        period = period[start]
        ahead = common_extension(total, powers, start, start + period, n - start - period, False)
        behind = common_extension(total, powers, start, start + period, start, True)
        whole = ahead + behind + period
        good = whole >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs = set(zip((start - behind)[good].tolist(), whole[good].tolist(), period[good].tolist(), strict=True))
        if not all((words[a : a + size - p] == words[a + p : a + size]).all() for a, size, p in runs):
            # Different pieces had equal hashes, which only makes runs too long.
            runs = {run_around(words, *root) for root in zip(start[good].tolist(), period[good].tolist(), strict=True)}
            runs = {run for run in runs if run[1] >= max(LEAST_WORDS, LEAST_PERIODS * run[2])}
        found |= runs
    return found


def run_around(words: np.ndarray, root: int, period: int) -> tuple[int, int, int]:
    """The run (start, length, period) around a root, word by word."""
    differ = np.flatnonzero(words[:-period] != words[period:])
    place = np.searchsorted(differ, root)
    start = int(differ[place - 1]) + 1 if place else 0
    end = int(differ[place]) if place < len(differ) else len(words) - period
    return start, end - start + period, period


def recurring_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) in which every piece of PIECE words recurs somewhere in the sequence."""
    n = len(words) - PIECE + 1
    if n < 2:
        return []
    pieces = np.zeros(n, np.uint64)
    for i in range(PIECE):
        pieces = pieces * _BASE + words[i : i + n].astype(np.uint64)
    pieces ^= pieces >> np.uint64(32)
    order = np.argsort(pieces)
    same = pieces[order][1:] == pieces[order][:-1]
    if not same.any():
        return []
    recurs = np.zeros(n + 2, bool)
    recurs[order[1:][same] + 1] = recurs[order[:-1][same] + 1] = True
    edges = np.flatnonzero(recurs[1:] != recurs[:-1]).reshape(-1, 2)
    return [(a, b + PIECE - 1) for a, b in edges.tolist() if b - a + PIECE > LEAST_WORDS]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words that are long enough, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    sequence = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = [(a + start, length, period) for a, b in recurring_stretches(sequence) for start, length, period in runs_within(sequence[a:b])]
    return sorted(found, key=lambda run: (run[0], run[2]))


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS = T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", T.StringType())


@F.arrow_udf(RUNS)
def periodic_runs(texts: pa.Array) -> pa.Array:
    """Periodic runs of each whole text, and its words without them.

    Words are what space, tab and line ends separate; their numbers count from
    0.  A run repeats its first ``period`` words, the fewest possible, for
    ``length`` words: 24 and three periods at least.  ``collapsed`` joins by
    one space all words but those after the first period of a run.  NULL and
    empty texts have no words.
    """
    rows = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        runs = find_runs(words)
        if runs:
            steps = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                steps[start + period] += 1
                steps[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
        rows.append({"runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], "collapsed": b" ".join(words).decode()})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, fractions included; the first such run, or NULL without runs."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), stronger)
