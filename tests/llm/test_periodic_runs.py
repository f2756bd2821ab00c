"""Periodic runs against a plain search over all periods.  All texts are made up for the test."""

import os
import random
import re

import numpy as np

from reelhouse.llm import periodic_runs as pr


def plain_runs(words):
    """Every maximal run by comparing the words with themselves at each distance."""
    n, found, covered = len(words), [], set()
    for period in range(1, n // 3 + 1):
        start = None
        for i in range(n - period + 1):
            alike = i + period < n and words[i] == words[i + period]
            if alike and start is None:
                start = i
            elif not alike and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period) and (start, length) not in covered:  # a multiple of the smallest period covers the same words
                    found.append((start, length, period))
                    covered.add((start, length))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdé", k=3)) for _ in range(60)]
    made = [None, "", " \n", "one", "a " * 23, "a " * 24, "a b " * 5000, "a\x0bb\x0cc " * 9, "a\xa0b c " * 12, "x" * 10000]
    for _ in range(250):
        parts = []
        for _ in range(draw.randint(1, 5)):
            unit = draw.choices(vocabulary[: draw.choice([2, 3, 60])], k=draw.randint(1, 14))
            parts += unit * draw.randint(1, 9) + unit[: draw.randint(0, len(unit))]
            parts += draw.choices(vocabulary, k=draw.choice([0, 0, 5]))
        made.append(draw.choice([" ", "\n", "  "]).join(parts))
    return made + made[-2:]


def test_lyndon_lengths_match_their_definition():
    draw = random.Random(1)
    for _ in range(500):
        s = [draw.randint(0, draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 16))]
        want = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert pr.lyndon_lengths(s) == want, s


def test_runs_match_a_plain_search(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    made = texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)], "doc_id long, text string, runs int").repartition(4)
    found = docs.select("doc_id", pr.periodic_runs("text").alias("found")).select("doc_id", "found.*", pr.strongest_run(pr.F.col("found.runs")).alias("best"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(made)
    some = 0
    for i, text in enumerate(made):
        words = [w for w in re.split("[ \t\n\x0b\x0c\r]+", text or "") if w]
        runs = [tuple(r) for r in rows[i]["runs"]]
        assert runs == (plain_runs(words) if len(words) < 3000 else [(0, 10000, 2)]), text
        assert rows[i]["collapsed"] == collapsed(words, runs)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (rows[i]["best"] and tuple(rows[i]["best"])) == best
        some += len(runs) > 1
    assert some > 20
    assert docs.where("false").select(pr.periodic_runs("text")).count() == 0


def test_sequences_with_equal_hashes():
    """Pieces of the Thue-Morse sequence have equal polynomial hashes modulo a power of two."""
    bits = np.array([bin(i).count("1") % 2 for i in range(1 << 12)])
    words = np.concatenate([bits, 1 - bits, bits, 1 - bits, np.tile([0, 1, 1], 20)])
    text = [str(w).encode() for w in words.tolist()]
    for start, length, period in pr.find_runs(text):
        inside = words[start : start + length]
        assert (inside[period:] == inside[:-period]).all()
        assert start == 0 or words[start - 1] != words[start - 1 + period]
        assert start + length == len(words) or words[start + length] != words[start + length - period]
