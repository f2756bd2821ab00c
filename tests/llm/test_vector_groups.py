"""Vector groups against all pairs of vectors, which are made up for the test."""

import os

import numpy as np
import pytest

from reelhouse.llm import vector_groups as vg

SCHEMA = "vec_id long, embedding array<double>, label int, node long, list string"


def expected(rows, similarity=0.93):
    """(links, smallest linked id) of each id by comparing all pairs."""
    good = {}
    for i, v, label in rows:
        a = np.array([np.nan if x is None else x for x in v or []], float)
        if len(a) and np.isfinite(a).all() and a.any() and label is not None:
            good[i] = (vg.unit(a[None])[0], label)
    links = {i: [j for j in good if j != i and good[j][1] == label and len(good[j][0]) == len(a) and good[j][0] @ a >= similarity] for i, (a, label) in good.items()}
    names = {i: i for i, _, _ in rows}
    for i in sorted(good):
        reached, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - reached
            reached |= new
            todo += new
        names[i] = min(reached)
    return {i: (len(links.get(i, ())), names[i]) for i, _, _ in rows}


@pytest.fixture
def made():
    random = np.random.default_rng(4)
    rows, number = [], 0
    for centre in range(220):
        base = random.normal(size=32)
        for copy in range(random.choice([1, 2, 3, 30], p=[0.5, 0.3, 0.18, 0.02])):
            noise = random.normal(size=32) * random.choice([0.0, 0.1, 0.3, 0.4])
            rows.append((number := number + 1, ((base + noise * (copy > 0)) * random.uniform(0.1, 9)).tolist(), int(centre % 3)))
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0], [2.0], [1e300] * 40, [1e-300] * 40]
    rows += [(number + 1 + i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (5000, rows[0][1], None), (5001, rows[0][1], rows[0][2])]


@pytest.mark.parametrize("piece_rows", [4096, 16])
def test_groups_match_all_pairs(spark, made, monkeypatch, piece_rows):
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    monkeypatch.setattr(vg, "PIECE_ROWS", piece_rows)
    table = spark.createDataFrame([(*row, 0, "") for row in made], SCHEMA).repartition(3)
    got = vg.vector_groups(table).collect()
    want = expected(made)
    assert len(got) == len(made)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert sum(n > 5 for n, _ in want.values()) > 20


def test_no_vectors_and_rows_without_ids(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1, 0, ""), (7, [1.0, 2.0], 1, 0, ""), (7, [1.0, 2.0], 1, 0, "")], SCHEMA)
    got = sorted(((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in vg.vector_groups(table).collect()))
    assert got == [(0, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True)]
    assert vg.vector_groups(table.where("false")).count() == 0


def test_recall_on_many_lists():
    """Hardly any pair at the least similarity lies beyond the lists that it visits."""
    random = np.random.default_rng(2)
    base = vg.unit(random.normal(size=(20_000, 64)))
    index = vg.train_index(base, 4_000_000, 0.93)
    side = random.normal(size=base.shape)
    side = vg.unit(side - (side * base).sum(1, keepdims=True) * base)
    own, visits = index.lists(index.flat(base))
    other, back = index.lists(index.flat(0.93 * base + np.sqrt(1 - 0.93**2) * side))
    met = [a == b or b in v or a in w for a, b, v, w in zip(own, other, visits, back, strict=True)]
    assert len(index.centres) > 400 and np.mean(met) > 0.999
    assert np.mean([len(v) for v in visits]) < 0.2 * len(index.centres)
