import os

import numpy as np
import pytest

from shoplens.llm.near_vectors import group_near_vectors, nearest_point, run_near_embeddings
from tests.helpers import data_dir


def brute(rows, least=0.9):
    """ids -> (links, component) by comparing all pairs."""
    good = {i: np.array(v, float) for i, v in rows
            if v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    linked = {i: set() for i, _ in rows}
    for x in ids:
        for y in ids:
            if x < y and len(good[x]) == len(good[y]) and good[x] @ good[y] >= least * (
                    np.linalg.norm(good[x]) * np.linalg.norm(good[y])):
                linked[x].add(y)
                linked[y].add(x)
    out = {}
    for i, _ in sorted(rows, key=lambda r: r[0]):
        if i not in out:
            todo, seen = [i], {i}
            while todo:
                new = linked[todo.pop()] - seen
                seen |= new
                todo += new
            out |= {j: (len(linked[j]), i) for j in seen}
    return out


def test_nearest_lattice_point():
    x = np.random.default_rng(0).normal(size=(500, 8)) * 2
    near = nearest_point(x)
    doubled = near * 2
    assert (doubled == np.rint(doubled)).all() and (near.sum(1) % 2 == 0).all()
    assert (np.ptp(doubled % 2, axis=1) == 0).all()  # all whole or all half numbers
    assert ((x - near) ** 2).sum(1).max() <= 1 + 1e-9  # the lattice covers space within 1


def test_odd_vectors_and_copies(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=16)
    rows = [(i, [float(x) for x in base + draw.normal(size=16) * 0.1]) for i in range(30)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, [x * 7 for x in rows[3][1]]),
             (103, None), (104, []), (105, [0.0] * 16), (106, [float("nan")] * 16),
             (107, [None, 1.0]), (108, [1.0, 2.0]), (109, [1.0, 2.0]), (110, [float("inf"), 1.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows],
                                    "vec_id long, embedding array<double>, component string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in group_near_vectors(vectors).collect()}
    assert got == brute(rows)
    assert group_near_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_against_all_pairs(spark, folder):
    vectors = spark.read.parquet(os.path.join(data_dir(folder), "embeddings.parquet"))
    want = brute([(r.vec_id, r.embedding) for r in vectors.collect()])
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in run_near_embeddings(spark, data_dir(folder)).collect()}
    assert got == want


def test_recall_at_the_threshold(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = draw.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    y = 0.905 * x + np.sqrt(1 - 0.905**2) * away
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))]
    got = group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links > 0").count() >= 0.98 * len(rows)
