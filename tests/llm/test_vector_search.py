import numpy as np
import pytest

from shoplens.llm import vector_search
from shoplens.llm.vector_search import (TOP_EMBEDDINGS_SQL, run_top_embeddings, top_products,
                                        whole_vectors)
from tests.helpers import assert_same, data_dir, duck


def brute(rows, wanted, k):
    """Expected rows from all inner products."""
    good = {i: v for i, v in rows if i is not None and v is not None and None not in v}
    out = []
    for query in wanted:
        if query in good:
            scores = sorted((-sum(a * b for a, b in zip(v, good[query])), i) for i, v in good.items()
                            if i != query and len(v) == len(good[query]))
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, wanted, k):
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = spark.createDataFrame([(i,) for i in wanted], "id long")
    return sorted(tuple(r) for r in top_products(vectors, queries, k).collect())


@pytest.mark.parametrize("largest", [3, 100, 40_000])
def test_small_vectors_against_all_products(spark, monkeypatch, largest):
    """Many ties, exact cells, and cells too wide to tell neighbours apart, in several blocks."""
    monkeypatch.setattr(vector_search, "ROWS", 70)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    draw = np.random.default_rng(largest)
    rows = [(i, draw.integers(-largest, largest + 1, 4).tolist()) for i in range(300)]
    rows += [(300 + i, [x + int(draw.integers(0, 2)) for x in rows[7][1]]) for i in range(50)]
    wanted = list(range(0, 350, 7))
    assert search(spark, rows, wanted, 3) == brute(rows, wanted, 3)


def test_odd_vectors(spark):
    rows = [(i, [5, 1, 2]) for i in range(0, 90, 3)]  # more copies than results
    rows += [(100, [0, 0, 0]), (101, [0, 0, 0]), (102, None), (103, [1, None, 2]), (104, []),
             (105, []), (106, [7, 7]), (107, [9]), (108, [-9]), (109, [2**20, 1, -2**20])]
    wanted = [0, 3, 87, 100, 102, 103, 104, 106, 107, 109, 999, 0, None]
    want = brute(rows, sorted({q for q in wanted if q is not None}), 4)
    assert search(spark, rows, wanted, 4) == want
    repeated = rows + rows[:4] + [(None, [1, 1, 1])]
    assert search(spark, repeated, wanted, 4) == want
    assert search(spark, [], [1], 4) == search(spark, rows, [], 4) == []


def test_components_are_rounded_down(spark):
    frame = spark.createDataFrame(
        [(1, [0.5, -0.001, 0.0039]), (2, [float("nan")]), (3, [float("-inf"), None]), (4, [None]),
         (5, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in whole_vectors(frame).collect()] == [(1, [128, -1, 0]), (4, [None])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_tables_against_all_products(spark, folder):
    root = data_dir(folder)
    assert_same(run_top_embeddings(spark, root), duck(root), TOP_EMBEDDINGS_SQL)
