import hashlib
import os
import re
from fractions import Fraction

import numpy as np
import pytest

from shoplens.llm.periodic_runs import find_periodic_runs, periodic_runs, sum_up_runs
from tests.helpers import data_dir


def all_runs(words):
    """Every run, by trying all periods at all places."""
    numbers = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in words], int)
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = np.r_[False, words[:-period] == words[period:], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
    return sorted((*run, period) for run, period in found.items())


def summary(text):
    """The expected result for one text, from all its runs."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    digests = ["".join(f"{s},{n},{q}\n" for s, n, q in runs),
               " ".join(w for i, w in enumerate(words) if i not in gone)]
    digests = [hashlib.sha256(d.encode()).hexdigest() for d in digests]
    if not runs:
        return (0, None, None, None, None, *digests)
    s, n, q = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
    return (len(runs), s, n, q, 1000 * n // q, *digests)


def test_random_sequences_against_all_periods():
    draw = np.random.default_rng(11)
    runs = 0
    for _ in range(1500):
        words = np.concatenate([
            np.tile(draw.integers(0, 2, draw.integers(1, 14)), draw.integers(1, 12))
            for _ in range(draw.integers(1, 7))])
        for _ in range(draw.integers(0, 3)):
            words[draw.integers(len(words))] = 7
        want = all_runs(words.tolist())
        assert [tuple(run) for run in periodic_runs(words).tolist()] == want
        runs += len(want)
    assert runs > 1000


def test_long_stretches():
    n = 50_000
    assert periodic_runs(np.zeros(n, int)).tolist() == [[0, n, 1]]
    assert periodic_runs(np.arange(n)).tolist() == []
    assert periodic_runs(np.r_[5, np.tile(np.arange(1000), 7), 5]).tolist() == [[1, 7000, 1000]]


def test_odd_texts(spark):
    # Texts made up for this test.
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "x y z\x1c " * 12, "ab " * 5000,
             "so it goes and " * 8 + "then " + "so it goes and " * 8, "a b " * 12 + "a a " * 12,
             "tick\vtock\f" * 12, "é 漢字 \x00 " * 9, " ".join(map(str, range(9000))) * 3]
    rows = [(i % 11 if i < 12 else None, text, "other") for i, text in enumerate(texts + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted(map(repr, (tuple(r) for r in sum_up_runs(find_periodic_runs(docs)).collect())))
    assert got == sorted(repr((doc_id, *summary(text))) for doc_id, text, _ in rows)
    assert find_periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_against_all_periods(spark, folder):
    docs = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in sum_up_runs(find_periodic_runs(docs)).collect()}
    assert got == {r.doc_id: summary(r.text) for r in docs.collect()}
