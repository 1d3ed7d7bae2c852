import os
import random
from collections import defaultdict

import pytest

from shoplens.llm import near_documents
from shoplens.llm.near_documents import group_near_copies, run_near_documents
from tests.helpers import data_dir


def all_pairs(texts, words, percent):
    """``id -> (shingles, component)`` from every pair of texts that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for i, text in texts:
        found = [w.decode("utf-8") for w in (text or "").encode().lower().split()]
        size = min(words, len(found))
        sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in {j for shingle in sets[i] for j in holders[shingle] if j < i}:
            if top(i) != top(j):
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((top(i), top(j)))
                    root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def grouped(frame):
    return {r[0]: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_against_all_pairs(spark, folder):
    docs = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet")).collect()
    assert grouped(run_near_documents(spark, data_dir(folder))) == all_pairs(
        [(r.doc_id, r.text) for r in docs], 3, 85)


def test_a_crowded_band_key_in_several_blocks(spark, monkeypatch):
    """Texts around many centres share their band keys through one long common passage."""
    monkeypatch.setattr(near_documents, "BLOCK", 16)
    draw = random.Random(2)
    common = [f"c{i}" for i in range(150)]
    texts = []
    for centre in range(30):
        own = [f"t{centre}-{i}" for i in range(45)]
        for copy in range(4):
            words = common + own
            words[150 + draw.randrange(45)] = f"edit{copy}"
            texts.append((len(texts), " ".join(words)))
    draw.shuffle(texts)
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = grouped(group_near_copies(frame))
    assert got == all_pairs(texts, 5, 80)
    assert len({component for _, component in got.values()}) == 30


def test_odd_rows(spark):
    long = "word " * 50_000 + "end"
    rows = [(1, "a b c d e f"), (2, "A B C D E F"), (3, None), (4, ""), (5, " \n"), (6, "x"), (7, "x"),
            (8, long), (9, long + " now"), (None, "a b c d e f")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int")
    got = grouped(group_near_copies(docs))
    assert {i: found for i, found in got.items() if i} == all_pairs([r for r in rows if r[0]], 5, 80)
    assert group_near_copies(docs.limit(0)).count() == 0
