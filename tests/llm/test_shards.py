import collections
import zlib

from shoplens.llm.shards import assign_shards, run_document_shards, write_shards
from tests.helpers import data_dir


def test_every_shard_matches_the_mixture(spark):
    docs = spark.createDataFrame(
        [(i, None if i % 50 == 0 else "é" * (i % 7), "a" if i % 3 == 0 else f"s{i % 5}" if i % 7 else None)
         for i in range(1000)], "doc_id long, text string, source string")
    rows = assign_shards(docs, 8, seed=3).collect()
    texts = {r.doc_id: r for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = collections.defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards[r.shard].append(r)
    assert sorted(map(len, shards.values())) == [125] * 8
    total = collections.Counter(r.source for r in texts.values())
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(125))
        share = collections.Counter(texts[r.doc_id].source for r in members)
        assert all(abs(share[s] - n / 8) <= 1 for s, n in total.items())


def test_uneven_tiny_and_empty_inputs(spark):
    docs = spark.createDataFrame([(i, "x", "s") for i in (1, 1, None, 4, 5)],
                                 "doc_id long, text string, source string")
    rows = assign_shards(docs, 3).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert sum(counts.values()) == 5 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert sorted(r.shard for r in assign_shards(docs.limit(2), 24).collect()) == [0, 12]
    assert assign_shards(docs.limit(0), 3).count() == 0


def test_same_answer_on_another_layout_and_written_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"t{i}", f"s{i % 3}") for i in range(100)],
                                 "doc_id long, text string, source string")
    once = sorted(map(tuple, assign_shards(docs, 4).collect()))
    assert once == sorted(map(tuple, assign_shards(docs.repartition(13), 4).collect()))
    write_shards(docs, assign_shards(docs, 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.doc_id, r.shard, r.slot) for r in back.collect()) == \
        [(r[0], r[3], r[4]) for r in once]


def test_document_table(spark):
    rows = run_document_shards(spark, data_dir("sf0.01")).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert len(rows) == 1000 and set(counts) == set(range(24))
    assert set(counts.values()) == {41, 42}
