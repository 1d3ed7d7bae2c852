import corpus_pipeline
from shoplens.llm.rows import read_table
from tests.helpers import data_dir


def test_stages_keep_clean_documents_and_columns(spark):
    root = data_dir("sf0.01")
    docs = read_table(spark, root, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, root)
        assert docs.columns == before.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    assert counts[4] == counts[3]


def test_one_copy_stays_where_ids_repeat_or_are_missing(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (7, text("a")), (7, text("a")), (3, text("a") + " more"), (7, text("b")),
            (None, text("c")), (None, text("c")), (None, text("d")), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=repr) == sorted(
        [(3, text("a") + " more"), (7, text("b")), (None, text("c")), (None, text("d")), (8, None),
         (8, None)], key=repr)


def test_whole_run_leaves_no_leak_and_no_address(spark):
    root = data_dir("sf0.01")
    rows = corpus_pipeline.run(spark, root).collect()
    items = [r.text for r in read_table(spark, root, "benchmark").collect()]
    assert rows and not any(item in r.text for item in items for r in rows)
    assert not any("@mail" in r.text for r in rows)
    assert all(len(r.piece_ids) + 1 == len(r.piece_bounds) for r in rows)


def test_other_columns_come_through_unchanged(spark):
    """Columns named like those that the stages work with, in documents that all stay."""
    names = ["personal_data", "_row", "row", "leaks", "decoded", "toxic_score", "toxic_spans", "_text", "a.b"]
    rows = [(f"{i}", *[f"{name}{i}" for name in names], i, text) for i, text in enumerate(
        [None, "", "a plain text", " ".join(f"w{n}" for n in range(50))])]
    docs = spark.createDataFrame(rows, ["id", *names, "doc_id", "text"])
    for frame in (docs, docs.limit(0)):
        left = frame
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, data_dir("sf0.001"))
        assert left.columns == [*docs.columns, "piece_ids", "piece_bounds"]
        assert sorted(tuple(r)[:-2] for r in left.collect()) == sorted(map(tuple, frame.collect()))


def test_odd_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0
