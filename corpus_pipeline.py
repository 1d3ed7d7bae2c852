"""Prepare raw documents for training: filter, de-duplicate, decontaminate, mask, tokenize.

Every stage takes the documents that the one before it left and is written to
the shared work folder, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import run_dir
from shoplens.llm.leaks import find_leaks
from shoplens.llm.near_documents import group_near_copies
from shoplens.llm.personal_data import learn_spans, mask_personal_data
from shoplens.llm.pieces import encode_pieces, read_model
from shoplens.llm.rows import read_table
from shoplens.llm.toxicity import learn_toxicity, tag_toxicity


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with their other columns under names that no stage uses."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column{i}" for i, c in enumerate(docs.columns)])


def _restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, as they were named, from what a stage made of them."""
    return found.select(_set_aside(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the span tagger scores below 0.3; null and empty texts pass."""
    chain = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _restore(tag_toxicity(_set_aside(docs), chain).where("toxic_score < 0.3"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-copies.

    Ids may repeat or be missing, so rows are told apart by a number of their
    own.  It is stored, as a repeated read might number them anew.  Null and
    empty texts are copies of nothing and stay.
    """
    path = f"{run_dir(spark, 'near-copies')}/numbered"
    _set_aside(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = (group_near_copies(rows, id_col="row").join(rows.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(first.alias("first")).select("first.row"))
    return _restore(rows.join(kept, "row", "left_semi"), docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    found = find_leaks(_set_aside(docs), read_table(spark, sf_dir, "benchmark"))
    return _restore(found.where(F.size("leaks") == 0), docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay so."""
    return _restore(mask_personal_data(_set_aside(docs), learn_spans(docs)), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their pieces and the bytes that each piece covers.

    Null and empty texts have no pieces.  Old columns ``piece_ids`` and
    ``piece_bounds`` are replaced.
    """
    docs = docs.drop("piece_ids", "piece_bounds")
    names = dict(zip(_set_aside(docs).columns, docs.columns))
    found = encode_pieces(_set_aside(docs), read_model()).drop("decoded")
    return found.toDF(*[names.get(c, c) for c in found.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_private),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{place}")
        docs = spark.read.parquet(f"{folder}/stage-{place}")
    return docs
