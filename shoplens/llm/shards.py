"""Shards that each hold every source in its share of the whole.

Rows are shuffled within their source by a seeded hash and numbered; the number
divided by the source's size places each source evenly between 0 and 1.  Sorted
by that fraction the sources interleave in proportion, so cutting the sequence
into equal runs gives every shard the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.llm.rows import read_table
from shoplens.operators.ranking import with_row_index

ROW_OVERHEAD = 8  # bytes stored with each text


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards differ by at most one row, and slots count from 0 without gaps.
    Null sources form a source of their own; null texts count as empty.  Texts
    are measured before the first shuffle, so only narrow rows move, and both
    sorts are range-partitioned, so no source lands in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    by_source = with_row_index(materialize(
        rows.orderBy("source", "draw", "id", "text_crc32", "size")), "place")
    sources = by_source.groupBy("source").agg(F.min("place").alias("first"),
                                              F.count(F.lit(1)).alias("rows"))
    ranked = by_source.join(sources, by_source["source"].eqNullSafe(sources["source"])).select(
        "id", "size", "text_crc32", "draw",
        ((F.col("place") - F.col("first") + 0.5) / F.col("rows")).alias("fraction"))
    mixed = materialize(ranked.orderBy("fraction", "draw", "id", "text_crc32", "size"))
    total = mixed.count()
    place = F.col("place") - 1
    numbered = with_row_index(mixed, "place").withColumn("shard", F.expr(
        f"(place - 1) * {shards} div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32",
                           F.col("shard").cast("int").alias("shard"),
                           (place - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write each shard's rows, in slot order, to its own folder; ids must be unique."""
    (docs.join(assigned.select(id_col, "shard", "slot"), id_col).repartition("shard")
         .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def run_document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Place all documents into shards whose row counts differ by at most one."""
    assigned = assign_shards(read_table(spark, root, "documents"), shards)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                           "slot", F.lit(None).cast("int").alias("grown_shard"))
