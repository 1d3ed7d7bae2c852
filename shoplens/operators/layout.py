"""Physical placement of rows: shuffles, merges and per-partition views."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place each row in partition ``rule`` (an int in ``0..n-1``), exactly ``n`` partitions."""
    return df.repartitionById(n, rule.cast("int"))


def tag_partitions(df: DataFrame, col: str = "partition") -> DataFrame:
    """Label each row with the id of the partition holding it."""
    return df.withColumn(col, F.spark_partition_id())


def partition_arrays(df: DataFrame, col: str) -> DataFrame:
    """One array of ``col`` per non-empty partition (``glom``), in partition order.

    Each array is built from one partition only, so its size is bounded by
    the partition size.
    """
    tagged = df.select(F.spark_partition_id().alias("partition"),
                       F.monotonically_increasing_id().alias("_pos"), col)
    rows = F.array_sort(F.collect_list(F.struct("_pos", col)))
    return (tagged.groupBy("partition").agg(rows.alias("_rows"))
                  .select("partition", F.transform("_rows", lambda r: r[col]).alias(col)))


def map_batches(df: DataFrame, fn: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """Run ``fn`` over each partition's rows as Arrow-backed pandas batches.

    ``fn`` receives an iterator of pandas DataFrames and yields pandas
    DataFrames; work done before the loop runs once per partition.
    """
    return df.mapInPandas(fn, schema)
