"""Sorting of text records and sorted grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import split_keep_inner


def secondary_sort(lines: DataFrame, col: str = "value") -> DataFrame:
    """``name number`` lines sorted by name, then numerically by number; lines unchanged.

    A range-partitioned global sort: every task sorts its own key range.
    """
    parts = F.split(F.col(col), " ", -1)
    return (lines.withColumn("_name", parts[0])
                 .withColumn("_num", F.get(parts, 1).try_cast("double"))
                 .orderBy("_name", "_num", col)
                 .drop("_name", "_num"))


def sort_within_groups(lines: DataFrame, partitions: int, col: str = "value") -> DataFrame:
    """Keep ``name amount`` lines with exactly two fields, sorted over ``partitions``
    by (name, amount), so a name's amounts come out together and ascending.  A name
    with many lines fills several partitions in turn.  Columns: name, amount."""
    parts = split_keep_inner(col, " ")
    pairs = (lines.where(F.size(parts) == 2)
                  .select(parts[0].alias("name"), parts[1].try_cast("double").alias("amount")))
    return pairs.repartitionByRange(partitions, "name", "amount").sortWithinPartitions("name", "amount")
