"""Ranking within groups and globally.

A filter on ``row_number``/``rank`` lets Spark insert a group limit before
the shuffle, so each map task forwards at most ``n`` rows per group and a hot
group never brings all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group in ``order`` (which should end in a unique tie-breaker)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def max_per_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Every row equal to its group's largest ``col``; ties all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc())
    return df.where(F.col(col).isNotNull()).withColumn("_r", F.rank().over(w)) \
             .where(F.col("_r") == 1).drop("_r")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global first ``k`` rows with a 1-based rank column.

    ``orderBy().limit()`` becomes a per-partition top-k followed by a merge of
    ``k`` rows per partition, never a full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_index(ordered: DataFrame, index_col: str = "seq") -> DataFrame:
    """Number the rows of an already sorted DataFrame 1, 2, 3, ... across partitions.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (the partition id sits in the high bits);
    a per-partition row count gives each partition's starting offset.  Only
    one row per partition reaches the offsets table, so nothing large passes
    through a single task.  ``ordered`` should be materialized (checkpointed or
    read from storage) so both passes see the same partitions.
    """
    low_bits = (1 << 33) - 1
    tagged = (ordered.withColumn("_mid", F.monotonically_increasing_id())
                     .withColumn("_pid", F.shiftright("_mid", 33)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    offsets = offsets.fillna(0, ["_start"])
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(index_col, F.col("_start") + F.col("_mid").bitwiseAND(low_bits) + 1)
                  .drop("_mid", "_pid", "_start"))
