"""Join shapes that need more than one Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_nested(left: DataFrame, right: DataFrame, on: str, left_name: str,
                right_name: str) -> DataFrame:
    """Equi-join keeping each side whole as one struct column (``joinWith``)."""
    l = left.select(F.col(on).alias("_k"), F.struct(*left.columns).alias(left_name))
    r = right.select(F.col(on).alias("_k"), F.struct(*right.columns).alias(right_name))
    return l.join(r, "_k").select(left_name, right_name)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str,
            left_fields: Sequence[str], right_fields: Sequence[str]) -> DataFrame:
    """For every key on either side, both sides' rows as sorted arrays of structs.

    Each side is grouped first (partial aggregation map-side), then the two
    grouped sides are joined on the key they are already partitioned by.
    A missing side is an empty array.
    """
    def grouped(df, name, fields):
        rows = F.array_sort(F.collect_list(F.struct(*fields)))
        return df.groupBy(key).agg(rows.alias(name))

    l = grouped(left, left_name, left_fields)
    r = grouped(right, right_name, right_fields)
    empty_l = F.array().cast(l.schema[left_name].dataType)
    empty_r = F.array().cast(r.schema[right_name].dataType)
    return (l.join(r, key, "full")
             .select(key, F.coalesce(left_name, empty_l).alias(left_name),
                     F.coalesce(right_name, empty_r).alias(right_name)))


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b``, duplicates of ``a`` kept.

    Equality is null-safe across all columns; Spark's ``subtract`` would
    de-duplicate and ``exceptAll`` would remove only as many copies as ``b`` has.
    """
    cond = None
    for c in a.columns:
        test = a[c].eqNullSafe(b[c])
        cond = test if cond is None else cond & test
    return a.join(b, cond, "left_anti")


def ipv4_number(host: Column) -> Column:
    """Dotted IPv4 text (four decimal parts 0-255) to its 32-bit number; null otherwise."""
    parts = F.split(host, "\\.", -1)
    valid = host.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z") & F.forall(
        parts, lambda p: p.try_cast("int") <= 255)
    number = F.aggregate(parts, F.lit(0).cast("bigint"),
                         lambda acc, p: acc * 256 + p.try_cast("bigint"))
    return F.when(valid, number)


def range_lookup(points: DataFrame, number_col: str, ranges: DataFrame, start_col: str,
                 end_col: str, bucket_bits: int = 16) -> DataFrame:
    """Left-join each point to the range with ``start <= number <= end``.

    A bare ``between`` join plans a nested loop.  Instead every range is
    expanded to the ``2**bucket_bits``-wide buckets it touches, so the lookup
    is an equi-join on the bucket plus a range check.  The expansion depends
    only on the range table.  Ranges are assumed disjoint.
    """
    expanded = ranges.withColumn("_bucket", F.explode(F.sequence(
        F.shiftright(F.col(start_col), bucket_bits), F.shiftright(F.col(end_col), bucket_bits))))
    keyed = points.withColumn("_bucket", F.shiftright(F.col(number_col), bucket_bits))
    cond = ((keyed["_bucket"] == expanded["_bucket"])
            & keyed[number_col].between(expanded[start_col], expanded[end_col]))
    joined = keyed.join(expanded, cond, "left")
    return joined.drop(keyed["_bucket"]).drop(expanded["_bucket"])


BLOCK_ROWS = 1_000  # rows of a key that are paired with others at once


def join_pairs(df: DataFrame, on: str, id_col: str, ordered: bool = False,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Self equi-join on ``on``: pairs of rows with different ``id_col`` values.

    Every other column appears twice, prefixed ``l_`` and ``r_``.  With
    ``ordered`` both (a, b) and (b, a) are produced (``<>``); otherwise each
    unordered pair once with ``l_id < r_id``.

    The output grows with the square of a key's row count, so a key's rows are
    cut into blocks of about ``block_rows``, and each two blocks are paired on
    their own.  A key with one block travels once, and the pairs of a crowded
    key come from many tasks.  Both sides are one relation, whose shuffle is
    reused.
    """
    crowded = (df.groupBy(F.col(on).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
                 .where(F.col("_rows") > block_rows)
                 .select("_key", F.ceil(F.col("_rows") / block_rows).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    placed = df.join(crowded, F.col(on) == F.col("_key"), "left").select(
        *df.columns, F.pmod(F.xxhash64(id_col), blocks).cast("int").alias("_mine"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    meeting = [on, "_low", "_high"]
    placed = placed.select(*df.columns, "_mine", F.least("_mine", "_other").alias("_low"),
                           F.greatest("_mine", "_other").alias("_high"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, *meeting)  # by number, so that small rows aren't put together
    x, y = placed.alias("x"), placed.alias("y")
    same = F.lit(True)
    for c in meeting:
        same = same & (F.col(f"x.{c}") == F.col(f"y.{c}"))
    # Rows of one block meet in every pair of blocks, but are paired only where it meets itself.
    once = (F.col("x._low") == F.col("x._high")) | (F.col("x._mine") != F.col("y._mine"))
    residual = (F.col(f"x.{id_col}") != F.col(f"y.{id_col}")) if ordered else \
        (F.col(f"x.{id_col}") < F.col(f"y.{id_col}"))
    pairs = x.join(y, same & once & residual)
    return pairs.select(F.col(f"x.{on}").alias(on),
                        *[F.col(f"x.{c}").alias(f"l_{c}") for c in df.columns if c != on],
                        *[F.col(f"y.{c}").alias(f"r_{c}") for c in df.columns if c != on])
