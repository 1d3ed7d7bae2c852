"""Wide-column cell tables: ``(row_key, family, qualifier, value, version)``.

Writing unpivots columns into string cells; reading pivots back, keeping
the value with the highest version of each qualifier (last write wins).
The cell table itself is an ordinary append-only Parquet table, so a later
write with a higher version overrides without rewriting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def put_cells(df: DataFrame, row_key: str, family: str, columns: dict[str, str],
              version: str) -> DataFrame:
    """Cells for each row: qualifier -> the text of its column; null values give no cell."""
    cells = df.select(
        F.col(row_key).cast("string").alias("row_key"), F.col(version).alias("version"),
        F.inline(F.array(*[F.struct(F.lit(q).alias("qualifier"),
                                    F.col(c).cast("string").alias("value"))
                           for q, c in columns.items()])))
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value",
        F.col("version").cast("bigint").alias("version"))


def write_cells(cells: DataFrame, path: str) -> None:
    cells.select(*CELL_COLUMNS).write.mode("append").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The table with one cell per key, qualifier and version: the last one written."""
    stored = spark.read.parquet(path).withColumn("_written", F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"))
    return (stored.groupBy("row_key", "family", "qualifier", "version")
                  .agg(F.max_by("value", "_written").alias("value")).select(*CELL_COLUMNS))


def scan_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key with the newest value of each listed qualifier (null if absent)."""
    in_family = cells.where(F.col("family") == family)
    return (in_family.groupBy("row_key").pivot("qualifier", list(qualifiers))
                     .agg(F.max_by("value", "version"))
                     .select("row_key", *qualifiers))
