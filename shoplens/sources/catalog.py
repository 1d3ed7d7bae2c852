"""Catalog tables and SQL over registered views."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``, then let ``name`` stand for it.

    The new version is complete before the old one is let go, so a write that
    fails leaves the table as it was.  Old files stay where they are.
    """
    _switch(spark, name, df.write, path)


def replace_bucketed_table(spark: SparkSession, name: str, df: DataFrame, path: str,
                           buckets: int, by: str) -> None:
    """Like ``replace_table``, stored in ``buckets`` hash buckets of column ``by``.

    Reads of the table are then already partitioned by ``by``: grouping or
    joining on ``by`` (or on any key set containing it) needs no shuffle.
    """
    _switch(spark, name, df.write.bucketBy(buckets, by).sortBy(by), path)


def _switch(spark: SparkSession, name: str, writer, path: str) -> None:
    version = f"{name}_{uuid.uuid4().hex}"
    writer.mode("errorifexists").option("path", path).saveAsTable(version)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {version} RENAME TO {name}")


def create_and_insert(spark: SparkSession, name: str, df: DataFrame, path: str, run: str) -> None:
    """Add ``df``'s rows to table ``name``, creating it when missing; files go under ``path``.

    Rows are kept by ``run``, a column the table has besides those of ``df``.  A
    run's rows are written to a new folder, which then takes the place of its
    earlier one.  So a load that fails changes nothing, and one that is repeated
    leaves each row once.
    """
    if not re.fullmatch(r"[\w-]+", run):
        raise ValueError(f"a run is named by letters, digits, '_' and '-', not {run!r}")
    folder = posixpath.join(path, run, uuid.uuid4().hex)
    df.write.parquet(folder)
    columns = ", ".join(f"`{field}` {kind}" for field, kind in df.dtypes)
    partition = f"PARTITION (run = '{run}')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, run STRING) USING parquet "
              f"PARTITIONED BY (run) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{folder}'")


def replace_rows(spark: SparkSession, name: str, df: DataFrame, covered: Column, folder: str) -> None:
    """Let ``df`` take the place of the rows of ``name`` for which ``covered`` holds.

    Creates the table when missing.  The whole table is written anew under
    ``folder`` and then switched to, which suits summaries of a few rows a day.
    """
    if spark.catalog.tableExists(name):
        df = spark.table(name).where(~F.coalesce(covered, F.lit(False))).unionByName(df)
    replace_table(spark, name, df, posixpath.join(folder, f"version-{uuid.uuid4().hex}"))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                   args: dict | None = None) -> DataFrame:
    """Run SQL whose values and tables are parameters.

    ``:name`` stands for a value of ``args`` and ``IDENTIFIER(:name)`` for a
    DataFrame of ``views``, so neither is ever spliced into the statement.  The
    DataFrames are known by name only while the statement is analysed.
    """
    names = {view: f"{view}_{uuid.uuid4().hex}" for view in views}
    for view, df in views.items():
        df.createOrReplaceTempView(names[view])
    try:
        return spark.sql(sql, {**(args or {}), **names})
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
