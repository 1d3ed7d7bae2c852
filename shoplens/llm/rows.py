"""Row functions over Arrow batches, and the tables they read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_rows(frame: DataFrame, schema: str,
             start: Callable[[], Callable[..., Iterable[Sequence]]],
             rows_per_batch: int = 256) -> DataFrame:
    """Replace every row by the rows that a function makes of its columns.

    ``start`` runs once per task and returns the function, so models and caches
    are built once.  Output leaves in small batches: a task holds one input
    batch and ``rows_per_batch`` results, however many rows it reads.
    """
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, out = start(), []
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(at, rows_per_batch)
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    out.extend(function(*row))
                    if len(out) >= rows_per_batch:
                        yield _batch(out, types)
                        out = []
        if out:
            yield _batch(out, types)

    return frame.mapInArrow(run, schema)


def map_stream(frame: DataFrame, schema: str, function: Callable[[Iterator[tuple]], Iterator[Sequence]],
               rows_per_batch: int = 256) -> DataFrame:
    """Replace each partition's rows by those that a generator makes of them, in their order."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, rows_per_batch) for batch in batches
                 for at in range(0, batch.num_rows, rows_per_batch))
        made = function(row for part in parts
                        for row in zip(*(column.to_pylist() for column in part.columns)))
        while out := list(islice(made, rows_per_batch)):
            yield _batch(out, types)

    return frame.mapInArrow(run, schema)


def add_columns(docs: DataFrame, text_col: str, added: dict[str, str],
                start: Callable[[], Callable[[str], Sequence]], keep_text: bool = True) -> DataFrame:
    """Append columns that a function makes of each row's text (null counts as empty).

    ``added`` maps new columns to their types; old columns of these names go.
    Without ``keep_text`` the text itself is not carried back.
    """
    docs = docs.select(docs[text_col].alias("_text"), *[
        docs[c] for c in docs.columns if c not in added and (keep_text or c != text_col)])
    fields = [f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes[1:]]

    def begin():
        function = start()

        def extend(text, *row):
            yield (*row, *function(text or ""))

        return extend

    return map_rows(docs, ", ".join([*fields, *(f"{n} {k}" for n, k in added.items())]), begin)


def _batch(rows: list[Sequence], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), types)], schema=types)
