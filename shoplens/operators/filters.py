"""Optional filter tests.

Each test takes a parameter that may be unset (None or empty), in which case
it passes every row.  A set test fails a row whose field is null, so every
test is wrapped to yield a plain boolean and can be AND-ed safely.  All tests
are Column expressions, so Catalyst can push them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = ("", "NULL")


def is_unset(value) -> bool:
    """None, an empty string and an empty collection all mean "no test"."""
    if value is None:
        return True
    if isinstance(value, (str, bytes, list, tuple, set, frozenset, dict)):
        return len(value) == 0
    return False


def as_list(value) -> list:
    """A parameter list given either as a list or as comma-separated text."""
    if is_unset(value):
        return []
    if isinstance(value, str):
        return [part for part in value.split(",") if part != ""]
    if isinstance(value, Iterable):
        return list(value)
    return [value]


def _definite(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


def between_test(col: Column | str, lo=None, hi=None) -> Column:
    """Inclusive range test, set only when both bounds are set."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is None or hi is None:
        return F.lit(True)
    return _definite(c.between(lo, hi))


def any_of_test(col: Column | str, values, is_array: bool = False) -> Column:
    """The field (a scalar, or an array when ``is_array``) shares a value with ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    wanted = as_list(values)
    if not wanted:
        return F.lit(True)
    if is_array:
        return _definite(F.arrays_overlap(c, F.array(*[F.lit(v) for v in wanted])))
    return _definite(c.isin(wanted))


def equal_test(col: Column | str, value) -> Column:
    """Exact, case-sensitive equality; unset passes."""
    c = F.col(col) if isinstance(col, str) else col
    if is_unset(value):
        return F.lit(True)
    return _definite(c == F.lit(value))


def missing_test(col: Column | str, placeholders: Sequence[str] = MISSING_TEXT) -> Column:
    """Null, or exactly one of the placeholder texts ('' and 'NULL')."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(placeholders))


def filter_missing(df: DataFrame, col: str, keep: bool = True) -> DataFrame:
    """Rows whose ``col`` is missing (``keep``) or present (not ``keep``)."""
    test = missing_test(col)
    return df.where(test if keep else ~test)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``, compared exactly."""
    return df.where(_definite(F.col(col).startswith(F.lit(prefix))))


def date_range_test(col: str, start: str | None = None, end: str | None = None) -> Column:
    """``start < col <= end`` compared as text: the start day is excluded.  An unset bound passes."""
    test = F.lit(True)
    if not is_unset(start):
        test = F.col(col) > F.lit(start)
    if not is_unset(end):
        test = test & (F.col(col) <= F.lit(end))
    return test


def filter_date_range(df: DataFrame, col: str, start: str | None, end: str | None) -> DataFrame:
    """Rows that pass ``date_range_test``, which reaches the scan."""
    return df.where(date_range_test(col, start, end))
