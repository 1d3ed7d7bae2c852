"""Time parsing and derived time keys.

Action times are written ``yyyy-MM-dd H:mm:ss`` where the hour may lack its
leading zero; the single ``H`` accepts one or two digits, whereas ``HH``
would reject ``7:03:09``.  All jobs run with the session time zone pinned to
UTC, so parsing and formatting are in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_action_time(col: Column | str) -> Column:
    """Action time text to a timestamp, or null when it does not parse.

    The shape is checked first: the parser alone takes years and hours with
    more digits.
    """
    return F.when(_c(col).rlike(ACTION_TIME_SHAPE),
                  F.try_to_timestamp(_c(col), F.lit(ACTION_TIME_FORMAT)))


def parse_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to the timestamp of that midnight, or null."""
    return F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd"))


def add_time_keys(df: DataFrame, col: str, prefix: str = "action") -> DataFrame:
    """Add ``<prefix>_ts``, ``<prefix>_date`` and day, minute and hour keys."""
    ts = f"{prefix}_ts"
    return (df.withColumn(ts, parse_action_time(col))
              .withColumns({
                  f"{prefix}_date": F.to_date(F.col(ts)),
                  "day_key": F.date_format(ts, "yyyyMMdd"),
                  "minute_key": F.date_format(ts, "yyyyMMddHHmm"),
                  "hour_key": F.date_format(ts, "yyyy-MM-dd_HH"),
              }))


def stamp_run(df: DataFrame, task_id: str, seed: int | None = None) -> DataFrame:
    """Tag rows with a run id, the run's date and time, and a uniform random draw."""
    return df.withColumns({
        "task_id": F.lit(task_id),
        "run_date": F.current_date(),
        "run_time": F.current_timestamp(),
        "draw": F.rand(seed) if seed is not None else F.rand(),
    })


def compare_times(a: Column, b: Column) -> dict[str, Column]:
    """Strict before/after flags of ``a`` against ``b`` and ``b - a`` in milliseconds."""
    return {
        "before": a < b,
        "after": a > b,
        "gap_ms": F.unix_millis(b) - F.unix_millis(a),
    }
