"""Device traffic reports: per-device totals, daily peaks, first reports, sorted lists.

One device sends a large share of all reports, so every per-device result is
built from aggregates that combine map-side (min, sum, max, first-by-order)
before the shuffle, and rankings keep only ``n`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize, use_utc
from shoplens.operators.ranking import top_k, with_row_index
from shoplens.operators.running import running_sums, sort_by_key
from shoplens.sources.tables import load


def device_traffic_top(log: DataFrame, n: int = 10) -> DataFrame:
    """Devices ranked by upload total, download total and first report time (all descending)."""
    totals = log.dropDuplicates().groupBy("device_id").agg(
        F.min("ts").alias("first_ts"),
        F.sum(F.coalesce("up", F.lit(0))).alias("up_total"),
        F.sum(F.coalesce("down", F.lit(0))).alias("down_total"))
    order = [F.col("up_total").desc(), F.col("down_total").desc(), F.col("first_ts").desc(),
             F.col("device_id")]
    return top_k(totals, order, n).select(F.col("rank").cast("int"), "device_id", "first_ts",
                                           "up_total", "down_total")


def device_daily_peak_sum(log: DataFrame) -> DataFrame:
    """Per device: sum over UTC days of max(0, that day's largest upload)."""
    daily = (log.where(F.col("up").isNotNull())
                .withColumn("day", F.to_date(F.timestamp_millis("ts")))
                .groupBy("device_id", "day").agg(F.max("up").alias("peak")))
    return daily.groupBy("device_id").agg(
        F.sum(F.greatest("peak", F.lit(0))).alias("peak_sum"),
        F.count(F.lit(1)).alias("days"))


def device_first_record(log: DataFrame) -> DataFrame:
    """Each device's earliest report; ties go to the largest up, then down (nulls last).

    ``min`` over a struct whose fields encode that order combines map-side,
    so the hot device needs no full sort.
    """
    key = F.struct(
        F.col("ts"),
        F.col("up").isNull().alias("up_missing"), (-F.col("up")).alias("neg_up"),
        F.col("down").isNull().alias("down_missing"), (-F.col("down")).alias("neg_down"),
        F.col("up").alias("up"), F.col("down").alias("down"))
    first = log.groupBy("device_id").agg(F.min(key).alias("k"))
    return first.select(F.col("k.ts").alias("ts"), "device_id", F.col("k.up").alias("up"),
                        F.col("k.down").alias("down"))


def device_traffic_sorted(log: DataFrame) -> DataFrame:
    """Every report with its 1-based position in (device, up, ts, down) order.

    The global order is a range-partitioned sort; positions come from
    per-partition counts, never from a single-partition window.
    """
    ordered = materialize(log.orderBy(F.col("device_id"), F.col("up").asc_nulls_first(),
                                      F.col("ts"), F.col("down").asc_nulls_first()))
    return with_row_index(ordered, "seq").select("seq", "ts", "device_id", "up", "down")


def device_upload_lists(log: DataFrame) -> DataFrame:
    """Each device's non-null uploads in ascending order, repeats kept."""
    return (log.where(F.col("up").isNotNull())
               .groupBy("device_id").agg(F.array_sort(F.collect_list("up")).alias("ups"))
               .withColumn("reports", F.size("ups").cast("bigint")))


def device_running_totals(log: DataFrame) -> DataFrame:
    """Every distinct report with its device's upload and download totals up to that time.

    Reports at the same time show the same totals, and nulls count as 0.
    """
    reports = sort_by_key(log.dropDuplicates(), ["device_id"], ["ts"])
    totals = running_sums(reports, ["device_id"], ["ts"], {
        "up_so_far": F.coalesce("up", F.lit(0)), "down_so_far": F.coalesce("down", F.lit(0))})
    return totals.select("ts", "device_id", "up", "down", "up_so_far", "down_so_far")


def run_device_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return device_running_totals(load(spark, root, "device_traffic"))


def run_device_traffic_top(spark: SparkSession, root: str) -> DataFrame:
    return device_traffic_top(load(spark, root, "device_traffic"))


def run_device_daily_peak_sum(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return device_daily_peak_sum(load(spark, root, "device_traffic"))


def run_device_first_record(spark: SparkSession, root: str) -> DataFrame:
    return device_first_record(load(spark, root, "device_traffic"))


def run_device_traffic_sorted(spark: SparkSession, root: str) -> DataFrame:
    return device_traffic_sorted(load(spark, root, "device_traffic"))


def run_device_upload_lists(spark: SparkSession, root: str) -> DataFrame:
    return device_upload_lists(load(spark, root, "device_traffic"))


# ---------------------------------------------------------------- oracles (DuckDB SQL)

DEVICE_TRAFFIC_TOP_SQL = """
WITH t AS (SELECT device_id, min(ts) AS first_ts, CAST(sum(coalesce(up, 0)) AS BIGINT) AS up_total,
                  CAST(sum(coalesce(down, 0)) AS BIGINT) AS down_total
           FROM (SELECT DISTINCT * FROM device_traffic) GROUP BY device_id)
SELECT CAST(row_number() OVER (ORDER BY up_total DESC, down_total DESC, first_ts DESC, device_id)
            AS INTEGER) AS rank, device_id, first_ts, up_total, down_total
FROM t ORDER BY rank LIMIT 10
"""

DEVICE_DAILY_PEAK_SUM_SQL = """
WITH d AS (SELECT device_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, max(up) AS peak
           FROM device_traffic WHERE up IS NOT NULL GROUP BY ALL)
SELECT device_id, CAST(sum(greatest(peak, 0)) AS BIGINT) AS peak_sum, count(*) AS days
FROM d GROUP BY device_id
"""

DEVICE_FIRST_RECORD_SQL = """
SELECT ts, device_id, up, down FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id
                               ORDER BY ts, up DESC NULLS LAST, down DESC NULLS LAST) AS rn
  FROM device_traffic) WHERE rn = 1
"""

DEVICE_TRAFFIC_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY device_id, up ASC NULLS FIRST, ts, down ASC NULLS FIRST) AS seq,
       ts, device_id, up, down
FROM device_traffic ORDER BY seq
"""

DEVICE_UPLOAD_LISTS_SQL = """
SELECT device_id, list(up ORDER BY up) AS ups, count(*) AS reports
FROM device_traffic WHERE up IS NOT NULL GROUP BY device_id
"""

DEVICE_RUNNING_TOTALS_SQL = """
SELECT *, CAST(sum(coalesce(up, 0)) OVER w AS BIGINT) AS up_so_far,
       CAST(sum(coalesce(down, 0)) OVER w AS BIGINT) AS down_so_far
FROM (SELECT DISTINCT ts, device_id, up, down FROM device_traffic)
WINDOW w AS (PARTITION BY device_id ORDER BY ts)
"""
