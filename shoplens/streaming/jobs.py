"""Stream jobs: word counts (per batch, running, windowed, allow-listed), message
cleaning and stamping, delivery counters and live ad-click counts.

Each ``start_*`` function starts a query and returns it; each ``run_*``
function replays the topic table as a stream to completion
(``availableNow``) into a new folder under the work folder and returns the
final result read from its sink.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.config import run_dir, use_utc
from shoplens.functions.text import jvm_trim, split_all, split_keep_inner
from shoplens.plans.ads import (AD_CLICKS_SQL, AD_TOPIC, ad_top_by_province, parse_ad_messages, quarantine,
                                valid_clicks)
from shoplens.plans.messages import APP_TOPIC, word_count, words
from shoplens.streaming.sinks import (batch_folder, latest_rows, latest_sink, read_batches,
                                      summed_per_key, write_batch)
from shoplens.streaming.sources import table_stream

WORD_COUNT_SCHEMA = "word string, count bigint"
LOG_MARKER = ">>>"
CLEAN_KEY = "logProcessor"


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, path: str | None = None,
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start queries inside this block with RocksDB state (off the JVM heap).

    Only when no provider is configured; the session setting is restored on
    exit.  A query keeps the provider it started with: it is recorded in its
    checkpoint.
    """
    configured = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not configured:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not configured:
            spark.conf.unset(STATE_PROVIDER_KEY)


# ---------------------------------------------------------------- transforms

def app_lines(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("topic") == APP_TOPIC)


def clean_message(value) -> F.Column:
    """Text after the first marker, trimmed; '' when nothing follows; unchanged without marker."""
    second = F.coalesce(jvm_trim(F.get(split_all(value, LOG_MARKER), 1)), F.lit(""))
    return F.when(F.instr(value, LOG_MARKER) > 0, second).otherwise(value)


def clean_messages(stream: DataFrame) -> DataFrame:
    return app_lines(stream).select("partition", "offset", F.lit(CLEAN_KEY).alias("key"),
                                    clean_message(F.col("value")).alias("value"))


def stamp_messages(stream: DataFrame) -> DataFrame:
    """Prefix each value with the batch's processing time in epoch ms and a comma."""
    now = F.current_timestamp()
    stamp = F.unix_millis(now)
    return stream.select("partition", "offset", stamp.alias("stamp_ms"),
                         F.concat(stamp.cast("string"), F.lit(","), F.col("value")).alias("value"),
                         now.alias("timestamp"))


def pane_word_counts(stream: DataFrame, slide_s: int) -> DataFrame:
    """Word counts per tumbling pane of ``slide_s`` seconds (the streaming state).

    A sliding window of ``size`` every ``slide`` is the union of
    ``size / slide`` consecutive panes, so keeping pane counts in state holds
    each row once instead of once per window (10 times for 20 s by 2 s, 120
    times for 10 min by 5 s).  Every row counts, however late.
    """
    lines = app_lines(stream)
    exploded = lines.select("timestamp", F.explode(split_keep_inner("value", " ")).alias("word"))
    return (exploded.groupBy(F.window("timestamp", f"{slide_s} seconds").alias("p"), "word")
                    .agg(F.count(F.lit(1)).alias("count"))
                    .select(F.col("p.start").alias("pane_start"), "word", "count"))


def windows_from_panes(panes: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Sliding-window counts from pane counts: each pane feeds the ``size/slide`` windows
    that start at it or up to ``size - slide`` earlier."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    slide_us, size_us = slide_s * 1_000_000, size_s * 1_000_000
    starts = F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("i")
    expanded = panes.select(F.unix_micros("pane_start").alias("pane_us"), "word", "count", starts)
    start_us = F.col("pane_us") - F.col("i") * slide_us
    return (expanded.select(F.timestamp_micros(start_us).alias("window_start"),
                            F.timestamp_micros(start_us + size_us).alias("window_end"),
                            "word", "count")
                    .groupBy("window_start", "window_end", "word")
                    .agg(F.sum("count").alias("count")))


# ---------------------------------------------------------------- queries

def start_running_word_count(stream: DataFrame, table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running totals in checkpointed state; each trigger stores the words it changed."""
    totals = word_count(app_lines(stream))
    with rocksdb_state(stream.sparkSession):
        return _start(totals, checkpoint, "update",
                      latest_sink(table, WORD_COUNT_SCHEMA, ["word"], ["count"]), trigger=trigger)


def running_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals of every word seen so far (the latest stored value of each word)."""
    return latest_rows(spark, table, WORD_COUNT_SCHEMA, ["word"], ["count"])


def start_batch_word_count(stream: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own, no state across batches."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(app_lines(batch)), table, batch_id)
    return _start(stream, checkpoint, "append", per_batch, trigger=trigger)


def start_batch_message_count(stream: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Whole messages per topic in each micro-batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("topic").agg(F.count(F.lit(1)).alias("messages")),
                    table, batch_id)
    return _start(stream, checkpoint, "append", per_batch, trigger=trigger)


def start_allowlist_count(stream: DataFrame, allowed: Sequence[str], table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-batch counts of allow-listed words: a semi-join with the broadcast list."""
    spark = stream.sparkSession
    allow = F.broadcast(spark.createDataFrame([(w,) for w in dict.fromkeys(allowed)],
                                              "word string"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = words(app_lines(batch)).join(allow, "word", "left_semi")
        write_batch(kept.groupBy("word").agg(F.count(F.lit(1)).alias("count")), table, batch_id)
    return _start(stream, checkpoint, "append", per_batch, trigger=trigger)


def escape_line_breaks(col) -> F.Column:
    """Make text safe for one line: ``\\`` -> ``\\\\``, newline -> ``\\n``, CR -> ``\\r``."""
    doubled = F.regexp_replace(col, r"\\", r"\\\\")
    return F.regexp_replace(F.regexp_replace(doubled, "\n", r"\\n"), "\r", r"\\r")


def unescape_line_breaks(col) -> F.Column:
    """Reverse ``escape_line_breaks``: split on escaped backslashes, restore breaks, rejoin."""
    pieces = F.split(col, r"\\\\", -1)
    restored = F.transform(pieces, lambda p: F.regexp_replace(
        F.regexp_replace(p, r"\\n", "\n"), r"\\r", "\r"))
    return F.array_join(restored, "\\")


def start_word_counts_to_files(stream: DataFrame, folder: str, checkpoint: str,
                               show_rows: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Each batch's word counts as tab-separated text in its own folder; optionally
    print the first rows of each batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(app_lines(batch)).persist()
        if show_rows:
            counts.show(show_rows, truncate=False)
        line = F.concat_ws("\t", escape_line_breaks(F.col("word")), F.col("count").cast("string"))
        (counts.select(line.alias("value"))
               .write.mode("overwrite").text(posixpath.join(folder, f"batch_id={batch_id}")))
        counts.unpersist()
    return _start(stream, checkpoint, "append", per_batch, trigger=trigger)


def read_word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    try:
        text = spark.read.text(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch_id bigint, word string, count bigint")
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    return text.select(F.col("batch_id").cast("bigint"),
                       unescape_line_breaks(F.array_join(F.slice(parts, 1, n - 1), "\t"))
                       .alias("word"),
                       F.element_at(parts, -1).cast("bigint").alias("count"))


def start_word_counts_to_table(stream: DataFrame, table: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Rows (batch_id, word, count) per batch; a replayed batch replaces its own rows.

    Words travel as data through the DataFrame writer, never inside statement text.
    """
    return start_batch_word_count(stream, table, checkpoint, trigger)


PANE_SCHEMA = "pane_start timestamp, word string, count bigint"
PANE_KEYS = ["pane_start", "word"]


def start_sliding_word_count(stream: DataFrame, table: str, checkpoint: str,
                             slide_s: int = 2,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep pane counts in checkpointed state; each trigger stores the panes it changed."""
    counts = pane_word_counts(stream, slide_s)
    with rocksdb_state(stream.sparkSession):
        return _start(counts, checkpoint, "update",
                      latest_sink(table, PANE_SCHEMA, PANE_KEYS, ["count"]), trigger=trigger)


def sliding_totals(spark: SparkSession, table: str, size_s: int = 20,
                   slide_s: int = 2) -> DataFrame:
    """Current counts of every (window, word) from the stored pane counts."""
    panes = latest_rows(spark, table, PANE_SCHEMA, PANE_KEYS, ["count"])
    return windows_from_panes(panes, size_s, slide_s)


def start_clean_messages(stream: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Cleaned application-log messages published to a Parquet topic folder (exactly once)."""
    return _start(clean_messages(stream), checkpoint, "append", path=path, trigger=trigger)


def start_stamp_messages(stream: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(stamp_messages(stream), checkpoint, "append", path=path, trigger=trigger)


def start_delivery_counts(stream: DataFrame, topic_path: str, counters: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish valid ad clicks; record accepted and rejected totals of each batch.

    The counters are observed during the publishing write itself and stored only
    after it succeeds, under the batch id, so a failed batch counts again only
    when its retry succeeds and a replay replaces rather than adds.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation(f"delivery_{batch_id}")
        parsed = parse_ad_messages(batch).observe(
            observation, F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        write_batch(parsed.where(F.col("reason").isNull())
                          .select(F.col("value").alias("value"), "partition", "offset"),
                    topic_path, batch_id)
        got = observation.get
        spark = batch.sparkSession
        write_batch(spark.createDataFrame([(int(got["accepted"]), int(got["rejected"]))],
                                          "accepted bigint, rejected bigint"),
                    counters, batch_id)
    return _start(stream, checkpoint, "append", per_batch, trigger=trigger)


def delivery_totals(spark: SparkSession, counters: str) -> DataFrame:
    stored = read_batches(spark, counters, "accepted bigint, rejected bigint")
    return stored.agg(F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
                      F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"))


PROVINCE_SCHEMA = "province int, ad_id int, clicks bigint"
PROVINCE_KEYS = ["province", "ad_id"]


def start_ad_province_counts(stream: DataFrame, table: str, quarantine_path: str,
                             checkpoint: str, trigger: dict | None = None
                             ) -> tuple[StreamingQuery, StreamingQuery]:
    """Live click counts per (province, ad) plus a quarantine of malformed messages.

    Redeliveries are dropped by a de-duplication state keyed on the message
    text, so a repeat arriving in a later batch still counts once.  That state
    grows with the number of distinct messages, so it lives in RocksDB.
    """
    parsed = parse_ad_messages(stream)
    clicks = valid_clicks(parsed, keep_value=True).dropDuplicates(["value"])
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    with rocksdb_state(stream.sparkSession):
        live = _start(counts, posixpath.join(checkpoint, "counts"), "update",
                      latest_sink(table, PROVINCE_SCHEMA, PROVINCE_KEYS, ["clicks"]),
                      trigger=trigger)
    bad = _start(quarantine(parsed), posixpath.join(checkpoint, "quarantine"), "append",
                 path=quarantine_path, trigger=trigger)
    return live, bad


def province_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, PROVINCE_SCHEMA, PROVINCE_KEYS, ["clicks"])


def live_province_ranking(spark: SparkSession, table: str, n: int = 3) -> DataFrame:
    """The top ``n`` ads per province from the live counts as of the last trigger."""
    return ad_top_by_province(province_counts(spark, table), n, counted=True)


USER_AD_SCHEMA = "user_id bigint, ad_id int, day date, clicks bigint"
USER_AD_KEYS = ["user_id", "ad_id", "day"]


def start_ad_clean_counts(stream: DataFrame, table: str, blocked: str, checkpoint: str, limit: int = 2,
                          trigger: dict | None = None) -> StreamingQuery:
    """Count every user's clicks per ad and UTC day, and block users who pass ``limit``.

    ``table`` has the counts and ``blocked`` the users that each batch blocks,
    for good.  Redeliveries count once, as in ``start_ad_province_counts``.
    """
    clicks = valid_clicks(parse_ad_messages(stream), keep_value=True).dropDuplicates(["value"])
    counts = (clicks.groupBy("user_id", "ad_id", F.to_date("click_ts").alias("day"))
                    .agg(F.count(F.lit(1)).alias("clicks")))
    write_counts = latest_sink(table, USER_AD_SCHEMA, USER_AD_KEYS, ["clicks"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_counts(batch, batch_id)
        # Read back what was stored: the batch itself would be computed again.
        stored = batch.sparkSession.read.schema(USER_AD_SCHEMA).parquet(batch_folder(table, batch_id))
        write_batch(stored.where(F.col("clicks") > limit).select("user_id").distinct(), blocked, batch_id)

    with rocksdb_state(stream.sparkSession):
        return _start(counts, checkpoint, "update", per_batch, trigger=trigger)


def ad_clean_counts(spark: SparkSession, table: str, blocked: str) -> DataFrame:
    """Clicks of each ad so far, by users who are not blocked and by the others.

    A blocked user's earlier clicks change sides too, so the sides are told
    apart when they are read.
    """
    counts = latest_rows(spark, table, USER_AD_SCHEMA, USER_AD_KEYS, ["clicks"])
    users = (read_batches(spark, blocked, "user_id bigint").select("user_id").distinct()
             .withColumn("blocked", F.lit(True)))
    by_user = counts.groupBy("user_id", "ad_id").agg(F.sum("clicks").alias("clicks"))
    clean = F.when(F.col("blocked").isNull(), F.col("clicks")).otherwise(0)
    return (by_user.join(users, "user_id", "left").groupBy("ad_id")
                   .agg(F.sum(clean).alias("clean_clicks"),
                        F.sum(F.col("clicks") - clean).alias("blocked_clicks")))


# ---------------------------------------------------------------- runs over the topic table

def _replay(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root)


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def run_stream_running_word_count(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_running_word_count")
    _finish(start_running_word_count(_replay(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return running_totals(spark, f"{base}/table")


def run_stream_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_batch_word_count")
    _finish(start_batch_word_count(_replay(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/table", WORD_COUNT_SCHEMA).select(
        "batch_id", "word", "count")


def run_stream_batch_message_count(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_batch_message_count")
    _finish(start_batch_message_count(_replay(spark, root), f"{base}/table",
                                      f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/table", "topic string, messages bigint").select(
        "batch_id", "topic", "messages")


ALLOWED_WORDS = ["order", "Order", "payment", "数据"]


def run_stream_ad_top_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Replay the ad-click stream and rank the live counts per province."""
    base = run_dir(spark, "stream_ad_top_by_province")
    _finish(*start_ad_province_counts(_replay(spark, root), f"{base}/table",
                                      f"{base}/quarantine", f"{base}/checkpoint"))
    return live_province_ranking(spark, f"{base}/table")


def run_stream_allowlist_count(spark: SparkSession, root: str,
                               allowed: Sequence[str] = tuple(ALLOWED_WORDS)) -> DataFrame:
    base = run_dir(spark, "stream_allowlist_count")
    _finish(start_allowlist_count(_replay(spark, root), allowed, f"{base}/table",
                                  f"{base}/checkpoint"))
    stored = read_batches(spark, f"{base}/table", WORD_COUNT_SCHEMA)
    return summed_per_key(stored, ["word"], ["count"])


def run_stream_word_counts_to_files(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_word_counts_to_files")
    _finish(start_word_counts_to_files(_replay(spark, root), f"{base}/files",
                                       f"{base}/checkpoint", show_rows=20))
    return read_word_count_files(spark, f"{base}/files")


def run_stream_word_counts_to_table(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_word_counts_to_table")
    _finish(start_word_counts_to_table(_replay(spark, root), f"{base}/table",
                                       f"{base}/checkpoint"))
    stored = read_batches(spark, f"{base}/table", WORD_COUNT_SCHEMA)
    return summed_per_key(stored, ["word"], ["count"])


def run_stream_sliding_word_count(spark: SparkSession, root: str, size_s: int = 20,
                                  slide_s: int = 2) -> DataFrame:
    use_utc(spark)
    base = run_dir(spark, "stream_sliding_word_count")
    _finish(start_sliding_word_count(_replay(spark, root), f"{base}/table", f"{base}/checkpoint",
                                     slide_s))
    return sliding_totals(spark, f"{base}/table", size_s, slide_s)


def run_stream_clean_messages(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_clean_messages")
    _finish(start_clean_messages(_replay(spark, root), f"{base}/topic", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select("partition", "offset", "key", "value")


def run_stream_stamp_messages(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_stamp_messages")
    _finish(start_stamp_messages(_replay(spark, root), f"{base}/topic", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select("partition", "offset", "stamp_ms", "value")


def run_stream_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_delivery_counts")
    _finish(start_delivery_counts(_replay(spark, root).where(F.col("topic") == AD_TOPIC),
                                  f"{base}/topic", f"{base}/counters", f"{base}/checkpoint"))
    return delivery_totals(spark, f"{base}/counters")


def run_stream_ad_clean_counts(spark: SparkSession, root: str, limit: int = 2) -> DataFrame:
    use_utc(spark)
    base = run_dir(spark, "stream_ad_clean_counts")
    _finish(start_ad_clean_counts(_replay(spark, root), f"{base}/table", f"{base}/blocked",
                                  f"{base}/checkpoint", limit))
    return ad_clean_counts(spark, f"{base}/table", f"{base}/blocked")


def run_stream_ad_province_counts(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_ad_province_counts")
    _finish(*start_ad_province_counts(_replay(spark, root), f"{base}/table",
                                      f"{base}/quarantine", f"{base}/checkpoint"))
    return province_counts(spark, f"{base}/table")


# ---------------------------------------------------------------- oracles (DuckDB SQL)

STREAM_CLEAN_MESSAGES_SQL = r"""
WITH a AS (SELECT partition, "offset", value FROM topic_messages WHERE topic = 'app_log'),
p AS (SELECT *, CASE WHEN regexp_replace(value, '(>>>)+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(value, '(>>>)+$', ''), '>>>') END AS pieces
      FROM a)
SELECT partition, "offset", 'logProcessor' AS key,
       CASE WHEN contains(value, '>>>')
            THEN coalesce(regexp_replace(pieces[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
            ELSE value END AS value
FROM p
"""

STREAM_DELIVERY_COUNTS_SQL = """
WITH m AS (SELECT value, string_split(rtrim(value, ' '), ' ') AS f FROM topic_messages
           WHERE topic = 'ad_log'),
v AS (SELECT rtrim(value, ' ') <> '' AND len(f) = 5
             AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]{1,18}')))
             AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
             AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AS ok FROM m)
SELECT count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected FROM v
"""

STREAM_SLIDING_WORD_COUNT_SQL = """
WITH a AS (SELECT epoch_us(timestamp) AS us, rtrim(value, ' ') AS s FROM topic_messages
           WHERE topic = 'app_log'),
w AS (SELECT us, unnest(string_split(s, ' ')) AS word FROM a WHERE s <> ''),
x AS (SELECT word, unnest(range(us - us % 2000000 - 18000000, us - us % 2000000 + 2000000,
                               2000000)) AS st FROM w)
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 20000000) AS window_end, word,
       count(*) AS count
FROM x GROUP BY ALL
"""

STREAM_AD_CLEAN_COUNTS_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
b AS (SELECT DISTINCT user_id FROM c GROUP BY user_id, ad_id, CAST(ts AS DATE) HAVING count(*) > 2)
SELECT ad_id, count(*) FILTER (WHERE b.user_id IS NULL) AS clean_clicks,
       count(b.user_id) AS blocked_clicks
FROM c LEFT JOIN b USING (user_id) GROUP BY ad_id
"""
