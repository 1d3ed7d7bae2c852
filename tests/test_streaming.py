"""Stream jobs replayed over a folder of topic files: several batches, a stop
and a restart from the checkpoint, compared with the batch answers."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.config import run_dir
from shoplens.functions.text import split_keep_inner
from shoplens.plans import messages
from shoplens.sources.tables import SCHEMAS, load
from shoplens.streaming import jobs as J


def drop_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, SCHEMAS["topic_messages"]).coalesce(1)
    df.write.parquet(os.path.join(folder, "incoming", name))
    return df


def app(values, start=0, ts=None):
    return [("app_log", 0, start + i, ts, None, v) for i, v in enumerate(values)]


@pytest.fixture
def base(spark):
    path = run_dir(spark, "test_stream")
    os.makedirs(os.path.join(path, "incoming"))
    return path


@pytest.mark.parametrize("size_s,slide_s", [(20, 2), (600, 5)])
def test_pane_windows_equal_sliding_windows(spark, sf_dir, size_s, slide_s):
    topic = load(spark, sf_dir, "topic_messages")
    lines = messages.topic_values(topic, "app_log")
    exploded = lines.select("timestamp", F.explode(
        split_keep_inner("value", " ")).alias("word"))
    window = F.window("timestamp", f"{size_s} seconds", f"{slide_s} seconds")
    direct = (exploded.groupBy(window.alias("w"), "word")
                      .agg(F.count(F.lit(1)).alias("count"))
                      .select(F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "word", "count"))
    derived = J.windows_from_panes(J.pane_word_counts(topic, slide_s), size_s, slide_s)
    assert derived.exceptAll(direct).count() == 0 and direct.exceptAll(derived).count() == 0


def test_line_break_escaping_round_trips(spark):
    words = ["a\nb", "c\\nd", "e\\", "\\\n", "tab\there", "plain", "\r"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    back = df.select(J.unescape_line_breaks(J.escape_line_breaks(F.col("w"))).alias("w"))
    assert [r.w for r in back.collect()] == words
    assert all("\n" not in r.e and "\r" not in r.e
               for r in df.select(J.escape_line_breaks(F.col("w")).alias("e")).collect())


def click(user, ad, second, offset):
    """A click made up for this test, on 2026-03-01 or, from second 86400 on, the day after."""
    return ("ad_log", 0, offset, None, None, f"{(1772323200 + second) * 1000} 1 1 {user} {ad}")
