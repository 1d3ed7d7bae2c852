"""Message-log jobs on small hand-made messages."""

from shoplens.functions import text
from shoplens.plans import messages as M
from shoplens.sources.tables import SCHEMAS


def topic(spark, name, values):
    rows = [(name, 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["topic_messages"])


def test_words_follow_jvm_split_rules(spark):
    df = topic(spark, "app_log", ["a b a", " b  c ", "", "   ", "x\ty"])
    got = {r.word: r["count"] for r in M.word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "": 2, "c": 1, "x\ty": 1}


def test_jvm_helpers(spark):
    df = spark.createDataFrame([(" \t x \n",), ("",), ("+12",), ("-7",), (" 7",), ("3.0",),
                                ("99999999999",)], "v string")
    got = df.select(text.jvm_trim("v").alias("t"), text.is_blank("v").alias("b"),
                    text.strict_int("v").alias("i")).collect()
    assert got[0].t == "x" and got[1].b and not got[0].b
    assert [r.i for r in got[2:]] == [12, -7, None, None, None]


def test_kv_unpack_first_entry_wins_and_bad_entries_skip(spark):
    # Made-up packed records with malformed entries on purpose.
    values = ["sessionid=s1|age=30|age=31|visitLength=x|stepLength=5",
              "sessionid=a=b|searchKeywords=tea|broken|clickCategoryIds=",
              "visitLength=12|sessionid=s3"]
    got = {r.offset: r for r in M.kv_log_unpack(topic(spark, "kv_log", values)).collect()}
    assert (got[0].sessionid, got[0].age, got[0].visitLength, got[0].stepLength) == \
        ("s1", 30, None, 5)
    assert got[1].sessionid is None and got[1].searchKeywords == "tea"
    assert got[1].clickCategoryIds is None
    assert (got[2].sessionid, got[2].visitLength) == ("s3", 12)


def test_kv_field_update_never_adds(spark):
    values = ["a=1|visitLength=9|visitLength=8|visitLength", "a=1|b=2", "visitLengthX=1"]
    got = {r.offset: r.value for r in M.kv_log_field_update(topic(spark, "kv_log", values))
           .collect()}
    assert got == {0: "a=1|visitLength=0|visitLength=0|visitLength", 1: "a=1|b=2",
                   2: "visitLengthX=1"}


def test_json_fields_typed_or_null(spark):
    # Made-up log messages; the second one has wrongly typed fields on purpose.
    values = ['{"level": "INFO", "service": "auth", "msg": "caf\\u00e9", "latency_ms": 12, '
              '"trace": {"span": "s1", "retries": 2}}',
              '{"level": 5, "latency_ms": "12", "trace": "x"}',
              "INFO auth >>> plain", "[1, 2]", '{"level": "A", "level": "B"}']
    got = {r.offset: r for r in M.app_log_json_fields(topic(spark, "app_log", values)).collect()}
    assert set(got) == {0, 1, 4}
    assert got[4].level == "B"  # of a repeated key the last value counts
    assert (got[0].level, got[0].msg, got[0].latency_ms, got[0].trace_span,
            got[0].trace_retries) == ("INFO", "café", 12, "s1", 2)
    assert got[1].level is None and got[1].latency_ms is None and got[1].trace_span is None
