"""Shop reports: worked examples, laws and rows that a session or day must not lose."""

import json

import pytest
from pyspark.sql import functions as F
from shoplens.plans import messages, sessions, weblogs
from shoplens.sources.tables import ACTION_COLUMNS, SCHEMAS, load
from tests.helpers import spark_rows


def actions(spark, *rows):
    """Shop actions of which only the named columns are given."""
    full = [tuple({"date": "2026-03-01", "user_id": 1, "session_id": "s", "page_id": 1,
                   "action_time": "2026-03-01 10:00:00", **row}.get(c) for c in ACTION_COLUMNS) for row in rows]
    return spark.createDataFrame(full, SCHEMAS["visit_actions"])


def test_a_long_session_is_summed_up_by_several_tasks(spark):
    """One session holds nearly all rows; its raw rows spread."""
    rows = spark.range(20_000).select(
        F.lit("2026-03-01").alias("date"), F.lit(7).cast("long").alias("user_id"),
        F.when(F.col("id") < 10, F.lit("short")).otherwise(F.lit("long")).alias("session_id"),
        (F.col("id") % 50).alias("page_id"),
        F.date_format(F.timestamp_seconds(F.col("id") * 60 + 1772323200), "yyyy-MM-dd HH:mm:ss")
        .alias("action_time"), F.concat(F.lit("k"), F.col("id") % 3).alias("search_keyword"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in (
            f.strip().split(" ") for f in SCHEMAS["visit_actions"].split(",")[6:])])
    rollup = sessions.session_rollup(rows.unionByName(rows))
    got = {r.session_id: (r.visit_length_s, r.step_count, r.search_keywords) for r in rollup.collect()}
    assert got == {"short": (540, 10, ["k0", "k1", "k2"]), "long": (60 * 19_989, 19_990, ["k0", "k1", "k2"])}
    placed = rows.withColumn("_stretch", F.substring("action_time", 1, 15)).repartition(8, "session_id", "_stretch")
    shares = placed.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == 8 and max(r["count"] for r in shares) < 5_000


def test_only_outer_commas_are_stripped(spark):
    got = sessions.category_list_cleanup(actions(spark, {"order_category_ids": ",1,2,,"},
                                                 {"pay_category_ids": "1,2,\n"})).collect()
    assert sorted(r.ids for r in got) == ["1,2", "1,2,\n"]


def walk(value, path=()):
    """Path and type of every value below ``value``."""
    for name, item in (value.items() if isinstance(value, dict) else (("[]", x) for x in value)):
        kinds = [("object", dict), ("array", list), ("string", str), ("boolean", bool), ("integer", int),
                 ("decimal", float), ("null", type(None))]
        yield (*path, name), next(kind for kind, cls in kinds if isinstance(item, cls))
        if isinstance(item, (dict, list)):
            yield from walk(item, (*path, name))


def test_json_places():
    """Messages made up for this test."""
    assert messages.json_places('{"a": {"b": [1, 2]}}') == {
        (("a",), "object"), (("a", "b"), "array"), (("a", "b", "[]"), "integer")}
    assert messages.json_places(' {"A b": 1e2, "\\u00e9": -0, "x": ' + "9" * 5000 + '}\n') == {
        (("A b",), "decimal"), (("é",), "integer"), (("x",), "integer")}
    for text in ("", "[1]", "7", "{'a': 1}", '{"a": 1} x', '{"a": NaN}', '{"a": 01}', '{"a"', "null"):
        assert messages.json_places(text) == set()
    assert messages.json_places('{"\\ud800": 1}') == {(("?",), "integer")}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_json_inventory_of_the_log(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = {}
    for row in load(spark, root, "topic_messages").where("topic = 'app_log'").collect():
        try:
            top = json.loads(row.value)
        except ValueError:
            continue
        for place in set(walk(top)) if isinstance(top, dict) else ():
            want[place] = want.get(place, 0) + 1
    got = {(tuple(r.path), r.type): r.messages for r in messages.run_app_log_json_inventory(spark, root).collect()}
    assert got == want and len(want) > 5


def test_page_views_loaded_twice_are_there_once(spark, odd_dir):
    lines = load(spark, odd_dir, "page_view_lines")
    first = spark_rows(weblogs.run_page_view_load(spark, odd_dir, "day-1"))
    assert spark_rows(weblogs.run_page_view_load(spark, odd_dir, "day-1")) == first
    assert len(first) == lines.count()
    weblogs.run_page_view_load(spark, odd_dir, "day-2")
    stored = spark.table("page_views").where("run IN ('day-1', 'day-2')").groupBy("run").count().collect()
    assert len({r["count"] for r in stored}) == 1 and len(stored) == 2


def test_visits_end_after_more_than_the_gap(spark):
    def line(host, time, page, code=200, size=5):
        return (f'{host} - - [{time}] "GET {page} HTTP/1.1" {code} {size}',)

    lines = spark.createDataFrame([
        line("a", "01/Mar/2026:10:00:00 +0000", "/z"), line("a", "01/Mar/2026:10:00:00 +0000", "/b", 404, "-"),
        line("a", "01/Mar/2026:12:30:00 +0200", "/c", 500), line("a", "01/Mar/2026:11:00:01 +0000", "/d"),
        line("b", "31/Feb/2026:11:00:01 +0000", "/d")], "line string")
    got = [(str(r.visit_start)[11:], str(r.visit_end)[11:], *r[3:]) for r in
           weblogs.web_visits(weblogs.access_log_parse(lines)).orderBy("visit_start").collect()]
    assert got == [("10:00:00", "10:30:00", 3, 2, 10, "/b", "/c"), ("11:00:01", "11:00:01", 1, 0, 5, "/d", "/d")]
