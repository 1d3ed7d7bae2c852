"""Session statistics on small hand-made action rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import sessions as S
from shoplens.sources.tables import SCHEMAS
from tests.helpers import compared_before_shuffle


def action(session, t, user=1, kw=None, cat=-1, page=1, date="2026-03-05"):
    return (date, user, session, page, t, kw, cat, -1, None, None, None, None, 1)


def actions(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["visit_actions"])


def users(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_users"])


def clock(seconds):
    t = dt.datetime(2026, 3, 5, 10, 0, 0) + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def test_visit_buckets_at_their_bounds(spark):
    lengths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    rows = []
    for i, n in enumerate(lengths):
        rows += [action(f"s{i}", clock(0), page=1), action(f"s{i}", clock(n), page=2)]
    got = S.session_buckets(S.session_rollup(actions(spark, rows))).first().asDict()
    assert got["session_count"] == 18
    for name, _, _ in S.VISIT_BUCKETS[:-1]:
        assert got[name] == 2, name
    assert got["visit_length_30m"] == 1


def test_step_buckets_at_their_bounds(spark):
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    rows = [action(f"s{i}", clock(k), page=k) for i, n in enumerate(steps) for k in range(n)]
    got = S.session_buckets(S.session_rollup(actions(spark, rows))).first().asDict()
    assert [got[name] for name, _, _ in S.STEP_BUCKETS] == [2, 2, 2, 2, 2, 1]


def test_rollup_keywords_categories_and_times(spark):
    # Made-up actions, including a repeated row and an unreadable time on purpose.
    rows = [
        action("a", "2026-03-05 7:03:09", user=5, kw="tea "),
        action("a", "2026-03-05 07:03:10", user=5, kw="Tea", page=2),
        action("a", "2026-03-05 07:03:10", user=5, kw="Tea", page=2),   # repeated row
        action("a", "2026-03-05 07:04:09", user=4, kw="", cat=12, page=3),
        action("a", "2026-03-05 07:05:09", user=5, cat=1, page=4),
        action("a", "2026-03-05 07:06:09", user=5, cat=None, page=5),
        action("a", "not a time", user=5, kw="ignored", page=6),
    ]
    got = S.session_rollup(actions(spark, rows)).first()
    assert got.user_id == 4
    assert got.step_count == 5
    assert got.visit_length_s == 180
    assert got.start_time == dt.datetime(2026, 3, 5, 7, 3, 9)
    assert got.search_keywords == ["Tea", "tea "]
    assert got.click_category_ids == [1, 12]


def test_empty_lists_are_arrays(spark):
    got = S.session_rollup(actions(spark, [action("x", clock(0))])).first()
    assert got.search_keywords == [] and got.click_category_ids == []


def test_filter_tests_and_unset_parameters(spark):
    # Made-up enriched sessions for the test.
    enriched = spark.createDataFrame(
        [("s1", 1, None, 0, 1, ["umbrella"], [3], 30, "teacher", "Oslo", "female"),
         ("s2", 2, None, 0, 1, ["Umbrella"], [], 30, "teacher", "Oslo", "female"),
         ("s3", 3, None, 0, 1, ["umbrella"], [], None, "teacher", "Oslo", "female"),
         ("s4", 4, None, 0, 1, ["umbrella"], [], 30, "teacher", "Oslo", " female")],
        "session_id string, user_id bigint, start_time timestamp, visit_length_s bigint, "
        "step_count bigint, search_keywords array<string>, click_category_ids array<bigint>, "
        "age int, professional string, city string, sex string")
    every = S.session_filter(enriched, S.SessionFilter())
    assert every.count() == 4
    half_set = S.session_filter(enriched, S.SessionFilter(start_age=20))
    assert half_set.count() == 4
    strict = S.session_filter(enriched, S.SessionFilter(
        start_age=20, end_age=50, sex="female", keywords=["umbrella"], professionals=[]))
    assert sorted(r.session_id for r in strict.collect()) == ["s1"]
    by_category = S.session_filter(enriched, S.SessionFilter(category_ids=[3]))
    assert [r.session_id for r in by_category.collect()] == ["s1"]


def test_shares_round_half_up_and_zero_total(spark):
    counts = spark.createDataFrame([(200, 29), (8, 1), (3, 2), (0, 0)],
                                   "session_count bigint, n bigint")
    got = [r.share for r in counts.select(S.half_up_share("n", "session_count").alias("share"))
           .collect()]
    assert got == [0.15, 0.13, 0.67, 0.0]


def test_report_window_excludes_start_day(spark):
    # Made-up actions and user for the test.
    rows = [action("in", "2026-03-05 10:00:00", user=1, date="2026-03-05"),
            action("in", "2026-03-05 10:00:05", user=1, date="2026-03-05", page=2),
            action("out", "2026-03-04 10:00:00", user=1, date="2026-03-04")]
    people = users(spark, [(1, "u", "U", 30, "teacher", "Oslo", "female")])
    params = S.TaskParams.from_json('{"startDate": "2026-03-04", "endDate": "2026-03-05"}')
    got = S.session_report(actions(spark, rows), people, params, "t1").first().asDict()
    assert got["task_id"] == "t1" and got["session_count"] == 1
    assert got["visit_length_4s_6s_ratio"] == 1.0
    assert got["step_length_1_3_ratio"] == 1.0
    empty = S.session_report(actions(spark, rows), people,
                             S.TaskParams("2026-04-01", "2026-04-02"), "t2").first().asDict()
    assert empty["session_count"] == 0
    assert all(v == 0.0 for k, v in empty.items() if k.endswith("_ratio"))


def test_task_document_lists_may_be_text_or_json(spark):
    p = S.TaskParams.from_json('{"startDate": "a", "endDate": "b", "professionals": "x,y",'
                               ' "keywords": ["k"], "categoryIds": "1,2", "sex": ""}')
    assert p.filters.professionals == ["x", "y"] and p.filters.keywords == ["k"]
    assert p.filters.category_ids == [1, 2] and p.filters.sex is None


def test_late_flags(spark):
    rows = [action("a", "2026-03-04 23:59:59", date="2026-03-05"),
            action("a", "2026-03-06 00:00:00", date="2026-03-05", page=2),
            action("a", "2026-03-05 12:00:00", date="2026-03-05", page=3),
            action("a", "bad", date="2026-03-05", page=4)]
    got = {r.action_time: r for r in S.late_action_flags(actions(spark, rows)).collect()}
    assert got["2026-03-04 23:59:59"].filed_after and got["2026-03-04 23:59:59"].lag_ms == 1000
    assert got["2026-03-06 00:00:00"].filed_before
    assert got["2026-03-06 00:00:00"].lag_ms == -86_400_000
    assert not got["2026-03-05 12:00:00"].filed_after
    assert got["bad"].filed_after is None and got["bad"].lag_ms is None


def test_id_lists_expand_and_cleanup(spark):
    row = ("2026-03-05", 1, "s", 1, "2026-03-05 10:00:00", None, -1, -1,
           ",7,12,x,", None, "NULL", None, 1)
    df = spark.createDataFrame([row], SCHEMAS["visit_actions"])
    got = [(r.kind, r.position, r.category_id) for r in S.action_id_lists_expand(df).collect()]
    assert sorted(got) == [("order", 1, 7), ("order", 2, 12)]
    clean = S.category_list_cleanup(df).collect()
    assert [(r.kind, r.ids, r.ids_padded) for r in clean] == [("order", "7,12,x", "07,12,0x")]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-05 7:03:09", dt.datetime(2026, 3, 5, 7, 3, 9)),
    ("2026-03-05 17:03:09", dt.datetime(2026, 3, 5, 17, 3, 9)),
    ("2026-03-05 7:3:09", None),
    ("2026-02-30 07:03:09", None),
])
def test_action_time_parsing(spark, text, expected):
    df = actions(spark, [action("s", text)])
    assert S.action_time_keys(df).first().action_ts == expected


def test_sample_size_subset_and_seed(spark, sf_dir):
    from shoplens.sources.tables import load
    from tests.helpers import spark_rows
    actions = load(spark, sf_dir, "visit_actions")
    n = actions.count()
    got = S.run_actions_sample(spark, sf_dir, 0.1, 5)
    k = got.count()
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    assert got.exceptAll(actions).count() == 0
    assert spark_rows(S.run_actions_sample(spark, sf_dir, 0.1, 5)) == spark_rows(got)
    hot = actions.groupBy("user_id").count().orderBy(F.desc("count")).first()
    m = hot["count"]
    sub = got.where(F.col("user_id") == hot.user_id).count()
    assert abs(sub - 0.1 * m) <= 4 * (m * 0.1 * 0.9) ** 0.5


def test_distinct_actions_are_compared_after_the_shuffle_only(spark, tmp_path, capsys):
    # Made-up actions: one comes twice, one differs from it by a space.
    rows = [action("a", clock(0), kw="tea"), action("a", clock(0), kw="tea"), action("a", clock(0), kw="tea "),
            action("b", clock(1))]
    actions(spark, rows).write.parquet(str(tmp_path / "visit_actions.parquet"))
    got = S.run_actions_dedup(spark, str(tmp_path))
    assert sorted((r.session_id, r.search_keyword or "") for r in got.collect()) == [("a", "tea"), ("a", "tea "), ("b", "")]
    assert not compared_before_shuffle(S.run_actions_dedup(spark, str(tmp_path)), capsys)


def test_repeated_actions_of_page_paths_are_compared_after_the_shuffle_only(spark, capsys):
    rows = [action("a", clock(1), page=2), action("a", clock(0), page=3), action("a", clock(1), page=2)]
    paths = S.session_page_paths(actions(spark, rows))
    assert [tuple(r) for r in paths.collect()] == [("a", [3, 2], 2)]
    assert not compared_before_shuffle(paths, capsys)


def test_report_shares_match_brute_force(spark, sf_dir, con):
    from tests.helpers import assert_same
    got = S.run_session_report(spark, sf_dir)
    assert got.count() == 1
    assert_same(got.drop("task_id"), con, S.SESSION_REPORT_SHARES_SQL)
    from shoplens.plans.storage import run_session_report_reload
    assert_same(run_session_report_reload(spark, sf_dir).drop("task_id"), con,
                S.SESSION_REPORT_SHARES_SQL)
