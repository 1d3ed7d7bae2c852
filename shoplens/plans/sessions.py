"""Shop-session statistics.

The session report answers: of the sessions that match a task's filters,
what share falls into each visit-length and step-count bucket?  It is one
lazy plan: a date-pruned scan, one aggregation per session, a join with the
users, the filters, and a single global aggregation.  Counting is done by
aggregates rather than accumulators, so a retried task cannot count twice.

Plan notes (at scale): one shuffle by session and stretch of time removes
repeated rows and sums up each stretch; the sums of a session are then merged,
so no session comes to one task with all its rows.  The users join is left to
adaptive execution: broadcast when the users table is small at run time,
otherwise a sort-merge join whose hot-user partitions are split.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import run_dir, table_path, use_utc
from shoplens.functions.text import strict_int
from shoplens.functions.times import add_time_keys, parse_action_time, parse_day
from shoplens.operators.aggregates import distinct_rows
from shoplens.operators.filters import (any_of_test, as_list, between_test, equal_test,
                                        filter_date_range)
from shoplens.operators.sampling import sample_fraction
from shoplens.sources.tables import load

# Visit-length buckets in seconds and step-count buckets, as (label, low, high);
# bounds are inclusive and None means no upper bound.
VISIT_BUCKETS = [
    ("visit_length_1s_3s", 1, 3),
    ("visit_length_4s_6s", 4, 6),
    ("visit_length_7s_9s", 7, 9),
    ("visit_length_10s_30s", 10, 30),
    ("visit_length_30s_60s", 31, 60),
    ("visit_length_1m_3m", 61, 180),
    ("visit_length_3m_10m", 181, 600),
    ("visit_length_10m_30m", 601, 1800),
    ("visit_length_30m", 1801, None),
]
STEP_BUCKETS = [
    ("step_length_1_3", 1, 3),
    ("step_length_4_6", 4, 6),
    ("step_length_7_9", 7, 9),
    ("step_length_10_30", 10, 30),
    ("step_length_30_60", 31, 60),
    ("step_length_60", 61, None),
]

ENRICH_COLUMNS = ["age", "professional", "city", "sex"]
ROLLUP_COLUMNS = ["session_id", "user_id", "start_time", "visit_length_s", "step_count",
                  "search_keywords", "click_category_ids"]


@dataclass
class SessionFilter:
    """Optional session tests; None or empty means unset."""
    start_age: int | None = None
    end_age: int | None = None
    professionals: list[str] = field(default_factory=list)
    cities: list[str] = field(default_factory=list)
    sex: str | None = None
    keywords: list[str] = field(default_factory=list)
    category_ids: list[int] = field(default_factory=list)


@dataclass
class TaskParams:
    """One report run: the filed-date window and the session filters."""
    start_date: str
    end_date: str
    filters: SessionFilter = field(default_factory=SessionFilter)

    @staticmethod
    def from_json(text: str) -> "TaskParams":
        """Parse a task document such as
        ``{"startDate": "2026-03-01", "endDate": "2026-03-31", "sex": "female"}``.
        List parameters may be JSON lists or comma-separated text."""
        doc = json.loads(text)
        ages = [doc.get("startAge"), doc.get("endAge")]
        return TaskParams(
            start_date=doc["startDate"],
            end_date=doc["endDate"],
            filters=SessionFilter(
                start_age=None if ages[0] in (None, "") else int(ages[0]),
                end_age=None if ages[1] in (None, "") else int(ages[1]),
                professionals=as_list(doc.get("professionals")),
                cities=as_list(doc.get("cities")),
                sex=doc.get("sex") or None,
                keywords=as_list(doc.get("keywords")),
                category_ids=[int(v) for v in as_list(doc.get("categoryIds"))],
            ))


KIND_COUNTS = ["actions", "searches", "clicks", "orders", "pays", "other"]


# ---------------------------------------------------------------- transforms

def timed_actions(actions: DataFrame) -> DataFrame:
    """Distinct action rows with a parsed ``action_ts``; unparseable times dropped."""
    return (distinct_rows(actions)
            .withColumn("action_ts", parse_action_time("action_time"))
            .where(F.col("action_ts").isNotNull()))


def _keyword() -> Column:
    kw = F.col("search_keyword")
    return F.when(kw.isNotNull() & (kw != ""), kw)


def _click_category() -> Column:
    c = F.col("click_category_id")
    return F.when(c != -1, c)


def session_summaries(actions: DataFrame, stored_by_session: bool = False) -> DataFrame:
    """The rollup of every session with its number of actions of each kind.

    Rows are shuffled once, by session and a stretch of ten minutes.  Repeated
    rows agree in both, so they are removed and summed up there, and only these
    small sums are brought together by session.  An ordinary session has one or
    two stretches; one that holds a large share of all rows has thousands, which
    spread over as many tasks.  Actions ``stored_by_session`` need no shuffle.
    Sessions without a readable time have counts only.
    """
    rows = actions.withColumn("_stretch", F.substring("action_time", 1, 15))
    if not stored_by_session:
        rows = rows.repartition("session_id", "_stretch")
    ts = F.col("action_ts")
    parts = (rows.dropDuplicates().withColumn("action_ts", parse_action_time("action_time"))
                 .groupBy("session_id", "_stretch").agg(
                     F.min(F.when(ts.isNotNull(), F.col("user_id"))).alias("user_id"),
                     F.min(ts).alias("start_time"), F.max(ts).alias("end_time"),
                     F.count(ts).alias("step_count"),
                     F.collect_set(F.when(ts.isNotNull(), _keyword())).alias("search_keywords"),
                     F.collect_set(F.when(ts.isNotNull(), _click_category())).alias("click_category_ids"),
                     *action_kind_metrics()))

    def together(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)

    return parts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("start_time").alias("start_time"),
        (F.unix_seconds(F.max("end_time")) - F.unix_seconds(F.min("start_time"))).alias("visit_length_s"),
        F.sum("step_count").alias("step_count"), together("search_keywords"),
        together("click_category_ids"), *[F.sum(name).alias(name) for name in KIND_COUNTS])


def session_rollup(actions: DataFrame, stored_by_session: bool = False) -> DataFrame:
    """One summary row per session: user, start, length, steps, keywords, categories."""
    return (session_summaries(actions, stored_by_session).where(F.col("start_time").isNotNull())
            .select(ROLLUP_COLUMNS))


def session_enrich(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the user's age, profession, city and sex; sessions of unknown users drop out."""
    profile = users.select("user_id", *ENRICH_COLUMNS)
    return sessions.join(profile, "user_id", "inner").select(*ROLLUP_COLUMNS, *ENRICH_COLUMNS)


def session_filter(enriched: DataFrame, params: SessionFilter) -> DataFrame:
    """Sessions passing every set test; an unset test passes all rows."""
    test = (between_test("age", params.start_age, params.end_age)
            & any_of_test("professional", params.professionals)
            & any_of_test("city", params.cities)
            & equal_test("sex", params.sex)
            & any_of_test("search_keywords", params.keywords, is_array=True)
            & any_of_test("click_category_ids", params.category_ids, is_array=True))
    return enriched.where(test)


def _in_bucket(col: str, lo: int, hi: int | None) -> Column:
    c = F.col(col)
    return c >= lo if hi is None else c.between(lo, hi)


def session_buckets(sessions: DataFrame) -> DataFrame:
    """One row: the session count and the count in each bucket (0s on empty input)."""
    counts = [F.count(F.lit(1)).alias("session_count")]
    counts += [F.count_if(_in_bucket("visit_length_s", lo, hi)).alias(name)
               for name, lo, hi in VISIT_BUCKETS]
    counts += [F.count_if(_in_bucket("step_count", lo, hi)).alias(name)
               for name, lo, hi in STEP_BUCKETS]
    return sessions.agg(*counts)


def half_up_share(n: str, total: str) -> Column:
    """``n / total`` rounded half-up to 2 places in exact integer arithmetic; 0 when total is 0."""
    return F.when(F.col(total) == 0, F.lit(0.0)).otherwise(
        F.expr(f"(200 * {n} + {total}) div (2 * {total})") / F.lit(100.0))


def session_ratios(buckets: DataFrame, task_id: str) -> DataFrame:
    """The report row: task id, session count and the fifteen bucket shares."""
    names = [b[0] for b in VISIT_BUCKETS + STEP_BUCKETS]
    return buckets.select(
        F.lit(task_id).alias("task_id"), "session_count",
        *[half_up_share(n, "session_count").alias(f"{n}_ratio") for n in names])


def session_report(actions: DataFrame, users: DataFrame, params: TaskParams,
                   task_id: str) -> DataFrame:
    """Shares of the filtered sessions per bucket for one task run (one row)."""
    kept = filter_date_range(actions, "date", params.start_date, params.end_date)
    sessions = session_filter(session_enrich(session_rollup(kept), users), params.filters)
    return session_ratios(session_buckets(sessions), task_id)


def session_page_paths(actions: DataFrame) -> DataFrame:
    """Every visited page of each session, in action-time order (then page id)."""
    timed = timed_actions(actions)
    steps = F.array_sort(F.collect_list(F.struct("action_ts", "page_id")))
    return (timed.groupBy("session_id")
                 .agg(F.transform(steps, lambda s: s["page_id"]).alias("pages"))
                 .withColumn("page_count", F.size("pages").cast("bigint")))


def keyword_frequencies(actions: DataFrame) -> DataFrame:
    """Occurrences of each searched keyword and each clicked category (distinct rows)."""
    labels = distinct_rows(actions).select(F.inline(F.array(
        F.struct(F.lit("keyword").alias("kind"), _keyword().alias("label")),
        F.struct(F.lit("category").alias("kind"),
                 _click_category().cast("string").alias("label")))))
    return labels.where(F.col("label").isNotNull()).groupBy("kind", "label").count()


def action_kind_tests() -> dict[str, Column]:
    """The action kinds; a row may be of several kinds."""
    return {
        "searches": F.col("search_keyword").isNotNull(),
        "clicks": F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1),
        "orders": F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull(),
        "pays": F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull(),
    }


def action_kind_metrics() -> list[Column]:
    """Counters of each action kind."""
    kinds = action_kind_tests()
    tests = [F.coalesce(t, F.lit(False)) for t in kinds.values()]
    none = ~(tests[0] | tests[1] | tests[2] | tests[3])
    return ([F.count(F.lit(1)).alias("actions")]
            + [F.count_if(t).alias(name) for name, t in zip(kinds, tests)]
            + [F.count_if(none).alias("other")])


def action_time_keys(actions: DataFrame) -> DataFrame:
    """Parsed action time with its date, day, minute and hour keys, one row per input row."""
    keyed = add_time_keys(actions.select("session_id", "action_time"), "action_time")
    return keyed.select("session_id", "action_time", "action_ts", "action_date",
                        "day_key", "minute_key", "hour_key")


def late_action_flags(actions: DataFrame) -> DataFrame:
    """Compare each action's time with the start of the day it was filed under."""
    act = parse_action_time("action_time")
    filed = parse_day("date")
    return actions.select(
        "session_id", "date", "action_time",
        (act < filed).alias("filed_after"),
        (act >= filed + F.expr("INTERVAL 1 DAY")).alias("filed_before"),
        (F.unix_millis(filed) - F.unix_millis(act)).alias("lag_ms"))


def _id_lists(actions: DataFrame) -> DataFrame:
    """One row per action and list kind ('order', 'pay') with a usable list."""
    lists = actions.select("session_id", "action_time", F.inline(F.array(
        F.struct(F.lit("order").alias("kind"), F.col("order_category_ids").alias("ids")),
        F.struct(F.lit("pay").alias("kind"), F.col("pay_category_ids").alias("ids")))))
    return lists.where(F.col("ids").isNotNull() & (F.col("ids") != "NULL"))


def action_id_lists_expand(actions: DataFrame) -> DataFrame:
    """One row per category id named in an order or pay list, with its 1-based position."""
    pieces = F.filter(F.split("ids", ",", -1), lambda p: p != "")
    exploded = _id_lists(actions).select(
        "session_id", "action_time", "kind", F.posexplode(pieces).alias("pos", "piece"))
    return (exploded.select("session_id", "action_time", "kind",
                            (F.col("pos") + 1).cast("int").alias("position"),
                            strict_int("piece", "bigint").alias("category_id"))
                    .where(F.col("category_id").isNotNull()))


def pad_ids(ids: Column, width: int = 2) -> Column:
    """Left-pad every comma-separated id to ``width`` with zeros; longer ids stay whole."""
    return F.array_join(F.transform(
        F.split(ids, ",", -1),
        lambda x: F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)), ",")


def category_list_cleanup(actions: DataFrame) -> DataFrame:
    """Order and pay category lists with outer commas stripped and ids zero-padded."""
    lists = _id_lists(actions).withColumn("ids", F.regexp_replace("ids", r"^,+|,+\z", ""))
    return lists.select("session_id", "action_time", "kind", "ids",
                        pad_ids(F.col("ids")).alias("ids_padded"))


# ---------------------------------------------------------------- jobs

CHECK_FILTER = SessionFilter(start_age=20, end_age=50, professionals=["engineer", "teacher"],
                             sex="female", keywords=["umbrella", "green tea"])

# Task document of the standard monthly run: every filing day in March 2026
# plus the two late-filing days after it, with the standard filters.
DEFAULT_TASK = json.dumps({
    "startDate": "2026-02-28", "endDate": "2026-04-02",
    "startAge": 20, "endAge": 50, "professionals": "engineer,teacher",
    "sex": "female", "keywords": "umbrella,green tea",
})


def run_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return session_rollup(load(spark, root, "visit_actions"))


def run_session_enrich(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return session_enrich(session_rollup(load(spark, root, "visit_actions")),
                          load(spark, root, "shop_users"))


def run_session_filter(spark: SparkSession, root: str) -> DataFrame:
    return session_filter(run_session_enrich(spark, root), CHECK_FILTER)


def run_session_buckets(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return session_buckets(session_rollup(load(spark, root, "visit_actions")))


def run_session_report(spark: SparkSession, root: str, task_json: str = DEFAULT_TASK,
                       table: str | None = None) -> DataFrame:
    """Compute the report for a task document, append it to the statistics table
    (created on first use) and return the stored row."""
    use_utc(spark)
    params = TaskParams.from_json(task_json)
    task_id = uuid.uuid4().hex
    report = session_report(load(spark, root, "visit_actions"), load(spark, root, "shop_users"),
                            params, task_id)
    location = table or table_path(spark, "session_aggr_stat")
    report.write.mode("append").parquet(location)
    return spark.read.parquet(location).where(F.col("task_id") == task_id)


def run_session_page_paths(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return session_page_paths(load(spark, root, "visit_actions"))


def run_keyword_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return keyword_frequencies(load(spark, root, "visit_actions"))


def run_action_type_counters(spark: SparkSession, root: str) -> DataFrame:
    """Run the session rollup into a table and return the counters stored with it.

    The counts are ordinary aggregates, so a stage that runs again replaces them.
    """
    use_utc(spark)
    folder = run_dir(spark, "session_rollup")
    session_summaries(load(spark, root, "visit_actions")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in KIND_COUNTS])


def run_action_time_keys(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return action_time_keys(load(spark, root, "visit_actions"))


def run_late_action_flags(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return late_action_flags(load(spark, root, "visit_actions"))


def run_action_id_lists_expand(spark: SparkSession, root: str) -> DataFrame:
    return action_id_lists_expand(load(spark, root, "visit_actions"))


def run_category_list_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return category_list_cleanup(load(spark, root, "visit_actions"))


def run_actions_sample(spark: SparkSession, root: str, fraction: float = 0.1,
                       seed: int = 17) -> DataFrame:
    """Each action row kept independently with probability ``fraction``.

    A row is chosen by its file and its place there, without a shuffle, so the
    same seed over the same files gives the same rows on any cluster.
    """
    actions = load(spark, root, "visit_actions")
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    placed = actions.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return sample_fraction(placed, fraction, seed, [F.col("_file"), F.col("_row")]).drop("_file", "_row")


def run_actions_dedup(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(load(spark, root, "visit_actions"))


# ---------------------------------------------------------------- oracles (DuckDB SQL)

ACTION_TS_SQL = "try_strptime(action_time, '%Y-%m-%d %-H:%M:%S')"

SESSION_ROLLUP_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT *, {ACTION_TS_SQL} AS ts FROM d)
SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS visit_length_s,
       count(*) AS step_count,
       coalesce(list_sort(list(DISTINCT search_keyword) FILTER (WHERE search_keyword <> '')),
                []::VARCHAR[]) AS search_keywords,
       coalesce(list_sort(list(DISTINCT click_category_id) FILTER (WHERE click_category_id <> -1)),
                []::BIGINT[]) AS click_category_ids
FROM t WHERE ts IS NOT NULL GROUP BY session_id
"""

SESSION_ENRICH_SQL = f"""
SELECT r.*, u.age, u.professional, u.city, u.sex
FROM ({SESSION_ROLLUP_SQL}) r JOIN shop_users u USING (user_id)
"""

SESSION_FILTER_SQL = f"""
SELECT * FROM ({SESSION_ENRICH_SQL}) e
WHERE age BETWEEN 20 AND 50 AND professional IN ('engineer', 'teacher') AND sex = 'female'
  AND list_has_any(search_keywords, ['umbrella', 'green tea'])
"""

SESSION_BUCKETS_SQL = f"""
SELECT count(*) AS session_count,
  count(*) FILTER (WHERE visit_length_s BETWEEN 1 AND 3) AS visit_length_1s_3s,
  count(*) FILTER (WHERE visit_length_s BETWEEN 4 AND 6) AS visit_length_4s_6s,
  count(*) FILTER (WHERE visit_length_s BETWEEN 7 AND 9) AS visit_length_7s_9s,
  count(*) FILTER (WHERE visit_length_s BETWEEN 10 AND 30) AS visit_length_10s_30s,
  count(*) FILTER (WHERE visit_length_s BETWEEN 31 AND 60) AS visit_length_30s_60s,
  count(*) FILTER (WHERE visit_length_s BETWEEN 61 AND 180) AS visit_length_1m_3m,
  count(*) FILTER (WHERE visit_length_s BETWEEN 181 AND 600) AS visit_length_3m_10m,
  count(*) FILTER (WHERE visit_length_s BETWEEN 601 AND 1800) AS visit_length_10m_30m,
  count(*) FILTER (WHERE visit_length_s > 1800) AS visit_length_30m,
  count(*) FILTER (WHERE step_count BETWEEN 1 AND 3) AS step_length_1_3,
  count(*) FILTER (WHERE step_count BETWEEN 4 AND 6) AS step_length_4_6,
  count(*) FILTER (WHERE step_count BETWEEN 7 AND 9) AS step_length_7_9,
  count(*) FILTER (WHERE step_count BETWEEN 10 AND 30) AS step_length_10_30,
  count(*) FILTER (WHERE step_count BETWEEN 31 AND 60) AS step_length_30_60,
  count(*) FILTER (WHERE step_count > 60) AS step_length_60
FROM ({SESSION_ROLLUP_SQL}) s
"""

def _share_sql(n: str) -> str:
    return (f"CASE WHEN session_count = 0 THEN 0.0 ELSE "
            f"((200 * {n} + session_count) // (2 * session_count)) / 100.0 END AS {n}_ratio")


# The standard task's report row without its run-specific task id.
SESSION_REPORT_SHARES_SQL = f"""
WITH s AS (
  SELECT * FROM ({SESSION_ROLLUP_SQL.replace("FROM visit_actions",
                 "FROM visit_actions WHERE date > '2026-02-28' AND date <= '2026-04-02'")}) r
  JOIN shop_users u USING (user_id)
  WHERE age BETWEEN 20 AND 50 AND professional IN ('engineer', 'teacher') AND sex = 'female'
    AND list_has_any(search_keywords, ['umbrella', 'green tea'])),
b AS ({SESSION_BUCKETS_SQL.replace(f"FROM ({SESSION_ROLLUP_SQL}) s", "FROM s")})
SELECT session_count, {", ".join(_share_sql(n) for n, _, _ in VISIT_BUCKETS + STEP_BUCKETS)}
FROM b
"""

SESSION_PAGE_PATHS_SQL = f"""
WITH t AS (SELECT *, {ACTION_TS_SQL} AS ts FROM (SELECT DISTINCT * FROM visit_actions))
SELECT session_id, list(page_id ORDER BY ts, page_id) AS pages, count(*) AS page_count
FROM t WHERE ts IS NOT NULL GROUP BY session_id
"""

KEYWORD_FREQUENCIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM visit_actions)
SELECT 'keyword' AS kind, search_keyword AS label, count(*) AS count FROM d
WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY search_keyword
UNION ALL
SELECT 'category', CAST(click_category_id AS VARCHAR), count(*) FROM d
WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY click_category_id
"""

ACTION_TYPE_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM visit_actions),
f AS (SELECT search_keyword IS NOT NULL AS s,
             coalesce(click_category_id <> -1, false) AS c,
             order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL AS o,
             pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL AS p FROM d)
SELECT count(*) AS actions, count(*) FILTER (WHERE s) AS searches,
       count(*) FILTER (WHERE c) AS clicks, count(*) FILTER (WHERE o) AS orders,
       count(*) FILTER (WHERE p) AS pays,
       count(*) FILTER (WHERE NOT (s OR c OR o OR p)) AS other
FROM f
"""

ACTION_TIME_KEYS_SQL = f"""
WITH t AS (SELECT session_id, action_time, {ACTION_TS_SQL} AS action_ts FROM visit_actions)
SELECT session_id, action_time, action_ts, CAST(action_ts AS DATE) AS action_date,
       strftime(action_ts, '%Y%m%d') AS day_key, strftime(action_ts, '%Y%m%d%H%M') AS minute_key,
       strftime(action_ts, '%Y-%m-%d_%H') AS hour_key
FROM t
"""

LATE_ACTION_FLAGS_SQL = f"""
WITH t AS (SELECT session_id, date, action_time, {ACTION_TS_SQL} AS a,
                  try_strptime(date, '%Y-%m-%d') AS f FROM visit_actions)
SELECT session_id, date, action_time, a < f AS filed_after,
       a >= f + INTERVAL 1 DAY AS filed_before,
       CAST(epoch_ms(f) - epoch_ms(a) AS BIGINT) AS lag_ms
FROM t
"""

ACTION_ID_LISTS_EXPAND_SQL = """
WITH l AS (
  SELECT session_id, action_time, 'order' AS kind, order_category_ids AS ids FROM visit_actions
  UNION ALL
  SELECT session_id, action_time, 'pay', pay_category_ids FROM visit_actions),
k AS (SELECT session_id, action_time, kind,
             list_filter(string_split(ids, ','), lambda x: x <> '') AS pieces
      FROM l WHERE ids IS NOT NULL AND ids <> 'NULL'),
e AS (SELECT session_id, action_time, kind, unnest(pieces) AS piece,
             unnest(range(1, len(pieces) + 1)) AS position FROM k)
SELECT session_id, action_time, kind, CAST(position AS INTEGER) AS position,
       CAST(piece AS BIGINT) AS category_id
FROM e WHERE regexp_matches(piece, '^[+-]?[0-9]+$') AND TRY_CAST(piece AS BIGINT) IS NOT NULL
"""

CATEGORY_LIST_CLEANUP_SQL = """
WITH l AS (
  SELECT session_id, action_time, 'order' AS kind, order_category_ids AS raw FROM visit_actions
  UNION ALL
  SELECT session_id, action_time, 'pay', pay_category_ids FROM visit_actions),
c AS (SELECT session_id, action_time, kind, regexp_replace(raw, '^,+|,+$', '', 'g') AS ids
      FROM l WHERE raw IS NOT NULL AND raw <> 'NULL')
SELECT session_id, action_time, kind, ids,
       array_to_string(list_transform(string_split(ids, ','),
                       lambda x: CASE WHEN length(x) < 2 THEN lpad(x, 2, '0') ELSE x END), ',')
         AS ids_padded
FROM c
"""

ACTIONS_DEDUP_SQL = "SELECT DISTINCT * FROM visit_actions"
