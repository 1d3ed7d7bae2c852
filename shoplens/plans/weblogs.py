"""Web-server and page-view log reports.

Access-log lines are matched against one anchored Common Log Format pattern.
Lines are split into their nine parts by a single regex rewrite (parts joined
by a newline, which no part can contain) rather than one regex evaluation per
part.  Page-view lines are tab-separated and validated with JVM splitting
rules; every line lands either in a province count or under one reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import run_dir, table_path, use_utc
from shoplens.functions.text import is_blank, split_keep_inner, strict_int
from shoplens.functions.times import parse_action_time
from shoplens.operators.joins import ipv4_number, range_lookup
from shoplens.operators.ranking import top_k
from shoplens.operators.running import latest_before, running_sums, sort_by_key
from shoplens.sources.catalog import create_and_insert
from shoplens.sources.files import write_text
from shoplens.sources.tables import load

# Common Log Format: host user password [dd/Mon/yyyy:HH:mm:ss +zzzz] "method endpoint protocol" code size
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(\S+) (\S+)\s*(\S*)" ([0-9]{3}) ([0-9]+|-)\z'
)
ACCESS_LOG_PARTS = ["host", "user", "password", "timestamp", "method", "endpoint", "protocol",
                    "code", "size"]

PAGE_VIEW_MIN_FIELDS = 24
PAGE_VIEW_URL_FIELD = 1
PAGE_VIEW_PROVINCE_FIELD = 23


def access_log_parse(lines: DataFrame, col: str = "line") -> DataFrame:
    """Valid Common Log Format lines as nine typed columns; other lines dropped.

    Once a line matches, its first three parts are plain space-separated
    fields, taken with a cheap split; only the bracketed time and the quoted
    request need the pattern, applied once as a rewrite into newline-joined
    parts.  A job that needs only the host never evaluates the rewrite.
    """
    head = F.split(F.col(col), " ", 4)
    template = "\n".join(f"${i}" for i in range(4, len(ACCESS_LOG_PARTS) + 1))
    tail = F.split(F.regexp_replace(F.col(col), ACCESS_LOG_PATTERN, template), "\n", -1)
    matched = lines.where(F.col(col).rlike(ACCESS_LOG_PATTERN)).select(
        F.get(head, 0).alias("host"), F.get(head, 1).alias("user"),
        F.get(head, 2).alias("password"), tail.alias("_t"))
    size = F.get("_t", 5)
    return matched.select(
        "host", "user", "password",
        *[F.get("_t", i).alias(name) for i, name in enumerate(ACCESS_LOG_PARTS[3:7])],
        F.get("_t", 4).try_cast("int").alias("code"),
        F.when(size == "-", F.lit(0)).otherwise(size.try_cast("int")).alias("size"))


def access_log_top_errors(log: DataFrame, code: int = 404, n: int = 10) -> DataFrame:
    counts = (log.where(F.col("code") == code).groupBy("endpoint")
                 .agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, [F.col("count").desc(), F.col("endpoint")], n).select(
        F.col("rank").cast("int"), "endpoint", "count")


def web_visits(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each client's requests as visits, which end where more than ``gap`` passes in silence.

    Requests whose time does not exist are left out.  Of several pages at a
    visit's first or last moment the smallest is reported.
    """
    timed = log.select("host", "endpoint", "code", "size", F.try_to_timestamp(
        "timestamp", F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("at")).where(F.col("at").isNotNull())
    requests = sort_by_key(timed, ["host"], ["at"])
    previous = latest_before(requests, ["host"], ["at"], F.col("at"), "previous")
    late = F.col("previous").isNull() | (F.col("at") > F.col("previous") + F.expr(f"INTERVAL {gap}"))
    begun = running_sums(previous, ["host"], ["at"], {"visit": late.cast("bigint")})
    first, last = F.struct("at", "endpoint"), F.struct(-F.unix_micros("at"), "endpoint")
    visits = begun.groupBy("host", "visit").agg(
        F.min("at").alias("visit_start"), F.max("at").alias("visit_end"),
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("code") >= 400).alias("errors"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        F.min(first)["endpoint"].alias("entry_page"), F.min(last)["endpoint"].alias("exit_page"))
    return visits.drop("visit")


def access_log_province(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests per province of the client's IPv4 range; null province when none matches."""
    hosts = (log.select(ipv4_number(F.col("host")).alias("ip"))
                .where(F.col("ip").isNotNull()))
    found = range_lookup(hosts, "ip", ranges.select("start_num", "end_num", "province"),
                         "start_num", "end_num")
    return found.groupBy("province").agg(F.count(F.lit(1)).alias("requests"))


def _page_view_verdict(fields: Column) -> tuple[Column, Column]:
    """The first rule that a line's fields fail (null if none), and the province id."""
    url = F.get(fields, PAGE_VIEW_URL_FIELD)
    province = F.get(fields, PAGE_VIEW_PROVINCE_FIELD)
    province_id = strict_int(province, "int")
    reason = (F.when(F.size(fields) < PAGE_VIEW_MIN_FIELDS, F.lit("too_few_fields"))
               .when(is_blank(url), F.lit("blank_url"))
               .when(is_blank(province), F.lit("blank_province"))
               .when(province_id.isNull(), F.lit("bad_province")))
    return reason, province_id


def page_view_checks(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each page-view line with its province id (valid lines) or its first failed rule."""
    reason, province_id = _page_view_verdict(split_keep_inner(col, "\t"))
    return lines.select(reason.alias("reason"),
                        F.when(reason.isNull(), province_id).alias("province_id"))


def page_view_columns(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each page-view line as typed columns, or whole with the reason why it is not valid.

    A time or user id that cannot be read is null and does not spoil the line.
    """
    fields = lines.select(F.col(col).alias("bad_line"), split_keep_inner(col, "\t").alias("fields"))
    reason, province_id = _page_view_verdict(F.col("fields"))
    user = F.get("fields", F.lit(2))
    typed = {
        "view_time": parse_action_time(F.get("fields", F.lit(0))),
        "url": F.get("fields", F.lit(PAGE_VIEW_URL_FIELD)),
        "user_id": F.when(user.rlike(r"^[0-9]{1,18}\z"), user.try_cast("bigint")),
        "user_agent": F.get("fields", F.lit(3)),
        "province_id": province_id,
    }
    checked = fields.withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    return checked.select(*[F.when(good, value).alias(name) for name, value in typed.items()],
                          "reject_reason", F.when(~good, F.col("bad_line")).alias("bad_line"))


def page_view_load(spark: SparkSession, lines: DataFrame, folder: str, run: str) -> DataFrame:
    """Add page-view lines to the catalog tables ``page_views`` and ``page_view_bad_lines``.

    ``run`` names the delivery that the lines belong to.  Loading it again
    replaces its rows.  Returns the rows of this run as stored, both good and bad.
    """
    rows = page_view_columns(lines)
    good = F.col("reject_reason").isNull()
    parts = {"page_views": rows.where(good).drop("reject_reason", "bad_line"),
             "page_view_bad_lines": rows.where(~good).select("reject_reason", "bad_line")}
    for name, part in parts.items():
        create_and_insert(spark, name, part, f"{folder}/{name}", run)
    views, bad = (spark.table(name).where(F.col("run") == run).drop("run") for name in parts)
    return views.unionByName(bad, allowMissingColumns=True)


def page_views_by_province(lines: DataFrame) -> DataFrame:
    valid = page_view_checks(lines).where(F.col("reason").isNull())
    return valid.groupBy("province_id").agg(F.count(F.lit(1)).alias("views"))


def page_view_rejects(lines: DataFrame) -> DataFrame:
    bad = page_view_checks(lines).where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def run_access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return access_log_parse(load(spark, root, "access_log_lines"))


def run_access_log_top_errors(spark: SparkSession, root: str) -> DataFrame:
    return access_log_top_errors(run_access_log_parse(spark, root))


def run_web_visits(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    use_utc(spark)
    return web_visits(run_access_log_parse(spark, root), gap)


def run_access_log_province(spark: SparkSession, root: str) -> DataFrame:
    return access_log_province(run_access_log_parse(spark, root), load(spark, root, "ip_ranges"))


def run_page_views_by_province(spark: SparkSession, root: str, out: str | None = None,
                               replace: bool = False) -> DataFrame:
    """Count valid views per province, write them as tab-separated lines and return
    what was written.  Without ``out`` the lines go to a new folder under the work
    folder; an existing ``out`` is replaced only when ``replace`` is set."""
    path = out or run_dir(spark, "page_views_by_province")
    write_text(page_views_by_province(load(spark, root, "page_view_lines")), path, "\t",
               replace=replace or out is None)
    text = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(text[0].cast("int").alias("province_id"),
                                        text[1].cast("bigint").alias("views"))


def run_page_view_load(spark: SparkSession, root: str, run: str = "all") -> DataFrame:
    use_utc(spark)
    return page_view_load(spark, load(spark, root, "page_view_lines"), table_path(spark, "weblogs"), run)


def run_page_view_rejects(spark: SparkSession, root: str) -> DataFrame:
    return page_view_rejects(load(spark, root, "page_view_lines"))


# ---------------------------------------------------------------- oracles (DuckDB SQL)

ACCESS_LOG_PARSE_SQL = r"""
WITH m AS (SELECT regexp_extract(line,
  '^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(\S+) (\S+)\s*(\S*)" ([0-9]{3}) ([0-9]+|-)$',
  ['host', 'user', 'password', 'timestamp', 'method', 'endpoint', 'protocol', 'code', 'size']) AS p
  FROM access_log_lines
  WHERE regexp_full_match(line,
  '(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(\S+) (\S+)\s*(\S*)" ([0-9]{3}) ([0-9]+|-)'))
SELECT p.host, p.user, p.password, p.timestamp, p.method, p.endpoint, p.protocol,
       CAST(p.code AS INTEGER) AS code,
       CASE WHEN p.size = '-' THEN 0 ELSE TRY_CAST(p.size AS INTEGER) END AS size
FROM m
"""

ACCESS_LOG_TOP_ERRORS_SQL = f"""
WITH c AS (SELECT endpoint, count(*) AS count FROM ({ACCESS_LOG_PARSE_SQL}) WHERE code = 404
           GROUP BY endpoint)
SELECT CAST(row_number() OVER (ORDER BY count DESC, endpoint) AS INTEGER) AS rank, endpoint, count
FROM c ORDER BY rank LIMIT 10
"""

ACCESS_LOG_PROVINCE_SQL = f"""
WITH h AS (SELECT string_split(host, '.') AS p FROM ({ACCESS_LOG_PARSE_SQL})
           WHERE regexp_full_match(host, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')),
n AS (SELECT CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536
             + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS ip FROM h
      WHERE CAST(p[1] AS INT) <= 255 AND CAST(p[2] AS INT) <= 255 AND CAST(p[3] AS INT) <= 255
        AND CAST(p[4] AS INT) <= 255)
SELECT r.province, count(*) AS requests
FROM n LEFT JOIN ip_ranges r ON n.ip BETWEEN r.start_num AND r.end_num
GROUP BY r.province
"""

WEB_VISITS_SQL = f"""
WITH t AS (SELECT host, endpoint, code, size,
                  timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')) AS ts
           FROM ({ACCESS_LOG_PARSE_SQL})),
p AS (SELECT *, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS previous FROM t WHERE ts IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN previous IS NULL OR ts > previous + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY host ORDER BY ts) AS visit FROM p)
SELECT host, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       count(*) FILTER (WHERE code >= 400) AS errors, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       min((ts, endpoint))[2] AS entry_page, min((-epoch_us(ts), endpoint))[2] AS exit_page
FROM v GROUP BY host, visit
"""

PAGE_VIEW_CHECKS_SQL = r"""
WITH s AS (SELECT rtrim(line, chr(9)) AS t FROM page_view_lines),
f AS (SELECT CASE WHEN t = '' THEN [] ELSE string_split(t, chr(9)) END AS f FROM s),
c AS (SELECT len(f) AS n, f[2] AS url, f[24] AS prov FROM f),
r AS (SELECT CASE WHEN n < 24 THEN 'too_few_fields'
                  WHEN regexp_full_match(url, '[\x00-\x20]*') THEN 'blank_url'
                  WHEN regexp_full_match(prov, '[\x00-\x20]*') THEN 'blank_province'
                  WHEN NOT regexp_full_match(prov, '[+-]?[0-9]+') OR TRY_CAST(prov AS INTEGER) IS NULL
                    THEN 'bad_province' END AS reason,
             prov FROM c)
"""

PAGE_VIEWS_BY_PROVINCE_SQL = PAGE_VIEW_CHECKS_SQL + """
SELECT CAST(prov AS INTEGER) AS province_id, count(*) AS views FROM r WHERE reason IS NULL
GROUP BY 1
"""

PAGE_VIEW_REJECTS_SQL = PAGE_VIEW_CHECKS_SQL + """
SELECT reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

PAGE_VIEW_LOAD_SQL = PAGE_VIEW_CHECKS_SQL.replace("prov FROM c)", "prov, line, f FROM c)").replace(
    "SELECT rtrim(line, chr(9)) AS t", "SELECT line, rtrim(line, chr(9)) AS t").replace(
    "END AS f FROM s)", "END AS f, line FROM s)").replace(
    "f[24] AS prov FROM f)", "f[24] AS prov, line, f FROM f)") + r"""
SELECT CASE WHEN reason IS NULL THEN try_strptime(f[1], '%Y-%m-%d %-H:%M:%S') END AS view_time,
       CASE WHEN reason IS NULL THEN f[2] END AS url,
       CASE WHEN reason IS NULL AND regexp_full_match(f[3], '[0-9]{1,18}') THEN CAST(f[3] AS BIGINT) END
         AS user_id,
       CASE WHEN reason IS NULL THEN f[4] END AS user_agent,
       CASE WHEN reason IS NULL THEN CAST(prov AS INTEGER) END AS province_id,
       reason AS reject_reason, CASE WHEN reason IS NOT NULL THEN line END AS bad_line
FROM r
"""
