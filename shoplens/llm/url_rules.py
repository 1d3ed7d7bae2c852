"""Allow and block rules for url prefixes, matched by one sweep over sorted keys.

Written with its host labels reversed, a url prefix covers one interval of the
sorted keys, and the intervals of nested rules lie inside each other.  Urls and
rules are therefore sorted together; while a task walks through them it keeps
the rules whose intervals are open on a stack, and the top one is the longest
rule that fits.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import map_rows, read_table

KEYS_PER_RANGE = 10  # sampled keys for each range of the sort
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, then ``/``, then the path; no host holds a ``/``, so keys are unambiguous."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def match_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and
    all subdomains where the url's path starts with the rule's.  The longest
    rule (host plus path) wins, then the longer host; of equal rules, the
    verdict last in the alphabet.  Urls that no rule fits get a null ``rule``
    and the ``default`` verdict, as do null urls and those without ``://``.
    Rules with a null field are ignored.  Old columns of the four names go.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.select(*[pages[c] for c in pages.columns if c not in added or c == url_col],
                         url_host(pages[url_col]).alias("_host"),
                         url_path(pages[url_col]).alias("_path"))
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    depth = rules.select(F.max(F.size(F.split("host", "\\.")))).first()[0] or 0

    # A host is looked up under each of its endings that a rule could name.
    places = pages.select(F.col("_host").alias("host"), F.col("_path").alias("path")).distinct()
    labels = F.split("host", "\\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                          lambda n: F.slice(labels, -n, n))
    points = places.select("host", "path", F.explode(endings).alias("ending")).select(
        _key(F.col("ending"), F.col("path")).alias("key"), F.lit(1).alias("kind"),
        "host", "path", F.lit("").alias("verdict"))
    intervals = rules.select(_key(labels, F.col("path")).alias("key"), F.lit(0).alias("kind"),
                             "host", "path", "verdict")
    fitting = _sweep(points, intervals)
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct("size", "host_size", "rule", "verdict")).alias("best"))
    judged = pages.join(best, (pages["_host"] == best["host"]) & (pages["_path"] == best["path"]),
                        "left")
    return judged.select(*[pages[c] for c in pages.columns if c not in ("_host", "_path")],
                         pages["_host"].alias("host"), pages["_path"].alias("path"),
                         F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _sweep(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """The innermost interval around each point, for points inside any."""
    spark = points.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = (points.select(F.left("key", F.lit(200)).alias("key"), "host", "path")
                    .orderBy(F.xxhash64("key", "host", "path"), "key")
                    .limit(KEYS_PER_RANGE * ranges).select("key").collect())
    keys = sorted(row.key for row in sample)
    bounds = keys[KEYS_PER_RANGE::KEYS_PER_RANGE]

    def placing():
        def place(key, kind, host, path, verdict):
            first = bisect_left(bounds, key)
            if kind:  # a key that fills several ranges is dealt out over them by host
                width = bisect_right(bounds, key) - first + 1
                parts = [first + zlib.crc32(host.encode()) % width]
            else:  # a rule goes wherever its interval reaches
                last = bisect_right(bounds, key, key=lambda bound: bound[:len(key)])
                parts = range(first, last + 1)
            return [(part, key, kind, host, path, verdict) for part in parts]

        return place

    placed = map_rows(points.unionByName(intervals), "part int, key string, kind int, "
                      "host string, path string, verdict string", placing)
    placed = placed.repartition("part").sortWithinPartitions("part", "key", "kind", "verdict")

    def sweeping():
        current, active = None, []

        def sweep(part, key, kind, host, path, verdict):
            nonlocal current
            if part != current:
                current = part
                active.clear()
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if not kind:
                active.append((key, len(host) + len(path), len(host), host + path, verdict))
            elif active:
                yield (host, path, *active[-1][1:])

        return sweep

    return map_rows(placed, "host string, path string, size int, host_size int, rule string, "
                    "verdict string", sweeping, rows_per_batch=4096)


def run_page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's url by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return match_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
