"""Jobs over the application and packed-record message logs.

``app_log`` messages are free text (``LEVEL service >>> message``), some of
them JSON objects; ``kv_log`` messages are packed ``name=value`` records.
Words are split on the single space only, with JVM rules: trailing empty
pieces are dropped, inner ones count as the empty word.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.packed import packed_entries, packed_field, update_packed_field
from shoplens.functions.text import split_keep_inner, strict_int
from shoplens.operators.layout import map_batches
from shoplens.operators.ranking import top_k
from shoplens.sources.tables import load
from shoplens.sources.topics import partition_range

APP_TOPIC = "app_log"
KV_TOPIC = "kv_log"


def topic_values(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per space-separated word of each line."""
    return lines.select(F.explode(split_keep_inner(col, " ")).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Case-sensitive word counts (combined map-side before the shuffle)."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_top(lines: DataFrame, n: int = 10, col: str = "value") -> DataFrame:
    """The ``n`` most frequent words with their counts (ties to the smaller word).

    Counts combine map-side; the ranking is a per-partition top-n merge, so no
    task sees more than ``n`` rows per partition.
    """
    counts = word_count(lines, col)
    return top_k(counts, [F.col("count").desc(), F.col("word")], n).select(
        F.col("rank").cast("int"), "word", "count")


def _typed(v: Column, path: str, json_kind: str, spark_type: str) -> Column:
    """Field at ``path`` when its JSON type is ``json_kind``, else null."""
    field = F.expr(f"variant_get(_v, '{path}')")
    return F.when(F.schema_of_variant(field) == F.lit(json_kind),
                  F.expr(f"try_variant_get(_v, '{path}', '{spark_type}')"))


def app_log_json_fields(messages: DataFrame) -> DataFrame:
    """Fields of JSON-object messages as typed columns; wrong types and absences are null.

    The value is parsed as the first element of an array that ends in a marker,
    which fails if anything follows the object.  Of a repeated key the last
    value counts, which needs a session setting.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = (topic_values(messages, APP_TOPIC)
              .where(F.col("value").rlike(r"^\s*\{"))
              .select("partition", "offset", F.try_parse_json(F.concat(
                  F.lit("["), "value", F.lit(',"end"]'))).alias("_both"))
              .where(F.expr("try_variant_get(_both, '$[1]', 'string') = 'end' "
                            "AND try_variant_get(_both, '$[2]', 'variant') IS NULL"))
              .withColumn("_v", F.expr("try_variant_get(_both, '$[0]', 'variant')"))
              .where(F.schema_of_variant("_v").startswith("OBJECT")))
    v = F.col("_v")
    return parsed.select(
        "partition", "offset",
        _typed(v, "$.level", "STRING", "string").alias("level"),
        _typed(v, "$.service", "STRING", "string").alias("service"),
        _typed(v, "$.msg", "STRING", "string").alias("msg"),
        _typed(v, "$.latency_ms", "BIGINT", "bigint").alias("latency_ms"),
        _typed(v, "$.trace.span", "STRING", "string").alias("trace_span"),
        _typed(v, "$.trace.retries", "BIGINT", "int").alias("trace_retries"))


JSON_KINDS = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal",
              bool: "boolean", type(None): "null"}


def json_places(text: str) -> set[tuple[tuple[str, ...], str]]:
    """The path and type of every value inside a JSON object; nothing for any other text.

    A path holds the names from the top down, and ``[]`` for an array's elements.
    """
    def refuse(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        # Only the kind of a number matters, and some are too long to convert.
        top = json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=refuse)
    except ValueError:
        return set()
    found, waiting = set(), [((), top)] if isinstance(top, dict) else []
    while waiting:
        path, value = waiting.pop()
        below = value.items() if isinstance(value, dict) else [("[]", item) for item in value]
        for name, item in below:
            # Half of a surrogate pair has no UTF-8 form.
            place = (*path, name.encode("utf-8", "replace").decode())
            found.add((place, JSON_KINDS[type(item)]))
            if isinstance(item, (dict, list)):
                waiting.append((place, item))
    return found


def app_log_json_inventory(messages: DataFrame) -> DataFrame:
    """Every path and type that JSON-object messages hold, with the number of messages.

    No field is declared beforehand.  Each batch of messages is counted where it
    is read, so only paths and counts are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(place for text in batch["value"] for place in json_places(text))
            yield pd.DataFrame([(list(path), kind, n) for (path, kind), n in counts.items()],
                               columns=["path", "type", "messages"])

    objects = topic_values(messages, APP_TOPIC).where(F.col("value").rlike(r"^\s*\{")).select("value")
    return (map_batches(objects, count, "path array<string>, type string, messages bigint")
            .groupBy("path", "type").agg(F.sum("messages").alias("messages")))


KV_TEXT_FIELDS = ["sessionid", "searchKeywords", "clickCategoryIds"]
KV_INT_FIELDS = {"visitLength": "bigint", "stepLength": "bigint", "age": "int"}


def kv_log_unpack(messages: DataFrame) -> DataFrame:
    """Packed records to columns; the first entry of a name wins."""
    entries = topic_values(messages, KV_TOPIC).select(
        "partition", "offset", packed_entries(F.col("value")).alias("_e"))
    e = F.col("_e")
    cols = [packed_field(e, name).alias(name) for name in KV_TEXT_FIELDS]
    cols += [strict_int(packed_field(e, name), t).alias(name) for name, t in KV_INT_FIELDS.items()]
    return entries.select("partition", "offset", *cols)


def kv_log_field_update(messages: DataFrame, field: str = "visitLength",
                        value: str = "0") -> DataFrame:
    return topic_values(messages, KV_TOPIC).select(
        "partition", "offset", update_packed_field(F.col("value"), field, value).alias("value"))


def run_app_log_json_inventory(spark: SparkSession, root: str) -> DataFrame:
    return app_log_json_inventory(load(spark, root, "topic_messages"))


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(topic_values(load(spark, root, "topic_messages"), APP_TOPIC))


def run_word_count_top(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return word_count_top(topic_values(load(spark, root, "topic_messages"), APP_TOPIC), n)


def run_app_log_json_fields(spark: SparkSession, root: str) -> DataFrame:
    return app_log_json_fields(load(spark, root, "topic_messages"))


def run_kv_log_unpack(spark: SparkSession, root: str) -> DataFrame:
    return kv_log_unpack(load(spark, root, "topic_messages"))


def run_kv_log_field_update(spark: SparkSession, root: str) -> DataFrame:
    return kv_log_field_update(load(spark, root, "topic_messages"))


def run_topic_partition_replay(spark: SparkSession, root: str, topic: str = "ad_log",
                               partition: int = 0, start_offset: int = 0) -> DataFrame:
    return partition_range(load(spark, root, "topic_messages"), topic, partition, start_offset)


# ---------------------------------------------------------------- oracles (DuckDB SQL)

WORDS_SQL = """
WITH v AS (SELECT rtrim(value, ' ') AS s FROM topic_messages WHERE topic = 'app_log'),
w AS (SELECT unnest(string_split(s, ' ')) AS word FROM v WHERE s <> '')
"""

WORD_COUNT_SQL = WORDS_SQL + "SELECT word, count(*) AS count FROM w GROUP BY word"

WORD_COUNT_TOP_SQL = WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM w GROUP BY word) ORDER BY rank LIMIT 10
"""

APP_LOG_JSON_FIELDS_SQL = """
WITH a AS (SELECT partition, "offset", value FROM topic_messages
           WHERE topic = 'app_log' AND json_valid(value)),
o AS (SELECT * FROM (SELECT *, json_type(value) AS t FROM a) WHERE t = 'OBJECT')
SELECT partition, "offset",
  CASE WHEN json_type(value, '$.level') = 'VARCHAR' THEN value ->> '$.level' END AS level,
  CASE WHEN json_type(value, '$.service') = 'VARCHAR' THEN value ->> '$.service' END AS service,
  CASE WHEN json_type(value, '$.msg') = 'VARCHAR' THEN value ->> '$.msg' END AS msg,
  CASE WHEN json_type(value, '$.latency_ms') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(value ->> '$.latency_ms' AS BIGINT) END AS latency_ms,
  CASE WHEN json_type(value, '$.trace.span') = 'VARCHAR' THEN value ->> '$.trace.span' END
    AS trace_span,
  CASE WHEN json_type(value, '$.trace.retries') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(value ->> '$.trace.retries' AS INTEGER) END AS trace_retries
FROM o
"""

KV_LOG_UNPACK_SQL = """
WITH m AS (SELECT partition, "offset", rtrim(value, '|') AS v FROM topic_messages
           WHERE topic = 'kv_log'),
e AS (SELECT partition, "offset",
             list_filter(
               list_transform(CASE WHEN v = '' THEN [] ELSE string_split(v, '|') END,
                              lambda x: CASE WHEN rtrim(x, '=') = '' THEN []
                                             ELSE string_split(rtrim(x, '='), '=') END),
               lambda p: len(p) = 2) AS pairs
      FROM m),
f AS (SELECT partition, "offset",
             list_filter(pairs, lambda p: p[1] = 'sessionid')[1][2] AS sessionid,
             list_filter(pairs, lambda p: p[1] = 'searchKeywords')[1][2] AS searchKeywords,
             list_filter(pairs, lambda p: p[1] = 'clickCategoryIds')[1][2] AS clickCategoryIds,
             list_filter(pairs, lambda p: p[1] = 'visitLength')[1][2] AS visitLength,
             list_filter(pairs, lambda p: p[1] = 'stepLength')[1][2] AS stepLength,
             list_filter(pairs, lambda p: p[1] = 'age')[1][2] AS age
      FROM e)
SELECT partition, "offset", sessionid, searchKeywords, clickCategoryIds,
  CASE WHEN regexp_matches(visitLength, '^[+-]?[0-9]+$') THEN TRY_CAST(visitLength AS BIGINT) END
    AS visitLength,
  CASE WHEN regexp_matches(stepLength, '^[+-]?[0-9]+$') THEN TRY_CAST(stepLength AS BIGINT) END
    AS stepLength,
  CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN TRY_CAST(age AS INTEGER) END AS age
FROM f
"""

KV_LOG_FIELD_UPDATE_SQL = """
SELECT partition, "offset",
  array_to_string(list_transform(string_split(value, '|'),
    lambda e: CASE WHEN contains(e, '=') AND split_part(e, '=', 1) = 'visitLength'
                   THEN 'visitLength=0' ELSE e END), '|') AS value
FROM topic_messages WHERE topic = 'kv_log'
"""

TOPIC_PARTITION_REPLAY_SQL = """
SELECT "offset", value FROM topic_messages
WHERE topic = 'ad_log' AND partition = 0 AND "offset" >= 0 ORDER BY "offset"
"""

ALLOWLIST_WORD_COUNT_SQL = WORDS_SQL + """
SELECT word, count(*) AS count FROM w WHERE word IN ('order', 'Order', 'payment', '数据')
GROUP BY word
"""
