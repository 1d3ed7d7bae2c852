"""Exact search for the vectors with the largest inner products with a query.

A vector-approximation file keeps one byte per component beside the exact
vectors.  Scanning only the bytes bounds every inner product from both sides,
which leaves few vectors for a query.  Those are read exactly, best bound first,
until no other can reach the k best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize, run_dir
from shoplens.llm.rows import read_table
from shoplens.operators.ranking import top_n_per_group

CELLS = 127  # on each side of zero
ROWS = 16_384  # approximations that one task scans
QUERIES = 8_192  # queries that they are scanned for
AT_ONCE = 512  # queries whose bounds are held together
ROUNDING = 1e-11  # of double-precision products, relative to the lengths of both vectors


def _approximate(frames):
    """Round each vector to whole cells, as wide as its largest component needs."""
    for frame in frames:
        for size, same in frame.groupby(frame["vector"].map(len), sort=False):
            exact = np.stack(same["vector"].to_list()).astype(float).reshape(len(same), size)
            width = np.maximum(1, np.ceil(np.abs(exact).max(1, initial=0) / CELLS))
            cells = np.rint(exact / width[:, None])
            error = np.linalg.norm(exact - cells * width[:, None], axis=1)
            yield pd.DataFrame({
                "id": same["id"], "size": size, "cells": [row.tobytes() for row in cells.astype(np.int8)],
                "width": width, "error": error + ROUNDING * np.linalg.norm(exact, axis=1),
                "vector": same["vector"]})


def _bound(k: int):
    """Scan cells for a block of queries; return what may be among the ``k`` best."""
    def scan(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            ids, size = rows["id"].to_numpy(), int(rows["size"].iat[0])
            cells = np.frombuffer(b"".join(rows["cells"]), np.int8).reshape(len(ids), size)
            near = (cells * rows["width"].to_numpy()[:, None]).T
            wanted = np.stack(queries["vector"].to_list()).astype(float).reshape(len(queries), size)
            names, error = queries["query"].to_numpy(), rows["error"].to_numpy()
            last = max(len(ids) - k, 0)
            for at in range(0, len(names), AT_ONCE):
                part = wanted[at:at + AT_ONCE]
                middle, slack = part @ near, np.linalg.norm(part, axis=1)[:, None] * error
                # Inner products of whole numbers are whole.
                for name, low, high in zip(names[at:], np.ceil(middle - slack), np.floor(middle + slack)):
                    least = np.partition(low, last)[last]
                    ties = np.flatnonzero(low == least)[:k - np.count_nonzero(low > least)]
                    keep = high > least
                    keep[:ties[-1] + 1] |= high[:ties[-1] + 1] == least
                    found.append(pd.DataFrame({"query": name, "id": ids[keep], "high": high[keep]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "high": []})

    return scan


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` largest inner products.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; ``queries``
    lists the ``id`` of those to search for.  Ties go to the smaller id, and a
    query does not find itself.  Only vectors of equal length are compared, and
    fewer than ``k`` of them give fewer rows.  Null ids and vectors and vectors
    that hold nulls take no part.  A repeated id counts once, with one of its
    vectors.  Scores must stay below 2**53.

    Equal vectors are one class and searched once: among the ``k + 1`` best
    vectors of a query, only the ``k + 1`` smallest ids of a class can occur.
    """
    rows = (vectors.select("id", "vector")
                   .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
                   .withColumn("content", F.struct(F.size("vector").alias("size"), *[
                       F.xxhash64(F.lit(seed), "vector").alias(f"hash{seed}") for seed in (1, 2)])))
    named = rows.groupBy("id").agg(F.min("content").alias("content"))
    members = materialize(top_n_per_group(named, ["content"], [F.col("id")], k + 1))
    first = members.where("rank = 1").select("id", "content")
    folder = run_dir(vectors.sparkSession, "vector-approximations")
    (rows.join(first, ["id", "content"]).dropDuplicates(["id"]).select("id", "vector")
         .mapInPandas(_approximate, "id long, size int, cells binary, width double, error double, "
                                    "vector array<long>").write.parquet(folder))
    stored = vectors.sparkSession.read.parquet(folder)

    asked = (queries.select("id").distinct().join(named, "id").withColumnRenamed("id", "query_id")
                    .join(first.withColumnRenamed("id", "query"), "content").select("query_id", "query"))
    asked = materialize(asked)
    sought_ids = asked.select("query").distinct()
    wanted = sought_ids.join(stored.select(F.col("id").alias("query"), "vector"), "query")
    parts, blocks = 1 + stored.count() // ROWS, 1 + sought_ids.count() // QUERIES
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
             for n in (parts, blocks)}
    scanned = stored.select(
        "id", "size", "cells", "width", "error", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
        every[blocks].alias("block"))
    sought = wanted.select(
        "query", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"),
        every[parts].alias("part"))
    key = ["size", "block", "part"]
    possible = materialize(scanned.groupBy(key).cogroup(sought.groupBy(key)).applyInPandas(
        _bound(k + 1), "query long, id long, high double"))

    def read(pairs: DataFrame) -> DataFrame:
        """The exact inner products of some pairs."""
        products = F.zip_with("vector", "sought", lambda x, y: x * y)
        return (pairs.join(stored.select("id", "vector"), "id")
                     .join(wanted.select("query", F.col("vector").alias("sought")), "query")
                     .select("query", "id", F.aggregate(products, F.lit(0).cast("long"),
                                                        lambda total, x: total + x).alias("score")))

    ranked = materialize(top_n_per_group(possible, ["query"], [F.col("high").desc(), F.col("id")], k + 1)
                         .select("query", "id", "rank"))
    begun = materialize(read(ranked))
    # A vector not yet read matters only if its bound beats the worst of k + 1 exact scores.
    worst = (begun.groupBy("query").agg(F.min(F.struct("score", -F.col("id"))).alias("worst"))
                  .select("query", F.col("worst.score").alias("least"), -F.col("worst.col2")))
    worst = worst.toDF("query", "least", "last")
    beats = (F.col("high") > F.col("least")) | ((F.col("high") == F.col("least"))
                                                & (F.col("id") < F.col("last")))
    rest = (possible.join(ranked, ["query", "id"], "left_anti").join(worst, "query").where(beats)
                    .select("query", "id"))
    scores = begun.unionByName(read(rest))

    best = top_n_per_group(scores, ["query"], [F.col("score").desc(), F.col("id")], k + 1)
    classes = members.join(first.withColumnRenamed("id", "class"), "content").select("class", "id")
    best = (best.select("query", "score", F.col("id").alias("class")).join(classes, "class")
                .groupBy("query").agg(F.array_sort(F.collect_list(
                    F.struct((-F.col("score")).alias("order"), "id"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (asked.join(best, "query").select("query_id", F.posexplode(others).alias("rank", "found"))
                 .select("query_id", (F.col("rank") + 1).alias("rank"), "found.id",
                         (-F.col("found.order")).alias("score")))


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """``id, vector`` with each component as a whole number of ``1 / steps``, rounded down.

    Vectors that hold non-finite numbers are left out; nulls stay null.
    """
    finite = F.forall("embedding", lambda x: x.isNull() | (~F.isnan(x) & (F.abs(x) < float("inf"))))
    return embeddings.where(finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector"))


def run_top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one, by inner product."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return top_products(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")


TOP_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS DOUBLE)) AS v
           FROM embeddings WHERE embedding IS NOT NULL
             AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
      FROM v q JOIN v c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v) WHERE q.vec_id % 50 = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM r WHERE rank <= 5
"""
