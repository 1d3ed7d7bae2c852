"""Near-copies among embeddings, by hashing to the E8 lattice.

Random projections bring each vector into eight dimensions, where it decodes to
the nearest point of the E8 lattice.  A vector joins that point's cell and the
cells of the neighbouring points it is closest to, in several independent
tables.  Vectors that share any cell are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.llm.components import components
from shoplens.llm.rows import read_table

TABLES = 8
NEIGHBOURS = 2  # lattice cells joined in each table besides the vector's own
WIDTH = 1.5  # of a cell; at cosine 0.9 one pair in 400 then shares no cell
BLOCK = 1024  # vectors of a cell in one block
PAIRS = 20_000  # links checked at once for cells shared earlier


@cache
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1, or all of 1/2 with an even sign count."""
    pairs = [[a if i == m else b if i == n else 0 for i in range(8)]
             for m, n in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves, float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    near = np.rint(x)
    error = x - near
    worst, rows = np.abs(error).argmax(1), np.arange(len(x))
    fix = np.where(error[rows, worst] >= 0, 1.0, -1.0) * (near.sum(1) % 2 != 0)
    near[rows, worst] += fix
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point closest to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def lattice_cells(units: np.ndarray) -> np.ndarray:
    """Cell keys of unit vectors, ``TABLES * (1 + NEIGHBOURS)`` for each."""
    size = units.shape[1]
    draw = np.random.default_rng([size, 8])
    mix = np.random.default_rng(5).integers(1, 2**62, 8) * 2 + 1
    out = []
    for table in range(TABLES):
        low = units @ draw.normal(size=(size, 8)) / WIDTH
        home = nearest_point(low)
        order = np.argsort(-((low - home) @ _neighbours().T), axis=1)[:, :NEIGHBOURS]
        points = np.concatenate([home[:, None], home[:, None] + _neighbours()[order]], 1)
        key = np.full(points.shape[:2], table * 1_000_003 + size)
        for axis in range(8):
            key = (key ^ (points[:, :, axis] * 2).astype(np.int64)) * mix[axis]
            key ^= key >> 29
        out.append(key)
    return np.concatenate(out, 1)


def _compare_cell(ids: np.ndarray, copies: np.ndarray, cell: np.ndarray, mine: np.ndarray,
                  units: np.ndarray, cells: np.ndarray, low: int, high: int,
                  cosine: float) -> np.ndarray:
    """``id, links, root`` of the vectors linked between two blocks of one cell."""
    left, right = np.flatnonzero(mine == low), np.flatnonzero(mine == high)
    close = units[left] @ units[right].T >= cosine
    if low == high:
        close = np.triu(close, 1)
    a, b = (side[at] for side, at in zip((left, right), np.nonzero(close)))
    if not len(a):
        return np.empty((0, 3), np.int64)
    # A link counts in the first cell that both its ends share, and in no other.
    counted = []
    for at in range(0, len(a), PAIRS):
        x, y = cells[a[at:at + PAIRS]], cells[b[at:at + PAIRS]]
        shared = (x[:, :, None] == y[:, None]).any(2)
        counted.append(np.where(shared, x, np.iinfo(np.int64).max).min(1) == cell[0])
    counted = np.concatenate(counted)
    links = (np.bincount(a, counted * copies[b], len(ids))
             + np.bincount(b, counted * copies[a], len(ids))).astype(np.int64)
    root = np.arange(len(ids))
    while True:  # the smallest row reachable inside this block
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        if (least == root).all():
            break
        root = least[least]
    linked = np.union1d(a, b)
    return np.stack([ids[linked], links[linked], ids[root[linked]]], 1)


def group_near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` for every row.

    Two vectors are linked if their cosine, in double precision, reaches
    ``cosine``.  ``n_links`` counts the linked vectors, the component is the
    smallest id reachable over links, and that vector is kept.  Vectors that
    are null, empty, zero, or hold nulls or non-finite numbers have no links;
    neither have vectors of different lengths.  Ids must be unique.

    Equal vectors are one class and compared once.  A cell with many classes is
    compared block by block, and a block returns counts and a spanning forest
    of its links, never the pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("sound", F.coalesce(
        sound & F.exists("vector", lambda x: x != 0), F.lit(False)))
    contents = [F.xxhash64(F.lit(seed), "vector").alias(f"hash{seed}") for seed in (1, 2)]
    known = rows.where("sound").select("id", "vector", *contents)
    classes = known.groupBy("hash1", "hash2").agg(
        F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"),
        F.any_value("vector").alias("vector"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["vector"].map(len), sort=False):
                units = unit_rows(np.stack(same["vector"].to_list()))
                yield pd.DataFrame({"id": same["class"], "copies": same["copies"],
                                    "unit": list(units), "cells": list(lattice_cells(units))})

    placed = materialize(classes.select("class", "copies", "vector").mapInPandas(
        place, "id long, copies long, unit array<double>, cells array<long>"))
    members = placed.withColumn("cell", F.explode(F.array_distinct("cells")))
    full = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "cell", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # Small cells travel together, or starting each would cost more than comparing it.
    slots = 1 + (full.agg(F.sum("n")).first()[0] or 0) // (4 * BLOCK)
    slot = F.when(F.col("blocks") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(slots)))
    blocked = (members.join(full, "cell")
                      .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                      .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                      .withColumn("low", F.least("mine", "other"))
                      .withColumn("high", F.greatest("mine", "other"))
                      .withColumn("slot", slot).drop("other", "blocks", "n"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["cell", "id"])
        low, high = group["low"].iat[0], group["high"].iat[0]
        columns = [group[name].to_numpy() for name in ("id", "copies", "cell", "mine")]
        columns += [np.stack(group[name].to_list()) for name in ("unit", "cells")]
        edges = np.flatnonzero(np.diff(columns[2])) + 1
        found = [_compare_cell(*(c[a:b] for c in columns), low, high, cosine)
                 for a, b in zip([0, *edges], [*edges, len(group)])]
        return pd.DataFrame(np.concatenate(found), columns=["id", "links", "root"])

    found = materialize(blocked.groupBy("slot", "low", "high").applyInPandas(
        compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.drop("vector").join(links.withColumnRenamed("id", "class"), "class", "left")
                    .join(joined.withColumnRenamed("id", "class"), "class", "left")
                    .select("hash1", "hash2", F.coalesce("component", "class").alias("component"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    whole = rows.select("id", "sound", *contents)
    whole = whole.join(named, (whole["hash1"] == named["hash1"]) & (whole["hash2"] == named["hash2"])
                       & whole["sound"], "left")
    component = F.coalesce("component", "id")
    return whole.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def run_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings whose cosine is at least 0.9."""
    return group_near_vectors(read_table(spark, root, "embeddings"))
