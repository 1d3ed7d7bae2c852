"""Benchmark passages inside documents, by SimHash of item-sized windows.

A window as long as a benchmark item slides over a document, and a 64-bit
SimHash sums up its word shingles.  Fingerprints are looked up block
by block: two that differ in at most ``RADIUS`` bits differ in at most
``RADIUS // BLOCKS`` bits of some block, so no fingerprint within the radius is
missed.  Items found this way are compared by exact weighted similarity.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.llm.near_documents import shingle_hashes, shingles
from shoplens.llm.rows import add_columns, map_rows, read_table

WORDS = 5
SIMILARITY = 0.8
RADIUS = 20  # bits; windows at the threshold differ from their item in 10 on average
BLOCKS = 8
ITEMS_PER_PASS = 10_000  # benchmark items that travel to the tasks at once
STRETCH = 4096  # window starts fingerprinted at once
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAKS = "array<struct<item_id: long, similarity: double, start: int, end: int>>"


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start, as rows of eight bytes."""
    signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1) * 2.0 - 1
    sums = np.concatenate([np.zeros((1, 64)), np.cumsum(signs, axis=0)])
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1)


class Benchmark:
    """Items, their weighted shingles and the block index of their fingerprints.

    A shingle that ``n`` items hold weighs ``1 / n``, as it says less about any
    of them.  ``holders`` names those that several items hold, also items that
    are not among these.
    """

    def __init__(self, items: list[tuple[int, str]], holders: dict[int, int]):
        found = [(item, shingle_hashes(text, WORDS)) for item, text in items if _searched(text)]
        self.known = np.unique(np.concatenate([hashes for _, hashes in found] or [np.empty(0, np.uint64)]))
        self.weights = 1.0 / np.array([holders.get(h, 1) for h in self.known.view(np.int64).tolist()])
        self.sizes = {}
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
        near = (bits[:, None] != bits[None]).sum(2) <= RADIUS // BLOCKS
        for size in sorted({len(hashes) for _, hashes in found}):
            same = [(item, hashes) for item, hashes in found if len(hashes) == size]
            prints = np.concatenate([fingerprints(h, np.array([0]), size) for _, h in same])
            sets = [np.unique(h) for _, h in same]
            mass = np.array([self.weigh(s).sum() for s in sets])
            index = np.stack([near[prints[:, block]].T for block in range(BLOCKS)])
            self.sizes[size] = [item for item, _ in same], sets, mass, prints, index

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each shingle, 0 for those that no item has."""
        if not len(self.known):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weights[at], 0.0)

    def find(self, text: str) -> list[tuple[int, float, int, int]]:
        """Item, similarity, and the characters of the best window, for each item in the text."""
        hashes = shingle_hashes(text, WORDS)
        weights = self.weigh(hashes)
        if not weights.any():
            return []
        shared = np.concatenate([[0.0], np.cumsum(weights)])
        best: dict[int, tuple[float, int, int]] = {}
        for size, (items, sets, mass, prints, index) in self.sizes.items():
            width = min(size, len(hashes))
            # Only what a window shares with the benchmark can match an item, so windows
            # that share less than the least an item needs are not fingerprinted.
            enough = shared[width:] - shared[:-width] >= SIMILARITY * mass.min() - 1e-9
            for low in range(0, len(enough), STRETCH):
                starts = low + np.flatnonzero(enough[low:low + STRETCH])
                if not len(starts):
                    continue
                part = slice(starts[0], starts[-1] + width)
                own = fingerprints(hashes[part], starts - starts[0], width)
                close = reduce(np.logical_or, (index[b][own[:, b]] for b in range(BLOCKS)))
                windows, found = np.nonzero(close)
                apart = np.bitwise_count(own[windows] ^ prints[found]).sum(1)
                for i, k in zip(windows[apart <= RADIUS], found[apart <= RADIUS]):
                    at = int(starts[i])
                    window = np.unique(hashes[at:at + width])
                    common = np.intersect1d(window, sets[k], True)
                    score = self.weigh(common).sum() / (mass[k] + len(window) - len(common))
                    if score >= SIMILARITY - 1e-9 and score > best.get(items[k], (0,))[0]:
                        best[items[k]] = float(score), at, width
        if not best:
            return []
        words = [match.span() for match in WORD.finditer(text)]
        return sorted((item, score, words[at][0], words[min(at + width + WORDS - 1, len(words)) - 1][1])
                      for item, (score, at, width) in best.items())


def _searched(text: str | None) -> bool:
    return len((text or "").encode().split()) >= WORDS


def _parts(benchmark: DataFrame, items_per_pass: int) -> Iterator[tuple[Benchmark, bool]]:
    """The items in parts of bounded size, and whether a part is the last.

    Holders are counted over all items, and each part takes the counts of its
    own shingles, so a result does not depend on how items are parted.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    parts = max(1, -(-items.count() // items_per_pass))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))

    def start():
        return lambda part, text: ((part, h) for h in (
            shingles(text, WORDS).view(np.int64).tolist() if _searched(text) else ()))

    held = map_rows(items.select("part", "text"), "part long, shingle long", start).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.collect_set("part").alias("parts")).where("holders > 1")
    held = materialize(held.select("shingle", "holders", F.explode("parts").alias("part")))
    for k in range(parts):
        texts = items.where(F.col("part") == k).select("item_id", "text").collect()
        holders = held.where(F.col("part") == k).select("shingle", "holders").collect()
        yield Benchmark(sorted(map(tuple, texts)), dict(map(tuple, holders))), k + 1 == parts


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
               keep_text: bool = True, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Add ``leaks``: benchmark items whose text a document holds, whole or nearly.

    Each has the item's id, the weighted similarity of five-word shingles (0.8
    or more) and the first and last character of the best window.  Null texts
    hold nothing.  Items without id or with under five words are not looked for,
    as any text might hold them.  A large benchmark is searched in passes, so that
    ``items_per_pass`` items travel to the tasks at a time.  An old column
    ``leaks`` is replaced.
    """
    found = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    earlier = f"_{uuid.uuid4().hex}"  # no column of the documents has this name
    for known, last in _parts(benchmark, items_per_pass):
        before = found.withColumnRenamed("leaks", earlier)
        found = add_columns(before, text_col, {"leaks": LEAKS}, lambda known=known: (
            lambda text: (known.find(text),)), keep_text or not last)
        found = found.withColumn("leaks", F.concat(earlier, "leaks")).drop(earlier)
    return found


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"), keep_text=False)
    return found.select("doc_id", F.inline("leaks"))
