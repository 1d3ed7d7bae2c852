"""Passages that repeat themselves: stretches of words with a short period.

Texts that generators or crawlers got stuck in say the same thing again and
again.  Such a run contains a block of words, aligned to a power of two, that
occurs again one period later.  So every aligned block asks where it occurs
next: its occurrences are a range of the suffix array, and a wavelet tree over
that array finds the smallest position from a given one on.  Occurrences that
overlap form arithmetic progressions, which are handled as one.  The distances
found are candidate periods, and each is extended word by word to its true ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import map_stream

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS = 24  # of a run
LEAST_REPEATS = 3  # periods in a run
FIRST_LEVEL = 3  # blocks have 8 words or more: a run of 24 words always holds one twice
WORDS_AT_ONCE = 200_000  # texts are searched together up to this size; a longer text alone


class SuffixRanks:
    """Ranks of all stretches of 1, 2, 4, ... words, and the order of all suffixes.

    ``levels[k][i]`` is the number of stretches of ``2**k`` words that sort
    before the one at ``i``; equal stretches have equal ranks.  Levels end where
    all stretches differ.
    """

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words, kind="stable")
        values = words[self.order]
        fresh = np.r_[True, values[1:] != values[:-1]]
        rank = np.empty(len(words), np.int64)
        rank[self.order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        self.levels = [rank]
        shared = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))  # places in the order
        while len(shared):
            step, rank = 1 << len(self.levels) - 1, self.levels[-1]
            at = self.order[shared]
            group, then = rank[at], np.where(at + step < len(rank), rank[(at + step) % len(rank)], -1)
            by = np.lexsort((then, group))
            at, group, then = at[by], group[by], then[by]
            self.order[shared] = at
            fresh = np.r_[True, (group[1:] != group[:-1]) | (then[1:] != then[:-1])]
            rank = rank.copy()
            rank[at] = shared[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
            self.levels.append(rank)
            shared = shared[~(fresh & np.r_[fresh[1:], True])]

    def match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (``a < b``)."""
        a, start = a.copy(), a
        b, last = b.copy(), len(self.order) - 1
        for level in reversed(range(len(self.levels))):
            rank = self.levels[level]
            step = ((b <= last) & (rank[a] == rank[np.minimum(b, last)])).astype(np.int64) << level
            a, b = a + step, b + step
        return a - start

    def match_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (``a < b``)."""
        a, start = a.copy(), a
        b = b.copy()
        for level in reversed(range(len(self.levels))):
            rank, size = self.levels[level], 1 << level
            same = (a >= size) & (rank[np.maximum(a - size, 0)] == rank[np.maximum(b - size, 0)])
            step = same.astype(np.int64) << level
            a, b = a - step, b - step
        return start - a


class RangeSuccessor:
    """A wavelet tree that answers: the smallest value from ``least`` on within a range."""

    def __init__(self, values: np.ndarray):
        self.none = int(values.max(initial=0)) + 1
        self.bits = []
        for bit in reversed(range(self.none.bit_length())):
            zero = (values >> bit) & 1 == 0
            self.bits.append((bit, np.r_[0, np.cumsum(zero)]))
            values = np.r_[values[zero], values[~zero]]

    def __call__(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        least = np.minimum(least, self.none)
        smaller, a, b = np.zeros_like(low), low, high
        for bit, zeros in self.bits:
            one, za, zb = (least >> bit) & 1 == 1, zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = smaller < high - low
        place, a, b = np.where(found, smaller, 0), low, high
        value = np.zeros_like(low)
        for bit, zeros in self.bits:
            za, zb = zeros[a], zeros[b]
            one = place >= zb - za
            place = np.where(one, place - (zb - za), place)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, self.none)


def _candidates(suffixes: SuffixRanks) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that may belong to runs; every run is among them."""
    levels, n = suffixes.levels, len(suffixes.order)
    none = np.empty(0, np.int64)
    if len(levels) <= FIRST_LEVEL:
        return none, none
    rank = levels[FIRST_LEVEL][suffixes.order]
    shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    if not len(shared):
        return none, none
    successor = RangeSuccessor(suffixes.order[shared])
    found = [(none, none)]
    for level in range(FIRST_LEVEL, len(levels)):
        size, rank = 1 << level, levels[level]
        count = np.bincount(rank, minlength=n)
        block = np.arange(0, n, size)
        block = block[count[rank[block]] > 1]
        low = np.searchsorted(shared, rank[block])
        high, at = low + count[rank[block]], block
        while len(block):
            here = successor(low, high, at)
            near = here < np.minimum(block + 2 * size, successor.none)
            block, low, high, here = block[near], low[near], high[near], here[near]
            after = successor(low, high, here + 1)
            found.append((block, here - block))
            # Occurrences that overlap by half or more repeat with the block's own period.
            dense = (after < successor.none) & (2 * (after - here) <= size)
            at = after.copy()
            i, o, period = block[dense], here[dense], (after - here)[dense]
            begin = o - suffixes.match_before(o, o + period)
            end = o + period + suffixes.match(o, o + period)
            own_begin = i - suffixes.match_before(i, i + period)
            own_end = i + period + suffixes.match(i, i + period)
            found += [(i, period), (i, begin - own_begin), (i, end - own_end)]
            at[dense] = end - size + 1
    position, period = (np.concatenate(column) for column in zip(*found))
    usable = (period > 0) & (position + period < n)
    return position[usable], period[usable]


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of numbers, sorted.

    A run is a longest stretch in which numbers a period apart are equal; it has
    ``LEAST_WORDS`` and ``LEAST_REPEATS`` periods at least.
    """
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    suffixes = SuffixRanks(words)
    position, period = _candidates(suffixes)
    start = position - suffixes.match_before(position, position + period)
    length = position + period + suffixes.match(position, position + period) - start
    runs = np.stack([start, length, period], 1)[
        length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
    runs = np.unique(runs, axis=0)
    # A stretch that also repeats in multiples of its period counts with the smallest.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]] if len(runs) else runs


def _search(texts: list[list[str]]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text and its words without the repetitions."""
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers: dict[str, int] = {}
    flat = np.empty(int(sizes.sum()) + len(texts), np.int64)
    for at, words in zip(begins, texts):
        flat[at:at + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
    # A word is a different one in every text, and each text ends in a word of its own.
    flat[begins + sizes] = len(numbers)
    flat += np.repeat(np.arange(len(texts)), sizes + 1) * (len(numbers) + 1)
    runs = periodic_runs(flat)
    edges = np.searchsorted(runs[:, 0], np.r_[begins, len(flat)])
    for words, begin, a, b in zip(texts, begins, edges, edges[1:]):
        if a == b:
            yield [], " ".join(words)
            continue
        mine = runs[a:b] - [begin, 0, 0]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, mine[:, 0] + mine[:, 2], 1)
        np.add.at(cover, mine[:, 0] + mine[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
        yield ([dict(zip(("start", "length", "period"), run)) for run in mine.tolist()],
               " ".join([words[i] for i in kept]))


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed`` for every row: where the text repeats itself, and the rest of it.

    Words are separated by spaces, tabs and line breaks and numbered from 0.
    ``runs`` lists every run's first word, length and smallest period in words,
    by start and period.  ``collapsed`` holds the words, joined by single spaces,
    without those that a run repeats: the first period of each run stays, unless
    another run repeats it.  A null text counts as empty and has no runs.
    Repeated ids and rows are kept; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, texts, size = [], [], 0
        for doc_id, text in rows:
            ids.append(doc_id)
            texts.append(WORD.findall(text))
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE:
                yield from ((i, *found) for i, found in zip(ids, _search(texts)))
                ids, texts, size = [], [], 0
        if ids:
            yield from ((i, *found) for i, found in zip(ids, _search(texts)))

    return map_stream(rows, f"id {kind}, runs {RUNS}, collapsed string",
                      search).withColumnRenamed("id", id_col)


def strongest_run(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the shortest period."""
    def order(x: Column, y: Column) -> Column:
        left, right = x["length"] * y["period"], y["length"] * x["period"]
        return F.when(left != right, F.signum(right - left).cast("int")).otherwise(
            F.when(x["start"] != y["start"], F.signum(x["start"] - y["start"]).cast("int"))
             .otherwise(F.signum(x["period"] - y["period"]).cast("int")))

    return F.get(F.array_sort(runs, order), 0)


def sum_up_runs(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the rest."""
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", strongest_run(F.col("runs")))
    return top.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
