"""The tree of shared beginnings of conversations, with what sharing them would save.

Conversations are paths of turns, and equal ones are one path.  As in a burst
trie, paths wait in containers under the turns they all begin with.  A container
with too many of them bursts: its turn becomes a head of the trie, and each next
turn gets a container of its own.  The remaining containers fit a task, where
sorting the paths puts shared beginnings next to each other, so one sweep builds
the nodes.  The heads are then summed up from the bottom to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.llm.rows import map_stream

CAPACITY = 10_000  # different paths in a container
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256"]


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's roles and texts in order.

    Turns are ordered by number, null first, then by role and text; repeated rows
    stay.  Null roles and texts are empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
                 .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
                                     .cast("array<struct<role: string, text: string>>").alias("turns")))


def _key(path: Column) -> Column:
    return F.md5(F.array_join(path, ""))


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The digest of each path's ascending conversation ids, of which only one is held."""
    for key, same in groupby(rows, itemgetter(0)):
        ends, comma = hashlib.sha256(), ""
        for _, conv_id in same:
            ends.update(f"{comma}{conv_id}".encode())
            comma = ","
        yield key, ends.hexdigest()


class _Node:
    """A turn whose subtree is being swept; ``below`` has the finished rows of its children."""

    def __init__(self, depth: int, tokens: int):
        self.depth, self.tokens = depth, tokens
        self.least, self.convs, self.leaves, self.saved, self.ends = None, 0, 0, 0, NO_ENDS
        self.below: list[tuple] = []

    def add(self, least: int, convs: int, leaves: int = 0, saved: int = 0) -> None:
        self.least = least if self.least is None else min(least, self.least)
        self.convs += convs
        self.leaves += leaves
        self.saved += saved

    def close(self) -> tuple:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.tokens
        return (self.convs, len(self.below), self.leaves, self.saved, self.ends)


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of containers whose paths come sorted; the top node of each names its ``up``."""
    for (_, up, top), paths in groupby(rows, itemgetter(0, 1, 2)):
        branch, before = [], []

        def close_to(depth):
            """Close all open nodes deeper than ``depth``; children leave with their parent."""
            while branch and branch[-1].depth > depth:
                node = branch.pop()
                row = node.close()
                yield from ((*child[:2], node.least, *child[2:], None) for child in node.below)
                if branch:
                    branch[-1].below.append((node.least, node.depth, *row))
                    branch[-1].add(node.least, node.convs, node.leaves, node.saved)
                else:
                    yield node.least, node.depth, None, *row, up

        for *_, path, tokens, least, convs, ends in paths:
            shared = top
            while shared < min(len(path), len(before)) and path[shared] == before[shared]:
                shared += 1
            yield from close_to(shared)
            for depth in range(shared + 1 if branch else top, len(path) + 1):
                branch.append(_Node(depth, tokens[depth - 1] if depth else 0))
            branch[-1].add(least, convs)
            branch[-1].ends = ends
            before = path
        yield from close_to(-1)


def _burst(paths: DataFrame, capacity: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers of at most ``capacity`` paths, and the heads above them by depth."""
    waiting = paths.withColumns({"head": F.lit(""), "up": F.lit(None).cast("string"),
                                 "top": F.lit(0), "last": F.lit(0)})
    settled, heads = [], []
    while True:
        depth = len(heads)
        crowded = materialize(waiting.groupBy("head", "up", "last").agg(F.count(F.lit(1)).alias("paths"))
                                     .where(F.col("paths") > capacity).drop("paths"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, settled, waiting), heads
        settled.append(waiting.join(crowded.select("head"), "head", "left_anti"))
        burst = waiting.join(crowded.select("head"), "head", "left_semi")
        ended = burst.where(F.size("path") == depth).select("head", "least", "convs", "ends")
        heads.append(materialize(crowded.join(ended, "head", "left")))
        waiting = materialize(burst.where(F.size("path") > depth).withColumns({
            "up": F.col("head"), "head": _key(F.slice("path", 1, depth + 1)),
            "top": F.lit(depth + 1), "last": F.get("tokens", F.lit(depth))}))


def _sum_up(heads: DataFrame, children: DataFrame, depth: int) -> DataFrame:
    """Rows of the heads at one depth from those of all their children."""
    below = children.groupBy(F.col("up").alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"))
    convs = F.col("n_convs") + F.coalesce("convs", F.lit(0))
    return below.join(heads, "head").select(
        F.least("conv_id", "least").alias("conv_id"), F.lit(depth).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), convs.alias("n_convs"), "n_children",
        "n_leaves", (F.col("saved_tokens") + (convs - 1) * F.col("last")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"), "up", "head")


def grow_trie(chats: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row for each different beginning of conversations ``conv_id, turns``.

    ``turns`` is an array of role and text.  A node stands for its first ``depth``
    turns; the root has none.  Its members are the conversations that begin so:

    * ``conv_id, n_convs`` - the smallest member and their number,
    * ``parent_conv_id`` - the ``conv_id`` of the node one turn shorter,
    * ``n_children, n_leaves`` - nodes one turn longer, and childless ones in the subtree,
    * ``saved_tokens`` - characters that need not be written again if every turn in
      the subtree is written once,
    * ``ends_sha256`` - digest of the ids, ascending and comma-joined, of members
      without further turns.

    Conversations without turns belong to the root only.  Those without an id are
    left out, and no conversations have no root.  A repeated id counts each time.
    """
    name = F.transform("turns", lambda t: F.md5(F.concat_ws(
        ":", F.char_length(t["role"]), t["role"], t["text"])))
    named = materialize(chats.where(F.col("conv_id").isNotNull()).select(
        "conv_id", name.alias("path"), F.transform("turns", lambda t: F.char_length(t["text"])).alias("tokens")))
    ends = map_stream(named.select(_key(F.col("path")).alias("key"), "conv_id").repartition("key")
                           .sortWithinPartitions("key", "conv_id"), "key string, ends string", _digest)
    paths = named.groupBy("path", "tokens").agg(F.min("conv_id").alias("least"),
                                                F.count(F.lit(1)).alias("convs"))
    paths = materialize(paths.withColumn("key", _key(F.col("path"))).join(ends, "key").drop("key"))

    containers, heads = _burst(paths, capacity)
    ordered = (containers.select("head", "up", "top", "path", "tokens", "least", "convs", "ends")
                         .repartition("head").sortWithinPartitions("head", "path"))
    swept = materialize(map_stream(
        ordered, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                 "n_leaves long, saved_tokens long, ends_sha256 string, up string", _sweep))
    nodes, tops = swept.where("up IS NULL").select(NODE), swept.where("up IS NOT NULL")
    longer = None
    for depth in reversed(range(len(heads))):
        children = tops.where(F.col("depth") == depth + 1)
        if longer is not None:
            children = children.unionByName(longer.drop("head"))
        longer_here = materialize(_sum_up(heads[depth], children, depth))
        parents = longer_here.select(F.col("head").alias("up"), F.col("conv_id").alias("parent"))
        nodes = nodes.unionByName(children.join(parents, "up").withColumn(
            "parent_conv_id", F.col("parent")).select(NODE))
        longer = longer_here
    return nodes if longer is None else nodes.unionByName(longer.select(NODE))
