"""Passages that several documents share, found by their paragraphs.

A text is cut into short paragraphs at words that are chosen by their own hash,
so a passage falls into the same paragraphs wherever it stands.  Equal
paragraphs are one class from the start.  Every class has so many of its least
MinHash values as keys that similar ones share a key.  Classes are compared with
the first of their key, then those still apart with each other, block by block.
Exact similarity decides, and connected classes form one group of copies.
Neighbouring copies join into passages, which grow word by word as far as the
text agrees with that of the group's first holder.  All but the first are to be
removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import materialize, run_dir
from shoplens.llm.components import components
from shoplens.llm.near_documents import ODD, confirmed, join_hashes, word_hashes
from shoplens.llm.rows import map_rows, read_table

REACH = 4  # a cut has the least hash among this many words on both sides
WORDS = 5
PERCENT = 80
SMALLEST = PERCENT // (100 - PERCENT)  # smaller sets are similar only if equal
BLOCK = 256  # classes of a key in one block
LEAST_WORDS = 15  # shorter repeats, such as common lines, are not passages
BUSY_KEYS = 100  # a key is busy if it holds more than one in so many rows
PARTS = 256  # of a busy key


def cuts(hashes: np.ndarray) -> np.ndarray:
    """Word positions where paragraphs start, with the number of words at the end."""
    if not len(hashes):
        return np.zeros(1, np.int64)
    if len(hashes) <= REACH:
        return np.array([0, len(hashes)])
    wide = np.pad(hashes, REACH, constant_values=np.iinfo(np.uint64).max)
    pairs = np.minimum(wide[:-1], wide[1:])
    fours = np.minimum(pairs[:-2], pairs[2:])
    before, after = (fours[k:k + len(hashes)] for k in (0, REACH + 1))  # the words on either side
    # Of equal words in reach only the first cuts, or a repeated word would cut everywhere.
    found = np.flatnonzero((hashes < before) & (hashes <= after))
    return np.unique(np.concatenate([[0], found, [len(hashes)]]))


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's shingle hashes, and first word, last word and class of each paragraph.

    The class is a hash of all the paragraph's shingles; paragraphs too short
    to hold one are left out.
    """
    words = word_hashes(text)
    hashes, bounds = join_hashes(words, WORDS), cuts(words)
    long = np.flatnonzero(np.diff(bounds) >= WORDS)
    first, last = bounds[long], bounds[long + 1] - 1
    return hashes, first, last, fold(np.add, hashes * ODD[0] ^ hashes >> np.uint64(31), first, last)


def fold(combine: np.ufunc, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Combine the values of all shingles inside each paragraph."""
    if not len(first):
        return np.empty(0, np.int64)
    edges = np.stack([first, last - WORDS + 2], 1).ravel()
    return combine.reduceat(np.append(values, np.uint64(0)), edges)[::2].view(np.int64)


def near_keys(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the paragraph of each; similar but unequal paragraphs always share one.

    Sets of ``n`` that have ``least`` members in common share at least one of
    their ``n - least + 1`` smallest hashes.
    """
    sizes = last - first - WORDS + 2
    owner = np.repeat(np.arange(len(first)), sizes)
    mixed = hashes[np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner]] * ODD[0]
    mixed ^= mixed >> np.uint64(31)
    order = np.lexsort((mixed, owner))
    mixed = mixed[order]
    fresh = np.append(True, (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1]))[:len(mixed)]
    mixed, n = mixed[fresh], np.bincount(owner[fresh], minlength=len(first))
    # Sets too small to lack a member have no similar ones.
    count = np.where(n >= SMALLEST, n + (-PERCENT * n // 100) + 1, 0)
    of = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(of)) + (np.cumsum(n) - n - np.cumsum(count) + count)[of]
    return mixed[at].view(np.int64), of


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of every word, and the one after its last."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.pad((raw != 32) & ((raw < 9) | (raw > 13)), 1).view(np.int8)
    turns = np.flatnonzero(np.diff(inside))
    if not text.isascii():  # count the bytes that begin a character
        turns = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[turns]
    return turns[::2], turns[1::2]


def copied_runs(doc: int, text: str, unit: list[int], component: list[int],
                first: list[int]) -> Iterator[tuple]:
    """Runs of neighbouring copies with the words beyond both ends, the nearest first.

    Where the document is the first holder of a group, a row without a place
    gives the words around that copy, for later holders to compare theirs with.
    """
    hashes, (starts, ends) = word_hashes(text), word_spans(text)
    _, low, last, classes = paragraphs(text)
    by_class = np.argsort(unit)
    copied = np.isin(classes, unit)
    of = by_class[np.searchsorted(unit, classes[copied], sorter=by_class)]
    short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
    bounds, low, high = cuts(hashes), low[copied], last[copied] + 1
    group, kept = np.array(component)[of], np.array(first)[of] == doc
    # Had a text gone on alike past the next cut and its reach, that paragraph would be a copy too.
    least = np.maximum(bounds[np.maximum(np.searchsorted(bounds, low) - 1, 0)] - REACH, 0)
    most = np.minimum(bounds[np.minimum(np.searchsorted(bounds, high) + 1, len(bounds) - 1)] + REACH,
                      len(hashes))
    firsts = np.flatnonzero(kept)
    for n in firsts[np.unique(group[firsts], return_index=True)[1]]:
        yield (doc, True, int(group[n]), None, None, None, None, None,
               short[least[n]:low[n]][::-1], short[high[n]:most[n]], None, None)
    breaks = np.flatnonzero((low[1:] != high[:-1]) | (kept[1:] != kept[:-1])) + 1
    least = np.maximum(least, np.append(0, high[:-1]))  # up to the next copy
    most = np.minimum(most, np.append(low[1:], len(hashes)))
    for head, tail in zip(np.append(0, breaks), np.append(breaks, len(low)) - 1):
        before, after = slice(least[head], low[head]), slice(high[tail], most[tail])
        yield (doc, bool(kept[head]), int(group[head]), int(group[tail]), int(low[head]), int(high[tail]),
               int(starts[low[head]]), int(ends[high[tail] - 1]), short[before][::-1], short[after],
               starts[before][::-1].astype(np.int32), ends[after].astype(np.int32))


def _by_document(docs: DataFrame, path: str) -> DataFrame:
    """The texts, stored in buckets of ``doc``: joins on it move only the other side."""
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.repartition(buckets, "doc").write.bucketBy(buckets, "doc").sortBy("doc").option(
        "path", path).option("compression", "zstd").saveAsTable(name)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and the frame knows their buckets
    return texts


def _stars(keyed: DataFrame) -> DataFrame:
    """``key, a, a_doc, b, b_doc``: links from one class of every key to all its others.

    Keys that hold a notable share of all rows are split into parts by document.
    Each part has a first class, and the first of these is linked to the rest.
    """
    busy = keyed.agg(F.count(F.lit(1)).alias("rows"), F.expr(
        f"approx_top_k(key, {BUSY_KEYS}, {50 * BUSY_KEYS})").alias("top")).select(
        "rows", F.inline("top")).where(F.col("count") * BUSY_KEYS > F.col("rows")).select(
        F.col("item").alias("key"), F.lit(True).alias("busy"))
    part = F.when(F.col("busy"), F.pmod(F.xxhash64("doc"), F.lit(PARTS))).otherwise(-1)

    def centred(rows: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("b", "b_doc")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", F.first("b").over(so_far).alias("a"), F.first("b_doc").over(so_far).alias("a_doc"),
                           F.lag("b").over(order).alias("last")).where("last is null or last <> b").drop("last")

    rows = keyed.join(F.broadcast(busy), "key", "left").select(
        "key", part.alias("part"), F.col("owner").alias("b"), F.col("doc").alias("b_doc"))
    found = materialize(centred(rows, "key", "part").where("a <> b or part >= 0"))
    tops = centred(found.where("a = b").select("key", "b", "b_doc"), "key")
    return found.drop("part").unionByName(tops).where("a <> b")


def _shingle_sets(texts: DataFrame, units: DataFrame) -> DataFrame:
    """``id, shingles`` for each ``id`` of ``units``, read from the document ``doc``."""
    def start():
        def read(text, ids):
            hashes, first, last, classes = paragraphs(text)
            found, at = np.unique(classes, return_index=True)
            for n in at[np.isin(found, ids)]:
                yield int(classes[n]), np.unique(hashes[first[n]:last[n] - WORDS + 2]).view(np.int64)

        return read

    wanted = units.groupBy("doc").agg(F.collect_list("id").alias("ids"))
    return map_rows(texts.join(wanted, "doc").select("text", "ids"), "id long, shingles array<long>", start)


def _left_apart(members: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between similar classes that share a key but no component yet."""
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    open_keys = placed.groupBy("key").agg(blocks.alias("blocks"), F.min("component").alias("least"),
                                          F.max("component").alias("most")).where("least < most")
    dealt = (placed.join(open_keys.select("key", "blocks"), "key")
                   .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("id", "component", "key", "mine", F.least("mine", "other").alias("low"),
                           F.greatest("mine", "other").alias("high")).join(sets, "id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, component, mine = (group[c].to_numpy() for c in ("id", "component", "mine"))
        sizes = group["shingles"].map(len).to_numpy()
        _, column = np.unique(np.concatenate(group["shingles"].to_list()), return_inverse=True)
        row, both = np.repeat(np.arange(len(ids)), sizes), np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(column.max()) + 1, 4096):
            part = (column >= start) & (column < start + 4096)
            held = np.zeros((len(ids), min(4096, int(column.max()) + 1 - start)), np.float32)
            held[row[part], column[part] - start] = 1
            both += held @ held.T
        near = 100 * both >= PERCENT * (sizes[:, None] + sizes - both)
        low, high = group["low"].iat[0], group["high"].iat[0]
        near &= (component[:, None] != component) & (mine == high) & (mine == low)[:, None]
        a, b = np.nonzero(near)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return dealt.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def _grown(runs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs that reach as far as their words agree with those around the group's first copy.

    The first copy itself reaches as far as any later one that ends beside it.
    """
    around = firsts.dropDuplicates(["group"]).select(F.col("group").alias("at"), "before", "after")
    ends = runs.select("doc", "kept", F.col("low").alias("run"), F.inline(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("group").alias("at"), F.col("low").alias("word"),
                 F.col("before").alias("mine"), F.col("starts").alias("chars")),
        F.struct(F.lit(1).alias("side"), F.col("last").alias("at"), F.col("high").alias("word"),
                 F.col("after").alias("mine"), F.col("ends").alias("chars"))))).where(F.size("mine") > 0)
    differs = F.array_position(F.zip_with("mine", "theirs", lambda a, b: a.eqNullSafe(b)), False)
    later = materialize(ends.where("not kept").join(around, "at").withColumn(
        "theirs", F.when(F.col("side") < 0, F.col("before")).otherwise(F.col("after"))).withColumn(
        "alike", F.when(differs > 0, differs - 1).otherwise(F.size("mine")).cast("int")).where(
        "alike > 0").drop("before", "after", "theirs", "mine"))
    reach = later.groupBy("at", "side").agg(F.max("alike").alias("alike"))
    first = ends.where("kept").join(reach, ["at", "side"]).withColumn("alike", F.least("alike", F.size("mine")))
    names = ["doc", "kept", "run"]
    steps = [part.select(*names, F.lit(None).cast("long").alias("group"),
                         (F.col("word") + F.col("side") * F.col("alike")).alias("low"),
                         F.element_at("chars", F.col("alike")).alias("start"))
             .withColumns({"high": F.col("low"), "end": F.col("start")}) for part in (later, first)]
    whole = runs.select(*names[:2], F.col("low").alias("run"), "group", "low", "start", "high", "end")
    return whole.unionByName(steps[0]).unionByName(steps[1]).groupBy(*names).agg(
        F.max("group").alias("group"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("start").alias("start"), F.max("end").alias("end"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start, end, words, group, kept`` for every passage that another document shares.

    Offsets count characters, ends are exclusive.  ``group`` names the passage's
    first group of copies, and ``kept`` marks the place that comes first by id.
    Null texts and rows without id hold no passage; repeats inside one document
    do not count.  Ids must be unique.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where(
        "doc is not null and text is not null")

    def start():
        def cut(doc, text):
            hashes, first, last, classes = paragraphs(text)
            if len(first):
                keys, owners = near_keys(hashes, first, last)
                yield doc, np.unique(classes), keys, classes[owners]

        return cut

    folder = run_dir(spark, "passages")
    texts = _by_document(docs, f"{folder}/texts")
    map_rows(texts, "doc long, unit array<long>, key array<long>, owner array<long>", start).write.parquet(
        f"{folder}/paragraphs")
    cut_docs = spark.read.parquet(f"{folder}/paragraphs")

    def places(*columns: str) -> DataFrame:
        return cut_docs.select("doc", F.inline(F.arrays_zip(*columns)))

    stars = materialize(_stars(places("key", "owner")))
    ends = materialize(stars.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("a_doc").alias("doc")),
        F.struct(F.col("b").alias("id"), F.col("b_doc").alias("doc"))))).groupBy("id").agg(
            F.min("doc").alias("doc")))
    sets = materialize(_shingle_sets(texts, ends))
    near = components(confirmed(stars.select("a", "b").distinct(), sets, PERCENT))
    more = _left_apart(stars.select("key", F.col("b").alias("id")).distinct(), sets, near)
    near = components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    # A group counts if it spans documents; its first place stays.
    equal = places("unit").groupBy(F.col("unit").alias("id")).agg(
        F.min("doc").alias("least"), F.max("doc").alias("last")).where("least < last")
    equal.join(near.join(ends, "id"), "id", "full").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("least", "doc").alias("doc"),
        F.coalesce("last", "doc").alias("last")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    spread = groups.groupBy("component").agg(F.min("doc").alias("first"), F.max("last").alias("last"))
    shared = groups.select(F.col("id").alias("unit"), "component").join(
        spread.where("first < last").drop("last"), "component")
    copies = places("unit").join(shared, "unit").groupBy("doc").agg(
        F.collect_list(F.struct("unit", "component", "first")).alias("copies"))
    map_rows(texts.join(copies, "doc").select("doc", "text", "copies.unit", "copies.component", "copies.first"),
             "doc long, kept boolean, group long, last long, low int, high int, start int, end int, "
             "before array<int>, after array<int>, starts array<int>, ends array<int>",
             lambda: copied_runs).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")
    runs = _grown(found.where("low is not null"), found.where("low is null"))

    # Runs that have grown together are one passage.
    order = Window.partitionBy("doc", "kept").orderBy("low", "run")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    passages = runs.withColumn("apart", F.coalesce(F.col("low") > before, F.lit(True)).cast("int")).withColumn(
        "passage", F.sum("apart").over(order)).groupBy("doc", "kept", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("high") - F.min("low")).alias("words"), F.min_by("group", "low").alias("group"))
    return passages.where(F.col("words") >= LEAST_WORDS).select(
        F.col("doc").alias(id_col), "start", "end", F.col("words").cast("long").alias("words"), "group", "kept")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All passages that occur in more than one document."""
    return repeated_passages(read_table(spark, root, "documents"))
