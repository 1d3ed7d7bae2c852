"""Near-copies among documents, by one-permutation MinHash and exact confirmation.

One hash of each word shingle fills all bins of a signature; empty bins borrow
from random filled ones.  Runs of bins form band keys.  Documents that share a
key are compared with a few centres of that key instead of each other, which
bounds the pairs, and whatever these stars leave apart is compared again block
by block.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.llm.components import components
from shoplens.llm.rows import map_rows, read_table

BANDS, BAND_BINS = 24, 5  # a pair at 0.8 shares no band once in 14,000 times
BINS = BANDS * BAND_BINS
SKETCH_BINS = 2048  # one byte each, to compare documents without their sets
CENTRES = 3  # documents of a band key that all its others are compared with
BLOCK = 512  # documents of a band key in one block
SLACK = 0.05  # how far below the threshold a sketch may estimate a real link
FILTER_BITS = 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words, split at ASCII white space with A-Z lower-cased."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False)


def join_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words, or of the whole if there are fewer."""
    size = min(words, len(hashes))
    if not size:
        return hashes
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(hashes) - size + 1 + k]) * ODD[0]
        mixed ^= mixed >> np.uint64(29)
    return (mixed * ODD[1]) ^ (mixed >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """64-bit hashes of the text's word shingles, in order.

    A text with fewer words than a shingle has one shingle of them all, and
    none without words.
    """
    return join_hashes(word_hashes(text), words)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingle hashes, sorted."""
    return np.unique(shingle_hashes(text, words))


def _donors() -> np.ndarray:
    """For each bin, the order in which it asks other bins for a value."""
    return np.random.default_rng(1).integers(0, BINS, (1024, BINS))


def band_keys(found: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """One key per band from a densified one-permutation signature."""
    high = (found >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    bins, first = np.unique(high, return_index=True)  # sorted hashes: the first is a bin's least
    signature, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[bins], filled[bins] = found[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        asked = donors[:, empty]
        answer = filled[asked]
        lender = asked[answer.argmax(0), np.arange(len(empty))]
        signature[empty] = signature[np.where(answer.any(0), lender, int(bins[0]))]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * ODD[2]
    for part in signature.reshape(BANDS, BAND_BINS).T:
        keys = (keys ^ part) * ODD[0]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketch(found: np.ndarray) -> bytes:
    """A byte of the least hash in each of many bins; 0 marks an empty bin."""
    bins, first = np.unique(found // np.uint64(2**64 // SKETCH_BINS), return_index=True)
    out = np.zeros(SKETCH_BINS, np.uint8)
    out[bins] = found[first] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets overlap enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
                 .where(100 * both >= percent * (F.size("left") + F.size("right") - both))
                 .select("a", "b"))


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``, which a fixed-size filter picks out.

    The filter may let others through; they find no pair to join.
    """
    slots = ids.select(F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int").alias("slot"))
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(wanted)

    def start():
        chosen = np.unpackbits(packed).view(bool)

        def read(id_, text, slot):
            if id_ is not None and chosen[slot]:
                yield id_, shingles(text, words).view(np.int64)

        return read

    slotted = docs.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("slot"))
    return map_rows(slotted, "id long, shingles array<long>", start)


def _left_apart(buckets: DataFrame, features: DataFrame, joined: DataFrame,
                percent: int) -> DataFrame:
    """Likely links between documents that share a band key but no component yet."""
    placed = buckets.join(joined, "id", "left").withColumn("component",
                                                           F.coalesce("component", "id"))
    open_keys = placed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
        F.max("component").alias("high")).where((F.col("n") > CENTRES + 1) & F.expr("low < high"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = (placed.join(open_keys.select("band", "key", blocks.alias("blocks")), ["band", "key"])
                     .withColumn("mine", mine)
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("id", "component", "band", "key", "mine",
                             F.least("mine", "other").alias("low"),
                             F.greatest("mine", "other").alias("high"))
                     .join(features.select("id", "keys", "sketch"), "id"))
    least = percent / 100 - SLACK

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, component = group["id"].to_numpy(), group["component"].to_numpy()
        keys = np.stack(group["keys"].to_list())
        sketches = np.stack([np.frombuffer(s, np.uint8) for s in group["sketch"]])
        band, mine = int(group["band"].iat[0]), group["mine"].to_numpy()
        low, high = int(group["low"].iat[0]), int(group["high"].iat[0])
        right = np.flatnonzero(mine == high)
        found = []
        for i in np.flatnonzero(mine == low):
            js = right[(component[right] != component[i]) & ((low != high) | (right > i))]
            theirs = sketches[js]
            same = ((theirs == sketches[i]) & (theirs > 0)).sum(1)
            js = js[same >= least * ((theirs | sketches[i]) > 0).sum(1)]
            # A pair is reported by the first band it shares, and by no other.
            first = (keys[js] == keys[i]).argmax(1) == band
            found += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in js[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return members.groupBy("band", "key", "low", "high").applyInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` of their
    shingle sets; the component is the smallest id reachable over links, and
    that document is kept.  Null and blank texts have no shingles and no links.
    Ids must tell documents apart: rows that repeat an id get the same answer,
    and a row without id is kept only if no row with an id has the same set.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def start():
        donors = _donors()

        def measure(id_, text):
            found = shingles(text, words)
            if len(found):
                yield (id_, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                       band_keys(found, donors), sketch(found))
            else:
                yield id_, 0, None, None, None

        return measure

    measured = materialize(map_rows(docs, "id long, n_shingles long, contents binary, "
                                    "keys array<long>, sketch binary", start))
    # Equal sets are one class, named by its smallest id, so copies cost no comparison.
    classes = measured.where("contents is not null").groupBy("contents").agg(
        F.min("id").alias("class"))
    classes = materialize(classes)
    features = measured.join(classes.where("class is not null").select(F.col("class").alias("id")),
                             "id", "left_semi").dropDuplicates(["id"])
    buckets = features.select("id", "n_shingles", F.posexplode("keys").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = materialize(buckets.join(shared.select("band", "key"), ["band", "key"]))

    order = Window.partitionBy("band", "key").orderBy("id")
    centres = buckets.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= CENTRES).select("band", "key", F.col("id").alias("a"),
                                          F.col("n_shingles").alias("size"))
    sizes = (F.least("size", "n_shingles") * 100 >= F.greatest("size", "n_shingles") * percent)
    stars = buckets.join(centres, ["band", "key"]).where(sizes & (F.col("a") < F.col("id"))).select(
        "a", F.col("id").alias("b")).distinct()
    sets = materialize(_sets(docs, buckets.select("id").distinct(), words))
    sets = sets.dropDuplicates(["id"])
    links = confirmed(stars, sets, percent)
    joined = components(links)
    more = confirmed(_left_apart(buckets, features, joined, percent), sets, percent)
    joined = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
                        .unionByName(more))

    named = classes.join(joined.select(F.col("id").alias("class"), "component"), "class", "left")
    named = named.select("contents", F.coalesce("component", "class").alias("component"))
    whole = measured.select("id", "n_shingles", "contents").join(named, "contents", "left")
    component = F.when(F.col("contents").isNull(), F.col("id")).otherwise(F.col("component"))
    return whole.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def run_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose three-word shingles overlap by at least 85 percent."""
    return group_near_copies(read_table(spark, root, "documents"), words=3, percent=85)
