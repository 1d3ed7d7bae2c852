"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: the fewest word
beginnings that explain the toxic documents of a sample and are all but absent
from clean ones count as toxic there.  A two-state chain is trained on those
token labels.  For a document, forward-backward marginals give the probability
that each token is toxic; spans above one half are reported, and the marginals
add up to the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import add_columns, read_table

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7, 8)  # lengths of word beginnings that may carry a meaning
SAMPLE_DOCS = 1500  # most labelled documents of either class that training reads
SAMPLE_CHARS = 100_000  # longer documents are left out of the training sample
LEAST_DOCS = 4  # toxic documents that a beginning has to explain
CLEAN_SHARE = 0.02  # and how often, for each of those, clean documents may hold it
RUN = 32  # tokens in a training sequence
MOST_RUNS = 4000  # training sequences with telling words, and as many without


def _beginnings(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class Chain:
    """Weights of the two-state chain and of the step from marginals to a score."""

    features: dict[str, int]  # beginning -> index into ``toxic``; 0 is every other word
    toxic: np.ndarray  # how much each feature speaks for the toxic state
    moves: np.ndarray  # weights between neighbouring states
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self.heads = {name[:min(STEMS)].rstrip("*") for name in self.features}

    def feature(self, word: str) -> int:
        if word[:min(STEMS)] not in self.heads:
            return 0
        return max(self.features.get(name, 0) for name in _beginnings(word))

    def tokens(self, text: str) -> tuple[list[tuple[int, int, int]], list[int]]:
        """Start, end and feature of telling words, and the number of words around them."""
        heads, first = self.heads, min(STEMS)
        words = WORD.findall(text.lower())
        if not any([word[:first] in heads for word in words]):
            return [], [len(words)]
        hits, gaps, gap = [], [], 0
        for match in WORD.finditer(text):
            feature = self.feature(match[0].lower())
            if feature:
                hits.append((match.start(), match.end(), feature))
                gaps.append(gap)
                gap = 0
            else:
                gap += 1
        return hits, [*gaps, gap]

    def marginals(self, features: list[int], gaps: list[int]) -> list[float]:
        """Probability of the toxic state at each telling word, exactly.

        All other words share one transfer matrix, so a run of any length is a
        closed-form power of it and costs one step.
        """
        step = np.exp(self.moves) * np.exp([0.0, self.toxic[0]])
        values, right = np.linalg.eig(step)
        left = np.linalg.inv(right)
        order = np.argsort(-values)
        top, rest = (np.outer(right[:, k], left[k]) for k in order)
        ratio = values[order[1]] / values[order[0]]
        move = np.exp(self.moves)

        def run(length: int) -> np.ndarray:
            return top + ratio ** length * rest if length else np.eye(2)

        def scaled(x: np.ndarray) -> np.ndarray:
            return x / x.sum()

        forward, state = [], np.array([1.0, 0.0])
        for feature, gap in zip(features, gaps):
            weight = np.array([1.0, np.exp(self.toxic[feature])])
            state = scaled(state @ run(gap) @ move * weight)
            forward.append(state)
        out, back = [], np.ones(2)
        for i in range(len(features) - 1, -1, -1):
            back = scaled(run(gaps[i + 1]) @ back)
            both = forward[i] * back
            out.append(float(both[1] / both.sum()))
            back = move @ (np.array([1.0, np.exp(self.toxic[features[i]])]) * back)
        return out[::-1]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score and its toxic spans (start, end, probability)."""
        hits, gaps = self.tokens(text)
        found = self.marginals([hit[2] for hit in hits], gaps) if hits else []
        evidence = _evidence(found)
        score = 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -50, 50)))
        return float(score), [(hit[0], hit[1], p) for hit, p in zip(hits, found) if p >= 0.5]


def _evidence(marginals: list[float]) -> float:
    """Log of the expected surprise that no token is toxic."""
    return float(np.log(1e-3 - np.log1p(-np.clip(marginals, 0, 1 - 1e-9)).sum()))


def _names(text: str) -> set[str]:
    """All beginnings of a text's words."""
    return {name for word in set(WORD.findall(text.lower())) for name in _beginnings(word)}


def explain(toxic: list[str], clean: list[str]) -> list[str]:
    """Fewest beginnings that occur in all explicable toxic documents and hardly in clean ones.

    A document has many more beginnings than words, so they are made anew for
    each pass, one document at a time, and only telling ones are held.
    """
    often = Counter(name for text in toxic for name in _names(text))
    often = {name: n for name, n in often.items() if n >= LEAST_DOCS}
    elsewhere = Counter(name for text in clean for name in _names(text) if name in often)
    share = len(clean) / max(1, len(toxic))
    telling = {name for name, n in often.items() if elsewhere[name] <= CLEAN_SHARE * n * share}
    left, chosen = [_names(text) & telling for text in toxic], []
    while left:
        counts = Counter(name for names in left for name in names)
        if not counts:
            break
        best, n = min(counts.items(), key=lambda item: (-item[1], len(item[0]), item[0]))
        if n < LEAST_DOCS:
            break
        chosen.append(best)
        left = [names for names in left if best not in names]
    return chosen


def _train(features: np.ndarray, labels: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Penalised maximum likelihood over sequences (rows) of features and states."""
    toxic, moves = np.zeros(size), np.zeros((2, 2))
    seen = [np.zeros(size + 4), np.zeros(size + 4)]
    pairs = np.bincount((labels[:, :-1] * 2 + labels[:, 1:]).ravel(), minlength=4)
    marked = np.bincount(features[labels == 1], minlength=size)
    features = np.ascontiguousarray(features.T)
    for turn in range(1, 121):
        emit = np.stack([np.ones(features.shape), np.exp(toxic)[features]], axis=2)
        move = np.exp(moves)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0]
        for t in range(1, len(features)):
            x = ahead[t - 1] @ move * emit[t]
            ahead[t] = x / (x[:, :1] + x[:, 1:])
        for t in range(len(features) - 2, -1, -1):
            x = (behind[t + 1] * emit[t + 1]) @ move.T
            behind[t] = x / (x[:, :1] + x[:, 1:])
        at = ahead * behind
        at = at[:, :, 1] / (at[:, :, 0] + at[:, :, 1])
        two = ahead[:-1, :, :, None] * move * (emit * behind)[1:, :, None, :]
        two = two.reshape(-1, 4)
        two = (1 / (two @ np.ones(4))) @ two
        slope = np.concatenate([
            marked - np.bincount(features.ravel(), at.ravel(), size) - 0.1 * toxic,
            pairs - two - 0.1 * moves.ravel()])
        # Adam steps: the counts of features differ by orders of magnitude.
        seen[0] = 0.9 * seen[0] + 0.1 * slope
        seen[1] = 0.99 * seen[1] + 0.01 * slope ** 2
        step = 0.2 * (seen[0] / (1 - 0.9 ** turn)) / (
            np.sqrt(seen[1] / (1 - 0.99 ** turn)) + 1e-6)
        toxic, moves = toxic + step[:size], moves + step[size:].reshape(2, 2)
    return toxic, moves


def fit_chain(texts: list[str], labels: list[int], toxic_share: float) -> Chain:
    """Train on labelled texts; ``toxic_share`` is the share of toxic documents at large."""
    chosen = explain([text for text, label in zip(texts, labels) if label],
                     [text for text, label in zip(texts, labels) if not label])
    chain = Chain({name: i for i, name in enumerate(chosen, 1)}, np.zeros(len(chosen) + 1),
                  np.zeros((2, 2)))
    if not chosen:
        chain.slope, chain.offset = 0.0, float(np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6)))
        return chain
    features, states = [], []
    for text, label in zip(texts, labels):
        found = [chain.feature(word) for word in WORD.findall(text.lower())]
        features += found
        states += [int(label and f > 0) for f in found]
    whole = -(-len(features) // RUN) * RUN
    grid = [np.pad(np.array(x), (0, whole - len(x))).reshape(-1, RUN) for x in (features, states)]
    told = grid[0].any(1)
    # Runs are drawn evenly, besides one for each feature.
    used = [np.unique(grid[0], return_index=True)[1] // RUN]
    for kind in (np.flatnonzero(told), np.flatnonzero(~told)):
        used.append(kind[np.linspace(0, len(kind) - 1, min(len(kind), MOST_RUNS)).astype(int)])
    used = np.unique(np.concatenate(used))
    chain.toxic, chain.moves = _train(grid[0][used], grid[1][used], len(chosen) + 1)

    # Logistic regression from summed evidence to the label, weighted to the true shares.
    x = []
    for text in texts:
        hits, gaps = chain.tokens(text)
        x.append(_evidence(chain.marginals([h[2] for h in hits], gaps) if hits else []))
    x, y = np.stack([x, np.ones(len(x))], 1), np.array(labels, float)
    weight = np.where(y == 1, toxic_share / max(1, y.sum()), (1 - toxic_share) / max(1, (1 - y).sum()))
    weight *= len(y)
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * line
        line += np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(2),
                                slope)
    chain.slope, chain.offset = float(max(line[0], 0.0)), float(line[1])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                   sample_chars: int = SAMPLE_CHARS) -> Chain:
    """Fit on at most ``sample_docs`` documents of either label, drawn by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Rows with nulls are skipped, and so are texts longer than ``sample_chars``, as
    the sample is held in memory.  A document labelled both ways is toxic.  Without toxic or clean rows every document
    later gets the same score.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                  .limit(sample_docs) for label in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.length("text") <= sample_chars).join(
        F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = sample.select("text", "toxic").distinct().collect()
    rows.sort()
    share = counts.get(1, 0) / max(1, counts.get(0, 0) + counts.get(1, 0))
    return fit_chain([row.text for row in rows], [row.toxic for row in rows], share)


def tag_toxicity(docs: DataFrame, chain: Chain, text_col: str = "text",
                 keep_text: bool = True) -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and ``toxic_spans`` (start, end, probability) to every row.

    Offsets count code points, ends are exclusive.  Null texts count as empty,
    which get the lowest score.  Old columns of the two names are replaced.
    """
    return add_columns(docs, text_col, {
        "toxic_score": "double",
        "toxic_spans": "array<struct<start: int, end: int, probability: double>>",
    }, lambda: chain.tag, keep_text)


def held_out(doc_id: Column) -> Column:
    """Ids whose labels are never learned from: a quarter, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_toxic_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a chain learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    tagged = tag_toxicity(docs, learn_toxicity(docs, labels), keep_text=False)
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= threshold).cast("int").alias("predicted"),
                         F.col("toxic_spans").alias("spans"))
