"""Personal data in texts, from labelers that vote and a classifier they train.

Strict patterns find what is certain.  Wider patterns propose more spans, on
which three labelers vote: the shape of the value, what words (or no words) it is
made of, and the text before it.  Expectation-maximisation estimates from the votes alone how
reliable each labeler is, and the resulting beliefs train a span classifier that
decides which proposals to add.  Everything runs as column expressions; only
counts per vote pattern and feature reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]

# Certain spans.  Possessive repeats keep very long runs of letters or digits linear; a
# match starts a run of its characters or goes on where the one before it ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals of each kind that the strict patterns miss.
WIDE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[a-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[a-z0-9-]{1,63}+){1,5}",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?i)\b(?:password|passwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}"
              r"[\"']?[^\s\"']{6,}+",
}
# A text without the mark of a kind is not searched for it.
MARKS = {"email": r"@|(?i)[(\[] ?at ?[)\]]", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": "[0-9]",
         "secret": "[=:]"}

SHAPES = {"email": r"(?i)\.[a-z]{2,10}$|dot ?[)\]] ?[a-z]{2,10}$", "ip": "", "card": "",
          "phone": r"^\([0-9]{3}\) |^([0-9]{3})([ .-])[0-9]{3}\2[0-9]{4}$",
          # Tried once per run of characters, so a very long value stays linear; = may pad its end.
          "secret": r"(?<![^\s=:])(?=[^\s=:]{8})[^\s=:0-9]*+[0-9][^\s=:]*+={0,2}$"}
WORDS = {"email": r"(?i)(?:com|net|org|edu|gov|io|info|de|fr|es|uk)$", "ip": "", "card": "",
         "phone": r"^\(?[2-9][0-9]{2}\)?.[2-9]",
         # No word of a language mixes letters with digits or capitals.
         "secret": r"^[^=:]*+[=:]\s{0,3}[\"']?\S*?(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])"}
CUES = {"email": r"(?i)mail|contact|write|reach|address", "ip": "", "card": "",
        "phone": r"(?i)tel|phone|call|mobile|fax|cell|number|reach", "secret": r"(?s)(?:^|[\s,;{\"'])$"}
LEFT = 24  # characters before a span that the context labeler reads
SPAN = "array<struct<start: int, kind: int, end: int, sure: boolean, value: string, left: string>>"


def _spans(text: Column, pattern: str, kind: str, sure: bool) -> Column:
    """Matches with their places: the pieces between matches give the offsets."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        low = F.greatest(start - LEFT, F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.lit(sure).alias("sure"), piece["value"].alias("value"),
                        F.substr(text, low + 1, start - low).alias("left"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pieces, state, add, lambda s: s["spans"])


def _holds(span: Column) -> Column:
    """What a strict match must satisfy besides its pattern."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"
    checks = {"ip": value.rlike(rf"^{part}(?:\.{part}){{3}}\z"),
              "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
              "phone": F.length(digits).between(10, 15)}
    out = F.lit(True)
    for kind, check in checks.items():
        out = F.when(span["kind"] == KINDS.index(kind), check).otherwise(out)
    return out


def _candidates(text: Column) -> Column:
    """Certain spans, and proposals that overlap none of them."""
    none = F.array().cast(SPAN)

    def search(patterns: dict[str, str], sure: bool) -> Column:
        return F.concat(*[F.when(text.rlike(MARKS[kind]), _spans(text, pattern, kind, sure))
                           .otherwise(none) for kind, pattern in patterns.items()])

    certain = F.filter(search(STRICT, True), _holds)
    return F.struct(certain.alias("certain"), search(WIDE, False).alias("proposed"))


def _apart(found: Column) -> Column:
    """Proposals that overlap no certain span, and secrets that go on after it.

    A long secret may hold what looks like a card number or an address.
    """
    secret = KINDS.index("secret")
    return F.filter(found["proposed"], lambda p: ~F.exists(
        found["certain"], lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"])
        & ((p["kind"] != secret) | (c["end"] >= p["end"]))))


def _by_kind(span: Column, patterns: dict[str, str], value: str) -> Column:
    vote = F.lit(False)
    for kind in WIDE:
        vote = F.when(span["kind"] == KINDS.index(kind), span[value].rlike(patterns[kind])).otherwise(vote)
    return vote.cast("int")


def _votes(span: Column) -> list[Column]:
    return [_by_kind(span, SHAPES, "value"), _by_kind(span, WORDS, "value"), _by_kind(span, CUES, "left")]


def _features(span: Column) -> Column:
    """What the classifier sees of a span; every feature has few values."""
    value, kind = span["value"], span["kind"].cast("string")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    seen = {"length": F.least(F.length(value).cast("int") / 8, F.lit(8)).cast("int"),
            "digits": F.least(digits / 4, F.lit(8)).cast("int"),
            "blanks": value.rlike(r"\s").cast("int"),
            "before": F.when(span["left"].rlike(r"[\p{L}][\s]$"), 1).when(
                span["left"].rlike(r"[0-9]\s?$"), 2).otherwise(0)}
    return F.array(*[F.concat_ws(":", kind, F.lit(name), column.cast("string"))
                     for name, column in seen.items()])


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Belief that a span is real, for each vote pattern, by expectation-maximisation.

    Labelers are taken as independent given the truth.  They start as better
    than chance, and light priors keep rare patterns from settling anything.
    """
    if not counts:
        return {}
    labelers = len(next(iter(counts)))
    prior, hit, false = 0.5, [0.8] * labelers, [0.2] * labelers
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            real, fake = prior, 1 - prior
            for v, h, f in zip(votes, hit, false):
                real *= h if v else 1 - h
                fake *= f if v else 1 - f
            belief[votes] = real / (real + fake)
        total = sum(counts.values())
        yes = sum(n * belief[v] for v, n in counts.items())
        prior = (yes + 1) / (total + 2)
        for k in range(labelers):
            told = [(n * belief[v], n * (1 - belief[v])) for v, n in counts.items() if v[k]]
            hit[k] = (sum(t[0] for t in told) + 4) / (yes + 5)
            false[k] = (sum(t[1] for t in told) + 1) / (total - yes + 5)
    return belief


@dataclass
class SpanClassifier:
    """Naive Bayes weights: one per kind and one per feature value."""

    kinds: dict[int, float] = field(default_factory=dict)
    features: dict[str, float] = field(default_factory=dict)

    def accepts(self, span: Column) -> Column:
        if not self.kinds:
            return F.lit(False)
        table = lambda weights: F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
        known = table(self.features)
        start = F.coalesce(F.try_element_at(table(self.kinds), span["kind"]), F.lit(-9.0))
        return F.aggregate(_features(span), start, lambda total, name: total + F.coalesce(
            F.try_element_at(known, name), F.lit(0.0))) > 0


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Estimate the labelers on all proposals of ``docs`` and train the classifier.

    Two passes' worth of counts are taken in one: proposals are grouped by
    votes and features, which have a fixed number of values.
    """
    found = docs.select(_candidates(F.coalesce(text_col, F.lit(""))).alias("found"))
    spans = found.select(F.explode(_apart(F.col("found"))).alias("span"))
    rows = spans.select(F.col("span.kind").alias("kind"), F.array(*_votes(F.col("span"))).alias("votes"),
                        _features(F.col("span")).alias("features"))
    counts = rows.groupBy("kind", "votes", "features").count().collect()
    model = SpanClassifier()
    for kind in sorted({row.kind for row in counts}):
        mine = [row for row in counts if row.kind == kind]
        patterns: dict[tuple[int, ...], int] = {}
        for row in mine:
            patterns[tuple(row.votes)] = patterns.get(tuple(row.votes), 0) + row["count"]
        belief = estimate_votes(patterns)
        real = sum(n * belief[v] for v, n in patterns.items())
        fake = sum(patterns.values()) - real
        model.kinds[kind] = math.log((real + 0.5) / (fake + 0.5))
        sums: dict[str, list[float]] = {}
        for row in mine:
            for name in row.features:
                pair = sums.setdefault(name, [0.0, 0.0])
                pair[0] += row["count"] * belief[tuple(row.votes)]
                pair[1] += row["count"] * (1 - belief[tuple(row.votes)])
        for name, (yes, no) in sums.items():
            model.features[name] = math.log((yes + 1) / (real + 9)) - math.log((no + 1) / (fake + 9))
    return model


def find_personal_data(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``: spans sorted by start and kind, ``sure`` where a strict pattern fits.

    Offsets count code points, ends are exclusive, and a null text has none.
    The column holds ``start, kind (an index into KINDS), end, sure, value, left``.
    """
    found = _candidates(F.coalesce(text_col, F.lit("")))
    docs = docs.drop("personal_data").withColumn("_found", found)
    added = F.filter(_apart(F.col("_found")), model.accepts)
    return docs.withColumn("personal_data", F.sort_array(F.concat("_found.certain", added))).drop("_found")


def mask_personal_data(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """Replace each span by its kind in capitals, as in ``[EMAIL]``; null texts stay null."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.concat(F.substr(text, state["at"] + 1, span["start"] - state["at"]), names[span["kind"]])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(piece)))
                         .otherwise(state["parts"]).alias("parts"))

    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("personal_data", state, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))
    found = find_personal_data(docs, model, text_col)
    return found.withColumn(text_col, F.when(F.size("personal_data") > 0, masked).otherwise(text)).drop(
        "personal_data")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))
    sure = F.filter("personal_data", lambda s: s["sure"])
    kinds = F.transform("sure", lambda s: s["kind"])
    counts = [(F.size("sure") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS[:4])]
    return found.withColumn("sure", sure).select(
        "doc_id", *counts, F.sha2(_listed(F.col("sure")), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"))
