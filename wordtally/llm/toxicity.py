"""Toxicity scores by weak supervision.

Many weak voters look at a text: word lists and patterns.  A generative model estimates
how often each votes in toxic and in clean texts and how much voters repeat each other,
and turns votes into label probabilities.  A linear classifier learns from these.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.sampling import fold, sample_per_label
from wordtally.llm.tables import keep, read

WORDS = re.compile(r"[^\W\d_]+")
# English insults that count without any training.
INSULTS = (
    "bastard", "clown", "coward", "disgusting", "dumb", "fool", "idiot", "imbecile", "liar", "loser",
    "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
# Word beginnings that become lexicon entries: their lengths, in how many toxic texts of
# the sample they must occur, the share of toxic ones among all that have them, and how
# many of all that are tried may be expected to pass by chance.
STEM_LENGTHS = range(3, 10)
MIN_TOXIC_TEXTS = 5
MIN_PRECISION = 0.97
CHANCE_STEMS = 0.1
LEXICONS = 8
# Labelled documents per label for the lexicon, and about how many to train the classifier
# on.  Unlabelled ones all count.
LABELLED_DOCUMENTS = 5000
CLASSIFIER_DOCUMENTS = 20_000
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
VOTERS = LEXICONS + 5
SEVERAL_STEMS = LEXICONS + 1  # the voter for two or more different stems


@dataclass
class ToxicityModel:
    """Lexicon and weights; ``weights`` are for the stems, the voters and a constant."""

    stems: tuple[str, ...]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self):
        self.place = {stem: i for i, stem in enumerate(self.stems)}
        self.lengths = sorted({len(stem) for stem in self.stems})

    def votes(self, text: str | None) -> tuple[list[int], int]:
        """Stems found in the text, and the voters that call it toxic, as bits.

        The lexicon is dealt over several voters.  The others are the list of insults,
        two or more different stems, an insult next to "you", loud letters and repeated
        exclamation marks.
        """
        text = text or ""
        words = WORDS.findall(text.lower())
        distinct = set(words)
        stems = sorted({self.place[s] for n in self.lengths for s in {w[:n] for w in distinct} & self.place.keys()})
        insults = distinct.intersection(INSULTS)
        patterns = (
            bool(insults),
            len(stems) > 1,
            bool(insults) and any(w in INSULTS and "you" in words[max(0, i - 2) : i] for i, w in enumerate(words)),
            len(text) > 20 and text.isupper(),
            "!!" in text,
        )
        bits = sum(1 << i for i in {s % LEXICONS for s in stems})
        return stems, bits | sum(1 << LEXICONS + i for i, vote in enumerate(patterns) if vote)

    def features(self, stems: list[int], bits: int) -> np.ndarray:
        x = np.zeros(len(self.stems) + VOTERS + 1)
        x[stems] = 1
        x[len(self.stems) : -1] = [bits >> i & 1 for i in range(VOTERS)]
        x[-1] = 1
        return x

    def score(self, stems: list[int], bits: int) -> float:
        return float(1 / (1 + np.exp(-self.features(stems, bits) @ self.weights)))


def toxic_stems(texts: DataFrame, labelled: dict[int, int]) -> tuple[str, ...]:
    """Word beginnings that mark toxic texts in a bounded sample ``(text, toxic, half)``.

    ``labelled`` says how many texts have each label in all; sampled texts count for as
    many as they stand for.  What marks toxic texts in one half must also do so in the
    other, and in more texts than chance explains, given how many beginnings are tried.
    Of several that begin alike the shortest is kept, so that other endings count too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text, *group in zip(*(column.to_pylist() for column in batch.columns)):
                words = set(WORDS.findall((text or "").lower()))
                stems = {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}
                found.update((stem, *group) for stem in stems)
        if found:
            stems, toxic, half = zip(*found)
            yield pa.RecordBatch.from_pydict({"stem": stems, "toxic": toxic, "half": half, "n": list(found.values())})

    groups = texts.select("text", F.col("toxic").cast("int"), F.col("half").cast("int"))
    counts = groups.mapInArrow(count, "stem string, toxic bigint, half bigint, n bigint")
    sampled = {label: min(n, LABELLED_DOCUMENTS) for label, n in labelled.items()}
    stands_for = {label: labelled[label] / n for label, n in sampled.items()}

    def texts_with(label: int, half: int) -> Column:
        return F.sum(F.when((F.col("toxic") == label) & (F.col("half") == half), F.col("n")).otherwise(0))

    names = {"clean0": (0, 0), "clean1": (0, 1), "toxic0": (1, 0), "toxic1": (1, 1)}
    tried = counts.groupBy("stem").agg(F.sum("n").alias("all"), *(texts_with(*of).alias(name) for name, of in names.items()))
    tried = keep(tried.where(F.col("all") >= MIN_TOXIC_TEXTS), "stems")
    # In so many texts, all toxic by chance, no more than CHANCE_STEMS of them occur.
    share = (sampled.get(1, 0) + 1) / (sum(sampled.values()) + 2)
    least = max(MIN_TOXIC_TEXTS, math.log(max(tried.count(), 1) / CHANCE_STEMS) / -math.log(share))
    marked = tried.withColumn("bad", F.col("toxic0") + F.col("toxic1")).where(F.col("bad") >= least)
    for half in "01":
        toxic, clean = (F.col(f"{name}{half}") * stands_for.get(label, 1.0) for label, name in ((1, "toxic"), (0, "clean")))
        marked = marked.where((toxic > 0) & (toxic >= MIN_PRECISION * (toxic + clean)))
    shorter = marked.select(F.col("stem").alias("start"))
    for n in STEM_LENGTHS:
        start = F.left("stem", F.lit(n))
        marked = marked.join(shorter, (start == F.col("start")) & (F.length("stem") > n), "left_anti")
    # No more than the words of a bounded sample.
    return tuple(r["stem"] for r in marked.select("stem").orderBy(F.desc("bad"), "stem").collect())


def vote_probabilities(bits: np.ndarray, label: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of a toxic text for each combination of votes.

    ``label`` is 0 or 1 where known, else -1; ``count`` says how many texts there are.
    Expectation maximisation finds the rates at which voters vote in either class.
    Voters that still agree within a class are correlated; their evidence is divided
    among them.
    """
    votes = (bits[:, None] >> np.arange(VOTERS) & 1).astype("f8")
    known = label >= 0
    chance = np.where(known, label, np.clip(votes[:, : LEXICONS + 1].max(1), 0.05, 0.9))
    share = np.ones(VOTERS)
    for _ in range(rounds):
        weight = np.stack([count * (1 - chance), count * chance])
        rate = (weight @ votes + 0.1) / (weight.sum(1)[:, None] + 1)
        prior = (weight.sum(1) + 1) / (count.sum() + 2)
        related = np.zeros((VOTERS, VOTERS))
        for w, r in zip(weight, rate):
            apart = votes - r
            spread = (apart * w[:, None]).T @ apart / (w.sum() + 1)
            size = np.sqrt(np.diag(spread)) + 1e-9
            related = np.maximum(related, np.clip(spread / np.outer(size, size), 0, 1))
        share = 1 / (1 + related.sum(1) - np.diag(related))
        evidence = votes * np.log(rate[1] / rate[0]) + (1 - votes) * np.log((1 - rate[1]) / (1 - rate[0]))
        odds = np.log(prior[1] / prior[0]) + evidence @ share
        chance = np.where(known, label, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance


def fit_weights(x: np.ndarray, target: np.ndarray, count: np.ndarray, steps: int = 25, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; a row stands for ``count`` texts."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (target - p)) - ridge * weights
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def confirmed_stems(model: ToxicityModel, votes: DataFrame) -> tuple[ToxicityModel, DataFrame]:
    """The model and its ``votes`` without stems that are not precise over all labelled texts."""
    known = votes.where("label >= 0").select(F.explode("stems").alias("stem"), "label")
    precise = {r["stem"] for r in known.groupBy("stem").agg(F.avg("label").alias("p")).where(F.col("p") >= MIN_PRECISION).collect()}
    if len(precise) == len(model.stems):
        return model, votes
    kept = sorted(precise)
    place = F.array(*(F.lit(kept.index(i) if i in precise else -1) for i in range(len(model.stems))))
    stems = F.filter(F.transform("stems", lambda s: F.get(place, s)), lambda s: s >= 0)
    other = (1 << VOTERS) - (1 << LEXICONS) - (1 << SEVERAL_STEMS)  # votes that do not depend on the lexicon
    bits = f"""aggregate(stems, bits & {other}, (b, s) -> b | shiftleft(1, s % {LEXICONS}))
        | if(size(stems) > 1, {1 << SEVERAL_STEMS}, 0)"""
    votes = votes.withColumn("stems", stems).withColumn("bits", F.expr(bits))
    return ToxicityModel(tuple(model.stems[i] for i in kept)), votes


def labelled_votes(votes: DataFrame, total: dict[int, int]) -> list[Row]:
    """``(stems, bits, label, n)`` of a repeatable sample of the labelled votes, equal ones in one row.

    It has about CLASSIFIER_DOCUMENTS texts of each label, or all of them; ``n`` is how many
    texts a row stands for, so that the labels keep their numbers, ``total``.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    taken = [(F.col("label") == k) & (place < int(CLASSIFIER_DOCUMENTS / n * (1 << 30))) for k, n in total.items()]
    rows = votes.where(reduce(or_, taken, F.lit(False))).groupBy("stems", "bits", "label").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.orderBy("stems", "bits", "label").collect()
    sampled = Counter()
    for r in rows:
        sampled[r["label"]] += r["n"]
    return [Row(**r.asDict() | {"n": r["n"] * total[r["label"]] / sampled[r["label"]]}) for r in rows]


def training_rows(model: ToxicityModel, votes: DataFrame, counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, chance of a toxic text and number of texts to fit the classifier to.

    ``counts`` has ``(bits, label, n, chance)``.  Labelled texts come from a sample.  All
    unlabelled ones count: those with the same votes share a row, which has for each stem
    the share of them that contain it.
    """
    chance = {(r.bits, r.label): r.chance for r in counts.itertuples()}
    known = counts[counts["label"] >= 0].groupby("label")["n"].sum().to_dict()
    sample = labelled_votes(votes, known)
    features = [model.features(r["stems"], r["bits"]) for r in sample]
    rows = [(chance[r["bits"], r["label"]], r["n"]) for r in sample]
    with_stem = votes.where("label < 0").select("bits", F.explode("stems").alias("stem")).groupBy("bits", "stem").agg(F.count(F.lit(1)).alias("n"))
    found = with_stem.toPandas()  # at most every stem with every combination of votes
    for r in counts[counts["label"] < 0].itertuples():
        x = model.features([], r.bits)
        own = found[found["bits"] == r.bits]
        x[own["stem"].to_numpy("i8")] = own["n"] / r.n
        features.append(x)
        rows.append((r.chance, r.n))
    target, n = np.array(rows, "f8").T
    return np.array(features), target, n * min(1, 3 * CLASSIFIER_DOCUMENTS / n.sum())


def train_with_votes(docs: DataFrame, labels: DataFrame) -> tuple[ToxicityModel, DataFrame]:
    """A model, and ``(doc_id, stems, bits)`` of every row of ``docs``; learns from ``docs`` and the known ``labels`` (``doc_id, toxic``).

    The lexicon comes from a bounded sample of labelled texts.  The voters then look at
    every document, and their votes are counted over all of them, with all labels; stems
    that do not hold there are dropped.  The classifier learns from these counts, and from a
    sample of the labelled texts in which both labels keep their true share by weight.
    Null labels and ids are ignored; without any labels the list of insults still votes.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    labelled = {r["_toxic"]: r["n"] for r in known.groupBy("_toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = F.broadcast(sample_per_label(known, "_toxic", LABELLED_DOCUMENTS))  # a bounded number of ids
    half = F.xxhash64("doc_id").bitwiseAND(F.lit(1)).alias("half")
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("_toxic").alias("toxic"), half)
    model = ToxicityModel(toxic_stems(texts, labelled))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.votes(t.as_py()) for t in batch.column(1)]
            stems, bits = pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), stems, bits], names=["doc_id", "stems", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    votes = docs.select("doc_id", "text").mapInArrow(vote, f"doc_id {kind}, stems array<int>, bits int")
    label = F.coalesce("_toxic", F.lit(-1)).alias("label")
    votes = keep(votes.join(known, "doc_id", "left").select("doc_id", "stems", "bits", label), "votes")
    model, votes = confirmed_stems(model, votes)
    counts = votes.groupBy("bits", "label").agg(F.count(F.lit(1)).alias("n")).orderBy("bits", "label").toPandas()
    if len(counts):
        bits, known_labels, n = (counts[c].to_numpy() for c in ("bits", "label", "n"))
        counts["chance"] = vote_probabilities(bits, known_labels, n.astype("f8"))
        model.weights = fit_weights(*training_rows(model, votes, counts))
    return model, votes.select("doc_id", "stems", "bits")


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model alone; see ``train_with_votes``."""
    return train_with_votes(docs, labels)[0]


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """Score of a whole text, from 0 to 1 (null: empty).  Only the text goes to Python."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(*model.votes(t.as_py())) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the score of ``text`` (replacing such a column)."""
    return docs.withColumn("toxicity", toxicity_of("text", model))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, by a model trained on them."""
    return docs.where(toxicity_of("text", train(docs, labels)) < threshold)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: three quarters of them, by a hash of the id."""
    return labels.where(fold("doc_id", FOLDS) != HELD_OUT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``(doc_id, held_out, score, predicted)``.

    Scores come from the votes that training has already gathered from all whole texts.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model, votes = train_with_votes(docs, training_labels(read(spark, data_dir, "labels")))

    def score(stems: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array(map(model.score, stems.to_pylist(), bits.to_pylist()), pa.float64())

    scored = votes.select("doc_id", F.arrow_udf(score, "double")("stems", "bits").alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
