"""Language identification: known words first, then ever shorter character sequences.

A word seen in training counts with its log frequency in each language.  For any other
word the longest character sequences that training has seen decide, from four
characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.sampling import fold, sample_per_label
from wordtally.llm.tables import read

WORDS = re.compile(r"[^\W\d_]+")
LONGEST_SEQUENCE = 4
UNDETERMINED = "und"
# Training documents per language, and how often a word or sequence must occur in them.
TRAINING_DOCUMENTS = 500
MIN_COUNT = 4
REMEMBERED_WORDS = 500_000
FOLDS, HELD_OUT = 5, 0


def sequences(word: str, n: int) -> list[str]:
    """Character sequences of a word; its ends count as characters."""
    marked = f"<{word}>"
    return [f"{n}{marked[i : i + n]}" for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and character sequences per language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """``counts`` has (language, term, count); sequences start with their length."""
        self.languages = sorted({language for language, _, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        self.row = {term: i for i, term in enumerate(dict.fromkeys(term for _, term, _ in counts))}
        table = np.full((len(self.row), len(column)), 0.5)
        for language, term, n in counts:
            table[self.row[term], column[language]] += n
        # Words and each length of sequence are distributions of their own.
        kind = np.array([int(term[0]) if term[0].isdigit() else 0 for term in self.row], "i8")
        for n in np.unique(kind):
            table[kind == n] /= table[kind == n].sum(0)
        self.parts: dict[int, dict[str, int]] = {n: {} for n in range(LONGEST_SEQUENCE + 1)}
        for (term, row), n in zip(self.row.items(), kind.tolist()):
            self.parts[n][term[bool(n) :]] = row
        self.table = np.vstack([np.log(table), np.zeros(len(column))])
        self._forget()

    def _forget(self) -> None:
        """Rows of words, to which unseen ones are added as they come, up to a bound."""
        self.rows = dict(self.parts[0])
        self.evidence = np.zeros((len(self.table) + REMEMBERED_WORDS, len(self.languages)))
        self.evidence[: len(self.table)] = self.table
        self.used = len(self.table)

    def learn(self, words: list[str]) -> None:
        """Evidence of unseen words: the mean over their longest known sequences."""
        if not words:
            return
        rows, starts = [], []
        for word in words:
            starts.append(len(rows))
            marked = f"<{word}>"
            for n in range(LONGEST_SEQUENCE, 0, -1):
                known = self.parts[n]
                if found := [known[s] for i in range(len(marked) - n + 1) if (s := marked[i : i + n]) in known]:
                    rows += found
                    break
            else:
                rows.append(-1)  # nothing known: the last row is zero
        sums = np.add.reduceat(self.table[rows], starts)
        self.evidence[self.used : self.used + len(words)] = sums / np.diff([*starts, len(rows)])[:, None]
        self.rows.update(zip(words, range(self.used, self.used + len(words))))
        self.used += len(words)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 without a letter or a trained language."""
        counts = Counter(WORDS.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        total, words, times = np.zeros(len(self.languages)), list(counts), np.fromiter(counts.values(), "f8", len(counts))
        for at in range(0, len(words), REMEMBERED_WORDS):
            part = words[at : at + REMEMBERED_WORDS]
            unseen = [w for w in part if w not in self.rows]
            if self.used + len(unseen) > len(self.evidence):
                self._forget()
                unseen = [w for w in part if w not in self.rows]
            self.learn(unseen)
            total += times[at : at + len(part)] @ self.evidence[list(map(self.rows.__getitem__, part))]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(docs: DataFrame, n: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model from up to ``n`` documents of each non-null ``lang`` in ``docs``.

    The sample bounds the model, which is small enough for every worker.
    """
    chosen = sample_per_label(docs, "lang", n).select("doc_id", F.col("lang").alias("_lang"))
    texts = docs.join(F.broadcast(chosen), "doc_id").where("lang = _lang").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[language].update(WORDS.findall((text or "").lower()))
        terms = Counter({(language, word): n for language, found in words.items() for word, n in found.items()})
        for (language, word), times in list(terms.items()):
            for n in range(1, LONGEST_SEQUENCE + 1):
                for part in sequences(word, n):
                    terms[language, part] += times
        if terms:
            languages, words = zip(*terms)
            yield pa.RecordBatch.from_pydict({"lang": languages, "term": words, "n": list(terms.values())})

    counts = texts.mapInArrow(count, "lang string, term string, n bigint").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return LanguageModel([tuple(r) for r in counts.where(F.col("n") >= MIN_COUNT).collect()])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole text (replacing such columns)."""
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(batch.schema.get_field_index("text"))]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``(doc_id, held_out, lang_pred, score)``.

    A fifth of the documents is held out from training (null ids are not used either).
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
