"""Best-fit-decreasing packing of token pieces into sequences of fixed capacity.

Best fit decreasing puts the longest piece first, each into the open sequence with the
least room that still holds it.  Pieces of equal length are interchangeable, so the
packing is decided on the histogram of lengths, which has at most ``capacity`` rows
however many pieces there are.  A segment tree over the remaining capacities finds the
tightest open sequences.  The result is the same as placing the pieces one by one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import keep, read, unused_name

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Words whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 350_000
# Texts whose ids a worker holds before it hands them on.
TEXTS_AT_ONCE = 256
# Words of Latin letters, with a punctuation mark or without.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


class OpenSequences:
    """Groups of open sequences by remaining capacity, under a segment tree.

    A group is a run of consecutive sequence ids with the same room left.  Each tree
    node counts the groups below it, so the tightest fit takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.groups.setdefault(room, []).append((first, n))
            self._change(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._change(room, -1)
        return self.groups[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length``, or None."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def packing_plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``(length, rank, per, sequence, offset)``.

    From ``rank`` on (until the next row of that length), the pieces of a length fill
    sequences ``sequence, sequence + 1, ...`` with ``per`` pieces each, starting at
    ``offset`` in each of them.
    """
    open_sequences, plan, used = OpenSequences(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = open_sequences.tightest(length)
            if room is None:
                room, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            else:
                first, n = open_sequences.take(room)
            per = room // length
            full = min(n, left // per)
            plan.append((length, rank, per, first, capacity - room))
            open_sequences.add(room - per * length, first, full)
            rest = left - full * per if full < n else 0
            if rest:
                open_sequences.add(room - rest * length, first + full, 1)
            open_sequences.add(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * per + rest, left - full * per - rest
    return np.array(plan, "i8").reshape(-1, 5)


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, *, length: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: best-fit-decreasing placement.

    ``length`` must be from 1 to ``capacity``; other rows (null too) raise an error.
    Repeated rows are packed as often as they occur.  Existing columns named
    ``sequence_id`` or ``offset`` are replaced.  Every piece gets its rank among those
    of its length from a running number within its task plus the counts of the tasks
    before, so no length gathers in one task.
    """
    items = items.drop("sequence_id", "offset")
    lane, seq = unused_name(items, "lane"), unused_name(items, "seq")
    schema = items.select("*", F.lit(0).alias(lane), F.lit(0).cast("bigint").alias(seq)).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, "i8")
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(length))
            lengths = column.fill_null(0).to_numpy(zero_copy_only=False).astype("i8")
            if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity):
                raise ValueError(f"{length} must be from 1 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            starts = np.searchsorted(ordered, ordered)
            ranks = np.empty(len(lengths), "i8")
            ranks[order] = seen[ordered] + np.arange(len(lengths)) - starts
            seen += np.bincount(lengths, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(lengths), task, "i4")), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, lane, seq])

    numbered = keep(items.mapInArrow(number, schema), "pieces")
    counts = numbered.groupBy(length, lane).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(length).orderBy(lane).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(length, lane, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    ranked = numbered.join(bases, [length, lane]).withColumn(seq, F.col(seq) + F.col("_base"))
    ranked = ranked.select(*items.columns, seq)

    histogram = {r[0]: r[1] for r in counts.groupBy(length).agg(F.sum("_n")).collect()}  # at most capacity rows
    plan = packing_plan(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    stride = int(max(histogram.values(), default=0)) + 1
    keys = plan[:, 0] * stride + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index(length)).to_numpy(zero_copy_only=False).astype("i8")
            rank = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, lengths * stride + rank, side="right") - 1] if len(rank) else plan[:0]
            sequence, nth = np.divmod(rank - row[:, 1], row[:, 2])
            columns = [*batch.columns[:-1], pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + nth * lengths)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    places = items.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return ranked.mapInArrow(place, places.schema)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and cut them: ``(doc_id, piece, start, length, ids)``.

    A document is its token ids followed by the end-of-document id; a null text counts
    as empty.  ``ids`` holds a piece's ids as little-endian 32-bit integers.  The
    tokenizer must drop white space, as texts are encoded word by word, each distinct
    word once per worker.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    width = 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(tokenizer_file)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.of_text(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    for name, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, part)):
                        rows[name].append(value)
            types = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(values, kind) for values, kind in zip(rows.values(), types)]
            yield pa.RecordBatch.from_arrays(arrays, names=list(rows))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(encode, schema)


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids, as bytes, of the words asked for so far.

    Words of Latin letters with at most one mark behind them go to the vocabulary's merges
    directly, lower-cased and in two parts, as the tokenizer itself would split them; all
    others take the tokenizer's whole way.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.characters = byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if not (plain := PLAIN_WORD.fullmatch(text)):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif plain[2]:
            ids = self[plain[1].encode()] + self.merged(plain[2])
        elif (lower := text.lower()) != text:
            ids = self[lower.encode()]
        else:
            ids = self.merged(text)
        self[word] = ids
        return ids

    def merged(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece.

    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``; the checksum
    is over the piece's ids.
    """
    return pack_texts(read(spark, data_dir, "documents"))


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, keeping a checksum of each piece's ids instead of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"))
    # Written before they are packed, so that no task runs the tokenizer and the packing's own worker at once.
    return pack(keep(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "tokenized"))
