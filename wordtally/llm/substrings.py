"""Removing long byte strings that occur more than once, by sorting suffixes.

A string of ``window`` bytes repeats only if its core repeats: the half-length range in
it with the least hash.  Windows that share a core position form a run, so a text gives
about one row per hundred bytes, and most of them are unique and drop out.  A run whose
whole extent occurs again, by a 128-bit digest of its bytes, repeats throughout.  For the others, the texts around equal
cores are sorted as suffixes, to the right and, reversed, to the left of the core; the
common extensions on both sides tell exactly which windows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wordtally.llm.suffixes import PrefixHashes, SuffixOrder
from wordtally.llm.tables import keep, read

WINDOW_BYTES = 400
# Ranges around cores that a task sorts together, and the most equal cores it may get;
# windows around more frequent cores are counted by their digests instead.
SORTED_TOGETHER = 4096
MAX_EQUAL_CORES = 20_000

TEXT_KEY = ["doc_id", "text_hash"]


def digests(text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """Digests of ranges of ``text``; unlike the hashes of cores they tell any two strings apart."""
    return [blake2b(text[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist())]


def window_runs(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run, and its core's hash.

    The core of a window is the first of its half-length ranges with the least hash, so
    equal windows have equal cores at the same place.
    """
    core = window // 2
    each, width = PrefixHashes(text).every(core), window - core + 1
    least, reach = each, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    # A run ends where the least hash changes or its first place drops out.
    ends = np.flatnonzero((least[1:] != least[:-1]) | (each[: len(least) - 1] == least[:-1]))
    first, last = np.r_[0, ends + 1], np.r_[ends, len(least) - 1]
    return first, last, least[first]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, text)`` with the text as bytes (null: empty).

    The hash tells rows apart that share an id but not a text.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_hash, first, last, core, extent)`` of the runs whose core repeats."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, extents = [], [], []
            for row, text in enumerate(batch.column(2)):
                if len(text := text.as_py()) >= window:
                    first, last, core = window_runs(text, window)
                    found.append((first, last, core.view("i8")))
                    extents.append(digests(text, first, last + window))
                    rows.append(np.full(len(first), row))
            if rows:
                keys = [batch.column(i).take(pa.array(np.concatenate(rows))) for i in range(2)]
                kinds = (pa.int32(), pa.int32(), pa.int64())
                values = [pa.array(np.concatenate(v), kind) for v, kind in zip(zip(*found), kinds)]
                values.append(pa.array(chain.from_iterable(extents), pa.binary()))
                yield pa.RecordBatch.from_arrays([*keys, *values], names=[*TEXT_KEY, "first", "last", "core", "extent"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash bigint, first int, last int, core bigint, extent binary"
    every = texts.mapInArrow(runs, schema)
    # Stored first: a join right behind an aggregate can't deal a frequent core over several tasks.
    cores = keep(every.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "repeated-cores")
    return keep(every.join(cores, "core").select(*TEXT_KEY, "first", "last", "core", "extent"), "repeated-runs")


def open_ranges(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The texts around cores that need sorting.

    ``(core, equal, doc_id, text_hash, first, last, single, at, part)``: ``part`` holds
    the run's bytes and ``at`` the place of the core in it.  Of runs that agree in
    their whole extent one stands for all (``single`` is false), and cores without any
    other run are left out.
    """
    row = F.struct(*TEXT_KEY, "first", "last")
    extents = runs.groupBy("core", "extent").agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("row"))
    groups = extents.groupBy("core").agg(
        F.count(F.lit(1)).cast("int").alias("equal"), F.min("n").alias("least")
    )
    wanted = extents.join(groups.where("least = 1 AND equal > 1"), "core").select(
        "row.*", F.struct("row.first", "row.last", "core", "equal", (F.col("n") == 1).alias("single")).alias("run")
    )
    by_text = wanted.groupBy(*TEXT_KEY).agg(F.collect_list("run").alias("runs"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    joined = texts.join(by_text.withColumnsRenamed({k: f"_{k}" for k in TEXT_KEY}), same, "inner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in parts_schema]
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, wanted_runs in zip(*(batch.column(i) for i in range(4))):
                text, doc_id, text_hash = text.as_py(), doc_id.as_py(), text_hash.as_py()
                each = PrefixHashes(text).every(window // 2)
                for run in wanted_runs.as_py():
                    first, last = run["first"], run["last"]
                    at = int(each[first : first + window - window // 2 + 1].argmin())
                    part = text[first : last + window]
                    rows.append((run["core"], run["equal"], doc_id, text_hash, first, last, run["single"], at, part))
            if rows:
                arrays = [pa.array(v, f.type) for v, f in zip(zip(*rows), parts_schema)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    kind = texts.schema["doc_id"].dataType
    parts_schema = pa.schema(
        [("core", pa.int64()), ("equal", pa.int32()), ("doc_id", to_arrow_type(kind)), ("text_hash", pa.int64())]
        + [("first", pa.int32()), ("last", pa.int32()), ("single", pa.bool_()), ("at", pa.int32()), ("part", pa.binary())]
    )
    ddl = (
        f"core bigint, equal int, doc_id {kind.simpleString()}, text_hash bigint, "
        "first int, last int, single boolean, at int, part binary"
    )
    return keep(joined.select(*TEXT_KEY, "text", "runs").mapInArrow(cut, ddl), "open-ranges")


def agreeing_windows(parts: list[bytes], at: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each part also occur in another: booleans by part and offset.

    All parts hold ``window // 2`` bytes of core from ``at`` on.  Column ``o`` stands for
    the window that starts ``o`` bytes before the core; a part has ``windows`` of them,
    the first at its own start.
    """
    n, widest = len(parts), window - window // 2 + 1
    sizes = np.array([len(p) for p in parts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    text = b"".join(parts)
    right = SuffixOrder(text, starts + at, sizes - at)
    left = SuffixOrder(text[::-1], len(text) - starts - at, at)
    agree = np.zeros((n, widest), bool)
    for offset in range(widest):
        have = np.flatnonzero((offset <= at) & (offset > at - windows))
        if len(have) < 2:
            continue
        groups = []
        for order, needed in ((right, window - offset), (left, offset)):
            group = np.empty(n, "i8")
            group[order.order] = np.cumsum(order.common < needed)
            groups.append(group[have])
        _, of, count = np.unique(groups[0] * (n + 1) + groups[1], return_inverse=True, return_counts=True)
        agree[have, offset] = count[of] > 1
    return agree


def sorted_repeats(ranges: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_hash, first, last)``: repeated windows found by sorting suffixes."""

    def repeats(group: pa.Table) -> pa.RecordBatch:
        at, first, last, single = (group[c].to_numpy() for c in ("at", "first", "last", "single"))
        agree = agreeing_windows(group["part"].to_pylist(), at.astype("i8"), last - first + 1, window)
        # By start in the text: the largest offset comes first.
        edges = np.diff(np.pad(agree[:, ::-1] & single[:, None], ((0, 0), (1, 1))).astype("i1"), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1
        origin = (first + at - (agree.shape[1] - 1))[row]
        keys = [group[k].combine_chunks().take(pa.array(row)) for k in TEXT_KEY]
        spans = [pa.array((origin + begin).astype("i4")), pa.array((origin + end).astype("i4"))]
        return pa.RecordBatch.from_arrays([*keys, *spans], names=[*TEXT_KEY, "first", "last"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, SORTED_TOGETHER)
                at += part.num_rows
                held.append(part)
                if sum(b.num_rows for b in held) >= SORTED_TOGETHER:
                    table = pa.Table.from_batches(held)
                    core = table["core"].to_numpy()
                    whole = int(np.searchsorted(core, core[-1]))  # the last core may go on
                    if whole:
                        yield repeats(table.slice(0, whole))
                        held = table.slice(whole).to_batches()
        if held:
            yield repeats(pa.Table.from_batches(held))

    kind = ranges.schema["doc_id"].dataType.simpleString()
    by_core = ranges.repartition("core").sortWithinPartitions("core")
    return by_core.mapInArrow(stream, f"doc_id {kind}, text_hash bigint, first int, last int")


def counted_repeats(ranges: DataFrame, window: int) -> DataFrame:
    """The same for cores too frequent to sort in one task: windows counted by digest."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in enumerate(batch.column(batch.schema.get_field_index("part"))):
                starts = np.arange(len(part := part.as_py()) - window + 1)
                found = digests(part, starts, starts + window)
                own = batch.slice(row, 1).select(["core", *TEXT_KEY, "first", "single"])
                columns = [c.take(pa.array(np.zeros(len(found), "i4"))) for c in own.columns]
                columns[3] = pa.array((columns[3].to_numpy() + starts).astype("i4"))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=[*own.schema.names, "window"])

    kind = ranges.schema["doc_id"].dataType.simpleString()
    schema = f"core bigint, doc_id {kind}, text_hash bigint, first int, single boolean, window binary"
    every = ranges.mapInArrow(windows, schema)
    again = every.groupBy("core", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return every.where("single").join(again, ["core", "window"]).select(*TEXT_KEY, "first", F.col("first").alias("last"))


def repeated_windows(texts: DataFrame, window: int, max_equal_cores: int = MAX_EQUAL_CORES) -> DataFrame:
    """``(doc_id, text_hash, first, last)``: ranges of window starts that occur elsewhere too."""
    runs = repeated_runs(texts, window)
    again = keep(runs.groupBy("core", "extent").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-extents")
    whole = runs.join(again, ["core", "extent"]).select(*TEXT_KEY, "first", "last")
    ranges = open_ranges(texts, runs, window)
    few = F.col("equal") <= max_equal_cores
    return whole.union(sorted_repeats(ranges.where(few), window)).union(counted_repeats(ranges.where(~few), window))


def remaining(text: Column, spans: Column, window: int, kind: str) -> Column:
    """``(kept, removed)`` of a binary text without the windows that start in ``spans``.

    ``kept`` is of type ``kind``; as a string it loses characters of which only a part is
    left.  A null text gives null.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, found in zip(texts, spans):
            text, ranges = text.as_py() or b"", []
            for first, last in sorted((s["first"], s["last"]) for s in found.as_py() or ()):
                if ranges and first <= ranges[-1][1]:
                    ranges[-1][1] = max(ranges[-1][1], last + window)
                else:
                    ranges.append([first, last + window])
            edges = [0, *(edge for r in ranges for edge in r), len(text)]
            left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(left if kind == "binary" else left.decode("utf-8", "ignore"))
            removed.append([{"start": a, "end": b} for a, b in ranges])
        arrays = [pa.array(kept, pa.binary() if kind == "binary" else pa.string()), pa.array(removed, span)]
        return pa.StructArray.from_arrays(arrays, names=["kept", "removed"], mask=texts.is_null())

    return F.arrow_udf(cut, f"kept {kind}, removed array<struct<start:int,end:int>>")(text, spans)


def cut_texts(docs: DataFrame, window: int, kind: str, **options) -> DataFrame:
    """``(doc, cut)``: every row of ``docs`` and what remains of its text, null if all of it does.

    Only texts with something to remove go to Python.
    """
    spans = repeated_windows(keyed_texts(docs), window, **options).distinct()
    by_text = spans.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    by_text = by_text.withColumnsRenamed({k: f"_{k}" for k in TEXT_KEY})
    binary = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64(binary).alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    repeating = F.when(F.col("spans").isNotNull(), F.col("doc.text").cast("binary"))
    return rows.join(by_text, same, "left").select("doc", remaining(repeating, F.col("spans"), window, kind).alias("cut"))


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES, **options) -> DataFrame:
    """``docs`` with ``kept`` and ``removed``: texts without strings that repeat.

    Every byte is removed that lies in a string of ``window`` bytes which also starts
    anywhere else, in another document or in the same one.  Strings are judged on the
    input, so all their occurrences go.  ``kept`` holds the remaining bytes of the UTF-8
    text, ``removed`` the removed ranges as ``(start, end)``.  A null text counts as
    empty; repeated rows are documents of their own.  Existing columns of these names
    are replaced.
    """
    kept = F.coalesce("cut.kept", F.col("doc.text").cast("binary"), F.lit(b""))
    removed = F.coalesce("cut.removed", F.expr("cast(array() AS array<struct<start:int,end:int>>)"))
    found = cut_texts(docs.drop("kept", "removed"), window, "binary", **options)
    return found.select("doc.*", kept.alias("kept"), removed.alias("removed"))


def with_text_left(docs: DataFrame, window: int = WINDOW_BYTES, **options) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``, and ``n_chars`` to match.

    Characters of which only a part is left go too.  Texts without a repeat, null ones
    too, stay as they are.
    """
    left = F.coalesce("cut.kept", "doc.text")
    new = {"text": left} | ({"n_chars": F.length(left).cast("bigint")} if "n_chars" in docs.columns else {})
    found = cut_texts(docs, window, "string", **options)
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that repeat.

    ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``.
    """
    found = without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
