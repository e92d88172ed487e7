"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, split into a ring of segments.  If two fingerprints differ
in at most ``d`` bits, then from some segment on, every chain of ``l`` consecutive
segments out of ``m`` differs in at most ``l * d / m`` bits.  The first segments of such
a chain have a budget of zero, so they are equal and serve as the join key; the longer
chains are checked inside the join, before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.tables import keep, read, unused_name

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are separated by ASCII white space, with A-Z lower-cased.  Every run of
    ``shingle`` words counts, repeats included; a shorter text is one shingle, and a
    text without words has fingerprint 0.  A bit is set if it is set in more than half
    of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), HASH_SEED)]
    else:
        hashes = [digest(b" ".join(run), HASH_SEED) for run in zip(*(words[i:] for i in range(shingle)))]
    table = np.array(hashes, "<u8").view("u1").reshape(-1, 8)
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(table), 1 << 16):
        ones += np.unpackbits(table[at : at + (1 << 16)], axis=1, bitorder="little").sum(0, dtype="u4")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` in place of ``text``; a null text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(0)]
            columns = [pa.array(prints, pa.int64()), *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", *batch.schema.names[1:]])

    others = docs.drop("text", "fingerprint")
    schema = others.select(F.lit(0).cast("bigint").alias("fingerprint"), "*").schema
    rows = docs.select(F.col("text").cast("binary").alias("text"), *others.columns)
    return rows.mapInArrow(hashed, schema)


def _ring(segments: int) -> list[int]:
    """Bit masks of the ring's segments, as even as possible."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("bigint")


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: all pairs of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one column of distinct fingerprints.  With ``2 * distance + 1``
    segments, a chain starts with two equal ones.
    """
    segments = 2 * distance + 1
    masks = _ring(segments)

    def chain(start: int, length: int) -> Column:
        return _signed(sum(masks[(start + i) % segments] for i in range(length)))

    budgets = [length * distance // segments for length in range(1, segments + 1)]
    equal = sum(b == 0 for b in budgets)
    (name,) = prints.columns
    value = F.col(name)
    keyed = prints.select(
        value.alias("value"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("start"), value.bitwiseAND(chain(i, equal)).alias("part")) for i in range(segments)])).alias("key"),
    ).select("value", "key.start", "key.part")
    left, right = keyed.withColumnRenamed("value", "a"), keyed.withColumnRenamed("value", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # Longer chains, from the shortest on; those that end the ring are the full check.
    within = F.col("a") < F.col("b")
    for length in range(equal + 1, segments + 1):
        mask = F.element_at(F.array(*[chain(i, length) for i in range(segments)]), left["start"] + 1)
        within &= F.bit_count(differing.bitwiseAND(mask)) <= budgets[length - 1]
    same = (left["start"] == right["start"]) & (left["part"] == right["part"])
    return left.join(right, same & within).select("a", "b")


def grouped(rows: DataFrame, distance: int) -> DataFrame:
    """``rows`` with ``component``, the same for all fingerprints linked to each other.

    Equal fingerprints are one node of the link graph, so copies never form pairs.
    """
    prints = rows.select("fingerprint").distinct()
    joined = connected_components(close_pairs(prints, distance)).withColumnRenamed("node", "fingerprint")
    return rows.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, *, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the least ``doc_id`` reachable over links.  Texts without words
    all have fingerprint 0 and belong together.  Null ids are ignored for the minimum.
    """
    rows = keep(with_fingerprint(docs.select("doc_id", "text"), shingle), "fingerprints")
    prints = grouped(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance)
    least = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = prints.join(least, "component").select("fingerprint", "component_id")
    return rows.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, *, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the least ``doc_id``.

    Of repeated rows one stays, and so does one of all texts without words.
    """
    row, text = unused_name(docs, "_row"), unused_name(docs, "_text")
    keys = {row: F.xxhash64("doc_id", "text"), text: F.hash("text")}
    keyed = docs.withColumns(keys)
    rows = keep(with_fingerprint(keyed.select("doc_id", "text", *keys), shingle), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row, text)
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    chosen = grouped(first, distance).groupBy("component").agg(F.min("first").alias("first")).select(f"first.{row}", f"first.{text}")
    return keyed.join(chosen, list(keys), "left_semi").dropDuplicates(list(keys)).drop(*keys)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``(doc_id, fingerprint, component_id)``.

    The fingerprint is written as 16 hexadecimal digits.
    """
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
