"""Bounded, repeatable samples of labelled rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.operators.numbering import top_per_group


def fold(doc_id: str, folds: int) -> Column:
    """The row's fold: CRC-32 of its id as text, modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample_per_label(rows: DataFrame, label: str, n: int) -> DataFrame:
    """``(doc_id, label)`` of up to ``n`` ids per label, those with the least hashes.

    The number of ids of a label tells below which hash about ``n`` of them lie, so hardly
    more than these are sorted, however many tasks there are.
    """
    ids = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    totals = ids.groupBy(label).agg(F.count(F.lit(1)).alias("_total"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    likely = ids.join(totals, label).withColumn("_place", place).where(F.col("_place") * F.col("_total") <= n + 8 * math.sqrt(n) + 8)
    return top_per_group(likely, [label], [F.col("_place"), F.col("doc_id")], n).select("doc_id", label)
