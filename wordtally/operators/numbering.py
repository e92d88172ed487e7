"""Positions and ranks that stay distributed when one group is huge.

A plain ``row_number()`` over a window partitioned by file puts a whole file in
one task; the shared journal file holds a large share of all lines, so that task
would dominate the job.  ``number_within`` splits each group into chunks of the
ordering key, ranks inside the chunks, and offsets each chunk by the sizes of the
chunks before it, which needs only one small row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk of the ordering key, as a power of two: 2**20 byte offsets.
DEFAULT_CHUNK_BITS = 20


def with_chunk(df: DataFrame, order: str, *, chunk_bits: int = DEFAULT_CHUNK_BITS, chunk: str = "_chunk") -> DataFrame:
    """Add the chunk of a non-negative integer ordering key: ``order >> chunk_bits``."""
    return df.withColumn(chunk, F.shiftright(F.col(order), chunk_bits))


def chunk_summaries(df: DataFrame, group: str, *, chunk: str = "_chunk") -> DataFrame:
    """``(group, chunk, _n, _base)``: rows per chunk and rows in the group's earlier chunks.

    One small row per chunk; the running sum over a group's chunks is the only
    window that sees a whole group, and it sees one row per chunk.
    """
    sizes = df.groupBy(group, chunk).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def number_within(
    df: DataFrame,
    group: str,
    order: str,
    *,
    out: str = "line_no",
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    chunk: str | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based rank of ``order`` within ``group``.

    ``order`` must be a non-negative integer that is unique within its group
    (such as a byte offset among distinct lines).  Rows are ranked inside
    (group, chunk) and offset by the sizes of the earlier chunks, so a group
    larger than one task spreads over many.  Pass ``chunk`` to reuse an existing
    chunk column (for input already partitioned by group and chunk, no shuffle of
    the rows is added) and ``summaries`` to reuse ``chunk_summaries`` of ``df``,
    possibly with extra per-chunk columns, which are carried to the output.
    """
    if chunk is None:
        df = with_chunk(df, order, chunk_bits=chunk_bits)
        chunk = "_chunk"
    bases = (summaries if summaries is not None else chunk_summaries(df, group, chunk=chunk)).drop("_n")
    inside = Window.partitionBy(group, chunk).orderBy(order)
    ranked = df.withColumn("_r", F.row_number().over(inside))
    return (
        ranked.join(bases, [group, chunk], "inner")
        .withColumn(out, (F.col("_base") + F.col("_r")).cast("bigint"))
        .drop(chunk, "_base", "_r")
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based ``rank``.

    Spark inserts a partial group limit before the shuffle for a ``row_number``
    filter, so each task sends at most ``k`` rows per group; a group with a huge
    number of candidates never travels whole.  This holds for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000); beyond it, rank parts of
    the groups first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def later_minimum(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    *,
    out: str,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    chunk: str | None = None,
) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same group with a greater ``order``.

    Null when no later row exists.  ``order`` must be a non-negative integer unique
    within its group.  Like ``number_within`` it works chunk by chunk: a window
    inside each (group, chunk) plus a window over one summary row per chunk.
    """
    if chunk is None:
        df = with_chunk(df, order, chunk_bits=chunk_bits)
        chunk = "_chunk"
    chunk_min = df.groupBy(group, chunk).agg(F.min(value).alias("_cmin"))
    later_chunks = Window.partitionBy(group).orderBy(F.desc(chunk)).rowsBetween(Window.unboundedPreceding, -1)
    after = chunk_min.select(group, chunk, F.min("_cmin").over(later_chunks).alias("_after"))
    inside = Window.partitionBy(group, chunk).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_in", F.min(value).over(inside))
        .join(after, [group, chunk], "inner")
        .withColumn(out, F.least("_in", "_after"))
        .drop(chunk, "_in", "_after")
    )
