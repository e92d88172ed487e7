"""Estimates: distinct words, frequent words and length quantiles.

* Distinct words use the HyperLogLog sketch aggregate, which is mergeable, keeps
  small groups in a compact list form and has a fixed size for large ones.
* Frequent words and length quantiles are exact: both reduce to aggregates that
  are already small (a word count filtered by a threshold, and a histogram of
  lengths, whose number of distinct values is tiny), so exact answers cost no
  more than sketches and meet any stated error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.tokens import tokenize

# log2 of the HyperLogLog register count; 2**14 registers give about 0.8%
# relative standard error.
DEFAULT_LG_K = 14


def approx_distinct_words(
    df: DataFrame,
    col: str = "line",
    *,
    by: Sequence[str],
    lg_k: int = DEFAULT_LG_K,
    out: str = "distinct_words_est",
) -> DataFrame:
    """Estimated number of distinct tokens per group: ``(*by, out)`` (double).

    Repeated rows do not change the value, so the input needs no deduplication.
    Groups without tokens have no row.
    """
    tokens = tokenize(df, col, keep=list(by))
    return tokens.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias(out)
    )


def distinct_word_sketches(
    df: DataFrame, col: str = "line", *, by: Sequence[str], lg_k: int = DEFAULT_LG_K, out: str = "sketch"
) -> DataFrame:
    """One HyperLogLog sketch of the distinct tokens per group: ``(*by, out)`` (binary).

    Sketches are built partially in every task and merged per group, so a huge
    group sends one small sketch per task.  Sketches of the same ``lg_k`` merge
    without loss (``merge_sketches``), so groups can be rolled up later.
    """
    tokens = tokenize(df, col, keep=list(by))
    return tokens.groupBy(*by).agg(F.hll_sketch_agg("word", lg_k).alias(out))


def merge_sketches(sketches: DataFrame, *, by: Sequence[str], sketch: str = "sketch", out: str = "distinct_words_est") -> DataFrame:
    """Union sketches per group and estimate: ``(*by, out)`` (double)."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double").alias(out)
    )


def heavy_hitters(counts: DataFrame, *, share: float = 0.001, key: str = "word") -> DataFrame:
    """Keys whose count is at least ``share`` of the total: ``(key, cnt_est, share_est)``.

    ``counts`` is an exact ``(key, cnt)`` table; the total comes from a scalar
    subquery, so nothing is collected to the driver.
    """
    total = counts.select(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(share) * total).select(
        key,
        F.col("cnt").cast("double").alias("cnt_est"),
        (F.col("cnt") / total).cast("double").alias("share_est"),
    )


def length_quantiles(
    lengths: DataFrame,
    *,
    by: Sequence[str],
    percents: Sequence[int] = (50, 90, 99),
    length: str = "word_len",
) -> DataFrame:
    """Exact length quantiles per group: ``(*by, p50, p90, ...)`` as int.

    The value for percent q is the smallest length whose cumulative share reaches
    q%.  Occurrences are first reduced to a histogram of (group, length); the
    cumulative window then runs over at most a few thousand rows per group.
    """
    hist = lengths.groupBy(*by, length).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*by).orderBy(length).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    cum = hist.select(
        *by,
        length,
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    return cum.groupBy(*by).agg(
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * q, F.col(length)))
            .cast("int")
            .alias(f"p{q}")
            for q in percents
        ]
    )
