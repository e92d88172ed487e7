"""Count operators: word counts, length histograms and their partial forms.

Each aggregate is a plain ``groupBy``; Spark plans a partial (map-side) hash
aggregate before the shuffle, so frequent words and the four histogram keys are
combined where the tokens are produced and only one row per key and task crosses
the network.  No salting is needed because no key reaches the shuffle unreduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import length_category, token_array, utf16_length
from wordtally.operators.tokens import classify_length, tokenize


def word_count(df: DataFrame, col: str = "line", *, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct token: ``(*by, word, cnt)``."""
    tokens = tokenize(df, col, keep=list(by))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def source_word_counts(df: DataFrame, col: str = "line", *, by: Sequence[str]) -> DataFrame:
    """Term frequencies per source key (file, document, ...): ``(*by, word, cnt)``.

    Grouping on a logical key keeps the result independent of how the input is
    partitioned.  The shuffle is keyed by (source, word), so one huge source is
    spread over many tasks.
    """
    if not by:
        raise ValueError("source_word_counts needs at least one key column")
    return word_count(df, col, by=by)


def length_histogram(df: DataFrame, col: str = "line", *, by: Sequence[str] = ()) -> DataFrame:
    """Token occurrences per length category: ``(*by, category, cnt)``.

    The category is computed before the partial aggregate, so each task sends at
    most four rows per ``by`` group to the shuffle.
    """
    tokens = tokenize(df, col, keep=list(by))
    return (
        tokens.select(*by, length_category(utf16_length("word")).alias("category"))
        .groupBy(*by, "category")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def length_distribution(df: DataFrame, col: str = "line", *, by: Sequence[str] = ()) -> DataFrame:
    """Token occurrences and distinct words per exact length.

    Columns ``(*by, word_len, cnt, distinct_words)``.  Words are first counted per
    (length, word) — spread by word — and then summed per length, which avoids a
    distinct-count buffer per length.
    """
    per_word = classify_length(word_count(df, col, by=by), "word")
    return per_word.groupBy(*by, "word_len").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("distinct_words")
    )


def line_word_counts(df: DataFrame, col: str = "line", *, keys: Sequence[str]) -> DataFrame:
    """Term frequencies inside each row: ``(*keys, word, cnt)``.

    Counting stays inside the row: the tokens are sorted, the indexes where a run
    of equal words ends are found, and neighbouring indexes are subtracted.  The
    plan has no exchange, and identical rows are counted separately.
    """
    sorted_tokens = df.select(*keys, F.sort_array(token_array(col)).alias("_toks"))
    last = F.size("_toks") - 1
    run_ends = F.filter(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: (i == last) | (F.get(F.col("_toks"), i) != F.get(F.col("_toks"), i + 1)),
    )
    # An empty array yields no run ends: get() past the end is null, so the
    # comparison is null and the index is filtered out.
    ends = sorted_tokens.select(*keys, "_toks", run_ends.alias("_ends"))
    runs = F.transform(
        F.col("_ends"),
        lambda e, j: F.struct(
            F.get(F.col("_toks"), e).alias("word"),
            (e - F.when(j == 0, F.lit(-1)).otherwise(F.get(F.col("_ends"), j - 1))).cast("bigint").alias("cnt"),
        ),
    )
    return ends.select(*keys, F.inline(runs))


def checked_sum(c: str) -> Column:
    """Sum of a 64-bit column that raises on overflow whatever the session's ANSI setting.

    ``try_sum`` yields null when the total does not fit in 64 bits; a null total
    over non-null inputs is then turned into an error instead of a wrapped value.
    """
    total = F.try_sum(c)
    return F.when(total.isNull() & (F.count(c) > 0), F.raise_error(F.lit("count total exceeds 64 bits"))).otherwise(
        total
    )


# Stored counts that one task merges, so that its hash table stays small (about 100 MB).
COUNTS_PER_TASK = 250_000


def spread_counts(stored: DataFrame, *keys: str) -> DataFrame:
    """Deal stored counts by ``keys`` over as many tasks as their number asks for, to be merged there.

    Partial counts hold few repeats, so summing them while they are read would only fill a
    hash table as large as the part of a file that a task reads.
    """
    return stored.repartition(stored.count() // COUNTS_PER_TASK + 1, *keys)


def merge_counts(
    *dfs: DataFrame, key: str = "word", cnt: str = "cnt", by: Sequence[str] = ()
) -> DataFrame:
    """Sum partial count tables by key: ``(*by, key, cnt)``.

    Merging is order-free, so any grouping of the inputs gives the same totals.
    Sums are 64-bit; an overflow raises an error instead of wrapping.
    """
    if not dfs:
        raise ValueError("merge_counts needs at least one input")
    union = dfs[0].select(*by, key, F.col(cnt).cast("bigint").alias(cnt))
    for other in dfs[1:]:
        union = union.unionByName(other.select(*by, key, F.col(cnt).cast("bigint").alias(cnt)))
    return union.groupBy(*by, key).agg(checked_sum(cnt).cast("bigint").alias(cnt))
