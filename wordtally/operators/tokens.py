"""Row-level operators: line splitting, tokenizing and length classification.

All three stay inside the row (``posexplode`` / column expressions), so they add
no shuffle and pass every other column through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import length_category, line_array, token_array, utf16_length


def _others(df: DataFrame, keep: Sequence[str] | None, drop: str) -> list[str]:
    if keep is not None:
        return list(keep)
    return [c for c in df.columns if c != drop]


def split_lines(
    df: DataFrame,
    col: str = "text",
    *,
    keep: Sequence[str] | None = None,
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """One row per line of ``col``, with its 1-based ``line_no`` (bigint).

    Lines end at LF, CR or CRLF; a final terminator adds no line; empty lines in
    between are kept.  Null or empty text gives no rows.  ``keep`` names the
    columns carried along (default: all but ``col``).
    """
    others = _others(df, keep, col)
    return df.select(*others, F.posexplode(line_array(col)).alias("_pos", line)).select(
        *others, (F.col("_pos") + 1).cast("bigint").alias(line_no), line
    )


def tokenize(
    df: DataFrame,
    col: str = "line",
    *,
    keep: Sequence[str] | None = None,
    word: str = "word",
    position: str | None = None,
) -> DataFrame:
    """One row per token occurrence of ``col``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and form
    feed, unchanged.  With ``position`` set, the token's 1-based place in its text
    is added as an int column of that name.
    """
    others = _others(df, keep, col)
    if position is None:
        return df.select(*others, F.explode(token_array(col)).alias(word))
    return df.select(*others, F.posexplode(token_array(col)).alias("_pos", word)).select(
        *others, (F.col("_pos") + 1).cast("int").alias(position), word
    )


def classify_length(df: DataFrame, col: str = "word") -> DataFrame:
    """Add ``word_len`` (UTF-16 code units, int) and ``category`` for ``col``."""
    return df.withColumn("word_len", utf16_length(col).cast("int")).withColumn(
        "category", length_category("word_len")
    )
