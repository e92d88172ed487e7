"""Queries over files kept as raw bytes (``file_contents``: file_id, content).

Bytes decode as UTF-8 with each maximal ill-formed subsequence replaced by one
U+FFFD and one leading byte order mark dropped.  Each file is one row, so decoding
and splitting stay inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, line_array
from wordtally.operators.counts import length_histogram, word_count
from wordtally.plans.inputs import table
from wordtally.sources.corpus import content_lines, file_table


def decode_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines of every raw file: ``(file_id, line_no, line)``."""
    return content_lines(table(spark, data_dir, "file_contents"))


def _readable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded text of raw files, except bookkeeping files: ``(file_id, text)``.

    Line breaks separate tokens as well, so the whole text is tokenized at once.
    """
    contents = table(spark, data_dir, "file_contents")
    files = file_table(table(spark, data_dir, "corpus_files"))
    kept = contents.join(files, "file_id", "left").where(~F.coalesce(F.col("bookkeeping"), F.lit(False)))
    return kept.select("file_id", decode_utf8("content").alias("text"))


def content_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token in the raw files: ``(word, cnt)``."""
    return word_count(_readable_text(spark, data_dir), "text")


def content_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per length category in the raw files: ``(category, cnt)``."""
    return length_histogram(_readable_text(spark, data_dir), "text")


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def content_decoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw file decodes.

    Columns ``(file_id, bytes, has_bom, replaced, lf, crlf, cr, lines)``: size in
    bytes, whether it starts with EF BB BF, the number of U+FFFD after decoding
    (including ones already in the file), terminators by kind (CR LF counts once as
    crlf) and the number of lines a line reader yields.  Null content gives nulls.
    CR and LF are ASCII and never part of an ill-formed sequence, so counting them
    in the decoded text counts them in the bytes.
    """
    contents = table(spark, data_dir, "file_contents")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    decoded = contents.select(
        "file_id",
        F.octet_length("content").cast("bigint").alias("bytes"),
        (F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))).alias("has_bom"),
        text.alias("_text"),
        decode_utf8("content").alias("_lines_text"),
    )
    t = F.col("_text")
    crlf = _occurrences(t, "\r\n")
    return decoded.select(
        "file_id",
        "bytes",
        "has_bom",
        _occurrences(t, "\ufffd").cast("bigint").alias("replaced"),
        (_occurrences(t, "\n") - crlf).cast("bigint").alias("lf"),
        crlf.cast("bigint").alias("crlf"),
        (_occurrences(t, "\r") - crlf).cast("bigint").alias("cr"),
        F.when(t.isNotNull(), F.size(line_array("_lines_text"))).cast("bigint").alias("lines"),
    )
