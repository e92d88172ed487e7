"""Corpus-wide word counts written as ``word<TAB>count`` result files.

Each query writes into a fresh folder under the shared checkpoint folder (the
writer refuses an existing one) and returns the rows read back from the files,
with the file number or line position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import utf16_length
from wordtally.plans.line_counts import word_count_of_lines
from wordtally.session import new_output_dir
from wordtally.sinks.text import parse_count_record, read_counts, write_counts, write_routed
from wordtally.sources.files import read_numbered_lines


def write_word_counts(spark: SparkSession, data_dir: str, num_files: int = 4) -> DataFrame:
    """Write the word count over ``num_files`` files: ``(output_file, word, cnt)`` read back."""
    path = new_output_dir(spark, "word-counts")
    write_counts(word_count_of_lines(spark, data_dir), path, key="word", num_files=num_files)
    return read_counts(spark, path).select("output_file", F.col("key").alias("word"), "cnt")


def sorted_count_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word count as one file ascending by UTF-8 bytes: ``(line_no, word, cnt)``.

    A single file has a single writer; everything before it (tokenizing and the
    partial and final count) is distributed, and the sort spills to disk.
    """
    path = new_output_dir(spark, "sorted-counts")
    write_counts(word_count_of_lines(spark, data_dir), path, key="word", num_files=1)
    lines = read_numbered_lines(spark, path)
    key, cnt, _ = parse_count_record("line")
    return lines.select("line_no", key.alias("word"), cnt.alias("cnt"))


def write_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word count into two files by length: ``(output_file, word, cnt)`` read back.

    Words of 1 to 7 UTF-16 code units (short and medium) go to file 0, longer
    ones to file 1.  The length is computed once per distinct word.
    """
    path = new_output_dir(spark, "words-by-category")
    counts = word_count_of_lines(spark, data_dir)
    route = F.when(utf16_length("word") <= 7, F.lit(0)).otherwise(F.lit(1))
    write_routed(counts, path, key="word", output_file=route, num_files=2)
    return read_counts(spark, path).select("output_file", F.col("key").alias("word"), "cnt")
