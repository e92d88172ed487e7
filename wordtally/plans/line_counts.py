"""Counts over the delivered line records of the corpus directories.

Every query here reads ``file_lines`` and ``corpus_files``: repeated deliveries of
a (file_id, byte_offset) line count once, null lines give nothing, and files whose
name starts with ``_`` or ``.`` are skipped (files missing from the listing are
kept).  Tokens are maximal runs of characters other than space, tab, LF, CR and
form feed, compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import (
    length_distribution,
    length_histogram,
    line_word_counts,
    source_word_counts,
    word_count,
)
from wordtally.operators.tokens import classify_length, tokenize
from wordtally.plans.inputs import lines_of_corpus


def length_histogram_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences in the four word-length categories: ``(category, cnt)``."""
    return length_histogram(lines_of_corpus(spark, data_dir), "line")


def word_count_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token: ``(word, cnt)``."""
    return word_count(lines_of_corpus(spark, data_dir), "line")


def word_counts_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies inside each line: ``(file_id, byte_offset, word, cnt)``.

    Counted inside the row after the dedup, so no further shuffle is planned.
    """
    lines = lines_of_corpus(spark, data_dir).select("file_id", "byte_offset", "line")
    return line_word_counts(lines, "line", keys=["file_id", "byte_offset"])


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies per file: ``(file_id, word, cnt)``."""
    lines = lines_of_corpus(spark, data_dir).select("file_id", "line")
    return source_word_counts(lines, "line", by=["file_id"])


def length_histogram_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts per file: ``(file_id, category, cnt)``."""
    lines = lines_of_corpus(spark, data_dir).select("file_id", "line")
    return length_histogram(lines, "line", by=["file_id"])


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct words per exact length: ``(word_len, cnt, distinct_words)``."""
    return length_distribution(lines_of_corpus(spark, data_dir), "line")


def word_count_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count with length and category: ``(word, word_len, category, cnt)``.

    Lengths are computed once per distinct word, after the aggregate.
    """
    counts = word_count_of_lines(spark, data_dir)
    return classify_length(counts, "word").select("word", "word_len", "category", "cnt")


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the number of files it occurs in and its total: ``(word, files, cnt)``."""
    per_file = word_counts_per_file(spark, data_dir)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt")
    )


def tokenize_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``(file_id, byte_offset, token_no, word)``."""
    lines = lines_of_corpus(spark, data_dir).select("file_id", "byte_offset", "line")
    return tokenize(lines, "line", position="token_no")


def classify_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences with length and category: ``(file_id, byte_offset, token_no, word, word_len, category)``."""
    return classify_length(tokenize_corpus_lines(spark, data_dir), "word")


# Reference SQL (DuckDB dialect) for the queries above, over tables registered
# under their own names.  Used by the tests to check the Spark plans.
CLEAN_LINES_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines WHERE line IS NOT NULL),
kept AS (
  SELECT r.file_id, r.byte_offset, r.line FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
toks AS (
  SELECT file_id, byte_offset, line,
         regexp_extract_all(line, '[^ \t\n\r\f]+') AS arr FROM kept),
tokens AS (
  SELECT file_id, byte_offset, generate_subscripts(arr, 1) AS token_no, unnest(arr) AS word FROM toks),
sized AS (
  SELECT *, length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::INT AS word_len FROM tokens),
classed AS (
  SELECT *, CASE WHEN word_len <= 4 THEN 'Short words' WHEN word_len <= 7 THEN 'Medium words'
                 WHEN word_len <= 10 THEN 'Long words' ELSE 'Extra-long words' END AS category
  FROM sized)
"""

LENGTH_HISTOGRAM_SQL = CLEAN_LINES_SQL + "SELECT category, count(*) AS cnt FROM classed GROUP BY category"
WORD_COUNT_SQL = CLEAN_LINES_SQL + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"
LINE_WORD_COUNTS_SQL = (
    CLEAN_LINES_SQL + "SELECT file_id, byte_offset, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
FILE_WORD_COUNTS_SQL = CLEAN_LINES_SQL + "SELECT file_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
FILE_LENGTH_HISTOGRAM_SQL = (
    CLEAN_LINES_SQL + "SELECT file_id, category, count(*) AS cnt FROM classed GROUP BY ALL"
)
WORD_LENGTH_DISTRIBUTION_SQL = (
    CLEAN_LINES_SQL
    + "SELECT word_len, count(*) AS cnt, count(DISTINCT word) AS distinct_words FROM sized GROUP BY word_len"
)
WORD_COUNT_BY_CATEGORY_SQL = (
    CLEAN_LINES_SQL + "SELECT word, any_value(word_len) AS word_len, any_value(category) AS category, "
    "count(*) AS cnt FROM classed GROUP BY word"
)
WORD_FILE_FREQUENCY_SQL = (
    CLEAN_LINES_SQL + "SELECT word, count(DISTINCT file_id) AS files, count(*) AS cnt FROM tokens GROUP BY word"
)
TOKENIZE_LINES_SQL = CLEAN_LINES_SQL + "SELECT file_id, byte_offset, token_no::INT AS token_no, word FROM tokens"
CLASSIFY_WORD_LENGTHS_SQL = (
    CLEAN_LINES_SQL
    + "SELECT file_id, byte_offset, token_no::INT AS token_no, word, word_len, category FROM classed"
)
