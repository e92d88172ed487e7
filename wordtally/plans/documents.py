"""Counts over a table with a text column (``documents``: doc_id, text).

Each row's text is split like a text file: lines at LF, CR or CRLF, tokens at
space, tab, LF, CR and form feed.  Null or empty text gives nothing, and repeated
rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import (
    length_histogram,
    line_word_counts,
    merge_counts,
    source_word_counts,
    word_count,
)
from wordtally.operators.tokens import classify_length, split_lines, tokenize
from wordtally.plans.inputs import documents
from wordtally.session import new_output_dir
from wordtally.sinks.text import parse_count_record, read_counts, write_category_files, write_counts
from wordtally.sources.files import read_numbered_lines


def documents_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per length category over all documents: ``(category, cnt)``."""
    return length_histogram(documents(spark, data_dir), "text")


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all documents: ``(word, cnt)``."""
    return word_count(documents(spark, data_dir), "text")


def split_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of each document: ``(doc_id, line_no, line)``."""
    return split_lines(documents(spark, data_dir), "text", keep=["doc_id"])


def documents_line_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies in each document line: ``(doc_id, line_no, word, cnt)``."""
    lines = split_lines(documents(spark, data_dir), "text", keep=["doc_id"])
    return line_word_counts(lines, "line", keys=["doc_id", "line_no"])


def documents_source_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies per document: ``(doc_id, word, cnt)``."""
    return source_word_counts(documents(spark, data_dir), "text", by=["doc_id"])


# Reference SQL (DuckDB dialect) for the queries above, over ``documents``.
DOCUMENT_TOKENS_SQL = r"""
WITH parts AS (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a
  FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, generate_subscripts(a, 1)::BIGINT AS line_no, unnest(a) AS line FROM parts),
tokens AS (
  SELECT doc_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines),
classed AS (
  SELECT *, CASE WHEN l <= 4 THEN 'Short words' WHEN l <= 7 THEN 'Medium words'
                 WHEN l <= 10 THEN 'Long words' ELSE 'Extra-long words' END AS category
  FROM (SELECT *, length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS l FROM tokens))
"""

DOCUMENTS_LENGTH_HISTOGRAM_SQL = DOCUMENT_TOKENS_SQL + "SELECT category, count(*) AS cnt FROM classed GROUP BY 1"
DOCUMENTS_WORD_COUNT_SQL = DOCUMENT_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"
SPLIT_DOCUMENT_LINES_SQL = DOCUMENT_TOKENS_SQL + "SELECT doc_id, line_no, line FROM lines"
DOCUMENTS_LINE_WORD_COUNTS_SQL = (
    DOCUMENT_TOKENS_SQL + "SELECT doc_id, line_no, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
DOCUMENTS_SOURCE_WORD_COUNTS_SQL = (
    DOCUMENT_TOKENS_SQL + "SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of each document: ``(doc_id, word)``."""
    return tokenize(documents(spark, data_dir), "text", keep=["doc_id"])


def classify_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document tokens with length and category: ``(doc_id, word, word_len, category)``."""
    return classify_length(tokenize_documents(spark, data_dir), "word")


def merged_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count rebuilt from two kinds of partial tables: ``(word, cnt)``.

    Documents spanning several lines contribute per-line counts, the others
    per-document counts, and the two partial tables are merged by word.  Every
    document lands in exactly one part, and the total equals the direct word
    count whatever the split.
    """
    docs = documents(spark, data_dir)
    multi_line = F.coalesce(F.col("text").rlike("[\\r\\n]"), F.lit(False))
    per_line = line_word_counts(
        split_lines(docs.where(multi_line), "text", keep=["doc_id"]), "line", keys=["doc_id", "line_no"]
    )
    per_doc = source_word_counts(docs.where(~multi_line), "text", by=["doc_id"])
    return merge_counts(per_line, per_doc, key="word")


def write_document_word_counts(spark: SparkSession, data_dir: str, num_files: int = 4) -> DataFrame:
    """Write the documents' word count over ``num_files`` files; ``(word, cnt)`` read back."""
    path = new_output_dir(spark, "document-word-counts")
    write_counts(word_count(documents(spark, data_dir), "text"), path, key="word", num_files=num_files)
    return read_counts(spark, path).select(F.col("key").alias("word"), "cnt")


def write_document_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' histogram into two routed files: ``(output_group, category, cnt)``."""
    path = new_output_dir(spark, "document-histogram")
    write_category_files(length_histogram(documents(spark, data_dir), "text"), path)
    back = read_counts(spark, path)
    return back.select(F.col("output_file").alias("output_group"), F.col("key").alias("category"), "cnt")


def sorted_document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' word count as one byte-sorted file: ``(line_no, word, cnt)``."""
    path = new_output_dir(spark, "document-sorted-counts")
    write_counts(word_count(documents(spark, data_dir), "text"), path, key="word", num_files=1)
    key, cnt, _ = parse_count_record("line")
    return read_numbered_lines(spark, path).select("line_no", key.alias("word"), cnt.alias("cnt"))


# Reference SQL for the operator queries above.
TOKENIZE_DOCUMENTS_SQL = DOCUMENT_TOKENS_SQL + "SELECT doc_id, word FROM tokens"
CLASSIFY_DOCUMENT_TOKENS_SQL = (
    DOCUMENT_TOKENS_SQL + "SELECT doc_id, word, l::INT AS word_len, category FROM classed"
)
MERGED_PARTIAL_COUNTS_SQL = DOCUMENTS_WORD_COUNT_SQL
WRITE_DOCUMENT_WORD_COUNTS_SQL = DOCUMENTS_WORD_COUNT_SQL
WRITE_DOCUMENT_HISTOGRAM_SQL = (
    DOCUMENT_TOKENS_SQL
    + "SELECT CASE WHEN category IN ('Short words', 'Medium words') THEN 0 ELSE 1 END AS output_group, "
    "category, count(*) AS cnt FROM classed GROUP BY category"
)
SORTED_DOCUMENT_WORD_COUNTS_SQL = (
    DOCUMENT_TOKENS_SQL
    + ", counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word) "
    "SELECT row_number() OVER (ORDER BY word) AS line_no, word, cnt FROM counts"
)
