"""The clean line table: one row per distinct line of every non-bookkeeping file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.numbering import DEFAULT_CHUNK_BITS, chunk_summaries, number_within, with_chunk
from wordtally.plans.inputs import table
from wordtally.session import new_output_dir
from wordtally.sources.corpus import file_table


def numbered_line_records(
    file_lines: DataFrame, corpus_files: DataFrame, *, chunk_bits: int = DEFAULT_CHUNK_BITS
) -> DataFrame:
    """Distinct records of non-bookkeeping files with their position in the file.

    Columns ``(corpus, file_id, line_no, byte_offset, line)``.  ``line_no`` ranks
    the byte offset among the file's distinct offsets, counting records whose
    text is null (they stay in the result with a null line).  Files missing from
    the listing are kept with a null corpus.

    One shuffle of the records, keyed by (file, chunk of byte offsets), serves the
    dedup, the chunk sizes and the ranking inside chunks.  The file listing is
    joined to the small per-chunk table, so the records are never shuffled by
    file alone, where one huge file would fill a task.
    """
    recs = with_chunk(file_lines.select("file_id", "byte_offset", "line"), "byte_offset", chunk_bits=chunk_bits)
    # Both branches below then have the same filter and share one shuffle.
    recs = recs.where(F.col("file_id").isNotNull() & F.col("_chunk").isNotNull())
    recs = recs.repartition("file_id", "_chunk").distinct()
    summaries = chunk_summaries(recs, "file_id").join(file_table(corpus_files), "file_id", "left")
    numbered = number_within(recs, "file_id", "byte_offset", out="line_no", chunk="_chunk", summaries=summaries)
    return numbered.where(~F.coalesce(F.col("bookkeeping"), F.lit(False))).select(
        "corpus", "file_id", "line_no", "byte_offset", "line"
    )


def write_line_table(file_lines: DataFrame, corpus_files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the line table and the unreadable-record report under ``path`` in one pass.

    Every numbered record is written once, partitioned by ``status``: ``ok`` for
    lines with text (the line table) and ``unreadable`` for records whose text is
    null (the report).  Returns both, read back with partition pruning:
    ``(corpus, file_id, line_no, byte_offset, line)`` and
    ``(corpus, file_id, line_no, byte_offset, reason)``.
    """
    spark = file_lines.sparkSession
    records = numbered_line_records(file_lines, corpus_files).withColumn(
        "status", F.when(F.col("line").isNull(), F.lit("unreadable")).otherwise(F.lit("ok"))
    )
    records.write.mode("errorifexists").partitionBy("status").parquet(path)
    # An explicit schema keeps the read working when no record was written.
    stored = spark.read.schema(records.schema).parquet(path)
    lines = stored.where(F.col("status") == "ok").select("corpus", "file_id", "line_no", "byte_offset", "line")
    unreadable = stored.where(F.col("status") == "unreadable").select(
        "corpus", "file_id", "line_no", "byte_offset", F.col("status").alias("reason")
    )
    return lines, unreadable


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean line table and return it: ``(corpus, file_id, line_no, byte_offset, line)``."""
    lines, _ = write_line_table(
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "corpus_files"),
        new_output_dir(spark, "line-table"),
    )
    return lines


# Reference SQL (DuckDB dialect).
READ_CORPUS_LINES_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines),
kept AS (
  SELECT f.corpus, r.file_id, r.byte_offset, r.line FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no FROM kept)
SELECT corpus, file_id, line_no, byte_offset, line FROM numbered WHERE line IS NOT NULL
"""
