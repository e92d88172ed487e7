"""Streaming jobs over the line-record, raw-file and result-record streams.

Each ``*_stream_job`` function builds the stream and runs it into the given
folders; the ``streaming_*`` / ``hourly_*`` functions run a job over a data
folder into fresh folders under the shared checkpoint folder and return the
resulting table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import length_category, utf16_length
from wordtally.operators.counts import checked_sum
from wordtally.operators.tokens import tokenize
from wordtally.plans.inputs import table
from wordtally.plans.requests import WORD_COUNT_JOBS, input_corpus
from wordtally.session import new_output_dir
from wordtally.sinks.text import parse_count_record
from wordtally.sources.corpus import content_lines, file_table
from wordtally.streaming.tables import (
    fold_counts,
    read_counts_log,
    run_until_caught_up,
    table_stream,
    write_batch_counts,
)


def clean_line_stream(
    lines: DataFrame, corpus_files: DataFrame, *, unlisted: str = "keep", extra: Sequence[str] = ()
) -> DataFrame:
    """Distinct, readable line records of non-bookkeeping files, from a stream.

    Columns ``(corpus, file_id, byte_offset, line, *extra)``.  The dedup keeps every
    (file_id, byte_offset) seen so far in the state store, so a repeat arriving
    days later adds nothing.  The file listing is a static lookup.
    """
    recs = (
        lines.select("file_id", "byte_offset", "line", *extra)
        .dropDuplicates(["file_id", "byte_offset"])
        .where(F.col("line").isNotNull())
    )
    files = file_table(corpus_files)
    if unlisted == "drop":
        joined = recs.join(files.where(~F.col("bookkeeping")), "file_id", "inner")
    else:
        joined = recs.join(files, "file_id", "left").where(~F.coalesce(F.col("bookkeeping"), F.lit(False)))
    return joined.select("corpus", "file_id", "byte_offset", "line", *extra)


# Batches between two merges of a count log into its table of totals.
FOLD_EVERY = 16


def counts_stream_job(
    stream: DataFrame,
    keys: Sequence[str],
    key_columns: Sequence[Column],
    log_path: str,
    checkpoint: str,
    *,
    fold_every: int = FOLD_EVERY,
) -> None:
    """Tokenize a clean line stream and keep counts by ``keys``.

    ``key_columns`` are computed per token occurrence (from ``word`` and the
    stream's columns) and named by ``keys``.  Each batch's counts are logged, and every
    ``fold_every`` batches the log is merged into the table of totals.
    """
    tokens = tokenize(stream, "line", keep=[c for c in stream.columns if c != "line"])
    keyed = tokens.select(*[c.alias(k) for c, k in zip(key_columns, keys)])

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
        write_batch_counts(partial, batch_id, log_path)
        if (batch_id + 1) % fold_every == 0:
            fold_counts(batch.sparkSession, log_path, keys, batch_id)

    run_until_caught_up(keyed, checkpoint, batch_writer=write)


def _line_counts(
    spark: SparkSession, data_dir: str, label: str, keys: Sequence[str], key_columns: Sequence[Column],
    *, unlisted: str = "keep", extra: Sequence[str] = (),
) -> DataFrame:
    base = new_output_dir(spark, label)
    stream = clean_line_stream(
        table_stream(spark, data_dir, "file_lines"), table(spark, data_dir, "corpus_files"),
        unlisted=unlisted, extra=extra,
    )
    counts_stream_job(stream, keys, key_columns, f"{base}/counts", f"{base}/checkpoint")
    return read_counts_log(spark, f"{base}/counts", keys)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide word count maintained over the line stream: ``(word, cnt)``."""
    return _line_counts(spark, data_dir, "stream-word-count", ["word"], [F.col("word")])


def streaming_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-category histogram maintained over the line stream: ``(category, cnt)``."""
    return _line_counts(
        spark, data_dir, "stream-length-histogram", ["category"], [length_category(utf16_length("word"))]
    )


def streaming_file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file term frequencies maintained over the line stream: ``(file_id, word, cnt)``."""
    return _line_counts(
        spark, data_dir, "stream-file-word-counts", ["file_id", "word"], [F.col("file_id"), F.col("word")]
    )


def streaming_corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-corpus word counts maintained over the line stream: ``(corpus, word, cnt)``.

    Files missing from the listing have no corpus and are left out.
    """
    return _line_counts(
        spark, data_dir, "stream-corpus-word-counts", ["corpus", "word"], [F.col("corpus"), F.col("word")],
        unlisted="drop",
    )


def _hour(ts: str) -> Column:
    return F.window(ts, "1 hour").start


def hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC hour of delivery: ``(window_start, word, cnt)``.

    No watermark: a late record still counts in its hour, so an hour's total is
    final only when the stream is.
    """
    return _line_counts(
        spark, data_dir, "hourly-word-counts", ["window_start", "word"], [_hour("ingested_at"), F.col("word")],
        extra=("ingested_at",),
    )


def hourly_word_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each report adds to an hour's word counts: ``(window_start, word, reported_at, added, cnt)``.

    An hour is reported when it ends, and again at the end of every later hour in which
    the stream received more of its lines.  A line is received when the relay passed it on,
    which ``held_lines`` tells for lines that it held back, else when it was delivered.
    ``cnt`` is the word's count in that hour as known with the report.
    """
    base = new_output_dir(spark, "hourly-word-count-revisions")
    held = table(spark, data_dir, "held_lines").select("file_id", "byte_offset", "received_at").distinct()
    lines = clean_line_stream(
        table_stream(spark, data_dir, "file_lines"), table(spark, data_dir, "corpus_files"), extra=("ingested_at",)
    )
    received = lines.join(held, ["file_id", "byte_offset"], "left").select(
        "line", "ingested_at", F.greatest("ingested_at", "received_at").alias("received_at")
    )
    keys = ["window_start", "word", "reported_at"]
    reported_at = F.window("received_at", "1 hour").end
    # Two time windows in one projection would multiply rows, so the report's is taken first.
    reported = received.select("line", "ingested_at", reported_at.alias("reported_at"))
    counts_stream_job(
        reported, keys, [_hour("ingested_at"), F.col("word"), F.col("reported_at")], f"{base}/counts", f"{base}/checkpoint"
    )
    so_far = Window.partitionBy("window_start", "word").orderBy("reported_at")
    added = read_counts_log(spark, f"{base}/counts", keys, "cnt").withColumnRenamed("cnt", "added")
    return added.select(*keys, "added", F.sum("added").over(so_far).alias("cnt"))


def hourly_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-category counts per UTC hour of delivery: ``(window_start, category, cnt)``."""
    return _line_counts(
        spark, data_dir, "hourly-length-histogram", ["window_start", "category"],
        [_hour("ingested_at"), length_category(utf16_length("word"))], extra=("ingested_at",),
    )


def streaming_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean line table from the line stream: ``(corpus, file_id, byte_offset, line)``.

    The Parquet file sink commits each batch exactly once with the checkpoint, so a
    restart neither loses nor repeats rows.
    """
    base = new_output_dir(spark, "stream-line-table")
    stream = clean_line_stream(table_stream(spark, data_dir, "file_lines"), table(spark, data_dir, "corpus_files"))
    run_until_caught_up(stream, f"{base}/checkpoint", sink_path=f"{base}/lines")
    return spark.read.parquet(f"{base}/lines")


def streaming_content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw files into numbered lines as they arrive: ``(file_id, line_no, line)``."""
    base = new_output_dir(spark, "stream-content-lines")
    files = table_stream(spark, data_dir, "file_contents").dropDuplicates(["file_id"])
    run_until_caught_up(content_lines(files), f"{base}/checkpoint", sink_path=f"{base}/lines")
    return spark.read.parquet(f"{base}/lines")


def result_merge_stream_job(
    count_parts: DataFrame,
    job_runs: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    fold_every: int = FOLD_EVERY,
) -> None:
    """Merge result records of successful word-count runs as they arrive.

    Records are deduplicated on (run_id, part_no, line_no) in the state store and
    parsed with their run's separator; valid ones are summed per key into the
    count log and invalid ones are written to the quarantine folder, both per batch.
    """
    runs = job_runs.where((F.col("status") == "SUCCEEDED") & F.col("job").isin(*WORD_COUNT_JOBS)).select(
        "run_id", F.coalesce("separator", F.lit("\t")).alias("_sep"), input_corpus("input_path").alias("corpus")
    )
    recs = count_parts.dropDuplicates(["run_id", "part_no", "line_no"]).join(runs, "run_id", "inner")
    key, cnt, reason = parse_count_record("record", F.col("_sep"))
    parsed = recs.select("run_id", "part_no", "line_no", "record", key.alias("key"), cnt.alias("cnt"), reason.alias("reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one pass over the stateful stage.
        batch.persist()
        valid = batch.where(F.col("reason").isNull()).groupBy("key").agg(checked_sum("cnt").alias("cnt"))
        write_batch_counts(valid, batch_id, log_path)
        bad = batch.where(F.col("reason").isNotNull()).select("run_id", "part_no", "line_no", "record", "reason")
        write_batch_counts(bad, batch_id, quarantine_path)
        batch.unpersist()
        if (batch_id + 1) % fold_every == 0:
            fold_counts(batch.sparkSession, log_path, ["key"], batch_id)

    run_until_caught_up(parsed, checkpoint, batch_writer=write)


def streaming_result_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged word totals kept current over the result-record stream: ``(key, cnt)``."""
    base = new_output_dir(spark, "stream-result-merge")
    result_merge_stream_job(
        table_stream(spark, data_dir, "count_parts"), table(spark, data_dir, "job_runs"),
        f"{base}/counts", f"{base}/quarantine", f"{base}/checkpoint",
    )
    return read_counts_log(spark, f"{base}/counts", ["key"])


# Reference SQL (DuckDB dialect, session time zone UTC) for the final state of
# the streams above; the other streams end equal to their batch counterparts.
_STREAM_TOKENS_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line, ingested_at FROM file_lines WHERE line IS NOT NULL),
kept AS (
  SELECT f.corpus, r.* FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
tokens AS (
  SELECT corpus, file_id, date_trunc('hour', ingested_at) AS window_start,
         unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept)
"""

STREAMING_CORPUS_INGEST_SQL = _STREAM_TOKENS_SQL + "SELECT corpus, file_id, byte_offset, line FROM kept"
STREAMING_CORPUS_WORD_COUNTS_SQL = (
    _STREAM_TOKENS_SQL + "SELECT corpus, word, count(*) AS cnt FROM tokens WHERE corpus IS NOT NULL GROUP BY ALL"
)
HOURLY_WORD_COUNTS_SQL = _STREAM_TOKENS_SQL + "SELECT window_start, word, count(*) AS cnt FROM tokens GROUP BY ALL"
HOURLY_WORD_COUNT_REVISIONS_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line, ingested_at FROM file_lines WHERE line IS NOT NULL),
held AS (SELECT DISTINCT file_id, byte_offset, received_at FROM held_lines),
kept AS (
  SELECT r.*, greatest(ingested_at, coalesce(received_at, ingested_at)) AS received FROM recs r
  LEFT JOIN corpus_files f USING (file_id) LEFT JOIN held h USING (file_id, byte_offset)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
tokens AS (
  SELECT date_trunc('hour', ingested_at) AS window_start, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word,
         date_trunc('hour', received) + INTERVAL 1 HOUR AS reported_at FROM kept),
per_report AS (SELECT window_start, word, reported_at, count(*) AS added FROM tokens GROUP BY ALL)
SELECT *, (sum(added) OVER (PARTITION BY window_start, word ORDER BY reported_at))::BIGINT AS cnt FROM per_report
"""
HOURLY_LENGTH_HISTOGRAM_SQL = _STREAM_TOKENS_SQL + r"""
SELECT window_start, CASE WHEN l <= 4 THEN 'Short words' WHEN l <= 7 THEN 'Medium words'
                          WHEN l <= 10 THEN 'Long words' ELSE 'Extra-long words' END AS category,
       count(*) AS cnt
FROM (SELECT window_start, length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS l FROM tokens)
GROUP BY ALL
"""
