"""Stored results of earlier runs: reading them back, merging and comparing.

``count_parts`` holds the lines of the result files that runs wrote.  Only runs
with status ``SUCCEEDED`` are trusted; rows repeated with the same (run_id,
part_no, line_no) are one record; each record splits at the last occurrence of
its run's separator (tab when null) into a key and a count of ASCII digits that
fits in 64 bits.  Records failing that are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import length_category, utf16_length
from wordtally.operators.counts import checked_sum, merge_counts, word_count
from wordtally.plans.inputs import table
from wordtally.plans.requests import WORD_COUNT_JOBS, input_corpus, snapshot_results
from wordtally.session import new_output_dir
from wordtally.sinks.text import parse_count_record
from wordtally.sinks.versions import current_version, read_version, write_version
from wordtally.sources.corpus import corpus_text


def parsed_records(count_parts: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Distinct records of successful runs, parsed.

    Columns ``(run_id, part_no, line_no, record, key, cnt, reason, job, corpus,
    submitted_at)``: ``key`` and ``cnt`` are null and ``reason`` says why when the
    record is invalid.
    """
    runs = job_runs.where(F.col("status") == "SUCCEEDED").select(
        "run_id",
        "job",
        "submitted_at",
        input_corpus("input_path").alias("corpus"),
        F.coalesce("separator", F.lit("\t")).alias("_sep"),
    )
    recs = count_parts.select("run_id", "part_no", "line_no", "record").distinct()
    joined = recs.join(runs, "run_id", "inner")
    key, cnt, reason = parse_count_record("record", F.col("_sep"))
    return joined.select(
        "run_id", "part_no", "line_no", "record", key.alias("key"), cnt.alias("cnt"), reason.alias("reason"),
        "job", "corpus", "submitted_at",
    )


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_records(table(spark, data_dir, "count_parts"), table(spark, data_dir, "job_runs"))


def _word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _parsed(spark, data_dir)
    return recs.where(F.col("reason").isNull() & F.col("job").isin(*WORD_COUNT_JOBS))


def load_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of successful runs: ``(run_id, part_no, line_no, key, cnt)``."""
    recs = _parsed(spark, data_dir)
    return recs.where(F.col("reason").isNull()).select("run_id", "part_no", "line_no", "key", "cnt")


def quarantined_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records of successful runs: ``(run_id, part_no, line_no, record, reason)``."""
    recs = _parsed(spark, data_dir)
    return recs.where(F.col("reason").isNotNull()).select("run_id", "part_no", "line_no", "record", "reason")


def merge_word_count_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count per key over every stored word-count result: ``(key, cnt)``."""
    return merge_counts(_word_records(spark, data_dir), key="key")


def histogram_from_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram per stored word-count run: ``(run_id, category, cnt, words)``."""
    recs = _word_records(spark, data_dir)
    return (
        recs.select("run_id", length_category(utf16_length("key")).alias("category"), "cnt")
        .groupBy("run_id", "category")
        .agg(checked_sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("words"))
    )


def _run_counts(recs: DataFrame) -> DataFrame:
    return recs.groupBy("run_id", "key").agg(checked_sum("cnt").cast("bigint").alias("cnt"))


def _word_runs(job_runs: DataFrame) -> DataFrame:
    return job_runs.where((F.col("status") == "SUCCEEDED") & F.col("job").isin(*WORD_COUNT_JOBS)).select(
        "run_id", "submitted_at", input_corpus("input_path").alias("corpus")
    )


def run_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose count changed between consecutive successful runs over a corpus.

    Columns ``(prev_run_id, run_id, key, old_cnt, new_cnt)``; a side is null when
    the key is absent from that run.  Runs are ordered by (submitted_at, run_id)
    within their corpus; both runs' counts are joined on (pair, key).
    """
    runs = _word_runs(table(spark, data_dir, "job_runs"))
    order = Window.partitionBy("corpus").orderBy("submitted_at", "run_id")
    pairs = runs.select("run_id", F.lag("run_id").over(order).alias("prev_run_id")).where(
        F.col("prev_run_id").isNotNull()
    )
    counts = _run_counts(_word_records(spark, data_dir))
    new = counts.join(pairs, "run_id", "inner").select(
        "prev_run_id", "run_id", "key", F.col("cnt").alias("new_cnt")
    )
    old = counts.withColumnRenamed("run_id", "prev_run_id").join(pairs, "prev_run_id", "inner").select(
        "prev_run_id", "run_id", "key", F.col("cnt").alias("old_cnt")
    )
    both = old.join(new, ["prev_run_id", "run_id", "key"], "full_outer")
    return both.where(~F.col("old_cnt").eqNullSafe(F.col("new_cnt"))).select(
        "prev_run_id", "run_id", "key", "old_cnt", "new_cnt"
    )


def updated_corpus_totals(
    count_parts: DataFrame,
    job_runs: DataFrame,
    corpus_files: DataFrame,
    file_lines: DataFrame,
    file_contents: DataFrame,
) -> DataFrame:
    """Each corpus's stored word totals plus the words of files that arrived since.

    The base of a corpus is its latest successful word-count run (by submitted_at,
    then run_id); files that arrived after that submission are counted and added.
    A corpus without a base run is counted whole.  Columns ``(corpus, word, cnt)``.
    """
    corpora = corpus_files.select("corpus").distinct()
    base = (
        _word_runs(job_runs)
        .join(corpora, "corpus", "left_semi")
        .groupBy("corpus")
        .agg(F.max(F.struct("submitted_at", "run_id")).alias("_b"))
        .select("corpus", F.col("_b.run_id").alias("run_id"), F.col("_b.submitted_at").alias("_base_at"))
    )
    recs = parsed_records(count_parts, job_runs).where(F.col("reason").isNull())
    base_counts = recs.join(base.select("run_id", F.col("corpus").alias("_c")), "run_id", "inner").select(
        F.col("_c").alias("corpus"), F.col("key").alias("word"), "cnt"
    )
    # Stored first, so that Spark knows its size: a short list of new files is broadcast, and
    # only their records are shuffled.
    new_files = new_output_dir(corpus_files.sparkSession, "new-files")
    since = corpus_files.join(base.select("corpus", "_base_at"), "corpus", "left").where(
        F.col("_base_at").isNull() | (F.col("arrived_at") > F.col("_base_at"))
    )
    since.select(*corpus_files.columns).write.parquet(new_files)
    listed = corpus_files.sparkSession.read.parquet(new_files)
    fresh = corpus_text(listed, file_lines.join(listed, "file_id", "left_semi"), file_contents)
    new_counts = word_count(fresh.select("corpus", "line"), "line", by=["corpus"])
    return merge_counts(base_counts, new_counts, key="word", by=["corpus"])


def upsert_corpus_totals(
    count_parts: DataFrame,
    job_runs: DataFrame,
    corpus_files: DataFrame,
    file_lines: DataFrame,
    file_contents: DataFrame,
    path: str,
) -> DataFrame:
    """Bring the totals stored at ``path`` up to date and return them: ``(corpus, word, cnt)``.

    Beside the totals lies the list of files they cover.  Each call counts only the listed
    files that are not covered yet and adds them, so a rerun changes nothing, and one after a
    stop starts from the last complete version.  A corpus new to the table starts from its
    latest successful word count.  A file is counted once, with the text it then has.
    """
    spark = corpus_files.sparkSession
    version = current_version(spark, path)
    files = corpus_files.select("corpus", "file_id")
    if version is None:
        totals = updated_corpus_totals(count_parts, job_runs, corpus_files, file_lines, file_contents)
        write_version(spark, path, 1, totals=totals, files=files)
        return read_version(spark, path, 1, "totals")
    stored, covered = (read_version(spark, path, version, part) for part in ("totals", "files"))
    pending = corpus_files.join(covered, "file_id", "left_anti")
    if pending.isEmpty():
        return stored
    known = covered.select(F.col("corpus").alias("_known")).distinct()
    first_runs = job_runs.join(known, input_corpus("input_path") == F.col("_known"), "left_anti")
    added = updated_corpus_totals(count_parts, first_runs, pending, file_lines, file_contents)
    write_version(
        spark,
        path,
        version + 1,
        totals=merge_counts(stored, added, key="word", by=["corpus"]),
        files=covered.unionByName(pending.select("corpus", "file_id")),
    )
    return read_version(spark, path, version + 1, "totals")


def incremental_word_count_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring every corpus's word totals up to date: ``(corpus, word, cnt)``.

    ``path`` names the stored totals table; without it a new one is begun.
    """
    return upsert_corpus_totals(
        table(spark, data_dir, "count_parts"),
        table(spark, data_dir, "job_runs"),
        table(spark, data_dir, "corpus_files"),
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "file_contents"),
        path or new_output_dir(spark, "corpus-totals"),
    )


# Reference SQL (DuckDB dialect).
PARSED_RECORDS_SQL = r"""
WITH runs AS (
  SELECT run_id, job, coalesce(separator, chr(9)) AS sep FROM job_runs WHERE status = 'SUCCEEDED'),
recs AS (SELECT DISTINCT run_id, part_no, line_no, record FROM count_parts),
j AS (SELECT r.*, runs.job, runs.sep, strpos(r.record, runs.sep) > 0 AS has_sep,
             split_part(r.record, runs.sep, -1) AS tail FROM recs r JOIN runs USING (run_id)),
p AS (SELECT *, left(record, length(record) - length(tail) - length(sep)) AS k,
             regexp_full_match(tail, '[0-9]+') AS digits FROM j),
v AS (SELECT *, has_sep AND k <> '' AND digits AND TRY_CAST(tail AS BIGINT) IS NOT NULL AS ok FROM p)
"""

LOAD_RUN_RESULTS_SQL = PARSED_RECORDS_SQL + """
SELECT run_id, part_no, line_no, k AS key, TRY_CAST(tail AS BIGINT) AS cnt FROM v WHERE ok
"""

MERGE_WORD_COUNT_RESULTS_SQL = PARSED_RECORDS_SQL + """
SELECT k AS key, sum(TRY_CAST(tail AS BIGINT))::BIGINT AS cnt FROM v
WHERE ok AND job IN ('word_count_by_line', 'word_count_by_file') GROUP BY k
"""

HISTOGRAM_FROM_RUN_RESULTS_SQL = PARSED_RECORDS_SQL + r"""
, w AS (SELECT run_id, length(regexp_replace(k, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS l,
               TRY_CAST(tail AS BIGINT) AS c FROM v
        WHERE ok AND job IN ('word_count_by_line', 'word_count_by_file'))
SELECT run_id, CASE WHEN l <= 4 THEN 'Short words' WHEN l <= 7 THEN 'Medium words'
                    WHEN l <= 10 THEN 'Long words' ELSE 'Extra-long words' END AS category,
       sum(c)::BIGINT AS cnt, count(*) AS words
FROM w GROUP BY ALL
"""

RUN_RESULT_CHANGES_SQL = PARSED_RECORDS_SQL + r"""
, word_runs AS (
  SELECT run_id, lag(run_id) OVER (PARTITION BY regexp_replace(input_path, '/$', '')
                                   ORDER BY submitted_at, run_id) AS prev_run_id
  FROM job_runs WHERE status = 'SUCCEEDED' AND job IN ('word_count_by_line', 'word_count_by_file')),
counts AS (SELECT run_id, k AS key, sum(TRY_CAST(tail AS BIGINT))::BIGINT AS cnt FROM v
           WHERE ok AND job IN ('word_count_by_line', 'word_count_by_file') GROUP BY ALL),
pairs AS (SELECT * FROM word_runs WHERE prev_run_id IS NOT NULL),
o AS (SELECT p.prev_run_id, p.run_id, c.key, c.cnt FROM pairs p JOIN counts c ON c.run_id = p.prev_run_id),
n AS (SELECT p.prev_run_id, p.run_id, c.key, c.cnt FROM pairs p JOIN counts c ON c.run_id = p.run_id)
SELECT coalesce(o.prev_run_id, n.prev_run_id) AS prev_run_id, coalesce(o.run_id, n.run_id) AS run_id,
       coalesce(o.key, n.key) AS key, o.cnt AS old_cnt, n.cnt AS new_cnt
FROM o FULL OUTER JOIN n ON o.prev_run_id = n.prev_run_id AND o.run_id = n.run_id AND o.key = n.key
WHERE o.cnt IS DISTINCT FROM n.cnt
"""


def stored_result_differences(
    count_parts: DataFrame,
    job_runs: DataFrame,
    corpus_files: DataFrame,
    file_lines: DataFrame,
    file_contents: DataFrame,
) -> DataFrame:
    """Keys whose stored count differs from a fresh count of the run's corpus snapshot.

    For every successful run, the stored result (valid records summed per key) is
    compared with the result the run would give today over its corpus as it
    stood at submission (files arrived and records delivered by then).  Columns
    ``(run_id, key, stored_cnt, fresh_cnt)``; a side is null when the key is
    missing from it.  Both sides are keyed by (run, key) and meet in one join.
    """
    done = job_runs.where(F.col("status") == "SUCCEEDED")
    stored = _run_counts(parsed_records(count_parts, job_runs).where(F.col("reason").isNull())).withColumnRenamed(
        "cnt", "stored_cnt"
    )
    fresh = snapshot_results(done, corpus_files, file_lines, file_contents).select(
        "run_id", "key", F.col("cnt").alias("fresh_cnt")
    )
    both = stored.join(fresh, ["run_id", "key"], "full_outer")
    return both.where(~F.col("stored_cnt").eqNullSafe(F.col("fresh_cnt"))).select(
        "run_id", "key", "stored_cnt", "fresh_cnt"
    )


def run_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results that no longer match a fresh count: ``(run_id, key, stored_cnt, fresh_cnt)``."""
    return stored_result_differences(
        table(spark, data_dir, "count_parts"),
        table(spark, data_dir, "job_runs"),
        table(spark, data_dir, "corpus_files"),
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "file_contents"),
    )
