"""Job requests: validation, execution of accepted requests, and restart lists.

``job_runs`` holds one row per submitted attempt: the job, its input corpus
directory, its output directory and writer options (file count, separator,
codec), and the attempt's status.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import (
    binary_text, is_bookkeeping_name, length_category, output_file_of_category, token_array, utf16_length
)
from wordtally.operators.tokens import tokenize
from wordtally.plans.inputs import table
from wordtally.session import new_output_dir
from wordtally.sinks.text import CODECS, file_of_key, format_counts, parse_count_record
from wordtally.sinks.versions import read_if_present
from wordtally.sources.corpus import corpus_text

# Job names and the word-count jobs among them.
HISTOGRAM_JOB = "length_histogram"
WORD_COUNT_JOBS = ("word_count_by_line", "word_count_by_file")


def input_corpus(input_path: Column | str) -> Column:
    """The corpus a request names: its input path with one trailing ``/`` removed."""
    path = F.col(input_path) if isinstance(input_path, str) else input_path
    return F.regexp_replace(path, "/\\z", "")


def request_checks(job_runs: DataFrame, corpus_files: DataFrame) -> DataFrame:
    """Whether each request may start: ``(run_id, accepted, reason)``.

    ``output_exists`` when an earlier request (strictly earlier submission) with
    the same output path succeeded; else ``input_missing`` when the input names no
    listed corpus; else accepted.  Only one row per output path (its first
    success) and one per corpus are joined back, so a popular output path or
    corpus does not gather its requests in one task.
    """
    first_ok = (
        job_runs.where(F.col("status") == "SUCCEEDED")
        .groupBy("output_path")
        .agg(F.min("submitted_at").alias("_first_ok"))
    )
    corpora = corpus_files.select(F.col("corpus").alias("_corpus")).distinct()
    runs = job_runs.select("run_id", "output_path", "submitted_at", input_corpus("input_path").alias("_input"))
    joined = runs.join(first_ok, "output_path", "left").join(
        corpora, F.col("_input") == F.col("_corpus"), "left"
    )
    reason = (
        F.when(F.col("_first_ok") < F.col("submitted_at"), F.lit("output_exists"))
        .when(F.col("_corpus").isNull(), F.lit("input_missing"))
    )
    return joined.select("run_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def validate_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each request whether it may start: ``(run_id, accepted, reason)``."""
    return request_checks(table(spark, data_dir, "job_runs"), table(spark, data_dir, "corpus_files"))


def resume_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to resubmit because their latest attempt failed or was killed.

    Columns ``(output_path, run_id, job, input_path, reducers, separator,
    next_attempt)``.  The latest attempt per output path is the greatest
    (submitted_at, attempt, run_id); a path with any success is done.
    """
    runs = table(spark, data_dir, "job_runs")
    latest = runs.groupBy("output_path").agg(
        F.max(
            F.struct("submitted_at", "attempt", "run_id", "job", "input_path", "reducers", "separator", "status")
        ).alias("l"),
        F.max((F.col("status") == "SUCCEEDED").cast("int")).alias("_any_ok"),
    )
    return latest.where(
        F.col("l.status").isin("FAILED", "KILLED") & (F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
    ).select(
        "output_path",
        "l.run_id",
        "l.job",
        "l.input_path",
        "l.reducers",
        "l.separator",
        (F.col("l.attempt") + 1).alias("next_attempt"),
    )


def _accepted_requests(runs: DataFrame) -> DataFrame:
    """The requests as the counting needs them: ``(run_id, histogram, corpus, submitted_at, _files)``."""
    return runs.select(
        "run_id",
        (F.col("job") == HISTOGRAM_JOB).alias("histogram"),
        input_corpus("input_path").alias("corpus"),
        "submitted_at",
        # Null (or a non-positive count) means the default of one file.
        F.greatest(F.coalesce("reducers", F.lit(1)), F.lit(1)).alias("_files"),
    )


def _first_at_or_after(times: str, moment: str) -> Column:
    """Index of the first of some ascending times that is not before ``moment``.

    A binary search inside the row: each step skips half as many times as the one before.
    Gives the number of times when all are earlier.
    """
    halvings = F.transform(
        F.sequence(F.ceil(F.log2(F.size(times) + 1)).cast("int"), F.lit(0), F.lit(-1)),
        lambda power: F.pow(F.lit(2), power).cast("int"),
    )
    return F.aggregate(
        halvings,
        F.lit(0),
        lambda at, skip: F.when(F.get(times, at + skip - 1) < F.col(moment), at + skip).otherwise(at),
    )


def run_input_sizes(
    runs: DataFrame, corpus_files: DataFrame, file_lines: DataFrame, file_contents: DataFrame
) -> DataFrame:
    """Input and duration of each run: ``(run_id, job, files, tokens, seconds, tokens_per_second)``.

    A run reads its corpus as it stood at submission (see ``snapshot_results``).  Each file
    and line is counted for the first run that sees it; running totals over a corpus's
    submission times give the others.  ``tokens_per_second`` is null for runs without a
    known, positive duration.
    """
    runs = runs.select("run_id", "job", input_corpus("input_path").alias("corpus"), "submitted_at", "ended_at")
    times = runs.groupBy("corpus").agg(F.sort_array(F.collect_set("submitted_at")).alias("_times"))
    none = F.lit(0).cast("bigint")
    files = corpus_files.where(~is_bookkeeping_name("file_name")).select(
        "corpus", F.col("arrived_at").alias("_seen"), F.lit(1).cast("bigint").alias("files"), none.alias("tokens")
    )
    text = corpus_text(
        corpus_files, file_lines, file_contents, line_extra=("ingested_at",), file_extra=("arrived_at",)
    )
    seen = F.greatest("arrived_at", F.coalesce("ingested_at", "arrived_at"))
    lines = text.select("corpus", seen.alias("_seen"), none.alias("files"), F.size(token_array("line")).cast("bigint").alias("tokens"))
    first = F.get("_times", _first_at_or_after("_times", "_seen")).alias("submitted_at")
    placed = files.union(lines).join(times, "corpus").select("corpus", first, "files", "tokens")
    every = placed.union(runs.select("corpus", "submitted_at", none, none)).where("submitted_at IS NOT NULL")
    added = every.groupBy("corpus", "submitted_at").agg(F.sum("files").alias("files"), F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy("corpus").orderBy("submitted_at")  # one row per submission time
    totals = added.select("corpus", "submitted_at", *[F.sum(c).over(so_far).alias(c) for c in ("files", "tokens")])
    seconds = (F.unix_micros("ended_at") - F.unix_micros("submitted_at")) / 1_000_000
    return runs.join(totals, ["corpus", "submitted_at"]).select(
        "run_id", "job", "files", "tokens", seconds.alias("seconds"), F.when(seconds > 0, F.col("tokens") / seconds).alias("tokens_per_second")
    )


def run_time_by_input_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and duration of every successful run (see ``run_input_sizes``), to compare the jobs."""
    return run_input_sizes(
        table(spark, data_dir, "job_runs").where("status = 'SUCCEEDED'"),
        table(spark, data_dir, "corpus_files"),
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "file_contents"),
    )


def _ranked_requests(runs: DataFrame) -> DataFrame:
    """Accepted requests with ``_place``: 1 for a corpus's latest request time of the kind, 2 for the one before."""
    latest_first = Window.partitionBy("corpus", "histogram").orderBy(F.desc("submitted_at"))
    return _accepted_requests(runs).withColumn("_place", F.dense_rank().over(latest_first))


def snapshot_counts(
    requests: DataFrame, corpus_files: DataFrame, file_lines: DataFrame, file_contents: DataFrame
) -> DataFrame:
    """What the requests of each corpus and kind count: ``(corpus, histogram, key, cnt, _from, _to)``.

    The requests whose ``_place`` lies from ``_from`` to ``_to`` find ``key`` ``cnt`` times.
    A request reads its corpus as it stood at submission: files that had arrived
    and line records delivered by then, so a line counts for every request of its
    corpus submitted at or after ``max(arrived_at, ingested_at)``.

    The text is tokenized once, not once per request.  Each word is counted for both kinds,
    as itself and as its length category, by the number of request times that see its line;
    these are always the latest ones, so running totals give the count of each.
    """
    kinds = {"_word_times": F.col("histogram") == F.lit(False), "_category_times": F.col("histogram")}
    times = requests.groupBy("corpus").agg(
        F.max("submitted_at").alias("_last"),
        *[F.sort_array(F.collect_set(F.when(kind, F.col("submitted_at")))).alias(name) for name, kind in kinds.items()],
    )
    text = corpus_text(
        corpus_files, file_lines, file_contents, line_extra=("ingested_at",), file_extra=("arrived_at",)
    )
    seen = F.greatest("arrived_at", F.coalesce("ingested_at", "arrived_at"))
    lines = text.select("corpus", "line", seen.alias("_seen")).join(F.broadcast(times), "corpus")
    lines = lines.where("_seen IS NULL OR _seen <= _last")  # every request sees a line without a time
    seen_by = [(F.size(name) - _first_at_or_after(name, "_seen")).alias(f"{name}_left") for name in kinds]
    # Selected before the words are, hence computed once a line.
    words = tokenize(lines.select("corpus", *seen_by, "line"), "line")
    # The length is a column of its own, since the category compares it several times.
    words = words.withColumn("_length", utf16_length("word")).withColumn("category", length_category("_length"))
    as_word, as_category = ["corpus", "_word_times_left", "word"], ["corpus", "_category_times_left", "category"]
    counted = words.groupingSets([as_word, as_category], *as_word, *as_category[1:]).agg(
        F.count(F.lit(1)).alias("cnt"), (F.grouping("word") == 1).alias("histogram")
    )
    new = counted.select(
        "corpus",
        "histogram",
        F.coalesce("word", "category").alias("key"),
        F.coalesce("_word_times_left", "_category_times_left").alias("_to"),
        "cnt",
    ).where("_to > 0")
    # Keys first: they differ early, so they sort faster than the long paths of corpora.
    along = Window.partitionBy("key", "corpus", "histogram").orderBy(F.desc("_to"))
    later = F.coalesce(F.lead("_to").over(along), F.lit(0)) + 1
    return new.select("corpus", "histogram", "key", F.sum("cnt").over(along).alias("cnt"), later.alias("_from"), "_to")


def _counts_per_request(counts: DataFrame, requests: DataFrame, *extra: str) -> DataFrame:
    """Expand ``snapshot_counts`` over the requests they serve: ``(run_id, output_file, key, cnt, *extra)``.

    Word-count keys go to file ``hash(word) mod reducers``; categories to file 0 (short,
    medium) or 1.
    """
    served = counts.select("corpus", "histogram", "key", "cnt", F.explode(F.sequence("_from", "_to")).alias("_place"))
    found = served.join(F.broadcast(requests), ["corpus", "histogram", "_place"])
    output_file = F.when(F.col("histogram"), output_file_of_category("key")).otherwise(file_of_key("key", F.col("_files")))
    return found.select("run_id", output_file.cast("int").alias("output_file"), "key", "cnt", *extra)


def snapshot_results(
    runs: DataFrame, corpus_files: DataFrame, file_lines: DataFrame, file_contents: DataFrame
) -> DataFrame:
    """Result records of the given requests over their corpus snapshots: ``(run_id, output_file, key, cnt)``.

    ``runs`` has the ``job_runs`` columns.  See ``snapshot_counts`` for what a request reads.
    """
    requests = _ranked_requests(runs)
    return _counts_per_request(snapshot_counts(requests, corpus_files, file_lines, file_contents), requests)


# Columns of the status log that lies beside the result files.
STATUS_SCHEMA = "run_id bigint, status string, reason string, step int"


def _log_status(runs: DataFrame, root: str, status: str, step: int) -> None:
    reason = F.col("reason") if "reason" in runs.columns else F.lit(None).cast("string")
    rows = runs.select("run_id", F.lit(status).alias("status"), reason.alias("reason"), F.lit(step).alias("step"))
    rows.write.mode("append").parquet(f"{root}/_run_status")


def run_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Last known status of every request run under ``root``: ``(run_id, status, reason)``.

    ``REFUSED`` requests were not started; ``RUNNING`` ones began and were stopped before
    they ended as ``SUCCEEDED`` or ``FAILED``.
    """
    log = read_if_present(spark, f"{root}/_run_status", STATUS_SCHEMA)
    if log is None:
        return spark.createDataFrame([], STATUS_SCHEMA).drop("step")
    last = log.groupBy("run_id").agg(F.max(F.struct("step", "status", "reason")).alias("_last"))
    return last.select("run_id", "_last.status", "_last.reason")


def run_requests(
    job_runs: DataFrame,
    corpus_files: DataFrame,
    file_lines: DataFrame,
    file_contents: DataFrame,
    output_root: str,
) -> DataFrame:
    """Execute all accepted requests and write their result files under ``output_root``.

    Files go to ``output_root/run_id=<id>/output_file=<n>/``, one file per folder,
    lines ``key<SEP>count`` ascending by key bytes, with the request's separator
    (tab when null) and codec.  One write per codec (at most three) covers all
    requests; when one fails, its requests are recorded as failed, the other codecs are
    still written, and the error is raised at the end.  A request that was started under
    this root before has its folder there and is refused.  ``run_statuses`` tells how each
    request ended.  Returns the result records read back.
    """
    spark = job_runs.sparkSession
    started = run_statuses(spark, output_root).where("status != 'REFUSED'").select("run_id", F.lit(True).alias("_begun"))
    reason = (
        F.when(F.col("_begun"), F.lit("output_exists"))
        .when(~F.col("compression").isin(*CODECS), F.lit("unknown_codec"))
        .otherwise(F.col("reason"))
    )
    checks = (
        request_checks(job_runs, corpus_files)
        .join(job_runs.select("run_id", "compression"), "run_id")
        .join(started, "run_id", "left")
        .select("run_id", reason.alias("reason"))
        .checkpoint(eager=True)
    )
    runs = job_runs.join(checks.where("reason IS NULL"), "run_id", "left_semi")
    opts = runs.select(
        "run_id", F.coalesce("separator", F.lit("\t")).alias("_sep"), F.col("compression").alias("_codec")
    )
    _log_status(checks.where("reason IS NOT NULL"), output_root, "REFUSED", 0)
    _log_status(opts, output_root, "RUNNING", 1)
    # Counts are stored once, before they are expanded over the requests they serve; each
    # codec's write expands those of its own requests, places each (run, file) group in one
    # task and sorts it by key bytes.
    requests = _ranked_requests(runs).join(opts, "run_id")
    counts_path = new_output_dir(spark, "request-counts")
    try:
        snapshot_counts(requests, corpus_files, file_lines, file_contents).write.parquet(counts_path)
    except Exception:
        _log_status(opts, output_root, "FAILED", 2)
        raise
    counts = spark.read.parquet(counts_path)
    errors = []
    for codec in (None, *CODECS):
        of_codec = F.col("_codec").eqNullSafe(F.lit(codec))
        placed = (
            _counts_per_request(counts, requests.where(of_codec), "_sep")
            .repartition("run_id", "output_file")
            .sortWithinPartitions("run_id", "output_file", binary_text("key"))
        )
        part = placed.select("run_id", "output_file", format_counts("key", "cnt", F.col("_sep")).alias("value"))
        writer = part.write.mode("append").partitionBy("run_id", "output_file")
        try:
            writer.option("compression", codec or "none").text(output_root)
            _log_status(opts.where(of_codec), output_root, "SUCCEEDED", 2)
        except Exception as error:
            _log_status(opts.where(of_codec), output_root, "FAILED", 2)
            errors.append(error)
    if errors:
        raise errors[0]
    try:
        rows = (
            spark.read.schema("value string, run_id bigint, output_file int")
            .option("basePath", output_root)
            .text(f"{output_root}/run_id=*")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No request was accepted, so no run folder was written.
        return spark.createDataFrame([], "run_id bigint, output_file int, key string, cnt bigint")
    rows = rows.join(opts.select("run_id", "_sep"), "run_id", "inner")
    key, cnt, _ = parse_count_record("value", F.col("_sep"))
    return rows.select("run_id", "output_file", key.alias("key"), cnt.alias("cnt"))


def run_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run every request of the folder; returns ``(run_id, output_file, key, cnt)``."""
    return run_requests(
        table(spark, data_dir, "job_runs"),
        table(spark, data_dir, "corpus_files"),
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "file_contents"),
        new_output_dir(spark, "job-requests"),
    )


# Reference SQL (DuckDB dialect).
VALIDATE_JOB_REQUESTS_SQL = r"""
SELECT r.run_id,
  CASE WHEN EXISTS (SELECT 1 FROM job_runs o WHERE o.output_path = r.output_path
                    AND o.status = 'SUCCEEDED' AND o.submitted_at < r.submitted_at) THEN false
       WHEN NOT EXISTS (SELECT 1 FROM corpus_files f
                        WHERE f.corpus = regexp_replace(r.input_path, '/$', '')) THEN false
       ELSE true END AS accepted,
  CASE WHEN EXISTS (SELECT 1 FROM job_runs o WHERE o.output_path = r.output_path
                    AND o.status = 'SUCCEEDED' AND o.submitted_at < r.submitted_at) THEN 'output_exists'
       WHEN NOT EXISTS (SELECT 1 FROM corpus_files f
                        WHERE f.corpus = regexp_replace(r.input_path, '/$', '')) THEN 'input_missing'
       END AS reason
FROM job_runs r
"""

RESUME_INTERRUPTED_RUNS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY output_path
                               ORDER BY submitted_at DESC, attempt DESC, run_id DESC) AS rn,
         bool_or(status = 'SUCCEEDED') OVER (PARTITION BY output_path) AS any_ok
  FROM job_runs)
SELECT output_path, run_id, job, input_path, reducers, separator, attempt + 1 AS next_attempt
FROM ranked WHERE rn = 1 AND status IN ('FAILED', 'KILLED') AND NOT coalesce(any_ok, false)
"""
