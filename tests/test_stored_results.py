"""Stored results: totals kept up to date, corpus folders, and files written for requests."""

from __future__ import annotations

import bz2
import datetime
import glob
import gzip
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import model
from wordtally.plans import requests, results, stats
from wordtally.sinks.versions import current_version
from wordtally.streaming.jobs import counts_stream_job
from wordtally.streaming.tables import fold_counts, read_counts_log, write_batch_counts

DAY = datetime.datetime(2026, 3, 1)
FILES = "file_id long, corpus string, file_name string, stored_as string, arrived_at timestamp"
LINES = "file_id long, byte_offset long, line string, ingested_at timestamp"
RUNS = (
    "run_id long, job string, input_path string, output_path string, reducers int, separator string, "
    "compression string, submitted_at timestamp, status string"
)


def corpus_tables(spark, files, lines):
    """Made-up corpus tables: ``files`` as (id, corpus, name, day), ``lines`` as (id, offset, text, day)."""
    day = lambda n: DAY + datetime.timedelta(days=n)
    return (
        spark.createDataFrame([(i, c, name, "lines", day(d)) for i, c, name, d in files], FILES),
        spark.createDataFrame([(i, o, text, day(d)) for i, o, text, d in lines], LINES),
        spark.createDataFrame([], "file_id long, content binary"),
    )


def test_corpus_totals_take_new_files_once(spark, tmp_path):
    path = str(tmp_path / "totals")
    runs = spark.createDataFrame(
        [(1, "word_count_by_line", "a", "o", 1, None, None, DAY + datetime.timedelta(days=1), "SUCCEEDED")], RUNS
    )
    parts = spark.createDataFrame([(1, 0, 1, "old\t5")], "run_id long, part_no int, line_no long, record string")

    def update(files, lines):
        rows = results.upsert_corpus_totals(parts, runs, *corpus_tables(spark, files, lines), path).collect()
        found = {(r.corpus, r.word): r.cnt for r in rows}
        assert len(found) == len(rows)
        return found

    files, lines = [(1, "a", "f1", 0), (2, "a", "f2", 2)], [(1, 0, "old", 0), (2, 0, "old new", 2)]
    first = {("a", "old"): 6, ("a", "new"): 1}
    assert update(files, lines) == first
    assert update(files, lines) == first and current_version(spark, path) == 1
    files, lines = files + [(3, "a", "f3", 3), (4, "b", "f4", 0)], lines + [(3, 0, "new", 3), (4, 0, "old", 0)]
    second = {("a", "old"): 6, ("a", "new"): 2, ("b", "old"): 1}
    assert update(files, lines) == second
    # A version that was written but never committed is written again, not added to.
    spark.createDataFrame([("a", "old", 99)], "corpus string, word string, cnt long").write.parquet(f"{path}/version=3/totals")
    assert update(files, lines) == second
    assert update(files + [(5, "b", "f5", 4)], lines + [(5, 0, "old", 4)]) == second | {("b", "old"): 2}


def test_folded_log_has_one_row_per_key(spark, tmp_path):
    log = str(tmp_path / "log")
    batch = lambda *rows: spark.createDataFrame(rows, "word string, cnt long")
    write_batch_counts(batch(("a", 1), ("b", 2)), 0, log)
    write_batch_counts(batch(("a", 3)), 1, log)
    fold_counts(spark, log, ["word"], 1)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{log}-totals/version=1/totals").collect()) == [("a", 4), ("b", 2)]
    # The stream stopped before it committed batch 1, so the batch is written and folded again.
    write_batch_counts(batch(("a", 3)), 1, log)
    fold_counts(spark, log, ["word"], 1)
    write_batch_counts(batch(("b", 5)), 2, log)
    totals = read_counts_log(spark, log, ["word"])
    assert sorted(tuple(r) for r in totals.collect()) == [("a", 4), ("b", 7)]


def test_stream_folds_at_intervals(spark, tmp_path):
    source, log = str(tmp_path / "lines"), str(tmp_path / "log")
    for _ in range(5):
        spark.createDataFrame([("x y x",)], "line string").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(source)
    counts_stream_job(stream, ["word"], [F.col("word")], log, str(tmp_path / "state"), fold_every=2)
    assert current_version(spark, f"{log}-totals") == 3
    assert sorted(tuple(r) for r in read_counts_log(spark, log, ["word"]).collect()) == [("x", 10), ("y", 5)]


def test_request_files_and_statuses(spark, tmp_path):
    root = str(tmp_path / "runs")
    tables = corpus_tables(spark, [(1, "a", "f", 0)], [(1, 0, "b a longword b", 0), (1, 20, "later", 5)])
    at = lambda n: DAY + datetime.timedelta(days=n)
    runs = [
        (1, "word_count_by_line", "a/", "o1", 1, "::", "gzip", at(1), None),
        (2, "length_histogram", "a", "o2", None, None, "bzip2", at(6), None),
        (3, "word_count_by_file", "a", "o3", 1, None, None, at(6), None),
        (4, "word_count_by_file", "none", "o4", 1, None, None, at(6), None),
        (5, "word_count_by_file", "a", "o5", 1, None, "zip", at(6), None),
    ]
    found = requests.run_requests(spark.createDataFrame(runs, RUNS), *tables, root)
    assert found.count() == 3 + 3 + 4

    def text(run, file, opener):
        (name,) = glob.glob(f"{root}/run_id={run}/output_file={file}/part-*")
        with opener(name, "rt", encoding="utf-8") as lines:
            return lines.read()

    assert text(1, 0, gzip.open) == "a::1\nb::2\nlongword::1\n"
    assert text(2, 0, bz2.open) == "Medium words\t1\nShort words\t3\n"
    assert text(2, 1, bz2.open) == "Long words\t1\n"
    assert text(3, 0, open) == "a\t1\nb\t2\nlater\t1\nlongword\t1\n"
    statuses = {r.run_id: (r.status, r.reason) for r in requests.run_statuses(spark, root).collect()}
    assert statuses == {
        **dict.fromkeys((1, 2, 3), ("SUCCEEDED", None)),
        4: ("REFUSED", "input_missing"),
        5: ("REFUSED", "unknown_codec"),
    }
    again = requests.run_requests(spark.createDataFrame(runs[:1], RUNS), *tables, root)
    assert again.count() == 0 and text(1, 0, gzip.open) == "a::1\nb::2\nlongword::1\n"


def test_requests_of_both_kinds_see_their_own_snapshots(spark):
    lines = [(1, n, line, day) for n, (line, day) in enumerate([("a bb", 0), ("a", 2), ("a longword", 4), ("never", 9)])]
    tables = corpus_tables(spark, [(1, "a", "f", 0)], lines)
    jobs_by_day = [(1, "word_count_by_line"), (2, "length_histogram"), (3, "word_count_by_file"), (5, "length_histogram"), (5, "word_count_by_line")]
    runs = [(n, job, "a", "o", 1, None, None, DAY + datetime.timedelta(days=day), None) for n, (day, job) in enumerate(jobs_by_day)]
    found = requests.snapshot_results(spark.createDataFrame(runs, RUNS), *tables)
    assert sorted((r.run_id, r.key, r.cnt) for r in found.collect()) == [
        (0, "a", 1), (0, "bb", 1),
        (1, "Short words", 3),
        (2, "a", 2), (2, "bb", 1),
        (3, "Long words", 1), (3, "Short words", 4),
        (4, "a", 3), (4, "bb", 1), (4, "longword", 1),
    ]


def test_failed_request_is_recorded(spark, tmp_path):
    root = str(tmp_path / "runs")
    files, lines, contents = corpus_tables(spark, [(1, "a", "f", 0)], [(1, 0, "word", 0)])
    broken = lines.withColumn("line", F.when(F.col("line") == "word", F.raise_error(F.lit("disk lost"))))
    runs = spark.createDataFrame([(1, "word_count_by_line", "a", "o", 1, None, None, DAY, None)], RUNS)
    with pytest.raises(Exception, match="disk lost"):
        requests.run_requests(runs, files, broken, contents, root)
    assert [tuple(r) for r in requests.run_statuses(spark, root).collect()] == [(1, "FAILED", None)]


def test_combining_comparison(spark, small_dir):
    files = model.load(small_dir, "corpus_files")
    lines = model.corpus_lines(small_dir)
    words = model.corpus_word_counts(small_dir)
    per_file = Counter()
    for row in stats.combining_comparison(spark, small_dir).collect():
        counts = words.get(row.corpus, Counter())
        assert (row.tokens, row.words) == (sum(counts.values()), len(counts))
        assert row.line_counts == sum(len(set(model.tokens(ln))) for ln in lines.get(row.corpus, []))
        assert row.line_counts >= row.file_counts >= row.words
        per_file[row.corpus] = row.file_counts
    assert set(per_file) == set(files.corpus)
    listed = {r.corpus: r.n for r in stats.text_of_corpus(spark, small_dir).select(
        "corpus", "file_id", F.explode(F.split("line", "[ \t\n\r\f]+")).alias("w")
    ).where("w != ''").distinct().groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert listed == {c: n for c, n in per_file.items() if n}


def test_file_term_weights(spark, small_dir):
    listing = model.load(small_dir, "corpus_files")
    skipped = set(listing[listing.file_name.map(model.bookkeeping)].file_id)
    counts = {}
    records = model.load(small_dir, "file_lines").drop_duplicates(["file_id", "byte_offset"])
    contents = model.load(small_dir, "file_contents")
    texts = [*zip(records.file_id, records.line), *((f, model.decode(c)) for f, c in zip(contents.file_id, contents.content))]
    for file_id, text in texts:
        if file_id not in skipped and text:
            counts.setdefault(file_id, Counter()).update(model.tokens(text))
    counts = {f: c for f, c in counts.items() if c}
    files = Counter(w for c in counts.values() for w in c)
    rows = stats.file_term_weights(spark, small_dir).collect()
    assert {(r.file_id, r.word): (r.cnt, r.files) for r in rows} == {
        (f, w): (n, files[w]) for f, c in counts.items() for w, n in c.items()
    }
    assert all(math.isclose(r.weight, r.cnt * math.log(len(counts) / r.files), abs_tol=1e-12) for r in rows)
