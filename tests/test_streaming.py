"""Streaming jobs: restarts neither lose nor repeat, and late repeats count once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wordtally.plans import line_counts
from wordtally.streaming.jobs import (
    clean_line_stream,
    counts_stream_job,
    result_merge_stream_job,
)
from wordtally.streaming.tables import read_counts_log, run_until_caught_up, table_stream


def _split_table(src: str, dest: str, name: str, pieces: int, order: str) -> list[str]:
    """Write table ``name`` as ``pieces`` files ordered by ``order`` into a staging folder."""
    tbl = pq.read_table(f"{src}/{name}.parquet").sort_by(order)
    size = (tbl.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(tbl.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(table_dir, os.path.basename(p)))


@pytest.fixture()
def staged(small_dir, tmp_path):
    stage = tmp_path / "stage"
    stage.mkdir()
    return stage


def test_word_count_survives_restart(spark, small_dir, staged, tmp_path):
    pieces = _split_table(small_dir, str(staged), "file_lines", 6, "ingested_at")
    data = tmp_path / "data"
    table_dir = str(data / "file_lines.parquet")
    files = spark.read.parquet(f"{small_dir}/corpus_files.parquet")
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")

    def run():
        stream = clean_line_stream(table_stream(spark, str(data), "file_lines", max_files_per_trigger=1), files)
        counts_stream_job(stream, ["word"], [F.col("word")], log, ck)

    _arrive(pieces[:2], table_dir)
    run()
    _arrive(pieces[2:4], table_dir)
    run()
    run()  # nothing new: must add nothing
    _arrive(pieces[4:], table_dir)
    run()
    assert_same(read_counts_log(spark, log, ["word"]), duck(small_dir), line_counts.WORD_COUNT_SQL)


def test_late_repeat_counts_once(spark, small_dir, tmp_path):
    rows = [(1, 0, "a b", "2026-03-01 00:00:00"), (1, 10, "b", "2026-03-01 01:00:00")]
    late = [(1, 0, "a b", "2026-03-05 00:00:00")]  # a repeat delivered days later
    data = tmp_path / "data"
    folder = data / "file_lines.parquet"
    schema = "file_id long, byte_offset long, line string, ingested_at timestamp"
    to_df = lambda rs: spark.createDataFrame(rs, "file_id long, byte_offset long, line string, ts string").select(
        "file_id", "byte_offset", "line", F.to_timestamp("ts").alias("ingested_at"))
    to_df(rows).coalesce(1).write.parquet(str(folder / "b1"))
    files = spark.createDataFrame([(1, "c", "f.txt")], "file_id long, corpus string, file_name string")
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")

    def run():
        stream = clean_line_stream(spark.readStream.schema(schema).parquet(str(folder) + "/*"), files)
        counts_stream_job(stream, ["word"], [F.col("word")], log, ck)

    run()
    to_df(late).coalesce(1).write.parquet(str(folder / "b2"))
    run()
    assert {r.word: r.cnt for r in read_counts_log(spark, log, ["word"]).collect()} == {"a": 1, "b": 2}


def test_line_table_sink_exactly_once(spark, small_dir, staged, tmp_path):
    pieces = _split_table(small_dir, str(staged), "file_lines", 4, "ingested_at")
    data = tmp_path / "data"
    table_dir = str(data / "file_lines.parquet")
    files = spark.read.parquet(f"{small_dir}/corpus_files.parquet")
    sink, ck = str(tmp_path / "lines"), str(tmp_path / "ck")
    for chunk in (pieces[:1], pieces[1:3], [], pieces[3:]):
        _arrive(chunk, table_dir)
        stream = clean_line_stream(table_stream(spark, str(data), "file_lines"), files)
        run_until_caught_up(stream, ck, sink_path=sink)
    got = spark.read.parquet(sink)
    assert got.count() == got.select("file_id", "byte_offset").distinct().count()
    assert_same(got.select("corpus", "file_id", "byte_offset", "line"), duck(small_dir),
                "WITH recs AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines WHERE line IS NOT NULL) "
                "SELECT f.corpus, r.file_id, r.byte_offset, r.line FROM recs r LEFT JOIN corpus_files f USING (file_id) "
                "WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)")


def test_result_merge_restart_and_quarantine(spark, small_dir, staged, tmp_path):
    from wordtally.plans import results

    pieces = _split_table(small_dir, str(staged), "count_parts", 3, "run_id")
    data = tmp_path / "data"
    table_dir = str(data / "count_parts.parquet")
    runs = spark.read.parquet(f"{small_dir}/job_runs.parquet")
    log, bad, ck = str(tmp_path / "log"), str(tmp_path / "bad"), str(tmp_path / "ck")
    for chunk in (pieces[:2], pieces[2:]):
        _arrive(chunk, table_dir)
        result_merge_stream_job(table_stream(spark, str(data), "count_parts"), runs, log, bad, ck)
    assert_same(read_counts_log(spark, log, ["key"]), duck(small_dir), results.MERGE_WORD_COUNT_RESULTS_SQL)
    assert spark.read.parquet(bad).where(F.col("reason").isNotNull()).count() > 0
