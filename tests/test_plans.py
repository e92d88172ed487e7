"""Plan shape: no Python in the plans, pushdown into the scans, few shuffles."""

from __future__ import annotations

import pytest

from wordtally.plans import content, documents, line_counts, requests, results, stats
from wordtally.sources import corpus


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange RoundRobin") + plan.count("Exchange SinglePartition")


QUERIES = [
    line_counts.length_histogram_of_lines, line_counts.word_count_of_lines, line_counts.word_counts_per_line,
    line_counts.word_counts_per_file, line_counts.word_file_frequency, documents.documents_word_count,
    documents.documents_line_word_counts, content.content_word_count, content.content_decoding_report,
     stats.file_text_stats, stats.corpus_text_stats,
    stats.top_words_per_corpus, stats.approx_distinct_words_per_corpus, stats.approx_word_length_quantiles,
    requests.validate_job_requests, results.load_run_results, results.run_result_changes,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def _record_exchange_positions(plan: str) -> list[int]:
    """Line numbers of the exchanges fed by the line-record scan with no exchange between."""
    lines = plan.splitlines()
    found = []
    for i, text in enumerate(lines):
        if "Exchange" not in text:
            continue
        # The first exchange or scan below this one decides what it moves.
        below = next((ln for ln in lines[i + 1 :] if "Exchange" in ln or "Scan" in ln), "")
        if "Scan" in below and "file_lines.parquet" in below:
            found.append(i)
    return found


def _record_exchanges(plan: str) -> list[str]:
    """Exchanges directly above the line-record scan (the ones that move text)."""
    lines = plan.splitlines()
    return [lines[i].strip() for i in _record_exchange_positions(plan)]


@pytest.mark.parametrize("broadcast", [True, False], ids=["listing-broadcast", "listing-too-big"])
def test_word_count_moves_records_once(spark, small_dir, broadcast):
    if not broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(line_counts.word_count_of_lines(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    moves = _record_exchanges(plan)
    # The records move only by (file_id, chunk); the listing join runs on the chunk table.
    assert moves and all("hashpartitioning(file_id" in m and "_chunk" in m for m in moves)
    assert plan.count("Exchange hashpartitioning(word") == 1
    # One scan reads the text; the other one only the places of the records.
    scans = [ln for ln in plan.splitlines() if "file_lines.parquet" in ln]
    texts = [ln for ln in scans if "line:string" in ln]
    assert len(texts) == 1 and "IsNotNull(line)" in texts[0]
    assert all("ReadSchema: struct<file_id:bigint,byte_offset:bigint>" in ln for ln in scans if ln not in texts)


def test_per_line_counts_add_no_shuffle_after_dedup(spark, small_dir):
    plan = _plan(line_counts.word_counts_per_line(spark, small_dir))
    assert "Exchange hashpartitioning(word" not in plan
    assert all("_chunk" in m for m in _record_exchanges(plan))


def test_histogram_is_partially_aggregated(spark, small_dir):
    plan = _plan(documents.documents_length_histogram(spark, small_dir))
    assert "partial_count" in plan
    # One exchange, for the four category keys.
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(category") == 1


def test_top_words_limit_before_shuffle(spark, small_dir):
    plan = _plan(stats.top_words_per_corpus(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_distinct_estimates_move_sketches_not_records(spark, small_dir):
    for query in (stats.approx_distinct_words_per_corpus, stats.approx_distinct_words_per_file):
        plan = _plan(query(spark, small_dir))
        lines = plan.splitlines()
        positions = _record_exchange_positions(plan)
        assert positions
        # Each exchange above the records ships partial sketches, not records.
        assert all("partial_hll_sketch_agg" in lines[i + 1] for i in positions)
        assert "_chunk" not in plan  # no dedup: repeats do not change a distinct count


def test_requests_split_and_count_their_text_once(spark, small_dir):
    names = ("job_runs", "corpus_files", "file_lines", "file_contents")
    plan = _plan(requests.snapshot_results(*[spark.read.parquet(f"{small_dir}/{name}.parquet") for name in names]))
    assert plan.count("Generate explode(array_remove(split(") == 1


def test_large_line_tables_get_tasks_by_their_lines(spark, small_dir, monkeypatch):
    expected = line_counts.word_count_of_lines(spark, small_dir)
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 500)
    found = line_counts.word_count_of_lines(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/file_lines.parquet").count()
    assert f", {lines // 500}), REPARTITION_BY_NUM" in _plan(found)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_combining_comparison_shuffles_word_counts_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(stats, "LINES_PER_TASK", 500)
    plan = _plan(stats.combining_comparison(spark, small_dir))
    assert "Exchange hashpartitioning(word" in plan
    assert "Exchange hashpartitioning(corpus#" in plan and ", word#" not in "".join(
        line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line
    )
