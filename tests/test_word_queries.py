"""Word pairs, daily trends, spelling groups and run times against plain Python."""

from __future__ import annotations

import datetime
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import model
from wordtally.plans import requests, results, vocabulary
from wordtally.plans.inputs import table


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def _skipped(data_dir):
    files = model.load(data_dir, "corpus_files")
    return set(files.file_id[files.file_name.map(model.bookkeeping)])


def _records(data_dir):
    skipped = _skipped(data_dir)
    recs = model.load(data_dir, "file_lines").drop_duplicates(["file_id", "byte_offset"])
    return recs[~recs.file_id.isin(skipped) & recs.line.notna()]


def test_daily_word_trends(spark, data_dir):
    days = defaultdict(Counter)
    recs = _records(data_dir)
    for line, at in zip(recs.line, recs.ingested_at):
        days[pd.Timestamp(at).date()].update(model.tokens(line))
    expected = {}
    for day, words in days.items():
        before = Counter()
        for back in range(1, 8):
            before.update(days.get(day - datetime.timedelta(back), {}))
        for word, n in words.items():
            old = before[word]
            expected[day, word] = (n, old, pytest.approx(n / words.total() / (old / before.total())) if old else None)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {(r.day, r.word): (r.cnt, r.prev_cnt, r.rise) for r in vocabulary.daily_word_trends(spark, data_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == expected


def test_word_spelling_groups(spark, data_dir):
    words = Counter(w for line in _records(data_dir).line for w in model.tokens(line))
    contents, skipped = model.load(data_dir, "file_contents"), _skipped(data_dir)
    for file_id, content in zip(contents.file_id, contents.content):
        if file_id not in skipped:
            words.update(model.tokens(model.decode(content)))
    groups = defaultdict(lambda: [Counter(), 0])
    for word, n in words.items():
        core = word
        while core and unicodedata.category(core[0])[0] not in "LMN":
            core = core[1:]
        while core and unicodedata.category(core[-1])[0] not in "LMN":
            core = core[:-1]
        core = core or word
        key = unicodedata.normalize("NFD", unicodedata.normalize("NFD", core).casefold())
        groups[key][0][core] += n
        groups[key][1] += 1
    expected = sorted((min(c, key=lambda w: (-c[w], w.encode())), spellings, c.total()) for c, spellings in groups.values())
    assert expected == sorted(map(tuple, vocabulary.word_spelling_groups(spark, data_dir).collect()))


def test_spellings():
    same = ["The,", "the", "«THE»", "tHe..."]
    assert len({vocabulary.spelling_key(vocabulary.word_core(w)) for w in same}) == 1
    assert vocabulary.spelling_key("STRASSE") == vocabulary.spelling_key("straße")
    assert vocabulary.spelling_key("é") == vocabulary.spelling_key("É")
    assert vocabulary.word_core("--") == "--"


def test_run_time_by_input_size(spark, data_dir):
    runs, files = model.load(data_dir, "job_runs"), model.load(data_dir, "corpus_files")
    runs, files = runs[runs.status == "SUCCEEDED"], files[~files.file_name.map(model.bookkeeping)]
    expected, texts = {}, {}
    for run in runs.itertuples():
        corpus = run.input_path.removesuffix("/")
        if run.submitted_at not in texts:
            texts[run.submitted_at] = model.corpus_lines(data_dir, as_of=run.submitted_at)
        tokens = sum(len(model.tokens(line)) for line in texts[run.submitted_at].get(corpus, []))
        n_files = ((files.corpus == corpus) & (files.arrived_at <= run.submitted_at)).sum()
        seconds = None if pd.isna(run.ended_at) else (run.ended_at - run.submitted_at).total_seconds()
        speed = pytest.approx(tokens / seconds) if seconds and seconds > 0 else None
        expected[run.run_id] = (run.job, n_files, tokens, seconds, speed)
    found = {r.run_id: tuple(r)[1:] for r in requests.run_time_by_input_size(spark, data_dir).collect()}
    assert found == expected


def test_updates_shuffle_only_the_records_of_new_files(spark, small_dir):
    names = ("count_parts", "job_runs", "corpus_files", "file_lines", "file_contents")
    tables = {name: table(spark, small_dir, name) for name in names}
    tables["corpus_files"] = tables["corpus_files"].orderBy("file_id").limit(1)
    plan = results.updated_corpus_totals(*tables.values())._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "file_lines" in line]
    assert scans
    for i in scans:
        depth, above = plan[i].index("FileScan"), []
        for line in reversed(plan[:i]):  # the operators that the records pass through
            indent = len(line) - len(line.lstrip(" :+-*()0123456789"))
            if indent < depth:
                depth = indent
                above.append(line)
        joined = next(k for k, line in enumerate(above) if "LeftSemi" in line)
        assert not any("Exchange" in line for line in above[:joined])
