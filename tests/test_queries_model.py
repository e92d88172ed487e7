"""Queries without SQL, checked against the plain-Python model at sf0.01."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import model
from tests.compare import duck
from wordtally.plans import content, line_counts, outputs, requests, results, stats
from wordtally.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def word_totals(small_dir):
    con = duck(small_dir)
    return {w: c for w, c in con.execute(line_counts.WORD_COUNT_SQL).fetchall()}


def _readable_contents(data_dir):
    files = model.load(data_dir, "corpus_files")
    skip = set(files[files.file_name.map(model.bookkeeping)].file_id)
    cont = model.load(data_dir, "file_contents")
    return [(f, c) for f, c in zip(cont.file_id, cont.content)], skip


def test_decode_file_contents(spark, small_dir):
    contents, _ = _readable_contents(small_dir)
    exp = sorted((f, i + 1, ln) for f, c in contents for i, ln in enumerate(model.split_lines(model.decode(c))))
    got = sorted(tuple(r) for r in content.decode_file_contents(spark, small_dir).collect())
    assert got == exp


def test_streaming_content_lines(spark, small_dir):
    a = sorted(tuple(r) for r in stream_jobs.streaming_content_lines(spark, small_dir).collect())
    b = sorted(tuple(r) for r in content.decode_file_contents(spark, small_dir).collect())
    assert a == b


def test_content_counts(spark, small_dir):
    contents, skip = _readable_contents(small_dir)
    words = Counter(w for f, c in contents if f not in skip for w in model.tokens(model.decode(c)))
    assert {r.word: r.cnt for r in content.content_word_count(spark, small_dir).collect()} == words
    hist = Counter(model.category(w) for w in words.elements())
    assert {r.category: r.cnt for r in content.content_length_histogram(spark, small_dir).collect()} == hist


def test_content_decoding_report(spark, small_dir):
    contents, _ = _readable_contents(small_dir)
    got = {r.file_id: r for r in content.content_decoding_report(spark, small_dir).collect()}
    for f, c in contents:
        r = got[f]
        if c is None:
            assert r.bytes is None and r.lines is None
            continue
        b = bytes(c)
        text = b.decode("utf-8", "replace")
        crlf = b.count(b"\r\n")
        assert (r.bytes, r.has_bom, r.replaced) == (len(b), b.startswith(b"\xef\xbb\xbf"), text.count("\ufffd"))
        assert (r.lf, r.crlf, r.cr) == (b.count(b"\n") - crlf, crlf, b.count(b"\r") - crlf)
        assert r.lines == len(model.split_lines(model.decode(c)))


def test_corpus_text_stats_and_top_words(spark, small_dir):
    lines = model.corpus_lines(small_dir)
    counts = model.corpus_word_counts(small_dir)
    got = {r.corpus: r for r in stats.corpus_text_stats(spark, small_dir).collect()}
    files = model.load(small_dir, "corpus_files")
    for corpus in set(files.corpus):
        r = got[corpus]
        c = counts.get(corpus, Counter())
        nfiles = int((~files[files.corpus == corpus].file_name.map(model.bookkeeping)).sum())
        assert (r.files, r.lines, r.tokens, r.distinct_words) == (nfiles, len(lines.get(corpus, [])), sum(c.values()), len(c))
    top = {(r.corpus, r.rank): (r.word, r.cnt) for r in stats.top_words_per_corpus(spark, small_dir).collect()}
    for corpus, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (w, n) in enumerate(ranked):
            assert top[(corpus, i + 1)] == (w, n)


def test_output_queries(spark, small_dir, word_totals):
    wc = outputs.write_word_counts(spark, small_dir).collect()
    assert {r.word: r.cnt for r in wc} == word_totals and {r.output_file for r in wc} == {0, 1, 2, 3}
    srt = sorted(outputs.sorted_count_output(spark, small_dir).collect())
    assert [r.word for r in srt] == sorted(word_totals, key=lambda w: w.encode())
    assert [r.line_no for r in srt] == list(range(1, len(word_totals) + 1))
    assert all(word_totals[r.word] == r.cnt for r in srt)
    routed = outputs.write_words_by_category(spark, small_dir).collect()
    assert {r.word: r.cnt for r in routed} == word_totals
    assert all(r.output_file == (0 if model.utf16_len(r.word) <= 7 else 1) for r in routed)


def test_run_job_requests(spark, small_dir):
    runs = model.load(small_dir, "job_runs")
    accepted = {r.run_id for r in requests.validate_job_requests(spark, small_dir).collect() if r.accepted}
    got = {}
    for r in requests.run_job_requests(spark, small_dir).collect():
        got.setdefault(r.run_id, {})[r.key] = (r.output_file, r.cnt)
    assert set(got) <= accepted
    for run in runs.itertuples():
        if run.run_id not in accepted:
            continue
        corpus = run.input_path[:-1] if run.input_path.endswith("/") else run.input_path
        words = model.corpus_word_counts(small_dir, as_of=run.submitted_at).get(corpus, Counter())
        if run.job == "length_histogram":
            exp = Counter(model.category(w) for w in words.elements())
        else:
            exp = words
        assert {k: v[1] for k, v in got.get(run.run_id, {}).items()} == dict(exp)
        files = 1 if pd_isna(run.reducers) else int(run.reducers)
        assert all(0 <= v[0] < max(files, 2) for v in got.get(run.run_id, {}).values())


def pd_isna(v) -> bool:
    return v is None or v != v or str(v) == "<NA>"


def test_quarantine_complements_load(spark, small_dir):
    good = {(r.run_id, r.part_no, r.line_no) for r in results.load_run_results(spark, small_dir).collect()}
    bad = {(r.run_id, r.part_no, r.line_no) for r in results.quarantined_count_records(spark, small_dir).collect()}
    parts = model.load(small_dir, "count_parts")
    runs = model.load(small_dir, "job_runs")
    ok_runs = set(runs[runs.status == "SUCCEEDED"].run_id)
    allrec = {(a, b, c) for a, b, c in zip(parts.run_id, parts.part_no, parts.line_no) if a in ok_runs}
    assert not (good & bad) and good | bad == allrec


def test_incremental_upsert(spark, small_dir):
    got = sorted(tuple(r) for r in results.incremental_word_count_upsert(spark, small_dir).collect())
    runs = model.load(small_dir, "job_runs")
    files = model.load(small_dir, "corpus_files")
    parts = model.load(small_dir, "count_parts").drop_duplicates(["run_id", "part_no", "line_no"])
    loaded = {(r.run_id, r.part_no, r.line_no): (r.key, r.cnt) for r in results.load_run_results(spark, small_dir).collect()}
    ok = runs[(runs.status == "SUCCEEDED") & runs.job.isin(["word_count_by_line", "word_count_by_file"])]
    exp = Counter()
    for corpus in set(files.corpus):
        base = ok[ok.input_path.str.rstrip("/").eq(corpus) | ok.input_path.eq(corpus)]
        base = base[base.input_path.map(lambda p: p[:-1] if p.endswith("/") else p) == corpus]
        cut = None
        if len(base):
            b = base.sort_values(["submitted_at", "run_id"]).iloc[-1]
            cut = b.submitted_at
            for key, val in loaded.items():
                if key[0] == b.run_id:
                    exp[(corpus, val[0])] += val[1]
        kept = files[(files.corpus == corpus) & ~files.file_name.map(model.bookkeeping)]
        if cut is not None:
            kept = kept[kept.arrived_at > cut]
        ids = set(kept.file_id)
        recs = model.load(small_dir, "file_lines").drop_duplicates(["file_id", "byte_offset"])
        for fid, line in zip(recs.file_id, recs.line):
            if fid in ids and line is not None:
                for w in model.tokens(line):
                    exp[(corpus, w)] += 1
        cont = model.load(small_dir, "file_contents")
        for fid, c in zip(cont.file_id, cont.content):
            if fid in ids:
                for w in model.tokens(model.decode(c)):
                    exp[(corpus, w)] += 1
    assert len(parts) > 0
    assert got == sorted((c, w, n) for (c, w), n in exp.items())


def test_approx_distinct_within_tolerance(spark, small_dir):
    con = duck(small_dir)
    exact_file = dict(con.execute(stats._LISTED_TOKENS_SQL + "SELECT file_id, count(DISTINCT word) FROM tokens GROUP BY 1").fetchall())
    for r in stats.approx_distinct_words_per_file(spark, small_dir).collect():
        assert abs(r.distinct_words_est - exact_file[r.file_id]) <= 0.05 * exact_file[r.file_id]
    exact_corpus = dict(con.execute(
        stats._LISTED_TOKENS_SQL + "SELECT corpus, count(DISTINCT word) FROM tokens WHERE corpus IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.corpus: r.distinct_words_est for r in stats.approx_distinct_words_per_corpus(spark, small_dir).collect()}
    assert set(got) == set(exact_corpus)
    for c, v in got.items():
        assert abs(v - exact_corpus[c]) <= 0.05 * exact_corpus[c]


def test_duplicate_file_groups(spark, small_dir):
    from wordtally.plans import vocabulary

    files = model.load(small_dir, "corpus_files")
    files = files[~files.file_name.map(model.bookkeeping)]
    recs = model.load(small_dir, "file_lines").drop_duplicates(["file_id", "byte_offset"])
    content = {}
    for fid, grp in recs.groupby("file_id"):
        content[fid] = ("lines", frozenset(zip(grp.byte_offset, grp.line.where(grp.line.notna(), None))))
    cont = model.load(small_dir, "file_contents")
    for fid, c in zip(cont.file_id, cont.content):
        if c is not None:
            content[fid] = ("bytes", bytes(c))
    groups = {}
    for fid, corpus in zip(files.file_id, files.corpus):
        if fid in content:
            groups.setdefault((corpus, content[fid]), []).append(fid)
    exp = sorted((c, f, len(fs)) for (c, _), fs in groups.items() if len(fs) > 1 for f in fs)
    got = sorted((r.corpus, r.file_id, r.copies) for r in vocabulary.duplicate_file_groups(spark, small_dir).collect())
    assert got == exp and len(exp) > 0


def test_run_requests_with_nothing_accepted(spark, small_dir, tmp_path):
    runs = model_table(spark, small_dir, "job_runs").where("false")
    out = requests.run_requests(
        runs,
        model_table(spark, small_dir, "corpus_files"),
        model_table(spark, small_dir, "file_lines"),
        model_table(spark, small_dir, "file_contents"),
        str(tmp_path / "out"),
    )
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["run_id", "output_file", "key", "cnt"]


def model_table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_run_output_check(spark, small_dir):
    got = {(r.run_id, r.key): (r.stored_cnt, r.fresh_cnt) for r in results.run_output_check(spark, small_dir).collect()}
    runs = model.load(small_dir, "job_runs")
    stored = {}
    for r in results.load_run_results(spark, small_dir).collect():
        stored[(r.run_id, r.key)] = stored.get((r.run_id, r.key), 0) + r.cnt
    exp = {}
    for run in runs[runs.status == "SUCCEEDED"].itertuples():
        corpus = run.input_path[:-1] if run.input_path.endswith("/") else run.input_path
        words = model.corpus_word_counts(small_dir, as_of=run.submitted_at).get(corpus, Counter())
        fresh = Counter(model.category(w) for w in words.elements()) if run.job == "length_histogram" else words
        keys = {k for (rid, k) in stored if rid == run.run_id} | set(fresh)
        for k in keys:
            a, b = stored.get((run.run_id, k)), fresh.get(k)
            if a != b:
                exp[(run.run_id, k)] = (a, b)
    assert got == exp
