"""Results that must not depend on session settings."""

from __future__ import annotations

import pytest

from tests import model
from wordtally.plans import stats, vocabulary
from wordtally.streaming.jobs import result_merge_stream_job


@pytest.fixture
def setting(spark):
    before = {}

    def use(name, value):
        before[name] = spark.conf.get(name)
        spark.conf.set(name, value)

    yield use
    for name, value in before.items():
        spark.conf.set(name, value)


def test_days_are_utc_in_any_time_zone(spark, tiny_dir, setting):
    expected = [sorted(q(spark, tiny_dir).collect(), key=str) for q in (vocabulary.vocabulary_growth, stats.corpus_growth_by_arrival)]
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    found = [sorted(q(spark, tiny_dir).collect(), key=str) for q in (vocabulary.vocabulary_growth, stats.corpus_growth_by_arrival)]
    assert found == expected


def test_merge_stream_raises_on_overflow(spark, tmp_path, setting):
    setting("spark.sql.ansi.enabled", "false")
    source = str(tmp_path / "parts")
    rows = [(1, 0, 1, "word\t9223372036854775807"), (1, 0, 2, "word\t5")]
    spark.createDataFrame(rows, "run_id bigint, part_no int, line_no bigint, record string").write.parquet(source)
    runs = spark.createDataFrame(
        [(1, "word_count_by_line", "hdfs:///a", None, "SUCCEEDED")],
        "run_id bigint, job string, input_path string, separator string, status string",
    )
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        result_merge_stream_job(stream, runs, str(tmp_path / "log"), str(tmp_path / "bad"), str(tmp_path / "state"))


def test_word_sources_and_arrivals(spark, small_dir):
    counts = model.corpus_word_counts(small_dir)
    rows = stats.corpus_word_count_sources(spark, small_dir).collect()
    assert {(r.corpus, r.word): r.cnt for r in rows} == {(c, w): n for c, words in counts.items() for w, n in words.items()}
    word = max(rows, key=lambda r: r.corpora).word
    having = [words[word] for words in counts.values() if word in words]
    assert {(r.corpora, r.total_cnt) for r in rows if r.word == word} == {(len(having), sum(having))}
    growth = stats.corpus_growth_by_arrival(spark, small_dir).groupBy("corpus").sum("files", "lines", "tokens").collect()
    whole = {r.corpus: (r.files, r.lines, r.tokens) for r in stats.corpus_text_stats(spark, small_dir).collect() if r.files}
    assert {r[0]: tuple(r)[1:] for r in growth} == whole
