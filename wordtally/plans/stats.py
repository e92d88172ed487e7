"""Statistics per file and per corpus, and estimates over the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import binary_text, is_bookkeeping_name, token_array, utf16_length
from wordtally.functions.time import utc_day
from wordtally.operators.counts import line_word_counts, word_count
from wordtally.operators.estimates import distinct_word_sketches, heavy_hitters, length_quantiles, merge_sketches
from wordtally.operators.numbering import top_per_group
from wordtally.operators.tokens import tokenize
from wordtally.plans.inputs import lines_of_corpus, table, text_of_corpus
from wordtally.plans.line_counts import word_count_of_lines
from wordtally.sources.corpus import LINES_PER_TASK, content_lines, file_table


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: ``(file_id, lines, tokens, distinct_words, longest)``.

    Covers every file with records, except bookkeeping files; a file whose records
    are all unreadable has zero lines and tokens and a null ``longest``.  Words are
    first counted per (file, word), spread by word, so the journal file is not
    one task; the per-file step then sees one row per distinct word.
    """
    recs = lines_of_corpus(spark, data_dir, keep_null=True).select("file_id", "line")
    lines = recs.groupBy("file_id").agg(F.count("line").alias("lines"))
    words = word_count(recs, "line", by=["file_id"]).groupBy("file_id").agg(
        F.sum("cnt").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.max(utf16_length("word")).cast("int").alias("longest"),
    )
    return lines.join(words, "file_id", "left").select(
        "file_id",
        "lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        "longest",
    )


def combining_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial counts left per corpus: ``(corpus, tokens, line_counts, file_counts, words)``.

    ``line_counts`` is what remains of a corpus's tokens when words are combined inside each
    line, ``file_counts`` when they are combined per file.  Each step aggregates the rows of
    the one before, so the text is tokenized once.
    """
    per_line = line_word_counts(text_of_corpus(spark, data_dir), "line", keys=["corpus", "file_id"])
    # One shuffle serves all steps, into as many tasks as keep their hash tables small.
    tasks = table(spark, data_dir, "file_lines").count() // LINES_PER_TASK + 1
    per_line = per_line.repartition(tasks, "word", "corpus")
    per_file = per_line.groupBy("corpus", "file_id", "word").agg(
        F.sum("cnt").alias("tokens"), F.count(F.lit(1)).alias("line_counts")
    )
    per_word = per_file.groupBy("corpus", "word").agg(
        F.sum("tokens").alias("tokens"), F.sum("line_counts").alias("line_counts"), F.count(F.lit(1)).alias("file_counts")
    )
    found = per_word.groupBy("corpus").agg(
        *[F.sum(c).alias(c) for c in ("tokens", "line_counts", "file_counts")], F.count(F.lit(1)).alias("words")
    )
    corpora = table(spark, data_dir, "corpus_files").select("corpus").distinct()
    return corpora.join(found, "corpus", "left").na.fill(0)


def file_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each word is of each file: ``(file_id, word, cnt, files, weight)``.

    The weight is the word's count in the file times the logarithm of how many times more
    files there are than files with the word.  Only files with a token count.
    """
    skipped = file_table(table(spark, data_dir, "corpus_files")).where("bookkeeping")
    contents = table(spark, data_dir, "file_contents").join(skipped, "file_id", "left_anti")
    text = lines_of_corpus(spark, data_dir).select("file_id", "line").unionByName(
        content_lines(contents).select("file_id", "line")
    )
    counts = word_count(text, "line", by=["file_id"])
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select("file_id").distinct().select(F.count(F.lit(1))).scalar()
    return counts.join(files, "word").select(
        "file_id", "word", "cnt", "files", (F.col("cnt") * F.log(total / F.col("files"))).alias("weight")
    )


def corpus_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: ``(corpus, files, lines, tokens, distinct_words)`` over both storage forms."""
    listing = table(spark, data_dir, "corpus_files")
    files = listing.groupBy("corpus").agg(
        F.count_if(~(F.col("file_name").startswith("_") | F.col("file_name").startswith("."))).alias("files")
    )
    text = text_of_corpus(spark, data_dir)
    lines = text.groupBy("corpus").agg(F.count(F.lit(1)).alias("lines"))
    words = word_count(text.select("corpus", "line"), "line", by=["corpus"]).groupBy("corpus").agg(
        F.sum("cnt").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    return (
        files.join(lines, "corpus", "left")
        .join(words, "corpus", "left")
        .select(
            "corpus",
            "files",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
            F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        )
    )


def corpus_growth_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and tokens per corpus and UTC day of file arrival.

    ``(corpus, arrival_day, files, lines, tokens)``, to plan reruns of the corpus jobs.
    """
    keys = ["corpus", "arrival_day"]
    listing = table(spark, data_dir, "corpus_files").where(~is_bookkeeping_name("file_name"))
    files = listing.select("corpus", utc_day("arrived_at").alias("arrival_day"), F.lit(1).alias("files"), F.lit(0).alias("lines"), F.lit(0).alias("tokens"))
    text = text_of_corpus(spark, data_dir, file_extra=("arrived_at",))
    lines = text.select("corpus", utc_day("arrived_at").alias("arrival_day"), F.lit(0).alias("files"), F.lit(1).alias("lines"), F.size(token_array("line")).alias("tokens"))
    return files.union(lines).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("files", "lines", "tokens")])


def corpus_word_count_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each word comes from: ``(word, corpus, cnt, corpora, total_cnt)``.

    ``corpora`` and ``total_cnt`` are the word's over all corpora.
    """
    counts = corpus_word_counts(spark, data_dir)
    word = Window.partitionBy("word")  # one row per corpus
    return counts.select(
        "word",
        "corpus",
        "cnt",
        F.count(F.lit(1)).over(word).alias("corpora"),
        F.sum("cnt").over(word).alias("total_cnt"),
    )


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per corpus over both storage forms: ``(corpus, word, cnt)``."""
    return word_count(text_of_corpus(spark, data_dir).select("corpus", "line"), "line", by=["corpus"])


def top_words_per_corpus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each corpus: ``(corpus, rank, word, cnt)``.

    Ties are broken by the word's UTF-8 bytes.  Each task keeps only its own top
    ``k`` per corpus before the shuffle by corpus.
    """
    counts = corpus_word_counts(spark, data_dir)
    ranked = top_per_group(counts, ["corpus"], [F.desc("cnt"), binary_text("word").asc()], k)
    return ranked.select("corpus", F.col("rank").cast("int").alias("rank"), "word", "cnt")


def _file_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distinct-word sketch per file of the raw line records, with the file listing.

    Repeats and null lines do not change a distinct count, so the records need
    no dedup; and only one sketch per file meets the listing, never the records.
    Columns ``(file_id, sketch, corpus, bookkeeping)``; unlisted files have nulls.
    """
    lines = table(spark, data_dir, "file_lines").where(F.col("line").isNotNull()).select("file_id", "line")
    sketches = distinct_word_sketches(lines, "line", by=["file_id"])
    return sketches.join(file_table(table(spark, data_dir, "corpus_files")), "file_id", "left")


def approx_distinct_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per corpus: ``(corpus, distinct_words_est)``.

    File sketches are merged per corpus; files missing from the listing and
    bookkeeping files are left out.
    """
    files = _file_sketches(spark, data_dir).where(F.col("corpus").isNotNull() & ~F.col("bookkeeping"))
    return merge_sketches(files, by=["corpus"])


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per file: ``(file_id, distinct_words_est)``."""
    files = _file_sketches(spark, data_dir).where(~F.coalesce(F.col("bookkeeping"), F.lit(False)))
    return files.select(
        "file_id", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_words_est")
    )


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens: ``(word, cnt_est, share_est)``."""
    return heavy_hitters(word_count_of_lines(spark, data_dir), share=share)


def approx_word_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile token length per corpus: ``(corpus, p50, p90, p99)``."""
    lines = lines_of_corpus(spark, data_dir, unlisted="drop").select("corpus", "line")
    lengths = tokenize(lines, "line", keep=["corpus"]).select("corpus", utf16_length("word").alias("word_len"))
    return length_quantiles(lengths, by=["corpus"])


# Reference SQL (DuckDB dialect) for the exact queries above.
_LISTED_TOKENS_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines),
kept AS (
  SELECT f.corpus, r.file_id, r.byte_offset, r.line FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
tokens AS (
  SELECT corpus, file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept)
"""

FILE_TEXT_STATS_SQL = _LISTED_TOKENS_SQL + r"""
, per_file AS (
  SELECT file_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words,
         max(length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')))::INT AS longest
  FROM tokens GROUP BY file_id)
SELECT k.file_id, count(k.line) AS lines, coalesce(any_value(p.tokens), 0) AS tokens,
       coalesce(any_value(p.distinct_words), 0) AS distinct_words, any_value(p.longest) AS longest
FROM kept k LEFT JOIN per_file p USING (file_id) GROUP BY k.file_id
"""

HEAVY_HITTER_WORDS_SQL = _LISTED_TOKENS_SQL + r"""
, counts AS (SELECT word, count(*) AS cnt FROM tokens WHERE word IS NOT NULL GROUP BY word)
SELECT word, cnt::DOUBLE AS cnt_est, cnt / (SELECT sum(cnt) FROM counts) AS share_est
FROM counts WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM counts)
"""

APPROX_WORD_LENGTH_QUANTILES_SQL = _LISTED_TOKENS_SQL + r"""
, lens AS (
  SELECT corpus, length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS l
  FROM tokens WHERE corpus IS NOT NULL AND word IS NOT NULL),
hist AS (SELECT corpus, l, count(*) AS n FROM lens GROUP BY ALL),
cum AS (SELECT corpus, l, sum(n) OVER (PARTITION BY corpus ORDER BY l) AS c,
               sum(n) OVER (PARTITION BY corpus) AS t FROM hist)
SELECT corpus, min(l) FILTER (WHERE c * 100 >= t * 50)::INT AS p50,
       min(l) FILTER (WHERE c * 100 >= t * 90)::INT AS p90,
       min(l) FILTER (WHERE c * 100 >= t * 99)::INT AS p99
FROM cum GROUP BY corpus
"""
