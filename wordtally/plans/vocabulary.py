"""Vocabulary over time and duplicated files.

* ``word_first_seen``: when each word was first delivered, to follow how the
  vocabulary grows as files keep arriving.
* ``vocabulary_growth``: new and cumulative distinct words per UTC day of delivery.
* ``duplicate_file_groups``: files of a corpus with identical content; every job
  counts each copy, so these groups explain inflated counts.
* ``daily_word_trends``: how each word's share of the text changes from day to day.
* ``word_spelling_groups``: words that differ only in case, attached punctuation or the
  encoding of accents, which the jobs count apart.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import token_array
from wordtally.functions.time import utc_day
from wordtally.operators.counts import word_count
from wordtally.plans.inputs import lines_of_corpus, table
from wordtally.sources.corpus import content_lines, file_table


def word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, its first delivery time and the number of lines it occurs in.

    Columns ``(word, first_seen, lines)`` over the clean line records (bookkeeping
    files skipped, repeats once).  ``lines`` counts distinct lines holding the
    word.  Partial ``min``/``count`` aggregates run before the shuffle by word.
    """
    recs = lines_of_corpus(spark, data_dir, extra=("ingested_at",)).select("line", "ingested_at")
    # Each word once per line, deduplicated inside the row: no shuffle of tokens.
    toks = recs.select("ingested_at", F.explode(F.array_distinct(token_array("line"))).alias("word"))
    return toks.groupBy("word").agg(
        F.min("ingested_at").alias("first_seen"), F.count(F.lit(1)).alias("lines")
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative distinct words per UTC day of first delivery.

    Columns ``(day, new_words, vocabulary)``.  The running total is a window over
    one row per day, so it stays small whatever the corpus size.
    """
    first = word_first_seen(spark, data_dir)
    per_day = first.groupBy(utc_day("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("vocabulary", F.sum("new_words").over(running))


def daily_word_trends(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each word's count per UTC day of delivery against the ``days`` before it.

    ``(day, word, cnt, prev_cnt, rise)``: ``rise`` is the word's share of the day's tokens
    over its share in the days before, null if it did not occur there.
    """
    lines = lines_of_corpus(spark, data_dir, extra=("ingested_at",)).select(utc_day("ingested_at").alias("day"), "line")
    counts = word_count(lines, "line", by=["day"])
    date = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(date).rangeBetween(-days, -1)  # one row per day
    words = counts.withColumn("prev_cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("_all"))
    totals = totals.withColumn("_prev_all", F.sum("_all").over(Window.orderBy(date).rangeBetween(-days, -1)))
    share, prev_share = F.col("cnt") / F.col("_all"), F.col("prev_cnt") / F.col("_prev_all")
    rise = F.when(F.col("prev_cnt") > 0, share / prev_share)
    return words.join(totals, "day").select("day", "word", "cnt", "prev_cnt", rise.alias("rise"))


def word_core(word: str) -> str:
    """``word`` without what is neither letter, mark nor digit at its ends; all of it if nothing else is there."""
    kept = [i for i, char in enumerate(word) if unicodedata.category(char)[0] in "LMN"]
    return word[kept[0] : kept[-1] + 1] if kept else word


def spelling_key(core: str) -> str:
    """The same for all spellings that differ only in case or in how accents are encoded."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", core).casefold())


def _spelling(words: pa.Array) -> pa.Array:
    cores = [word_core(w) for w in words.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(cores, pa.string()), pa.array(map(spelling_key, cores), pa.string())], ["core", "key"])


def word_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one word: ``(word, spellings, cnt)``.

    ``word`` is the most frequent spelling without attached punctuation.  Spark has no
    function for Unicode normal forms, so each distinct word goes through Python once.
    """
    skipped = file_table(table(spark, data_dir, "corpus_files")).where("bookkeeping")
    contents = table(spark, data_dir, "file_contents").join(skipped, "file_id", "left_anti")
    text = lines_of_corpus(spark, data_dir).select("line").union(content_lines(contents).select("line"))
    spelled = word_count(text, "line").withColumn("s", F.arrow_udf(_spelling, "core string, key string")("word"))
    cores = spelled.groupBy("s.key", "s.core").agg(F.count(F.lit(1)).alias("spellings"), F.sum("cnt").alias("cnt"))
    most = F.min(F.struct(-F.col("cnt"), "core"))
    return cores.groupBy("key").agg(most["core"].alias("word"), F.sum("spellings").alias("spellings"), F.sum("cnt").alias("cnt")).drop("key")


def duplicate_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content equals another file's in the same corpus.

    Columns ``(corpus, file_id, fingerprint, copies)``, one row per file in a
    group of at least two.  Line files compare by their distinct (byte_offset,
    line) records, combined order-free (XOR of two independent 64-bit hashes per
    record, plus the record count); raw files compare by the SHA-256 of their
    bytes.  Groups are counted with an aggregate and joined back, so a group with
    very many copies never gathers in one window.
    """
    files = file_table(table(spark, data_dir, "corpus_files")).where(~F.col("bookkeeping")).drop("bookkeeping")
    # Texts are hashed in the scan; only the hashes are deduplicated and shuffled.
    recs = table(spark, data_dir, "file_lines").select(
        "file_id",
        "byte_offset",
        F.xxhash64("byte_offset", "line").alias("_hash"),
        F.xxhash64(F.lit("second"), "line", "byte_offset").alias("_hash2"),
    )
    line_prints = recs.distinct().groupBy("file_id").agg(
        F.concat_ws(
            ":",
            F.lit("lines"),
            F.count(F.lit(1)).cast("string"),
            F.bit_xor("_hash").cast("string"),
            F.bit_xor("_hash2").cast("string"),
        ).alias("fingerprint")
    )
    byte_prints = table(spark, data_dir, "file_contents").where(F.col("content").isNotNull()).select(
        "file_id", F.concat(F.lit("bytes:"), F.sha2("content", 256)).alias("fingerprint")
    )
    prints = line_prints.unionByName(byte_prints).join(files, "file_id", "inner")
    sizes = prints.groupBy("corpus", "fingerprint").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return prints.join(sizes, ["corpus", "fingerprint"], "inner").select("corpus", "file_id", "fingerprint", "copies")


# Reference SQL (DuckDB dialect, session time zone UTC).
WORD_FIRST_SEEN_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line, ingested_at FROM file_lines WHERE line IS NOT NULL),
kept AS (
  SELECT r.* FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
toks AS (SELECT DISTINCT file_id, byte_offset, ingested_at,
                unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept)
SELECT word, min(ingested_at) AS first_seen, count(*) AS lines FROM toks GROUP BY word
"""

VOCABULARY_GROWTH_SQL = r"""
WITH recs AS (SELECT DISTINCT file_id, byte_offset, line, ingested_at FROM file_lines WHERE line IS NOT NULL),
kept AS (
  SELECT r.* FROM recs r LEFT JOIN corpus_files f USING (file_id)
  WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)),
toks AS (SELECT ingested_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM kept),
firsts AS (SELECT word, min(ingested_at) AS t FROM toks GROUP BY word),
per_day AS (SELECT CAST(date_trunc('day', t) AS DATE) AS day, count(*) AS new_words FROM firsts GROUP BY 1)
SELECT day, new_words, sum(new_words) OVER (ORDER BY day)::BIGINT AS vocabulary FROM per_day
"""
