"""License phrases and notices in texts, found by diagonal voting.

Every run of ``GRAM_WORDS`` words of a text is joined by its hash to the places where the
templates have the same words.  A match at word ``p`` of the text and word ``t`` of a
template votes for the diagonal ``p - t``, the place where the template would start.  All
votes on one diagonal mean that the template stands there word for word.  A changed,
missing or added word shifts the votes to a diagonal nearby, so neighbouring diagonals are
put together before a span is accepted.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import keep, read

GRAM_WORDS = 3
# Words that may be added or missing in a notice, and the share of its words that must stand there.
SLACK_WORDS = 3
LEAST_SHARE = 0.7

# Phrases that name a license by themselves, as they stand word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

# Opening words of common notices, which texts often quote with small changes.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache-2": ["you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl-2": ["GNU General Public License, version 2"],
    "gpl-3": ["GNU General Public License, version 3"],
    "mpl-2": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}


def words(text: Column) -> Column:
    """Lower-case words of a text: ASCII letters, digits and everything beyond ASCII."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def word_grams(found: Column) -> Column:
    """Each word with the ones behind it, as structs ``(0, 1, ...)``; the last ones hold nulls."""
    return F.arrays_zip(*[F.slice(found, i + 1, F.greatest(F.size(found), F.lit(1))).alias(str(i)) for i in range(GRAM_WORDS)])


def template_grams(spark: SparkSession, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(gram_hash, gram, template, label, is_phrase, length, at)``: every gram of the templates."""
    given = [(label, text, source is phrases) for source in (phrases, notices) for label, texts in source.items() for text in texts]
    rows = [F.struct(F.lit(i).alias("template"), F.lit(a).alias("label"), F.lit(b).alias("text"), F.lit(c).alias("is_phrase")) for i, (a, b, c) in enumerate(given)]
    table = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words(F.col("text")))
    table = table.withColumn("length", F.size("words"))
    short = F.raise_error(F.concat(F.lit(f"a template needs {GRAM_WORDS} words: "), F.col("text")))
    table = table.withColumn("length", F.when(F.col("length") < GRAM_WORDS, short.cast("int")).otherwise(F.col("length")))
    grams = table.select("template", "label", "is_phrase", "length", F.posexplode(word_grams(F.col("words"))).alias("at", "gram"))
    return grams.where(F.col("at") <= F.col("length") - GRAM_WORDS).withColumn("gram_hash", gram_hash("gram"))


def gram_hash(gram: str) -> Column:
    return F.xxhash64(*[F.col(gram)[str(i)] for i in range(GRAM_WORDS)])


def gram_matches(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``(row, doc_id, n_words, place, template, ...)``: the grams that texts share with templates.

    ``row`` tells repeated rows apart.  Every text has at least one row here, without a
    template if it shares nothing.  The templates are a parameter of a few hundred words,
    so they are broadcast.
    """
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    each = found.select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), F.posexplode_outer(word_grams(F.col("words"))).alias("place", "own"))
    each = each.withColumn("own_hash", gram_hash("own"))
    same = F.col("own_hash") == F.col("gram_hash")
    for i in range(GRAM_WORDS):  # equal hashes may belong to different words
        same &= F.col("own")[str(i)] == F.col("gram")[str(i)]
    joined = each.join(F.broadcast(templates), same, "left")
    matched = joined.where(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
    return keep(matched.select("row", "doc_id", "n_words", "place", "template", "label", "is_phrase", "length", "at"), "license-grams")


def verified_spans(matches: DataFrame) -> DataFrame:
    """``(row, doc_id, n_words, label, is_phrase, start, share)`` of the templates that stand in texts.

    A phrase must stand word for word.  A notice counts where ``LEAST_SHARE`` of its words
    lie on a diagonal and its neighbours; of neighbouring diagonals the one with most votes
    gives the start, and of notices at one place the one with the greatest share counts.
    """
    key = ["row", "doc_id", "n_words", "template", "label", "is_phrase", "length"]
    votes = matches.where(F.col("template").isNotNull()).withColumn("start", F.col("place") - F.col("at"))
    diagonals = votes.groupBy(*key, "start").agg(F.collect_list("at").alias("spots"))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-SLACK_WORDS, SLACK_WORDS)
    strength = F.struct(F.size("spots"), -F.col("start"))
    merged = diagonals.withColumns({"near": F.flatten(F.collect_list("spots").over(near)), "best": strength == F.max(strength).over(near)})
    covered = F.array_distinct(F.flatten(F.transform("near", lambda at: F.sequence(at, at + GRAM_WORDS - 1))))
    exact = F.size("spots") == F.col("length") - GRAM_WORDS + 1
    share = F.when(exact, F.lit(1.0)).otherwise(F.size(covered) / F.col("length"))
    accepted = F.when(F.col("is_phrase"), exact).otherwise(F.col("best") & (share >= LEAST_SHARE))
    found = merged.withColumn("share", share).where(accepted)
    # Notices that differ in a word or two match the same place; the better match counts.
    rivals = Window.partitionBy("row", "is_phrase").orderBy("start").rangeBetween(-SLACK_WORDS, SLACK_WORDS)
    return found.withColumn("most", F.max("share").over(rivals)).where("is_phrase OR share = most").select(
        "row", "doc_id", "n_words", "label", "is_phrase", F.greatest("start", F.lit(0)).cast("bigint").alias("start"), "share"
    )


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, n_words, spans)``.

    ``spans`` lists ``(label, is_phrase, start, share)`` of every place where a template
    stands: the first word's number, from 0, and the share of the template's words found.
    Phrases are matched exactly, notices with small changes.  A null text counts as empty
    and has no spans; repeated rows each have their own result.
    """
    matches = gram_matches(docs, template_grams(docs.sparkSession, phrases, notices))
    span = F.struct("label", "is_phrase", "start", "share")
    spans = verified_spans(matches).select("row", "doc_id", "n_words", span.alias("span"))
    texts = matches.where(F.coalesce("place", F.lit(0)) == 0).select("row", "doc_id", "n_words", F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    return spans.union(texts).groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list("span")).alias("spans")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in each document.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``:
    ``n_base`` places where a phrase stands word for word, with the first and last start
    among them; ``labels`` adds those of notices; ``score`` is the best share found.
    """

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    exact = F.filter("spans", lambda s: s["is_phrase"])
    starts = F.transform(exact, lambda s: s["start"])
    return scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
