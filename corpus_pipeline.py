"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.llm import mixing, packing, simhash, substrings, toxicity
from wordtally.llm.tables import keep, read


# A passage of more than 50 words, however short these are, has about as many bytes.
REPEATED_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, toxicity.training_labels(read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 250 bytes and more that occur several times out of the texts."""
    return substrings.with_text_left(docs, REPEATED_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and place their pieces in sequences of 2048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
