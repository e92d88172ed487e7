"""Loading the standard inputs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.sources.corpus import corpus_lines, corpus_text
from wordtally.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Table ``name`` of the folder (see ``read_table``)."""
    return read_table(spark, data_dir, name, **options)


def lines_of_corpus(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean line records (see ``corpus_lines``) of the folder's corpus tables."""
    return corpus_lines(table(spark, data_dir, "file_lines"), table(spark, data_dir, "corpus_files"), **options)


def text_of_corpus(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Lines of both storage forms (see ``corpus_text``)."""
    return corpus_text(
        table(spark, data_dir, "corpus_files"),
        table(spark, data_dir, "file_lines"),
        table(spark, data_dir, "file_contents"),
        **options,
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text table's key and text column: ``(doc_id, text)``."""
    return table(spark, data_dir, "documents").select("doc_id", "text")
