"""Jobs from a folder of text files to a new folder of result files, both of the caller's choice.

Files whose names start with ``_`` or ``.`` are skipped.  A missing input folder or an
existing output folder is an error, and an existing folder stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import output_file_of_category
from wordtally.operators.counts import length_histogram, word_count
from wordtally.sinks.text import write_counts, write_routed
from wordtally.sources.files import read_lines


def _text(spark: SparkSession, input_path: str) -> DataFrame:
    """The folder's lines, with each ill-formed byte sequence as U+FFFD."""
    return read_lines(spark, input_path).select(F.make_valid_utf8("line").alias("line"))


def histogram_folder(
    spark: SparkSession, input_path: str, output_path: str, *, sep: str = "\t", compression: str | None = None
) -> None:
    """Count tokens by length category; short and medium words go to one file, longer ones to another."""
    write_routed(
        length_histogram(_text(spark, input_path), "line"),
        output_path,
        key="category",
        output_file=output_file_of_category("category"),
        num_files=2,
        sep=sep,
        compression=compression,
    )


def word_count_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    num_files: int = 1,
    sep: str = "\t",
    compression: str | None = None,
) -> None:
    """Count every word; each of ``num_files`` files is sorted by the words' bytes."""
    counts = word_count(_text(spark, input_path), "line")
    write_counts(counts, output_path, num_files=num_files, sep=sep, compression=compression)
