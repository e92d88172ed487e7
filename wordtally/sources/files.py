"""Text files as line tables.

``spark.read.text`` already behaves like a text-file line reader: lines end at LF,
CR or CRLF, empty lines and an unterminated last line are kept, a leading UTF-8
byte order mark is dropped, names starting with ``_`` or ``.`` are skipped and
compressed files are decompressed by extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of every file under ``path`` (a file, directory or glob).

    Columns: ``source`` (the file's URI, percent-encoded as Spark reports it) and
    ``line``.  All files form one bag, so identical lines and files each count.
    A missing path raises ``PATH_NOT_FOUND``.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with their 1-based position in the file.

    Columns: ``file_name``, ``line_no``, ``line``.  A large file is read in several
    splits; rows keep their order inside a split, so a line's number is the number
    of lines in the earlier splits of its file plus its position in its own split.
    Only one small row per split is aggregated and joined back; no file is ever
    gathered into one task.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0))
    )
    return rows.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )
