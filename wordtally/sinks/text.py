"""Writing and reading ``key<SEP>count`` result files.

Lines are ``key``, the separator and the decimal count, ending in LF, in UTF-8,
with no header, quoting or escaping (``write.csv`` would quote words holding
``"``).  Each file ascends by the key's UTF-8 bytes, as Spark's binary string
order compares them unsigned.  The output directory must not exist.

File numbers are partition ids: rows are placed with ``repartitionById``, so file
``n`` is written by task ``n`` and named ``part-0000n-…``.  Routing happens after
the counts are aggregated; only one row per key is shuffled.  A file number that
receives no rows writes no file, so a missing file means an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import binary_text, output_file_of_category

# Output codecs accepted by ``compression`` (None writes plain text).
CODECS = ("gzip", "bzip2")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_counts(key: Column | str, cnt: Column | str, sep: Column | str = "\t") -> Column:
    """The text line ``key<sep>count`` (without the terminator)."""
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    return F.concat(_col(key), sep_col, _col(cnt).cast("string"))


def sort_counts(df: DataFrame, key: str = "word") -> DataFrame:
    """Order rows inside each partition by the key's UTF-8 bytes."""
    return df.sortWithinPartitions(binary_text(key))


def file_of_key(key: Column | str, num_files: Column) -> Column:
    """Output file of a key when keys are spread over ``num_files`` files by hash."""
    return F.pmod(F.xxhash64(binary_text(key)), num_files).cast("int")


def write_routed(
    df: DataFrame,
    path: str,
    *,
    key: str,
    cnt: str = "cnt",
    output_file: Column | str,
    num_files: int,
    sep: str = "\t",
    compression: str | None = None,
) -> None:
    """Write counts into ``num_files`` files, choosing each row's file with ``output_file``.

    ``output_file`` must give a number in ``0 .. num_files - 1``.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    if compression is not None and compression not in CODECS:
        raise ValueError(f"compression must be one of {CODECS} or None")
    placed = df.select(_col(output_file).alias("_file"), key, cnt).repartitionById(num_files, "_file")
    lines = sort_counts(placed, key).select(format_counts(key, cnt, sep).alias("value"))
    writer = lines.write.mode("errorifexists")
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_counts(
    df: DataFrame,
    path: str,
    *,
    key: str = "word",
    cnt: str = "cnt",
    num_files: int = 1,
    sep: str = "\t",
    compression: str | None = None,
) -> None:
    """Write ``(key, cnt)`` rows as text, spread over ``num_files`` files by key hash."""
    route = file_of_key(key, F.lit(num_files))
    write_routed(
        df, path, key=key, cnt=cnt, output_file=route, num_files=num_files, sep=sep, compression=compression
    )


def route_by_key(key: Column | str, routes: dict[str, int], default: int) -> Column:
    """Output file of each key: ``routes[key]`` when listed, else ``default``."""
    k = _col(key)
    expr = F.lit(default)
    for value, number in sorted(routes.items()):
        expr = F.when(k == F.lit(value), F.lit(number)).otherwise(expr)
    return expr


def write_category_files(
    df: DataFrame, path: str, *, key: str = "category", cnt: str = "cnt", category: str = "category", sep: str = "\t"
) -> None:
    """Write rows into two files by length category: short and medium in file 0."""
    write_routed(df, path, key=key, cnt=cnt, output_file=output_file_of_category(category), num_files=2, sep=sep)


def parse_count_record(record: Column | str, sep: Column | str = "\t") -> tuple[Column, Column, Column]:
    """Split a result line at the last separator.

    Returns ``(key, count, reason)``: ``count`` is a bigint, and ``reason`` is null
    for a valid record or a short text saying why it is not.  A record is valid
    when it holds the separator, the key is non-empty and the count is one or more
    ASCII digits whose value fits in 64 bits (no sign, space or CR).
    """
    rec = _col(record)
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    has_sep = F.instr(rec, sep_col) > 0
    tail = F.call_function("substring_index", rec, sep_col, F.lit(-1))
    key = F.substring(rec, F.lit(1), F.length(rec) - F.length(tail) - F.length(sep_col))
    digits = tail.rlike("^[0-9]+\\z")
    value = tail.try_cast("bigint")
    reason = (
        F.when(rec == F.lit(""), F.lit("empty record"))
        .when(~has_sep, F.lit("no separator"))
        .when(key == F.lit(""), F.lit("empty key"))
        .when(tail == F.lit(""), F.lit("empty count"))
        .when(~digits, F.lit("count is not decimal digits"))
        .when(value.isNull(), F.lit("count exceeds 64 bits"))
    )
    # The same as a null reason, with each test made once: without a separator the key is empty.
    ok = digits & value.isNotNull() & (key != F.lit(""))
    return F.when(ok, key), F.when(ok, value), reason


def read_counts(spark: SparkSession, path: str, *, sep: str = "\t") -> DataFrame:
    """Read result files back: ``(output_file, key, cnt)``.

    ``output_file`` comes from the ``part-NNNNN`` file name.  Compressed files are
    decompressed by extension.
    """
    rows = spark.read.text(path).select(
        F.regexp_extract(F.col("_metadata.file_name"), "^part-([0-9]+)", 1).cast("int").alias("output_file"),
        F.col("value"),
    )
    key, cnt, _ = parse_count_record("value", sep)
    return rows.select("output_file", key.alias("key"), cnt.alias("cnt"))
