"""The corpus tables: file listings, delivered line records and raw file bytes.

``corpus_files`` lists every file of every corpus directory, ``file_lines`` holds
the line records a line reader delivered (some twice), and ``file_contents`` keeps
the bytes of files stored whole.  These helpers turn them into clean line tables.

Two scale rules shape them:

* Repeated records are exact copies of one (file_id, byte_offset) line, so they
  are removed with ``distinct()`` over the selected columns.
* Records are shuffled once, keyed by (file_id, chunk of byte offsets); the
  dedup runs inside that partitioning, and the file listing is joined to the
  small table of distinct (file, chunk) pairs rather than to the records, so a
  large listing never forces a second shuffle of the text and a huge file is
  spread over its chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, is_bookkeeping_name, line_array
from wordtally.operators.numbering import with_chunk

# Width of the byte-offset chunks that spread a file's records, as a power of two
# (64 KiB): a file larger than that is split over several partitions.
SPREAD_CHUNK_BITS = 16

# Line records that one task takes in a large table: their distinct words fill a hash table of about 100 MB.
LINES_PER_TASK = 40_000


def file_table(corpus_files: DataFrame, *extra: str) -> DataFrame:
    """``(file_id, corpus, bookkeeping, *extra)`` from the file listing."""
    return corpus_files.select(
        "file_id", "corpus", is_bookkeeping_name("file_name").alias("bookkeeping"), *extra
    )


def line_records(
    file_lines: DataFrame, *extra: str, keep_null: bool = False, dedup: bool = True
) -> DataFrame:
    """Distinct line records ``(file_id, byte_offset, line, *extra)``.

    Rows equal in (file_id, byte_offset) are copies, so a distinct over any set of
    their columns removes exactly the repeats.  Null lines are dropped unless
    ``keep_null``.  ``dedup=False`` skips the shuffle for callers whose result
    does not change with repeats (distinct counts, for instance).
    """
    rows = file_lines.select("file_id", "byte_offset", "line", *extra)
    if not keep_null:
        rows = rows.where(F.col("line").isNotNull())
    return rows.distinct() if dedup else rows


def corpus_lines(
    file_lines: DataFrame,
    corpus_files: DataFrame,
    *,
    unlisted: str = "keep",
    keep_null: bool = False,
    dedup: bool = True,
    extra: tuple[str, ...] = (),
    file_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct line records of non-bookkeeping files, with their corpus.

    Columns: ``corpus, file_id, byte_offset, line, *extra, *file_extra``.
    Files whose name starts with ``_`` or ``.`` are dropped.  ``unlisted="keep"``
    keeps lines of files missing from the listing with a null corpus;
    ``unlisted="drop"`` leaves them out.

    With ``dedup`` the records are shuffled once, by (file, chunk of byte
    offsets): that partitioning serves the dedup, and the file listing is joined
    to the small table of distinct (file, chunk) pairs, which is then joined back
    on the same keys.  The records therefore never move again for the listing,
    even when it is too large to broadcast, and no key holds more than one chunk
    of a file, however large the file.
    """
    if unlisted not in ("keep", "drop"):
        raise ValueError("unlisted must be 'keep' or 'drop'")
    files = file_table(corpus_files, *file_extra)
    if unlisted == "drop":
        files = files.where(~F.col("bookkeeping"))
    how = "inner" if unlisted == "drop" else "left"
    rows = file_lines.select("file_id", "byte_offset", "line", *extra)
    if not keep_null:
        rows = rows.where(F.col("line").isNotNull())
    if dedup:
        recs = with_chunk(rows, "byte_offset", chunk_bits=SPREAD_CHUNK_BITS)
        # Spark merges small partitions by their bytes, which says little about the words in them,
        # but keeps a number that is given.
        tasks = file_lines.count() // LINES_PER_TASK
        usual = int(file_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        recs = recs.repartition(*[tasks] * (tasks > usual), "file_id", "_chunk").distinct()
        # The chunk table is scanned without the text and reduced before its shuffle.
        places = with_chunk(file_lines.select("file_id", "byte_offset"), "byte_offset", chunk_bits=SPREAD_CHUNK_BITS)
        chunk_files = places.select("file_id", "_chunk").distinct().join(files, "file_id", how)
        # Build the hash table from the chunk table, partition by partition; the
        # records are already partitioned on the join keys and stream through.
        joined = recs.join(chunk_files.hint("shuffle_hash"), ["file_id", "_chunk"], "inner")
    else:
        joined = rows.join(files, "file_id", how)
    kept = joined.where(~F.coalesce(F.col("bookkeeping"), F.lit(False)))
    return kept.select("corpus", "file_id", "byte_offset", "line", *extra, *file_extra)


def content_lines(file_contents: DataFrame, *extra: str) -> DataFrame:
    """Numbered lines of raw file bytes: ``(file_id, *extra, line_no, line)``.

    Bytes are decoded as UTF-8 (each maximal ill-formed subsequence becomes one
    U+FFFD, a leading byte order mark is dropped) and split at LF, CR or CRLF.
    Null or empty content gives no rows.  The split stays inside the row, so no
    shuffle is needed.
    """
    text = decode_utf8("content")
    return file_contents.select("file_id", *extra, F.posexplode(line_array(text))).select(
        "file_id", *extra, (F.col("pos") + 1).cast("bigint").alias("line_no"), F.col("col").alias("line")
    )


def corpus_text(
    corpus_files: DataFrame,
    file_lines: DataFrame,
    file_contents: DataFrame,
    *,
    line_extra: tuple[str, ...] = (),
    file_extra: tuple[str, ...] = (),
) -> DataFrame:
    """All lines of every listed, non-bookkeeping file, from both storage forms.

    Columns: ``corpus, file_id, line_key, line, form, *line_extra, *file_extra``.
    ``(file_id, form, line_key)`` identifies a line: ``form`` is 0 for line records
    (``line_key`` is the byte offset) and 1 for decoded bytes (``line_key`` is the
    line number).
    ``line_extra`` columns come from ``file_lines`` (null for decoded bytes);
    ``file_extra`` columns come from ``corpus_files``.
    """
    files = file_table(corpus_files, *file_extra).where(~F.col("bookkeeping")).drop("bookkeeping")
    from_records = corpus_lines(
        file_lines, corpus_files, unlisted="drop", extra=line_extra, file_extra=file_extra
    ).select(
        "corpus",
        "file_id",
        F.col("byte_offset").alias("line_key"),
        "line",
        F.lit(0).alias("form"),
        *line_extra,
        *file_extra,
    )
    typed_nulls: list[Column] = [
        F.lit(None).cast(file_lines.schema[c].dataType).alias(c) for c in line_extra
    ]
    from_bytes = content_lines(
        file_contents.join(files, "file_id", "inner"), "corpus", *file_extra
    ).select(
        "corpus",
        "file_id",
        F.col("line_no").alias("line_key"),
        "line",
        F.lit(1).alias("form"),
        *typed_nulls,
        *file_extra,
    )
    return from_records.unionByName(from_bytes)
