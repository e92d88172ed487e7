"""Text files in and out: the line reader and the key/count writers, byte for byte."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wordtally.operators.counts import length_histogram, line_word_counts, merge_counts, source_word_counts, word_count
from wordtally.sinks.text import read_counts, write_category_files, write_counts, write_routed
from wordtally.sources.files import read_lines, read_numbered_lines

# A small made-up corpus with CRLF and LF endings, an empty line, leading and trailing
# spaces, mixed case, punctuation, quotes and a space in a file name.
CORPUS = {
    "a.txt": b'  The cat, the cat \r\n\r\n"Remarkable!" said the neighbour',
    "b 2.txt": b"the the kitten\n",
}


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def _part_files(path):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if not p.endswith(".crc"))


def test_read_lines_counts(spark, tmp_path):
    folder = _write_files(str(tmp_path / "in"), CORPUS)
    lines = read_lines(spark, folder)
    assert lines.count() == 4
    assert word_count(lines, "line").count() == 8
    assert lines.select(F.explode(F.split("line", " "))).count() > 0


def test_read_lines_reader_rules(spark, tmp_path):
    folder = _write_files(str(tmp_path / "in"), {
        "x.txt": b"\xef\xbb\xbfa b\r\nc\rd\n\ne",
        "_h": b"hidden", ".h": b"hidden", "empty.txt": b"",
    })
    with gzip.open(os.path.join(folder, "z.gz"), "wb") as fh:
        fh.write(b"zz\n")
    got = sorted((r.source.rsplit("/", 1)[-1], r.line) for r in read_lines(spark, folder).collect())
    assert got == [("x.txt", ""), ("x.txt", "a b"), ("x.txt", "c"), ("x.txt", "d"), ("x.txt", "e"), ("z.gz", "zz")]


def test_read_lines_invalid_bytes(spark, tmp_path):
    # A deliberately corrupted file, made up for the test.
    folder = _write_files(str(tmp_path / "in"), {"bad.txt": b"a\xff a\xfe"})
    counts = word_count(read_lines(spark, folder), "line").collect()
    assert [(r.word, r.cnt) for r in counts] == [("a\ufffd", 2)]


def test_read_lines_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "nope")).count()


def test_word_count_file_bytes(spark, tmp_path):
    folder = _write_files(str(tmp_path / "in"), CORPUS)
    out = str(tmp_path / "out")
    write_counts(word_count(read_lines(spark, folder), "line"), out, num_files=1)
    [part] = _part_files(out)
    assert open(part, "rb").read() == (
        b'"Remarkable!"\t1\nThe\t1\ncat\t1\ncat,\t1\nkitten\t1\nneighbour\t1\nsaid\t1\nthe\t4\n'
    )


def test_histogram_routed_files(spark, tmp_path):
    folder = _write_files(str(tmp_path / "in"), CORPUS)
    out = str(tmp_path / "out")
    write_category_files(length_histogram(read_lines(spark, folder), "line"), out)
    parts = _part_files(out)
    assert [os.path.basename(p)[:10] for p in parts] == ["part-00000", "part-00001"]
    assert open(parts[0], "rb").read() == b"Medium words\t1\nShort words\t8\n"
    assert open(parts[1], "rb").read() == b"Extra-long words\t1\nLong words\t1\n"


def test_output_directory_must_not_exist(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    out = str(tmp_path / "out")
    write_counts(df, out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_counts(df, out)


def test_no_quoting_and_byte_order(spark, tmp_path):
    keys = ['"Hi', "a", "Z", "\U0001F600", "\uff5e", "a\x01"]
    df = spark.createDataFrame([(k, 1) for k in keys], "word string, cnt bigint")
    out = str(tmp_path / "out")
    write_counts(df, out, num_files=1)
    [part] = _part_files(out)
    lines = open(part, "rb").read().split(b"\n")[:-1]
    words = [ln.rsplit(b"\t", 1)[0] for ln in lines]
    assert words == sorted(k.encode() for k in keys)
    assert b'"Hi\t1' in lines


def test_num_files_and_every_key_once(spark, tmp_path):
    df = spark.range(500).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"), F.lit(2).cast("bigint").alias("cnt"))
    out = str(tmp_path / "out")
    write_counts(df, out, num_files=4, compression="gzip")
    parts = _part_files(out)
    assert len(parts) == 4 and all(p.endswith(".gz") for p in parts)
    back = read_counts(spark, out)
    assert back.count() == 500 and back.select("key").distinct().count() == 500
    for part in parts:
        words = [ln.rsplit(b"\t", 1)[0] for ln in gzip.open(part).read().split(b"\n")[:-1]]
        assert words == sorted(words)


def test_separator_option(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 3)], "word string, cnt bigint")
    out = str(tmp_path / "out")
    write_routed(df, out, key="word", output_file=F.lit(0), num_files=1, sep=",")
    [part] = _part_files(out)
    assert open(part, "rb").read() == b"a,b,3\n"
    assert [(r.key, r.cnt) for r in read_counts(spark, out, sep=",").collect()] == [("a,b", 3)]


def test_numbered_lines_follow_file_order(spark, tmp_path):
    text = "".join(f"line {i}\n" for i in range(3000)).encode()
    folder = _write_files(str(tmp_path / "in"), {"big.txt": text, "small.txt": b"x\ny"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.line_no, r.line) for r in rows if r.file_name == "big.txt")
    assert big == [(i + 1, f"line {i}") for i in range(3000)]
    assert sorted((r.line_no, r.line) for r in rows if r.file_name == "small.txt") == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("copies", [1, 5, 17])
def test_file_copies_multiply_counts(spark, tmp_path, copies):
    files = {}
    for i in range(copies):
        for name, data in CORPUS.items():
            files[f"{i} {name}"] = data
    folder = _write_files(str(tmp_path / "in"), files)
    lines = read_lines(spark, folder)
    counts = {r.word: r.cnt for r in word_count(lines, "line").collect()}
    assert counts["the"] == 4 * copies and len(counts) == 8
    per_file = source_word_counts(lines, "line", by=["source"])
    per_line = line_word_counts(lines.withColumn("n", F.monotonically_increasing_id()), "line", keys=["n"])
    assert {r.word: r.cnt for r in merge_counts(per_file).collect()} == counts
    assert {r.word: r.cnt for r in merge_counts(per_line).collect()} == counts
    hist = {r.category: r.cnt for r in length_histogram(lines, "line").collect()}
    assert sum(hist.values()) == sum(counts.values()) == 11 * copies
