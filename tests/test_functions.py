"""Column expressions: tokens, lengths, categories, lines, decoding and order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.functions.text import (
    decode_utf8,
    length_category,
    line_array,
    output_file_of_category,
    token_array,
    utf16_length,
)


def _one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_tokens_split_on_five_separators_only(spark):
    assert _one(spark, " a\tb\fc\x0bd\xa0e ", token_array) == ["a", "b", "c\x0bd\xa0e"]


def test_tokens_of_empty_blank_and_null(spark):
    assert _one(spark, "", token_array) == []
    assert _one(spark, "  \r\n\t", token_array) == []
    assert _one(spark, None, token_array) is None


def test_tokens_keep_case_and_punctuation(spark):
    assert _one(spark, "The the, THE \"Hi\" .", token_array) == ["The", "the,", "THE", '"Hi"', "."]


def test_tokens_ignore_case_insensitive_collation(spark):
    df = spark.createDataFrame([("The the",)], "v string").select(F.collate("v", "UTF8_LCASE").alias("v"))
    words = df.select(F.explode(token_array("v")).alias("w")).groupBy("w").count()
    assert words.count() == 2


def test_utf16_length(spark):
    assert _one(spark, "\U0001F600" * 3, utf16_length) == 6
    assert _one(spark, "caf\xe9", utf16_length) == 4
    assert _one(spark, "cafe\u0301", utf16_length) == 5
    assert _one(spark, "", utf16_length) == 0


def test_length_category_bounds(spark):
    rows = spark.createDataFrame([(n,) for n in [0, 1, 4, 5, 7, 8, 10, 11, 400]], "n int")
    got = [r.c for r in rows.select(length_category("n").alias("c")).collect()]
    assert got == [None, "Short words", "Short words", "Medium words", "Medium words",
                   "Long words", "Long words", "Extra-long words", "Extra-long words"]


def test_output_file_of_category(spark):
    cats = ["Short words", "Medium words", "Long words", "Extra-long words"]
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    assert [r.f for r in df.select(output_file_of_category("c").alias("f")).collect()] == [0, 0, 1, 1]


def test_line_array_boundaries(spark):
    cases = {"": [], "a": ["a"], "a\n": ["a"], "a\n\n": ["a", ""], "\n": [""],
             "a\r\nb\rc\nd": ["a", "b", "c", "d"], "x\r\n\r\n": ["x", ""], "a\x0bb\x0c": ["a\x0bb\x0c"]}
    for text, lines in cases.items():
        assert _one(spark, text, line_array) == lines, repr(text)
    assert _one(spark, None, line_array) is None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=25))
def test_decode_matches_python_replacement(spark, blobs):
    # Random byte strings, mostly invalid UTF-8, generated for the test.
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_utf8("b").alias("t")).collect()}
    for i, b in enumerate(blobs):
        expected = b.decode("utf-8", "replace")
        if expected.startswith("\ufeff"):
            expected = expected[1:]
        assert got[i] == expected, b


def test_decode_known_sequences(spark):
    # Deliberately corrupted byte sequences, made up for the test.
    cases = [b"\xef\xbb\xbfab", b"a\xff a\xfe", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xef\xbf\xbd"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(cases)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_utf8("b").alias("t")).collect()}
    assert got[0] == "ab"
    assert got[1] == "a\ufffd a\ufffd"
    assert got[2] == "\ufffdx"
    assert got[3] == "\ufffd"
    assert got[4] == "\ufffd\ufffd\ufffd"
    assert got[5] == "\ufffd"


def test_string_order_is_utf8_bytes(spark):
    keys = ["a", "Z", "\U0001F600", "\uff5e", "a\x01"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r.k for r in df.orderBy("k").collect()] == ["Z", "a", "a\x01", "\uff5e", "\U0001F600"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", " ", "\r", "\n", "\r\n", "\x0b", "\x0c", "\x85"]), max_size=12).map("".join), min_size=1, max_size=20))
def test_line_array_matches_reader_rules(spark, texts):
    import re

    def reader_lines(text):
        if not text:
            return []
        parts = re.split(r"\r\n|\r|\n", text)
        return parts[:-1] if parts[-1] == "" else parts

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.lines for r in df.select("i", line_array("t").alias("lines")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == reader_lines(t), repr(t)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "Z", " ", "\t", "\n", "\r", "\x0c", "\x0b", "\xa0", "\u3000", ",", "\U0001F600"]), max_size=15), min_size=1, max_size=20))
def test_tokens_match_separator_rule(spark, texts):
    import re

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.toks for r in df.select("i", token_array("t").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == re.findall(r"[^ \t\n\r\f]+", t), repr(t)
