"""Archives, vector search and tool-call chats against exact round trips and brute force."""

from __future__ import annotations

import gzip
import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtally.llm import forest, pivots, search, toolchat, warc


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(1)
    big, small = "".join(rng.choices("abcdé", k=3000)), "short"
    pages = [(i, f"http://a/{i} x", "".join(rng.choices("xyz<>\r\n ", k=rng.randint(0, 9000)))) for i in range(60)]
    pages += [(60, None, big), (61, "u", big), (62, "u\r\nv", big), (63, "u", small), (64, "u", small), (65, "u", None), (66, "u", "WARC/1.1\r\n\r\n"), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(warc.page_records(table), f"file://{tmp_path}/warc")
    for split in (700, 1 << 25):  # ranges shorter than a record and longer than an archive
        rows = {r.record_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(rows) == len(pages)
        for page_id, _, html in pages:
            row, payload = rows["" if page_id is None else str(page_id)], (html or "").encode()
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            copy = html == big and page_id != 62
            assert (row.record_type, row.refers_to) == (("revisit", "62") if copy else ("response", None))
            assert row.payload == (None if copy else payload)
    name = next((tmp_path / "warc").glob("*.warc.gz"))
    assert gzip.decompress(name.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert warc.read_archives(warc.write_archives(warc.page_records(table.where("false")), f"file://{tmp_path}/none")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, many copies of one, and rows that take no part."""
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.standard_normal(16) / 4]) for i in range(900)] + [(900 + i, [0.25] * 16) for i in range(300)]
    odd = [(2000, None), (2001, [None] * 16), (2002, [float("nan")] * 16), (2003, [float("inf")] * 16), (2004, [1.0]), (None, [0.1] * 16), (2005, []), rows[0]]
    return spark.createDataFrame([*rows, *odd, (2006, [0.0] * 16)], "vec_id bigint, embedding array<float>"), dict(rows)


def nearest(rows, query_id, score, k):
    return sorted((score(np.float32(v).astype("f8"), np.float32(rows[query_id]).astype("f8")), i) for i, v in rows.items() if i != query_id)[:k]


def test_nearest_neighbours(vectors):
    table, rows = vectors
    sound = search.sound_vectors(table, allow_zero=False)
    assert sound.count() == len(rows)
    found = forest.nearest_neighbours(sound, sound.where("vec_id % 100 = 0"), 10).collect()
    hits = total = 0
    for query_id in range(0, 1200, 100):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query_id)
        exact = nearest(rows, query_id, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), 10)
        assert [m[0] for m in mine] == list(range(1, 11)) and [m[2] for m in mine] == sorted(m[2] for m in mine)
        hits, total = hits + len({m[1] for m in mine} & {i for _, i in exact}), total + 10
    assert hits >= 0.9 * total


def test_largest_products(spark, vectors, monkeypatch):
    rows = {i: np.floor(256 * np.float32(v).astype("f8")) for i, v in vectors[1].items()}
    table = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in rows.items()], "vec_id bigint, vector array<bigint>")
    monkeypatch.setattr(search, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 7)
    found = pivots.largest_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    for query_id in range(0, 1200, 50):
        exact = [(i, -int(s)) for s, i in sorted((-(v @ rows[query_id]), i) for i, v in rows.items() if i != query_id)[:5]]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query_id] == exact


def test_empty_vectors(spark, vectors):
    none = search.sound_vectors(vectors[0].where("false"), allow_zero=True)
    assert forest.nearest_neighbours(none, none, 10).count() == 0
    assert pivots.largest_products(none, none, 5).count() == 0


def test_tool_chats(spark):
    # All turns and calls are made up for the test.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "user", "x")], "conv_id bigint, turn int, role string, text string")
    good = '{ "b": {"z":1, "a":[2, 1]}, "q": "é" }'
    rows = [
        (1, 1, "c3", "c2", "find", '{"q": "x", "n": 2}'), (1, 5, "c1", None, "find", '{"n": 1.5, "q": "x"}'),
        (1, 2, "c2", "c1", "find", '{"q": 3}'), (1, 2, "c4", "gone", "find", "[1]"), (1, 2, "c5", "c6", "find", "{}"),
        (1, 2, "c6", "c5", "find", "{}"), (1, 3, "c7", None, "any", good), (1, 3, "c8", None, "find", '{"n": 1}'), (1, 3, "c9", None, "find", '{"q": "x"}'),
    ]
    calls = spark.createDataFrame([*rows, rows[0]], "conv_id bigint, turn int, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, f"c{i}", "r") for i in range(1, 9)] + [(1, "c3", "again"), (1, "lost", None)], "conv_id bigint, call_id string, content string")
    found = toolchat.format_tool_chats(messages, calls, results, {"find": {"q": "string", "n": "integer?"}}).collect()
    made = {r.call_id: r for r in found if r.part == 1}
    assert {k: r.problem for k, r in made.items()} == {
        "c1": "n is no integer", "c2": "q is no string", "c3": None, "c4": "not a JSON object", "c5": "calls in a circle",
        "c6": "calls in a circle", "c7": "unknown tool", "c8": "missing q", "c9": "no result",
    }
    assert [(made[c].place, made[c].level) for c in ("c1", "c2", "c3", "c4")] == [(5, 0), (5, 1), (5, 2), (2, 0)]
    assert made["c7"].record == '{"arguments":{"b":{"a":[2,1],"z":1},"q":"é"},"id":"c7","name":"any","role":"assistant"}'
    assert all(json.loads(r.record)["role"] for r in found)
    assert sorted((r.call_id, r.problem) for r in found if r.part == 2 and r.call_id in ("c3", "lost")) == [("c3", None), ("c3", None), ("lost", "no call")]
    assert sum(r.part == 0 for r in found) == 3


CALLS = "conv_id bigint, turn int, call_id string, after array<string>, name string, arguments string"


def test_calls_that_build_on_several_others(spark):
    # All calls are made up for the test.
    links = {
        "a": (1, []), "b": (2, ["a"]), "c": (3, ["a", "b", None, "gone"]), "late": (9, []), "d": (4, ["c", "late"]), "e": (5, ["d", "b"]),
        "f": (12, ["e", "late"]), "r1": (6, ["r3", "a"]), "r2": (7, ["r1"]), "r3": (8, ["r2"]), "s": (8, ["s"]), "t": (20, ["r1"]), "u": (None, ["a"]), "v": (None, []),
    }
    rows = [(conv, turn, call, after, "x", "{}") for conv in (1, None) for call, (turn, after) in links.items()]
    found = toolchat.ordered_calls(toolchat.distinct_calls(spark.createDataFrame(rows, CALLS))).collect()
    assert len(found) == len(rows)
    for conv in (1, None):
        at = {r.call_id: (r.place, r.level) for r in found if r.conv_id == conv}
        assert at == {
            "a": (1, 0), "b": (2, 0), "c": (3, 0), "late": (9, 0), "d": (9, 1), "e": (9, 2), "f": (12, 0),
            "r1": (None, None), "r2": (None, None), "r3": (None, None), "s": (None, None), "t": (20, 0), "u": (1, 1), "v": (None, 0),
        }


def test_calls_without_or_with_the_same_identifier(spark):
    rows = [(1, 3, None, None, "f", "{}"), (1, 4, None, None, "f", "{}"), (1, 4, None, None, "f", "{}"), (1, None, "n", None, "f", "{}")]
    rows += [(1, 2, "x", ["n"], "f", '{"a":2}'), (1, 2, "x", None, "f", '{"a":1}'), (1, 5, "x", None, "e", "{}")]
    calls = spark.createDataFrame(rows, CALLS)
    results = spark.createDataFrame([(1, "x", "r"), (1, "n", "r"), (1, None, "r")], "conv_id bigint, call_id string, content string")
    found = toolchat.format_tool_chats(calls.selectExpr("conv_id", "turn", "name role", "name text").where("false"), calls, results, {"f": {"a?": "integer"}}).collect()
    made = sorted((str(r.call_id), r.place, r.problem, r.record) for r in found if r.part == 1)
    assert [m[:3] for m in made] == [("None", 3, "no identifier"), ("None", 4, "no identifier"), ("n", None, None), ("x", 2, None)]
    assert '{"a":1}' in made[-1][3]
    assert {(r.call_id, r.problem) for r in found if r.part == 2} == {("x", None), ("n", None), (None, "no call")}


def test_nested_arguments(spark):
    tool = {"place": {"city": "string", "at?": {"x": "number", "y": "number"}}, "tags?": ["string"], "stops?": [{"name": "string"}]}
    cases = {
        '{"place":{"city":"Rome","at":{"x":1,"y":2.5}},"tags":[],"stops":[{"name":"a"}]}': None,
        '{"place":{"city":"Rome","at":null},"tags":["a","b"]}': None,
        '{"place":"Rome"}': "place is no object",
        '{"place":{}}': "missing place.city",
        '{"place":{"city":"Rome","at":{"x":1}}}': "missing place.at.y",
        '{"place":{"city":"Rome","zip":1}}': "unknown parameter in place",
        '{"place":{"city":"Rome"},"tags":["a",1]}': "an item of tags is no string",
        '{"place":{"city":"Rome"},"tags":"a"}': "tags is no list",
        '{"place":{"city":"Rome"},"stops":[{"name":"a"},{}]}': "missing an item of stops.name",
    }
    table = spark.createDataFrame([(c,) for c in cases], "arguments string").repartition(2)
    found = table.select("arguments", toolchat.argument_problem(table["arguments"], F.lit("go"), {"go": tool}).alias("problem")).collect()
    assert {r.arguments: r.problem for r in found} == cases


def test_no_chats(spark):
    calls = spark.createDataFrame([], CALLS)
    results = spark.createDataFrame([], "conv_id bigint, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert toolchat.format_tool_chats(messages, calls, results, {}).collect() == []
