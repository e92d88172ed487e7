"""Operators on texts against brute force, over small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from wordtally.llm import components, language, mixing, packing, simhash, substrings, toxicity
from wordtally.llm.suffixes import PrefixHashes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, kept string, toxicity string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, periodic, empty and null ones."""
    rng = random.Random(5)
    passage, long = words(rng, 120), words(rng, 6000)
    near = words(rng, 400)
    found = [words(rng, rng.randint(1, 300)) for _ in range(25)]
    found += [f"{words(rng, 40)} {passage} {words(rng, 50)}é" for _ in range(6)] + [passage[20:460], passage[:410]]
    found += [near, near.upper(), near + " x", near.replace(near[200:206], "ö", 1)] + [found[0]] * 3
    found += ["ab" * 700, "ab" * 450, "a" * 900, long, long[:5000], "", None, None, "  \n", "word", "ÀÉ ß 中文 \U0001f600"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns that operators also use as names, a repeated row and a null id."""
    rows = [(i, t, None, [None, "b", "a", "a"][i % 4], len(t or ""), 7, "k", "t") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], "xx", None, 1, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


def rest_without_repeats(texts, window):
    """Brute force: every window of every text, counted."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if count[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        result.append(bytes(x for x, g in zip(t, gone) if not g))
    return result


@pytest.mark.parametrize("largest", [20_000, 1], ids=["sorted", "counted"])
def test_repeats(docs, largest):
    rows = substrings.without_repeats(docs.select("doc_id", "text", "kept"), max_equal_cores=largest).collect()
    expected = rest_without_repeats([r.text for r in rows], 400)
    assert [bytes(r.kept) for r in rows] == expected
    for r in rows:
        text = (r.text or "").encode()
        assert len(text) - len(r.kept) == sum(s.end - s.start for s in r.removed)


@pytest.mark.parametrize("largest", [20_000, 1], ids=["sorted", "counted"])
def test_colliding_texts_are_no_repeats(spark, largest):
    # Made up for the test: two beginnings with one polynomial hash, before the same words.
    starts = "aaabadgaaablagjb", "gldaeaabbbaahaaa"
    one, other = (PrefixHashes(s.encode()).sums[-1] for s in starts)
    assert one == other
    for seed in range(3):
        texts = [start + words(random.Random(seed), 150) for start in starts]
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        rows = substrings.without_repeats(table, max_equal_cores=largest).orderBy("doc_id").collect()
        assert [bytes(r.kept) for r in rows] == rest_without_repeats(texts, 400) == [s.encode() for s in starts]


def test_text_left_is_valid_and_keeps_columns(docs):
    left = substrings.with_text_left(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert all(r.text is None or r.n_chars == len(r.text) or r.n_chars == 1 for r in left.collect())


def naive_fingerprint(text):
    found = (text or "").encode().lower().split()
    runs = [found[i : i + 3] for i in range(len(found) - 2)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, texts):
    found = simhash.near_duplicates(docs).collect()
    prints = [naive_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], group[r.doc_id])
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_close_pairs_lose_none(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(8)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = {frozenset(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "v bigint")).collect()}
    assert pairs == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(chain, "x bigint, y bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert components.connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", None, "c"][min(i % 7, 3)]) for i in range(4000)]
    sizes = mixing.document_sizes(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    plan = {r.source: r for r in mixing.mixing_plan(sizes).collect()}
    total = sum(p.source_size for p in plan.values())
    assert sum(p.target for p in plan.values()) == pytest.approx(1.5 * total)
    # Weights 3, 1, 2, 3 in code point order, null last; full sources stop at twice their size.
    level = {p.target / w for s, w in zip(["a", "b", "c", None], [3, 1, 2, 3]) if (p := plan[s]).target < 2 * p.source_size - 1e-6}
    assert max(level) == pytest.approx(min(level))
    taken = defaultdict(int)
    for r in mixing.with_plan(sizes, mixing.mixing_plan(sizes)).withColumn("n", mixing.copies("draw")).collect():
        assert 0 <= r.n <= 2
        taken[r.source] += r.n * r["size"]
    assert all(abs(taken[s] - p.target) <= 50 for s, p in plan.items())


def test_mix_keeps_columns(docs):
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())


def best_fit(lengths, capacity):
    """Brute force: one piece after another into the tightest open sequence."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        at = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        rooms += [capacity] * (at == len(rooms))
        rooms[at] -= n
    return sorted(rooms)


def test_packing(spark):
    rng = random.Random(3)
    lengths = [rng.choice([1, 7, 7, 33, 60, rng.randint(1, 100)]) for _ in range(800)]
    items = spark.createDataFrame([(n, "x") for n in lengths], "length int, offset string").repartition(5)
    used = defaultdict(list)
    for r in packing.pack(items, 100).collect():
        used[r.sequence_id].append((r.offset, r.length))
    for pieces in used.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 100
    assert sorted(n for p in used.values() for _, n in p) == sorted(lengths)
    assert sorted(100 - sum(n for _, n in p) for p in used.values()) == best_fit(lengths, 100)


def test_token_pieces_are_the_tokenizers(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = defaultdict(dict)
    for r in packing.token_pieces(docs.where("doc_id is not null").distinct(), path, 100).collect():
        assert r.length == len(r.ids) // 4 <= 100 and r.start == 100 * r.piece
        pieces[r.doc_id][r.piece] = bytes(r.ids)
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p for _, p in sorted(pieces[i].items())) == b"".join(n.to_bytes(4, "little") for n in ids)


def test_languages(spark):
    rng = random.Random(2)
    alphabets = {"one": "abcde", "two": "fghij"}
    rows = [(i, words(rng, 30, alphabets[lang]), lang) for i in range(120) for lang in [["one", "two"][i % 2]]]
    odd = [(500, None, "one"), (501, "12 !", "two"), (502, "qqq", None), (None, "abc", None)]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = language.with_language(table, language.train(table.where("doc_id < 80"))).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in found if r.doc_id is not None and r.doc_id < 500)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (500, 501)} == {("und", 0.0)}
    untrained = language.with_language(table, language.train(table.where("false")))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_toxicity(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 60) + (f" zork{'abcdef'[i % 6]} " if i % 4 == 0 else " ") + words(rng, 5)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400))
    assert scores[900] < toxicity.THRESHOLD and scores[901] < toxicity.THRESHOLD
    assert toxicity.without_toxic(docs, labels.where("false")).columns == docs.columns


def test_toxic_words_are_not_chance_finds(spark, monkeypatch):
    """A full sample has as many toxic as clean texts, though one text in ten is toxic."""
    monkeypatch.setattr(toxicity, "LABELLED_DOCUMENTS", 300)
    rng = random.Random(6)
    rows = [(i, words(rng, 60) + " zork" * (i % 20 == 0), int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.stems == ("zor",)
    share = sum(model.score(*model.votes(text)) for _, text, _ in rows) / len(rows)
    assert share == pytest.approx(0.1, abs=0.02)


def test_stems_must_hold_for_all_labels(spark):
    model = toxicity.ToxicityModel(("bad", "odd", "vile", "worse"))
    texts = ["bad worse!!", "odd", "vile odd", "odd worse", "fine", "YOU IDIOT, VERY BAD ODD"]
    rows = [(i, *model.votes(text), label) for i, (text, label) in enumerate(zip(texts, [1, 0, 1, -1, 0, 1]))]
    votes = spark.createDataFrame(rows, "doc_id int, stems array<int>, bits int, label int")
    kept, votes = toxicity.confirmed_stems(model, votes)
    assert kept.stems == ("bad", "vile", "worse")
    assert [(r.stems, r.bits) for r in votes.orderBy("doc_id").collect()] == [kept.votes(text) for text in texts]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (
        substrings.with_text_left(none), simhash.near_duplicates(none), simhash.one_per_group(none),
        mixing.take_mix(none), packing.pack_texts(none), toxicity.without_toxic(none, labels),
    ):
        assert result.count() == 0


def test_digest_of_nothing():
    assert hashlib.sha256(rest_without_repeats(["a" * 500], 400)[0]).hexdigest().startswith("e3b0c442")
