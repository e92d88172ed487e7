"""The pipeline's stages on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, _text int"


def made_up_words(rng, n, low, high):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(low, high))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"r{i}", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_passages_of_over_fifty_short_words_go(spark):
    rng = random.Random(2)
    passage, short = made_up_words(rng, 51, 4, 4), made_up_words(rng, 30, 4, 5)
    parts = [made_up_words(rng, 60, 3, 8) for _ in range(8)]
    texts = [f"{parts[0]}1 {passage} {parts[1]}", f"{parts[2]}2 {passage}", f"{parts[3]} {short}", f"{parts[4]} {short}", None, ""]
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, table(spark, texts), "").collect()}
    assert {i: r.text for i, r in found.items() if i > 1} == dict(enumerate(texts[2:], 2))
    assert (found[0].text, found[1].text) == (f"{parts[0]}1 {parts[1]}", f"{parts[2]}2")
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.values())


def test_one_of_each_group_stays_with_all_its_columns(spark):
    rng = random.Random(3)
    texts = [made_up_words(rng, 300, 3, 8) for _ in range(5)]
    docs = table(spark, [*texts, texts[2], texts[0].upper(), None, ""])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect())) == sorted(tuple(r) for r in docs.collect() if r.doc_id in (0, 1, 2, 3, 4, 7))


def test_whole_run_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    passage = made_up_words(rng, 80, 4, 8)
    texts = [made_up_words(rng, 200, 3, 8) for _ in range(40)]
    insults = [f"{made_up_words(rng, 60, 3, 8)} you stupid idiot, worthless scum!!" for _ in range(20)]
    table(spark, [*texts, texts[0], f"{texts[1]} {passage}", f"{texts[2][:900]} {passage}", *insults]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 43)) for i in range(63) if i % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept & set(range(43, 63)) == set() and 40 not in kept
    assert len(kept) > 20  # the mix may leave some out
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 2048
