"""License scans and fixed phrases against plain Python, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wordtally.llm import licenses, phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, row int, n int, words string, phrase string, label string"


def table(spark, rows):
    """Documents with columns that the operators also use as names."""
    return spark.createDataFrame([(*r, 1, 2, "w", "p", "l") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def license_texts():
    filler = " ".join(random.Random(1).choices(["alpha", "beta", "under", "the", "license"], k=5000))
    return [
        "Released under the MIT License.",
        "UNDER THE MIT-LICENSE; under the mit license, CC BY-NC 4.0 cc by nc cc by nc",
        "under the mıt license. under the mit licenses, Über the mit license",
        "Licensed under the Apache License, Version 2.0",
        f"{filler} apache license version 2 {filler} cc by nc",
        "under the mit",
        "",
        None,
        "... 中文 é",
    ]


def test_phrases_of_licenses_word_for_word(spark, tmp_path, license_texts):
    rows = [(i, t, None) for i, t in enumerate(license_texts)] + [(0, license_texts[0], None), (None, license_texts[1], "en")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        places = [
            (i, label)
            for label, known in licenses.PHRASES.items()
            for phrase in known
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in found)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in found if r.base_labels)
    assert all((r.score == 1) if r.n_base else (0 <= r.score < 1) for r in found)


def test_notices_with_small_changes(spark):
    texts = {
        "gpl-3": "This work is under the GNU General Public License, version 3.",
        "bsd": "Redistribution and use in source or binary form, with or without modification, are permitted",
        "mit": "Permission is hereby granted, free of any charge, to any person obtaining a copy of the software",
        "": "Redistribution of heat and use in source code are permitted with or without a license version 3",
    }
    rows = [(i, t, None) for i, t in enumerate(texts.values())]
    found = {r.doc_id: {s.label for s in r.spans} for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert found == {i: {label} - {""} for i, label in enumerate(texts)}


def test_no_texts(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.document_licenses(spark, str(tmp_path)).collect() == []
    assert phrases.document_collocations(spark, str(tmp_path)).collect() == []


def test_templates_need_enough_words(spark):
    with pytest.raises(Exception, match="a template needs 3 words"):
        licenses.scan_licenses(table(spark, [(1, "mit license", None)]), {"mit": ["mit license"]}).collect()


def plain_collocations(docs, least, percent, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        longer = Counter()
        for gram, a in count.items():
            if len(gram) == 3 and a >= least:
                for pair in (gram[:2], gram[1:]):
                    longer[pair] = max(longer[pair], a)
        rows = []
        for gram, a in count.items():
            if len(gram) > 1 and a >= least and not (longer[gram] and 100 * longer[gram] >= percent * a):
                score, k = min((10**6 * a * a // (count[gram[:k]] * count[gram[k:]]), k) for k in range(1, len(gram)))
                rows.append((-score, -a, " ".join(gram).encode(), count[gram[:k]], count[gram[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def made_up_texts():
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    words = ["Of", "of", "the", "a", "É", "中", "x-y", "b\tc", "end.", "so,", "why?\n", "\x0b", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(60)]
    texts += [passage] * 12 + ["go round " * 40, "a a a a a a a a a a a a a", "", None, "one", "...", "\x00 \x00 " * 15]
    return [(i, t, [None, "en", "de +%20 x", "und", ""][i % 5 if t != passage else 1]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("together", [phrases.COUNTED_TOGETHER, 20])
def test_collocations(spark, monkeypatch, together):
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", together)
    rows = made_up_texts()
    expected = plain_collocations([(r[2], r[1]) for r in rows], 10, 50, 30)
    found = phrases.collocations(table(spark, rows), top=30).collect()
    assert expected == sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found)


def test_pairs_with_many_edges_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "hot_nodes", lambda docs: ["en of the", "und a a"])
    rows = made_up_texts()
    expected = plain_collocations([(r[2], r[1]) for r in rows], 3, 80, 2000)
    found = phrases.collocations(table(spark, rows), least=3, inside_percent=80).collect()
    assert expected == sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found)


def test_shared_passages_become_one_path(spark):
    rows = [(i, "so " * (i % 2) + " ".join(f"p{j}" for j in range(60)) + " x" * (i % 3), "en") for i in range(12)]
    paths = phrases.phrase_paths(phrases.phrase_counts(table(spark, rows))).collect()
    assert [(r.words, r.counts) for r in paths] == [([f"p{j}" for j in range(60)], [12] * 58)]
