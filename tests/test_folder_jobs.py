"""Folder-to-folder jobs: exact output bytes, options and refusals."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException

from wordtally.plans.folder_jobs import histogram_folder, word_count_folder


@pytest.fixture
def texts(tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made up for the test, with an ill-formed byte and a byte order mark.
    (folder / "a.txt").write_bytes("﻿the cat, The \"cat,\"\r\nextraordinary the".encode() + b" \xff\n")
    (folder / "b.txt").write_bytes("the télécharger\tsixsix\n".encode())
    (folder / "_SUCCESS").write_bytes(b"skipped")
    return str(folder)


def _parts(folder):
    return [p.read_bytes() for p in sorted(folder.glob("part-*"))]


def test_word_count_bytes(spark, texts, tmp_path):
    word_count_folder(spark, texts, str(tmp_path / "out"))
    expected = '"cat,"\t1\nThe\t1\ncat,\t1\nextraordinary\t1\nsixsix\t1\nthe\t3\ntélécharger\t1\n�\t1\n'
    assert _parts(tmp_path / "out") == [expected.encode()]


def test_histogram_bytes_and_options(spark, texts, tmp_path):
    histogram_folder(spark, texts, str(tmp_path / "out"), sep="|", compression="gzip")
    found = [gzip.decompress(p) for p in _parts(tmp_path / "out")]
    assert found == [b"Medium words|2\nShort words|6\n", b"Extra-long words|2\n"]


def test_refusals(spark, texts, tmp_path):
    kept = tmp_path / "kept"
    kept.mkdir()
    (kept / "note").write_text("stays")
    for job in (word_count_folder, histogram_folder):
        with pytest.raises(AnalysisException):
            job(spark, texts, str(kept))
        with pytest.raises(AnalysisException):
            job(spark, str(tmp_path / "none"), str(tmp_path / "out"))
    assert [p.name for p in kept.iterdir()] == ["note"]
