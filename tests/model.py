"""A plain-Python model of the corpus text, for checking queries on small data.

It reads the tables with pandas and applies the reader rules literally:
repeated records once, null lines dropped, bookkeeping files skipped, raw bytes
decoded with Python's UTF-8 replacement and split at LF, CR or CRLF.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd

TOKEN = re.compile(r"[^ \t\n\r\f]+")
LINE_BREAK = re.compile(r"\r\n|\r|\n")


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def decode(content: bytes | None) -> str | None:
    if content is None:
        return None
    text = bytes(content).decode("utf-8", "replace")
    return text[1:] if text.startswith("\ufeff") else text


def split_lines(text: str | None) -> list[str]:
    if not text:
        return []
    parts = LINE_BREAK.split(text)
    return parts[:-1] if parts[-1] == "" else parts


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text or "")


def utf16_len(word: str) -> int:
    return len(word.encode("utf-16-le")) // 2


def category(word: str) -> str:
    n = utf16_len(word)
    return "Short words" if n <= 4 else "Medium words" if n <= 7 else "Long words" if n <= 10 else "Extra-long words"


def bookkeeping(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def corpus_lines(data_dir: str, as_of=None) -> dict[str, list[str]]:
    """Lines per corpus over both storage forms; ``as_of`` limits arrival and delivery."""
    files = load(data_dir, "corpus_files")
    files = files[~files.file_name.map(bookkeeping)]
    if as_of is not None:
        files = files[files.arrived_at <= as_of]
    corpus_of = dict(zip(files.file_id, files.corpus))
    out: dict[str, list[str]] = defaultdict(list)
    recs = load(data_dir, "file_lines").drop_duplicates(["file_id", "byte_offset"])
    if as_of is not None:
        recs = recs[recs.ingested_at <= as_of]
    for fid, line in zip(recs.file_id, recs.line):
        if fid in corpus_of and line is not None:
            out[corpus_of[fid]].append(line)
    for fid, content in zip(load(data_dir, "file_contents").file_id, load(data_dir, "file_contents").content):
        if fid in corpus_of:
            out[corpus_of[fid]].extend(split_lines(decode(content)))
    return out


def corpus_word_counts(data_dir: str, as_of=None) -> dict[str, Counter]:
    return {c: Counter(w for ln in lines for w in tokens(ln)) for c, lines in corpus_lines(data_dir, as_of).items()}
