"""Readers: text files, the corpus tables (line records, raw bytes) and text tables."""

from wordtally.sources.corpus import (
    content_lines,
    corpus_lines,
    corpus_text,
    file_table,
    line_records,
)
from wordtally.sources.files import read_lines, read_numbered_lines
from wordtally.sources.tables import read_table

__all__ = [
    "content_lines",
    "corpus_lines",
    "corpus_text",
    "file_table",
    "line_records",
    "read_lines",
    "read_numbered_lines",
    "read_table",
]
