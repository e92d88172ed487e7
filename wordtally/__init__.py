"""Word statistics over large text corpora, built from Spark DataFrame operations.

The package reads text (files, line-record tables, raw file bytes or any table with
a text column), splits it into lines and whitespace-delimited tokens, and computes
word counts, word-length histograms and related statistics.  Results can be
written as key-sorted ``key<TAB>count`` text files.

Layout:

* ``functions`` – column expressions (tokens, UTF-16 length, categories, line
  splitting, UTF-8 repair).
* ``sources`` – readers for text files, the corpus tables and text tables.
* ``operators`` – DataFrame-to-DataFrame operators (tokenize, classify, counts,
  numbering, estimates).
* ``sinks`` – key/count text writers and their read-back helpers.
* ``plans`` – complete jobs and reports over a folder of input tables.
* ``streaming`` – Structured Streaming versions of the ingest and count jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
