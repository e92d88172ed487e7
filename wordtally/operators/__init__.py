"""DataFrame-to-DataFrame operators for tokens, counts, numbering and estimates."""

from wordtally.operators.counts import (
    checked_sum,
    length_distribution,
    length_histogram,
    line_word_counts,
    merge_counts,
    source_word_counts,
    word_count,
)
from wordtally.operators.estimates import (
    approx_distinct_words,
    distinct_word_sketches,
    heavy_hitters,
    length_quantiles,
    merge_sketches,
)
from wordtally.operators.numbering import chunk_summaries, later_minimum, number_within, top_per_group, with_chunk
from wordtally.operators.tokens import classify_length, split_lines, tokenize

__all__ = [
    "approx_distinct_words",
    "checked_sum",
    "chunk_summaries",
    "classify_length",
    "distinct_word_sketches",
    "heavy_hitters",
    "length_distribution",
    "length_histogram",
    "later_minimum",
    "length_quantiles",
    "line_word_counts",
    "merge_counts",
    "merge_sketches",
    "number_within",
    "source_word_counts",
    "split_lines",
    "tokenize",
    "top_per_group",
    "with_chunk",
    "word_count",
]
