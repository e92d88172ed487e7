"""Approximate nearest neighbours with a forest of hash-prefix trees.

Each tree gives every vector a long hash string: one bit per random plane, telling the
side on which the vector lies.  The sorted array of a tree's strings is the tree.  A
query descends in each tree to its longest matching prefix and then ascends in all
trees at once, one bit at a time, until the shared prefixes hold enough candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.search import search_blocks, sound_vectors
from wordtally.llm.tables import read

TREES = 48
STRING_BITS = 32
PLANE_SEED = 17
# Candidates gathered per query and block, repeats counted, as a multiple of the
# block's rows.  Vectors without clusters need this much for a recall above 0.9.
GATHER = 0.5


def hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """Row per tree: the vectors' hash strings as unsigned integers, first bit highest."""
    planes = np.random.default_rng(PLANE_SEED).standard_normal((vectors.shape[1], trees * STRING_BITS))
    bits = np.packbits(vectors @ planes > 0, axis=1)
    return np.ascontiguousarray(bits.view(">u4").astype("u4").T)


class Forest:
    """The sorted arrays of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int):
        strings = hash_strings(vectors, trees)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def shared(self, strings: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of the array that shares the first ``bits`` bits."""
        free = np.uint32((1 << (STRING_BITS - bits)) - 1)
        first = [np.searchsorted(tree, wanted & ~free) for tree, wanted in zip(self.strings, strings)]
        last = [np.searchsorted(tree, wanted | free, side="right") for tree, wanted in zip(self.strings, strings)]
        return np.array(first), np.array(last)

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """For each query, the rows that share its prefixes once ``wanted`` are gathered."""
        strings = hash_strings(queries, len(self.strings))
        ranges = np.zeros((2, *strings.shape), "i8")
        open_queries = np.arange(len(queries))
        for bits in range(STRING_BITS, -1, -1):
            first, last = self.shared(strings[:, open_queries], bits)
            ranges[:, :, open_queries] = first, last
            open_queries = open_queries[(last - first).sum(0) < wanted]
            if not len(open_queries):
                break
        for first, last in ranges.transpose(2, 0, 1):
            chosen = np.zeros(self.order.shape[1], bool)
            for tree, a, b in zip(self.order, first, last):
                chosen[tree[a:b]] = True
            yield np.flatnonzero(chosen)


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int, *, trees: int = TREES, gather: float = GATHER
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Both inputs have ``vec_id`` and ``vector`` (see ``sound_vectors``).  ``score`` is the
    Euclidean distance in double precision; ties go to the smaller id.  Every row is
    indexed.  Each block of rows has its own forest, and its candidates are measured
    exactly, so only the choice of candidates is approximate.
    """

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray):
        found = Forest(rows, trees).candidates(wanted, max(gather * len(rows), 2 * k * trees))
        for query_id, query, near in zip(query_ids, wanted, found):
            apart = rows[near] - query
            yield query_id, ids[near], np.sqrt((apart * apart).sum(1))

    return search_blocks(table, queries, search, k, score_type="double", nearest_first=True)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one: ``(query_id, rank, vec_id, score)``."""
    table = sound_vectors(read(spark, data_dir, "embeddings"), allow_zero=False)
    return nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0), 10)
