"""Exact search for the largest inner products with a pivot-distance index.

One more coordinate gives all vectors of a block the same length; the largest inner
products then belong to the nearest vectors.  Vectors are keyed by their nearest pivot
and sorted by the distance to it, and runs of that order form annuli.  A query visits
the annuli from the most promising on.  The triangle inequality bounds what an annulus
can hold, and the search stops once no annulus can improve the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.search import search_blocks, sound_vectors
from wordtally.llm.tables import read

PIVOTS = 16
ANNULUS_ROWS = 256
LEVELS = 256


class PivotIndex:
    """Vectors with whole-number components, ordered by nearest pivot and distance to it."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors * vectors).sum(1)
        self.radius2 = squares.max()
        lifted = np.column_stack([vectors, np.sqrt(self.radius2 - squares)])
        self.pivots = lifted[np.linspace(0, len(lifted) - 1, min(PIVOTS, len(lifted))).astype("i8")]
        apart = np.sqrt(np.maximum(((lifted[:, None] - self.pivots) ** 2).sum(2), 0))
        nearest = apart.argmin(1)
        key = apart[np.arange(len(apart)), nearest]
        self.order = np.lexsort((key, nearest))
        nearest, key = nearest[self.order], key[self.order]
        starts = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
        cuts = [np.arange(a, b, ANNULUS_ROWS) for a, b in zip(starts, [*starts[1:], len(key)])]
        self.first = np.concatenate(cuts)
        self.last = np.r_[self.first[1:], len(key)]
        self.pivot, self.inner, self.outer = nearest[self.first], key[self.first], key[self.last - 1]
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and annulus, an upper bound of the inner products inside."""
        lengths = (queries * queries).sum(1)[:, None]
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        apart = lengths + (self.pivots**2).sum(1) - 2 * lifted @ self.pivots.T
        apart = np.sqrt(np.maximum(apart, 0))[:, self.pivot]
        least = np.maximum(np.maximum(apart - self.outer, self.inner - apart), 0)
        reach = lengths + self.radius2
        return (reach - least * least) / 2 + 1e-9 * reach + 1e-3  # room for rounding

    def best(self, queries: np.ndarray, ties: np.ndarray, k: int) -> np.ndarray:
        """Per query, the ``k`` largest values of ``inner product * rows + tie``.

        ``ties`` numbers the vectors from 0; of equal products the larger tie wins.
        """
        n, ties = len(self.vectors), ties[self.order]
        bounds = self.bounds(queries)
        visits = np.argsort(-bounds, axis=1)
        best = np.full((len(queries), k), np.iinfo("i8").min)
        active = np.arange(len(queries))
        for step in range(len(self.first)):
            annulus = visits[active, step]
            open_now = (bounds[active, annulus] >= best[active].min(1) // n)
            active, annulus = active[open_now], annulus[open_now]
            if not len(active):
                break
            for a in np.unique(annulus):
                asked, rows = active[annulus == a], slice(self.first[a], self.last[a])
                products = np.rint(queries[asked] @ self.vectors[rows].T).astype("i8") * n + ties[rows]
                merged = np.concatenate([best[asked], products], axis=1)
                best[asked] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        return best


def largest_products(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both inputs have ``vec_id`` and a ``vector`` of whole numbers; products are exact up
    to 2**49 or so.  Ties go to the smaller id.
    """

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray) -> Iterator[tuple]:
        by_id = np.argsort(-ids, kind="stable")  # larger ids get smaller ties
        ties = np.empty(len(ids), "i8")
        ties[by_id] = np.arange(len(ids))
        # One more than asked for, as the query's own row may be among them.
        for query_id, values in zip(query_ids, PivotIndex(rows).best(wanted, ties, min(k + 1, len(ids)))):
            products, tie = np.divmod(values[values > np.iinfo("i8").min], len(ids))
            yield query_id, ids[by_id[tie]], products

    return search_blocks(table, queries, search, k, score_type="bigint", nearest_first=False)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others.

    Components are first turned into whole numbers, ``floor(256 * x)``.
    ``(query_id, rank, vec_id, score)``.
    """
    sound = sound_vectors(read(spark, data_dir, "embeddings"), allow_zero=True)
    steps = F.transform("vector", lambda x: F.floor(F.lit(float(LEVELS)) * x.cast("double")))
    table = sound.select("vec_id", steps.alias("vector"))
    return largest_products(table, table.where(F.col("vec_id") % 50 == 0), 5)
