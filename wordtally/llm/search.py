"""Searching a query set against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.operators.numbering import top_per_group

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of one matrix of doubles."""
    return np.stack(vectors.to_list()).astype("f8")


def sound_vectors(table: DataFrame, *, allow_zero: bool) -> DataFrame:
    """Distinct ``(vec_id, vector)`` without unusable rows.

    Left out are null ids and vectors that are null, empty, hold a null or non-finite
    component, have another length than most or, unless ``allow_zero``, are zero.
    """

    def finite(x: Column) -> Column:  # NaN counts as greater than infinity
        return F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False))

    sound = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    if not allow_zero:
        sound &= F.exists("embedding", lambda x: x != 0)
    kept = table.where(sound).select("vec_id", F.col("embedding").alias("vector")).distinct()
    sizes = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (sizes["n"] if sizes else 0))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    k: int,
    *,
    score_type: str,
    nearest_first: bool,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the best ``k`` rows of each query.

    Rows and queries are dealt into blocks of bounded size by a hash of their ids, and
    each pair of a row block and a query block is one group.  ``search`` gets the
    group's row ids, row vectors, query ids and query vectors and yields, per query, at
    least its ``k`` best rows of that block with their scores.  Ties go to the smaller id.
    A query's own row is no candidate.
    """
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    cell = ["row_block", "query_block"]

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int"))
    left = left.withColumn("query_block", spread(query_blocks) if query_blocks > 1 else F.lit(0))
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    right = right.withColumn("row_block", spread(row_blocks))

    def best(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(asked):
            for query_id, ids, scores in search(
                found.vec_id.to_numpy(), matrix(found.vector), asked.vec_id.to_numpy(), matrix(asked.vector)
            ):
                other = ids != query_id
                ids, scores = ids[other], scores[other]
                if len(ids) > k:
                    order = scores if nearest_first else -scores
                    close = order <= np.partition(order, k - 1)[k - 1]
                    ids, scores = ids[close], scores[close]
                order = np.lexsort((ids, scores if nearest_first else -scores))[:k]
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[order], "score": scores[order]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(best, schema)
    order = F.col("score").asc() if nearest_first else F.col("score").desc()
    return top_per_group(found, ["query_id"], [order, F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
