"""Exact top-k by inner product without random access.

Components become integers ``floor(SCALE * x)``.  Every component has a list of all rows sorted
by it.  For a query the score is a sum over these lists, each read from the end that adds
most.  All lists are read to the same depth.  What is read of a row is known; for the rest its
score can't exceed what the lists show at that depth (upper bound) nor fall below their last
entries (lower bound).  When no row outside can still reach the k-th best lower bound, reading
stops and the scores of those left are resolved.

At a depth, a value not read yet counts as the list's value there, so the upper bounds of a
whole block of rows and queries are two matrix products over the clipped columns.

Null vectors and those with null or non-finite components take no part.  Integers are exact as
long as a score stays below 2**53.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vector_blocks import nearest_by_blocks, usable_vectors

SCALE = 64
DEPTHS = (0.125, 0.5)


def search_block(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int):
    """Best rows of one block for each query; ``row_ids`` ascend."""
    lists = np.sort(rows, axis=0)
    lowest, highest = lists[0], lists[-1]
    rises, falls = np.maximum(queries, 0), np.minimum(queries, 0)
    out, wait = [], np.arange(len(queries))
    for depth in (*DEPTHS, 1.0):
        read = min(len(rows), max(k + 1, int(np.ceil(depth * len(rows)))))
        top, bottom = lists[-read], lists[read - 1]
        later = []
        for begin in range(0, len(wait), 256):
            part = wait[begin:begin + 256]
            upper = rises[part] @ np.maximum(rows, top).T + falls[part] @ np.minimum(rows, bottom).T
            if read < len(rows):
                lower = rises[part] @ np.where(rows >= top, rows, lowest).T + falls[part] @ np.where(rows <= bottom, rows, highest).T
            else:
                lower = upper
            for number, above, below in zip(part, upper, lower):
                other = row_ids != query_ids[number]
                below = below[other]
                least = np.partition(below, -k)[-k] if len(below) > k else -np.inf
                left = np.flatnonzero((above >= least) & other)
                if read < len(rows) and len(left) > len(rows) // 16:
                    later.append(number)
                    continue
                score = rows[left] @ queries[number]
                best = np.lexsort((left, -score))[:k]
                out.append((np.full(len(best), number), row_ids[left[best]], score[best]))
        wait = np.array(later, dtype=np.int64)
        if not len(wait):
            break
    found, ids, score = (np.concatenate(x) for x in zip(*out))
    return found, ids, score.astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``; a query's own id
    is left out.
    """
    def whole(df: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
        return usable_vectors(df, id_column, vector_column).withColumn("vector", scaled)

    return nearest_by_blocks(whole(queries), whole(vectors), k, "long", search_block)
