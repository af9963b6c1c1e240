"""Searching all vectors for a stated set of queries, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, ROW_BLOCK = 4096, 16384


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared: no null, no component that is null, NaN or infinite."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest_by_blocks(queries: DataFrame, rows: DataFrame, k: int, score_type: str,
                      search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have ``id`` and ``vector``.  Rows are dealt into blocks by id hash, queries as well, and
    ``search(query ids, queries, row ids, rows, k)`` gets one block of each; it returns query
    numbers, row ids and scores of the best of its block.  A task holds two blocks, whatever the size
    of the table; only ``k`` rows of a query and block are shuffled on.  Vectors of different
    lengths are never compared.  Each row of ``rows`` takes a rank of its own, repeated ids too; a query
    id that repeats is asked once, with its least vector.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    many = queries.count()
    all_rows = rows.count()
    query_blocks, row_blocks = max(1, -(-many // QUERY_BLOCK)), max(1, -(-all_rows // ROW_BLOCK))
    dealt = lambda df, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", F.size("vector").alias("width"), dealt(queries, query_blocks).alias("q"), blocks(row_blocks).alias("r"))
    right = rows.select("id", "vector", F.size("vector").alias("width"), dealt(rows, row_blocks).alias("r"), blocks(query_blocks).alias("q"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        ids = np.zeros(0, np.int64)
        if len(asked) and len(held):
            ids, row_ids = asked.column("id").to_numpy(), held.column("id").to_numpy()
            order = np.argsort(row_ids, kind="stable")
            found = search(ids, as_matrix(asked.column("vector")), row_ids[order], as_matrix(held.column("vector"))[order], k)
        return pa.table({"query_id": pa.array(ids[found[0]], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], kind)})

    keys = ("width", "q", "r")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
