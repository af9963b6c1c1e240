"""Approximate nearest neighbours by stable projections.

Vectors are projected onto twelve random normal directions.  The squared distance of two
projections, divided by the squared distance of the vectors, follows a chi-square law with
twelve degrees of freedom.  The projections are kept in a kd-tree, which hands out a query's points in
the order of their projected distance; their true vectors are compared in short runs.  When the next
point is so far that a neighbour better than the k-th found would, with probability ``CONFIDENCE``, have
been met before, the search stops.

Nearness is the cosine, so vectors are compared at unit length; equal vectors stand in the
tree once.  Null vectors, zero vectors and those with null or non-finite components take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vector_blocks import nearest_by_blocks, usable_vectors

DIRECTIONS = 12
CONFIDENCE = 0.93
LEAF = 64
#: Points compared before the first test; later runs grow by a quarter.
FIRST_RUN = 32


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``DIRECTIONS`` (even) degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=np.float64) / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIRECTIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Cut points at the median of the widest direction until at most ``LEAF`` are left together."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        own = points[part]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(part) // 2)
        waiting += [part[order[len(part) // 2:]], part[order[:len(part) // 2]]]
    return leaves


def by_projected_distance(point: np.ndarray, points: np.ndarray, leaves: list[np.ndarray], low: np.ndarray,
                          high: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Runs of points from the nearest on, each with the squared distance at which the next run begins.

    Leaves are opened in the order of their boxes.  A point's turn comes when no closed leaf can hold a nearer one.
    """
    boxes = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
    visit = np.argsort(boxes, kind="stable")
    waiting, away = np.zeros(0, np.int64), np.zeros(0)
    opened, wide, run = 0, 4, FIRST_RUN
    while opened < len(visit):
        new = np.concatenate([leaves[i] for i in visit[opened:opened + wide]])
        waiting, away = np.concatenate([waiting, new]), np.concatenate([away, ((points[new] - point) ** 2).sum(axis=1)])
        opened, wide = opened + wide, wide * 2
        closed = boxes[visit[opened]] if opened < len(visit) else np.inf
        order = np.argsort(away, kind="stable")
        waiting, away = waiting[order], away[order]
        ready, at = int(np.searchsorted(away, closed, side="right")), 0
        while at < ready:
            end = min(at + run, ready)
            yield waiting[at:end], min(closed, away[end]) if end < len(away) else closed
            at, run = end, run + run // 4
        waiting, away = waiting[ready:], away[ready:]


def search_block(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int):
    """Best rows of one block for each query; ``row_ids`` ascend."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    packed = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1] * 8))).ravel()
    _, first, same = np.unique(packed, return_index=True, return_inverse=True)
    by_vector = np.argsort(same, kind="stable")  # ids of equal vectors, ascending
    heads = np.concatenate([[0], np.cumsum(np.bincount(same))])
    distinct = unit[first]

    directions = np.random.Generator(np.random.PCG64(8)).standard_normal((rows.shape[1], DIRECTIONS))
    points = distinct @ directions
    leaves = kd_leaves(points)
    low = np.array([points[leaf].min(axis=0) for leaf in leaves])
    high = np.array([points[leaf].max(axis=0) for leaf in leaves])

    out = []
    for number, (own_id, vector) in enumerate(zip(query_ids, queries)):
        target = vector / np.linalg.norm(vector)
        near_id, near = np.zeros(0, np.int64), np.zeros(0)
        for part, next_away in by_projected_distance(target @ directions, points, leaves, low, high):
            cosine = distinct[part] @ target
            keep = part[cosine >= np.partition(cosine, -k - 1)[-k - 1]] if len(part) > k + 1 else part
            ids = np.concatenate([by_vector[heads[v]:heads[v + 1]][:k + 1] for v in keep])
            ids = ids[row_ids[ids] != own_id]
            # the reported score is taken from the vectors as they are
            exact = rows[ids] @ vector / (np.linalg.norm(rows[ids], axis=1) * np.linalg.norm(vector))
            near_id, near = np.concatenate([near_id, ids]), np.concatenate([near, exact])
            best = np.lexsort((row_ids[near_id], -near))[:k]
            near_id, near = near_id[best], near[best]
            if len(near) == k and chi_square(next_away / max(2 - 2 * near[-1], 1e-12)) >= CONFIDENCE:
                break
        out.append((np.full(len(near), number), row_ids[near_id], near))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, the query's own id left out.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``, the cosine.
    """
    not_zero = F.exists("vector", lambda x: x != 0)
    return nearest_by_blocks(usable_vectors(queries, id_column, vector_column).where(not_zero),
                             usable_vectors(vectors, id_column, vector_column).where(not_zero), k, "double", search_block)
