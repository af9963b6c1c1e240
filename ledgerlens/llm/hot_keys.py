"""Joining rows with one value per key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is joined by broadcast; fewer keys than this can be.
PARTS = 1000


def join_hot_keys(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which holds every ``key`` once and its number of rows as ``count``.

    Keys with more than a thousandth of all rows are fewer than a thousand, so their values are
    broadcast and their rows stay where they are; only the rows of all other keys are shuffled.
    ``rows`` is read twice and should be stored.
    """
    total = values.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    hot = F.col(count) * PARTS > total
    common = F.broadcast(values.where(hot))
    return rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(values.where(~hot), key))
