"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: set[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but those ``used`` under neutral names, and the selection that restores them.

    An operator can then add columns of any name without overwriting one of the table's.
    """
    names = {c: c if c in used else f"own_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(name).alias(c) for c, name in names.items()]
