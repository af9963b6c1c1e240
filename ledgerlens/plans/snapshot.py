"""The shaped ledger stored once per refresh, split by invoice month, for all reports to read.

Shaping drops repeated charges, which moves the whole ledger between tasks.  Reports read the stored
result instead, and a report over some months reads only their partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.common import money_sum
from ledgerlens.operators.shaping import shape_ledger, tasks_for
from ledgerlens.schemas import NOT_FOUND, SHAPED_SCHEMA
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.layers import Files, LayerStore

SNAPSHOT = "shaped_ledger"
PART_LINES = 100_000  # a month with more lines is written by several tasks


def store_snapshot(store: LayerStore, ledger: DataFrame, labels: DataFrame, aliases: DataFrame) -> None:
    """Shape the ledger and replace the stored snapshot in one step; readers see the old or the new one.

    Lines are moved once, by month: where repeats are dropped, the month's files are written as well.  A large
    month is spread over several tasks, each of which sorts its lines in memory.
    """
    store.schemas[SNAPSHOT] = SHAPED_SCHEMA
    months = ledger.groupBy(F.date_format("date", "yyyy-MM")).count()
    largest, lines = months.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    shaped = shape_ledger(ledger, labels, aliases, month_parts=1 + largest // PART_LINES, tasks=tasks_for(lines))
    store.commit(replaces={SNAPSHOT: shaped}, partition_by={SNAPSHOT: ["year_month"]})  # an empty ledger gives an empty snapshot


def read_snapshot(store: LayerStore, months: list[str] | None = None) -> DataFrame:
    """The stored shaped ledger, or only the partitions of ``months`` (``yyyy-MM``)."""
    store.schemas[SNAPSHOT] = SHAPED_SCHEMA
    stored = store.read(SNAPSHOT)
    return stored if months is None else stored.where(F.col("year_month").isin(months))


def snapshot_months(snapshot: DataFrame) -> DataFrame:
    """Per invoice month of the snapshot: lines, merchants, uncategorized lines and their cost, payments and refunds included."""
    return snapshot.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("merchants"),
        F.count_if(F.col("category") == NOT_FOUND).alias("uncategorized"), money_sum("cost").alias("cost"))


def current_snapshot(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The shaped ledger of the tables at ``paths`` (ledger, category labels, merchant aliases).

    It is stored below the checkpoint folder under a name made from the tables' files, their sizes
    and times, so the first reader of new content shapes it and all later ones read it.
    """
    files = Files(spark)
    content = hashlib.sha256(repr([files.state(p) for p in paths]).encode()).hexdigest()[:24]
    store = LayerStore(spark, f"{checkpoint_root(spark)}/ledgerlens/snapshot-{content}")
    if SNAPSHOT not in store.layers():
        try:
            store_snapshot(store, *(spark.read.parquet(p) for p in paths))
        except RuntimeError:
            if SNAPSHOT not in store.layers():  # else another session stored the same content meanwhile
                raise
    return read_snapshot(store)
