"""Global positions and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here
rows are range-partitioned on the sort order instead (balanced by sampling),
each partition numbers or sums its own rows, and a tiny per-partition table of
counts/sums gives every partition its offset.  The only full shuffle is the
range exchange; the offsets table has one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _materialize(df: DataFrame) -> DataFrame:
    """Write the range-partitioned rows once to the shared checkpoint folder.

    The rows and the per-partition counts must come from the same
    partitioning; a reliable checkpoint guarantees it (two evaluations of
    the range exchange could sample different bounds) and cuts the lineage.
    """
    from ledgerlens.session import checkpoint_root
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which should be a total order)."""
    n = partitions or _partitions(df)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = _materialize(ranged.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
                          .withColumn("_local", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))


def running_sum(df: DataFrame, order: list[Column], value: str, name: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one in ``order``."""
    n = partitions or _partitions(df)
    ranged = _materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.sum(value).over(Window.partitionBy("_part").orderBy(*order)
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_part",
        F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset") + F.col("_local"), F.col("_local")))
            .drop("_part", "_local", "_offset"))
