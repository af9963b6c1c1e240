"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: columns ``id`` and ``component``.

    ``links`` has two id columns.  Every round first hangs an id's larger neighbours, then its
    smaller ones, below the smallest id around; the links settle as one star for each component
    after a number of rounds that grows with the logarithm of a component's width.  Minima are
    taken map-side first, so an id with very many links is no burden to one task.
    """
    a, b = links.columns
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    last = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .where("u != v").distinct())
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(hung.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                   F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                      .select("e.u", "e.v").where("u != v").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        last = state
