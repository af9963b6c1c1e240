"""Ledger lines arriving as a stream: drop repeats, keep running monthly spend.

Lines arrive as Parquet files.  Of each micro-batch the first line of every charge is kept, unless
an earlier micro-batch kept one.  Kept lines are stored by invoice month, and equal charges
have equal invoice dates, so a micro-batch is compared with the stored lines of its own months only.
The kept lines, the sums they add to each purchase month and the number of the micro-batch are published in
one step.  A micro-batch that runs again after a failure finds its number and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.readwriter import DataStreamWriter

from ledgerlens.functions import lookups
from ledgerlens.operators.shaping import TASK_LINES, canonical_merchant, keep_first_copies, tasks_for
from ledgerlens.schemas import CHARGE_KEY, SILVER_SCHEMA
from ledgerlens.sources.layers import LayerStore

LATE_AFTER_DAYS = 60
MONTH_FILES = 4  # files that a micro-batch adds to an invoice month, at most; more only for months of over a million new lines
KEPT, MONTHS = "kept_lines", "monthly_sums"
STREAM_SCHEMAS = {
    KEPT: T.StructType([*SILVER_SCHEMA.fields, T.StructField("invoice_month", T.StringType())]),
    MONTHS: T.StructType([T.StructField("buy_year_month", T.StringType()), T.StructField("net", T.DecimalType(28, 2)),
                          T.StructField("lines", T.LongType()), T.StructField("late_lines", T.LongType())]),
}


def first_arrivals(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """The first line (ingested_at, line_id) of every charge of ``batch`` that ``kept`` doesn't hold, with its invoice month.

    The keys of stored lines are put before the new lines of their charge, so that one move of the lines drops both
    kinds of repeats and lays the lines of a month together, as storing them needs.
    """
    dated = batch.withColumn("invoice_month", F.date_format("date", "yyyy-MM"))
    sizes = dated.groupBy("invoice_month").count().collect()  # calendar months: always few
    months = [r["invoice_month"] for r in sizes]
    seen = kept.where(F.col("invoice_month").isin(months) | F.col("invoice_month").isNull()).select(*CHARGE_KEY, "invoice_month")
    parts = max([MONTH_FILES, *(1 + r["count"] // TASK_LINES for r in sizes)])
    lines = (dated.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)), allowMissingColumns=True)
             .withColumn("_part", F.pmod(F.xxhash64(*CHARGE_KEY), F.lit(parts))))
    firsts = keep_first_copies(lines, CHARGE_KEY, ["_new", "ingested_at", "line_id"], ["invoice_month", "_part"],
                               tasks_for(sum(r["count"] for r in sizes) + seen.count()))
    return firsts.where("_new").drop("_new", "_part")


def run_available(writer: DataStreamWriter) -> None:
    """Process what has arrived, then stop; the next call goes on from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def shaped_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Dated lines of one micro-batch summed by purchase month and merchant, with the payment flag of the canonical merchant.

    The merchant rules cost far more than a sum, so they are applied to the merchants of each month, not to every line.
    """
    late = F.col("ingested_at") > F.to_timestamp(F.date_add("date_buy", LATE_AFTER_DAYS))
    sums = (lines.where(F.col("date_buy").isNotNull()).groupBy(F.date_format("date_buy", "yyyy-MM").alias("buy_year_month"), "id")
            .agg(F.sum("cost").alias("net"), F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines")))
    return canonical_merchant(sums, aliases).withColumn("is_payment", lookups.is_payment(F.col("id")))


def monthly_sums(batch: DataFrame) -> DataFrame:
    """Per purchase month of one shaped micro-batch: net, lines and late lines without payments.

    Payments are left out of each sum: Spark would move a filter, and the merchant rules with it, back to the single lines.
    """
    spent = [F.sum(F.when(~F.col("is_payment"), F.col(c))).alias(c) for c in ("net", "lines", "late_lines")]
    return batch.groupBy("buy_year_month").agg(*spent).where("lines > 0")


def run_ledger_stream(spark: SparkSession, source_dir: str, store: LayerStore, checkpoint: str, aliases: DataFrame) -> None:
    """Take in the lines that arrived in ``source_dir`` since the last call."""
    store.schemas.update(STREAM_SCHEMAS)
    store.create()

    def take_in(batch: DataFrame, batch_id: int) -> None:
        done = store.note("ledger_batch")
        if done is not None and batch_id <= done:
            return
        new = first_arrivals(batch, store.read(KEPT)).persist()
        try:
            store.commit(appends={KEPT: new, MONTHS: monthly_sums(shaped_lines(new, aliases))},
                         partition_by={KEPT: ["invoice_month"]}, notes={"ledger_batch": batch_id})
        finally:
            new.unpersist()

    stream = spark.readStream.schema(SILVER_SCHEMA).parquet(source_dir)
    run_available(stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint))


def kept_lines(store: LayerStore) -> DataFrame:
    """``line_id`` and ``ingested_at`` of the lines kept so far."""
    return store.read(KEPT).select("line_id", "ingested_at")


def current_monthly_spend(store: LayerStore) -> DataFrame:
    """Net spending, lines and late lines of each purchase month so far."""
    return store.read(MONTHS).groupBy("buy_year_month").agg(
        F.sum("net").cast("decimal(18,2)").alias("net"), F.sum("lines").cast("long").alias("lines"),
        F.sum("late_lines").cast("long").alias("late_lines"))
