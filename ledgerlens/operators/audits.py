"""Checks of stored data: cells that couldn't be read, installment plans with gaps or repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parsing
from ledgerlens.operators.common import money


def unreadable_cells(raw: DataFrame) -> DataFrame:
    """One row per cell of the raw lines that is missing or was replaced by a default: ``field``, its text, ``issue``."""
    text = lambda c: F.trim(F.coalesce(F.col(c), F.lit("")))
    issue = lambda c, readable: F.when(text(c) == "", "missing").when(~readable, "unreadable")
    dash = text("raw_installment").isin("", "-")
    cells = [("merchant", "raw_id", issue("raw_id", F.lit(True))),
             ("date", "raw_date", issue("raw_date", parsing.purchase_date(F.col("raw_date"), F.lit(None).cast("date")).isNotNull())),
             ("cost", "raw_cost", issue("raw_cost", parsing.readable_money(F.col("raw_cost")).isNotNull())),
             ("installment", "raw_installment", F.when(~dash & ~parsing.has_two_numbers(F.col("raw_installment")), "unreadable"))]
    found = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).alias("value"), what.alias("issue")) for field, c, what in cells]))
    return (raw.select("row_seq", "source_file", found.alias("cell")).where("cell.issue is not null")
            .select("row_seq", "cell.field", "source_file", "cell.value", "cell.issue"))


def audit_installment_plans(shaped: DataFrame) -> DataFrame:
    """One row per installment purchase: bills that were skipped or repeated, and whether the plan goes on.

    A plan whose latest bill is older than the latest invoice month and that isn't paid off has stopped.
    """
    latest = shaped.select(F.max("year_month")).scalar()
    bills = shaped.where(~F.col("is_payment") & (F.col("cost") > 0) & (F.col("total_installments") > 1)
                         & (F.col("installment") >= 1) & F.col("date_buy").isNotNull())
    plans = bills.groupBy("id", "date_buy", "total_installments", "cost").agg(
        F.min("installment").alias("first_no"), F.max("installment").alias("last_no"), F.count_distinct("installment").alias("_different"),
        F.count(F.lit(1)).alias("_bills"), F.max("year_month").alias("last_month"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    left = F.greatest(F.col("total_installments") - F.col("last_no"), F.lit(0))
    idle = (number(latest) - number(F.col("last_month"))).cast("int")
    return plans.select(
        "id", "date_buy", "total_installments", "cost", "first_no", "last_no",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("_different")).cast("int").alias("missing"),
        (F.col("_bills") - F.col("_different")).alias("repeated"), "last_month", idle.alias("idle_months"),
        F.when(left == 0, "finished").when(idle > 0, "stopped").otherwise("open").alias("status"), money(F.col("cost") * left).alias("open_cost"))
