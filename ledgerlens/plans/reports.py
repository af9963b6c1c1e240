"""Report tables built from several operators: display text, exports, month report, alerts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.formatting import amount_text, installment_label, month_label
from ledgerlens.operators import categories, installments, spend
from ledgerlens.operators.common import money_sum, pct
from ledgerlens.operators.filters import FilterSpec, apply_filters
from ledgerlens.operators.shaping import effective
from ledgerlens.schemas import NOT_FOUND

# Byte-order mark that opens the exported CSV file.
BOM = "\ufeff"

# Thresholds of the attention alerts.
INSTALLMENT_SHARE_ALERT = 40.0
UNCATEGORIZED_SHARE_ALERT = 15.0
MAX_ALERTS = 3


def transactions_table(shaped: DataFrame) -> DataFrame:
    """All lines: purchase date, merchant, holder, category label, amount and installment label."""
    return shaped.select("line_id", "date_buy", "id", "holder", "category_label", "cost",
                         installment_label(F.col("installment"), F.col("total_installments")).alias("installment_label"))


def format_amounts(shaped: DataFrame) -> DataFrame:
    """Display text per line: amount in reais, invoice month label, installment label."""
    return shaped.select("line_id", amount_text(F.col("cost")).alias("amount_text"),
                         month_label(F.col("date")).alias("month_label"),
                         installment_label(F.col("installment"), F.col("total_installments")).alias("installment_label"))


def export_rows(shaped: DataFrame, spec: FilterSpec | None = None) -> DataFrame:
    """The selected rows in export form (tidy names, dates as text)."""
    rows = apply_filters(shaped, spec or FilterSpec())
    return rows.select(
        "line_id", F.col("year_month").alias("invoice"),
        F.date_format("date", "yyyy-MM-dd").alias("invoice_date"),
        F.coalesce(F.date_format("date_buy", "yyyy-MM-dd"), F.lit("")).alias("purchase_date"),
        F.col("id").alias("merchant"), F.col("holder").alias("cardholder"),
        F.col("category_label").alias("category"), F.round("cost", 2).cast("decimal(18,2)").alias("amount"),
        "installment", "total_installments")


def write_export_csv(rows: DataFrame, path: str) -> str:
    """Write the export as one ';'-separated CSV file with a header and a UTF-8 BOM.

    Tasks sort ranges of the export order side by side and keep them on disk; one writer task, which a
    single downloadable file needs, then only reads one range after the other and holds none in memory.
    The BOM is prepended to the first header name so the file starts with it.
    """
    data = rows.orderBy(F.desc("purchase_date"), "merchant", "line_id").drop("line_id")
    first = data.columns[0]
    data = data.withColumnRenamed(first, BOM + first).persist(StorageLevel.DISK_ONLY)
    try:
        data.count()  # sorts all ranges before the writer starts
        data.coalesce(1).write.mode("errorifexists").option("sep", ";").option("header", True) \
            .option("encoding", "UTF-8").csv(path)
    finally:
        data.unpersist()
    return path


def write_full_export(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write all columns of ``rows`` as ``;``-separated CSV with a header, newest invoice first.

    Ranges of the order are written in parallel as numbered parts, each with the header.  Every cell is quoted, so
    separators, quotes, line breaks and outer spaces survive; null is an empty cell.  ``compression`` (such as
    ``gzip``) makes the parts compressed CSV files.
    """
    (rows.orderBy(F.desc("date"), "id", "line_id").write.mode("errorifexists")
     .options(sep=";", header=True, compression=compression, quoteAll=True, escape='"', emptyValue="", nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8").csv(path))


def invoice_date_totals(rows: DataFrame) -> DataFrame:
    """Per invoice date: lines, purchases, refunds and net."""
    return rows.groupBy("date", "year_month").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.when(F.col("cost") > 0, F.col("cost"))).alias("gross"),
        money_sum(F.when(F.col("cost") < 0, F.col("cost"))).alias("refunds"), money_sum("cost").alias("net"))


def invoice_month_report(shaped: DataFrame, limit: float = 10000.0) -> DataFrame:
    """One row per invoice month: totals, payments, top category, installment and uncategorized
    shares, and the installments already committed to that month."""
    totals = spend.invoice_totals(shaped)
    eff = effective(shaped)
    per_label = eff.groupBy("year_month", "category_label").agg(F.sum("cost").alias("t"))
    top = per_label.filter(F.col("category_label").isNotNull()).groupBy("year_month").agg(
        F.min_by("category_label", F.struct((-F.col("t")).alias("nt"), F.col("category_label"))).alias("top_category"))
    shares = eff.groupBy("year_month").agg(
        F.sum(F.when(F.col("is_installment"), F.col("cost"))).alias("_inst"),
        F.sum(F.when((F.col("cost") > 0) & (F.col("category") == NOT_FOUND), F.col("cost"))).alias("_nf"))
    committed = (installments.future_commitment_by_month(installments.future_installments(shaped), limit)
                 .groupBy(F.col("future_month").alias("year_month")).agg(F.sum("cost").alias("_committed")))
    joined = totals.join(top, "year_month", "left").join(shares, "year_month", "left") \
        .join(committed, "year_month", "left")
    return joined.select(
        "year_month", "tx", "gross", "refunds", "net", "payments", "top_category",
        F.when(F.col("net") > 0, pct(F.coalesce(F.col("_inst"), F.lit(0)), F.col("net"))).otherwise(F.lit(0.0))
        .alias("installment_pct"),
        F.when(F.col("gross") != 0, pct(F.coalesce(F.col("_nf"), F.lit(0)), F.col("gross"))).otherwise(F.lit(0.0))
        .alias("uncategorized_pct"),
        F.coalesce(F.col("_committed"), F.lit(0)).cast("decimal(18,2)").alias("committed"))


def attention_insights(shaped: DataFrame, limit: float = 10000.0) -> DataFrame:
    """At most three alerts asking for action, critical first, in candidate order otherwise."""
    nxt = installments.next_month_commitment(installments.future_installments(shaped), limit)
    kpi = spend.kpi_summary(shaped)
    anomalies = categories.spending_anomalies(shaped)
    pace = spend.month_pace_projection(shaped)
    pos = shaped.filter(F.col("cost") > 0)
    unc = pos.agg(pct(F.coalesce(F.sum(F.when(F.col("category") == NOT_FOUND, F.col("cost"))), F.lit(0)),
                      F.coalesce(F.sum("cost"), F.lit(0))).alias("v"))
    n_anom = anomalies.select(F.count(F.lit(1)).cast("double").alias("v"))
    cands = [
        nxt.select(F.lit(1).alias("_o"), F.lit("over_limit").alias("kind"), F.lit("critical").alias("severity"),
                   F.col("next_month_cost").cast("double").alias("value"),
                   (F.col("has_data") & F.col("is_over_limit")).alias("_raise")),
        kpi.select(F.lit(2), F.lit("installment_share"), F.lit("warning"), F.col("installment_pct"),
                   F.col("installment_pct") > INSTALLMENT_SHARE_ALERT),
        n_anom.select(F.lit(3), F.lit("anomalies"), F.lit("warning"), F.col("v"), F.col("v") > 0),
        pace.select(F.lit(4), F.lit("pace_hot"), F.lit("warning"), F.col("pace_delta_pct"),
                    F.col("status") == "hot"),
        unc.select(F.lit(5), F.lit("uncategorized"), F.lit("warning"), F.col("v"), F.col("v") > UNCATEGORIZED_SHARE_ALERT),
    ]
    allc = cands[0]
    for c in cands[1:]:
        allc = allc.unionByName(c.toDF(*allc.columns))
    raised = allc.filter(F.coalesce(F.col("_raise"), F.lit(False)))
    ranked = raised.withColumn("position", F.row_number().over(
        Window.orderBy((F.col("severity") != "critical"), F.col("_o"))).cast("int"))
    return ranked.filter(F.col("position") <= MAX_ALERTS).select("position", "kind", "severity", "value")
