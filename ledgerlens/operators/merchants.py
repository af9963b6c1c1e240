"""Merchant reports: top merchants, recurring charges, visit-frequency shifts, newcomers,
uncategorized spending, concentration and the alias map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import money_sum, pct
from ledgerlens.operators.filters import in_months
from ledgerlens.operators.ordering import running_sum
from ledgerlens.operators.shaping import purchases, with_canonical
from ledgerlens.schemas import NOT_FOUND


def top_merchants(shaped: DataFrame, n: int = 10) -> DataFrame:
    """The n merchants with the most purchase spending, their count and most frequent category.

    Two-level aggregation (merchant × category, then merchant) keeps a hot
    merchant's rows in map-side partial aggregates; no window over lines.
    """
    per_cat = purchases(shaped).groupBy("id", "category").agg(
        F.sum("cost").alias("s"), F.count(F.lit(1)).alias("c"))
    per_id = per_cat.groupBy("id").agg(
        money_sum("s").alias("total_spent"),
        F.sum("c").alias("tx_count"),
        F.min_by("category", F.struct((-F.col("c")).alias("nc"), F.col("category"))).alias("category"))
    top = per_id.orderBy(F.col("total_spent").desc(), "id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total_spent").desc(), "id")).cast("int").alias("rank"),
        "id", "total_spent", F.col("tx_count").cast("long"), "category")


def recurring_merchants(shaped: DataFrame, min_months: int = 3, max_cv: float = 0.35) -> DataFrame:
    """Subscriptions and fixed costs: merchants billed in at least ``min_months`` months whose
    monthly sums vary little (population CV ≤ ``max_cv``), with the trend of the latest bill."""
    monthly = purchases(shaped).groupBy("id", "year_month").agg(
        F.sum("cost").alias("s"), F.max("category_label").alias("label"))
    s = F.col("s").cast("double")
    per_id = monthly.groupBy("id").agg(
        F.count(F.lit(1)).alias("months_count"),
        F.avg(s).alias("avg_monthly_cost"),
        F.stddev_pop(s).alias("std"),
        F.max("year_month").alias("last_month"),
        F.max_by("s", "year_month").alias("last_amount"),
        F.max_by("label", "year_month").alias("category_label"))
    qualifies = (F.col("months_count") >= min_months) & (F.col("avg_monthly_cost") > 0) & \
                (F.col("std") / F.col("avg_monthly_cost") <= max_cv)
    last = F.col("last_amount").cast("double")
    mean = F.col("avg_monthly_cost")
    return per_id.filter(qualifies).select(
        "id", "category_label", F.col("months_count").cast("int"), "avg_monthly_cost",
        F.col("last_amount").cast("decimal(18,2)").alias("last_amount"), "last_month",
        F.when(last > mean * 1.1, F.lit("Increased")).when(last < mean * 0.9, F.lit("Decreased"))
        .otherwise(F.lit("Stable")).alias("status"))


def fixed_monthly_cost(recurring: DataFrame) -> DataFrame:
    """Monthly and yearly cost of all recurring charges."""
    return recurring.agg(
        F.count(F.lit(1)).alias("merchants"),
        F.coalesce(F.sum("avg_monthly_cost"), F.lit(0.0)).alias("monthly"),
    ).withColumn("yearly", F.col("monthly") * 12)


def merchant_frequency_change(shaped: DataFrame, recent: int = 2, baseline: int = 6,
                              min_tx: int = 3) -> DataFrame:
    """Merchants visited much more or less often in the last ``recent`` months than in the
    ``baseline`` months before them (|change| ≥ 50 %)."""
    pos = purchases(shaped)
    months = (pos.select("year_month").distinct()
              .withColumn("_r", F.row_number().over(Window.orderBy(F.col("year_month").desc())))
              .filter(F.col("_r") <= recent + baseline))
    n_months = pos.select(F.count_distinct("year_month")).scalar()
    n_baseline = months.select(F.count(F.when(F.col("_r") > recent, 1))).scalar()
    marked = pos.join(F.broadcast(months), "year_month")
    per_id = marked.groupBy("id").agg(
        F.count(F.when(F.col("_r") <= recent, 1)).alias("recent_rows"),
        F.count(F.when(F.col("_r") > recent, 1)).alias("baseline_rows"),
        F.max("category_label").alias("category_label"))
    base_rate = F.col("baseline_rows") / n_baseline
    recent_rate = F.col("recent_rows") / F.lit(float(recent))
    out = per_id.filter((n_months >= recent + 1) & (F.col("baseline_rows") >= min_tx)).select(
        "id", "category_label",
        recent_rate.cast("double").alias("recent_monthly_rate"),
        base_rate.cast("double").alias("baseline_monthly_rate"))
    change = F.lit(100.0) * (F.col("recent_monthly_rate") - F.col("baseline_monthly_rate")) / F.col("baseline_monthly_rate")
    return (out.withColumn("change_pct", change)
            .filter(F.abs(F.col("change_pct")) >= 50)
            .withColumn("direction", F.when(F.col("change_pct") > 0, F.lit("increased")).otherwise(F.lit("decreased"))))


def uncategorized_merchants(shaped: DataFrame) -> DataFrame:
    """Merchants whose purchases are still 'not_found': count, total, last purchase, shares."""
    pos = purchases(shaped)
    all_total = pos.select(F.sum("cost")).scalar()
    nf_total = pos.filter(F.col("category") == NOT_FOUND).select(F.sum("cost")).scalar()
    per_id = (pos.filter(F.col("category") == NOT_FOUND).groupBy("id").agg(
        F.count(F.lit(1)).alias("tx"), money_sum("cost").alias("total"), F.max("date_buy").alias("last")))
    positive = F.coalesce(all_total, F.lit(0)) != 0
    return per_id.select(
        "id", "tx", "total", "last",
        F.when(positive, pct(F.col("total"), all_total)).otherwise(F.lit(0.0)).alias("share_pct"),
        F.when(positive, pct(F.coalesce(nf_total, F.lit(0)), all_total)).otherwise(F.lit(0.0)).alias("all_share_pct"))


def new_merchants(shaped: DataFrame, period_months: DataFrame) -> DataFrame:
    """Merchants first bought from within the period months: first purchase, count and total there.

    Empty when the whole purchase history starts inside the period.
    """
    pos = purchases(shaped)
    months = period_months.select("year_month")
    start = months.select(F.min("year_month")).scalar()
    history_start = pos.select(F.min("year_month")).scalar()
    in_period = F.col("_in")
    marked = pos.join(F.broadcast(months.withColumn("_in", F.lit(True))), "year_month", "left") \
        .withColumn("_in", F.coalesce(in_period, F.lit(False)))
    per_id = marked.groupBy("id").agg(
        F.min("year_month").alias("_first_month"),
        F.min(F.when(in_period, F.col("date_buy"))).alias("first"),
        F.count(F.when(in_period, 1)).alias("tx"),
        money_sum(F.when(in_period, F.col("cost"))).alias("total"),
        F.max(F.when(in_period, F.col("category"))).alias("category"))
    return per_id.filter((F.col("_first_month") >= start) & (F.col("tx") > 0) & (history_start < start)) \
        .select("id", "category", "first", "tx", "total")


def merchant_concentration(shaped: DataFrame) -> DataFrame:
    """Share of the top ten merchants and the number of merchants making up 80 % of purchases.

    The running share over merchants sorted by spend is computed by the
    range-partitioned prefix sum, not by a single-partition window.
    """
    per_id = purchases(shaped).groupBy("id").agg(F.sum("cost").alias("t"))
    order = [F.col("t").desc(), F.col("id")]
    total = per_id.select(F.sum("t")).scalar()
    top10 = per_id.orderBy(*order).limit(10).select(F.sum("t")).scalar()
    running = running_sum(per_id, order, "t", "_run")
    below = running.select(F.count(F.when(F.col("_run").cast("double") / total.cast("double") < 0.8, 1))).scalar()
    stats = per_id.agg(F.count(F.lit(1)).alias("merchants"))
    has = F.coalesce(total, F.lit(0)) > 0
    return stats.select(
        F.col("merchants").cast("long"),
        F.when(has, pct(top10, total)).otherwise(F.lit(0.0)).alias("top10_share"),
        F.when(has, F.least(F.col("merchants"), below + 1)).otherwise(F.lit(0)).cast("long").alias("pareto_n"))


def merchant_alias_map(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct merchant text of the ledger, its canonical name (null when no alias
    matches) and the number of ledger lines it covers."""
    counts = ledger.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    return with_canonical(counts, aliases, "id", "canonical").select("id", "canonical", "lines")
