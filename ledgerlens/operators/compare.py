"""Comparisons: year over year and selected months against the months just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import money, money_sum, pct
from ledgerlens.operators.shaping import effective

MONTH_NAMES = "'Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'"


def year_over_year(shaped: DataFrame) -> DataFrame:
    """Each calendar month of the latest year against the same month of the previous year present.

    Only the (year, month) totals — at most 12 per year — are ranked and pivoted.
    """
    ym = effective(shaped).groupBy("year", "month").agg(money_sum("cost").alias("v"))
    years = (ym.select("year").distinct()
             .withColumn("_yr", F.row_number().over(Window.orderBy(F.col("year").desc())))
             .filter(F.col("_yr") <= 2))
    two = ym.join(F.broadcast(years), "year")
    per_month = two.groupBy("month").agg(
        F.max(F.when(F.col("_yr") == 1, F.col("year"))).alias("current_year"),
        F.max(F.when(F.col("_yr") == 1, F.col("v"))).alias("current_val"),
        F.max(F.when(F.col("_yr") == 2, F.col("year"))).alias("previous_year"),
        F.max(F.when(F.col("_yr") == 2, F.col("v"))).alias("previous_val"),
    ).filter(F.col("current_val").isNotNull() & F.col("previous_val").isNotNull())
    delta = (F.col("current_val") - F.col("previous_val")).cast("decimal(18,2)")
    return per_month.select(
        F.col("month").cast("int").alias("month_num"),
        F.expr(f"element_at(array({MONTH_NAMES}), month)").alias("month_name"),
        F.col("current_year").cast("int"), money(F.col("current_val")).alias("current_val"),
        F.col("previous_year").cast("int"), money(F.col("previous_val")).alias("previous_val"),
        delta.alias("delta"),
        pct(delta, F.col("previous_val")).alias("delta_pct"),
    )


def _months_frame(spark, months) -> DataFrame:
    if isinstance(months, DataFrame):
        return months.select("year_month")
    return spark.createDataFrame([(m,) for m in (months or [])], "year_month string")


def comparison_months(eff: DataFrame, selected) -> DataFrame:
    """(year_month, role) with role 'current' (selected months present) or 'previous'
    (as many months present immediately before the earliest current one)."""
    present = (eff.select("year_month").distinct()
               .withColumn("_pos", F.row_number().over(Window.orderBy("year_month"))))
    chosen = present.join(F.broadcast(_months_frame(eff.sparkSession, selected)), "year_month", "left_semi")
    bounds = chosen.agg(F.min("_pos").alias("first"), F.count(F.lit(1)).alias("n"))
    first = bounds.select("first").scalar()
    n = bounds.select("n").scalar()
    previous = present.filter((F.col("_pos") < first) & (F.col("_pos") >= first - n))
    return (chosen.select("year_month", F.lit("current").alias("role"))
            .unionByName(previous.select("year_month", F.lit("previous").alias("role"))))


def period_comparison_totals(shaped: DataFrame, selected) -> DataFrame:
    """Net spending of the selected months against the same number of months present just before."""
    eff = effective(shaped)
    roles = comparison_months(eff, selected)
    totals = (eff.join(F.broadcast(roles), "year_month")
              .groupBy("role").agg(money_sum("cost").alias("t")))
    cur_total = totals.select(money_sum(F.when(F.col("role") == "current", F.col("t")))).scalar()
    prev_total = totals.select(money_sum(F.when(F.col("role") == "previous", F.col("t")))).scalar()
    lists = roles.agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "current", F.col("year_month")))).alias("current_months"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "previous", F.col("year_month")))).alias("previous_months"),
    )
    has = (F.size("current_months") > 0) & (F.size("previous_months") > 0)
    cur = F.when(has, cur_total).otherwise(F.lit(0)).cast("decimal(18,2)")
    prev = F.when(has, prev_total).otherwise(F.lit(0)).cast("decimal(18,2)")
    months = [F.when(has, F.col(c)).otherwise(F.array().cast("array<string>")).alias(c) for c in ("current_months", "previous_months")]
    delta = (cur - prev).cast("decimal(18,2)")
    return lists.select(
        has.alias("has_data"), *months,
        cur.alias("current_total"), prev.alias("previous_total"), delta.alias("delta"),
        pct(delta, prev).alias("delta_pct"),
    )


def period_comparison_by_category(shaped: DataFrame, selected) -> DataFrame:
    """Per category label: net spending of the selected months against the months just before."""
    eff = effective(shaped)
    roles = comparison_months(eff, selected)
    has_both = roles.agg(
        (F.count(F.when(F.col("role") == "current", 1)) > 0) & (F.count(F.when(F.col("role") == "previous", 1)) > 0)
    ).scalar()
    per = (eff.join(F.broadcast(roles), "year_month")
           .groupBy("category_label").agg(
               money_sum(F.when(F.col("role") == "current", F.col("cost"))).alias("current"),
               money_sum(F.when(F.col("role") == "previous", F.col("cost"))).alias("previous")))
    delta = (F.col("current") - F.col("previous")).cast("decimal(18,2)")
    delta_pct = (F.when(F.col("previous") != 0, pct(delta, F.col("previous")))
                 .when(F.col("current") > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
    return per.filter(has_both).select("category_label", "current", "previous", delta.alias("delta"),
                                       delta_pct.alias("delta_pct"))
