"""Spending habits: weekdays, ticket bands, payment method, cardholders, habit KPIs and
cheap approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import money_sum, pct, ratio
from ledgerlens.operators.filters import in_months
from ledgerlens.operators.ordering import running_sum
from ledgerlens.operators.shaping import purchases

# English weekday names, Monday first (day_pos 1..7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Ticket bands, left-closed [low, high): label and lower bound; the last band has no end.
TICKET_BANDS = [("up to 50", 0), ("50–100", 50), ("100–250", 100), ("250–500", 250),
                ("500–1k", 500), ("1k+", 1000)]

NO_HOLDER = "No cardholder"


def _spine(spark, names: list[str], name_col: str, pos_col: str) -> DataFrame:
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], f"{name_col} string, {pos_col} int")


def weekday_spend(shaped: DataFrame) -> DataFrame:
    """Purchases by weekday of purchase: count, total, average ticket and share; all 7 days."""
    pos = purchases(shaped).filter(F.col("date_buy").isNotNull())
    per_day = pos.groupBy(F.col("day_of_week").alias("day")).agg(
        F.count(F.lit(1)).alias("tx"), F.sum("cost").alias("t"))
    grand = pos.select(F.sum("cost")).scalar()
    spine = _spine(shaped.sparkSession, WEEKDAYS, "day", "day_pos")
    total = F.coalesce(F.col("t"), F.lit(0)).cast("decimal(18,2)")
    return spine.join(F.broadcast(per_day), "day", "left").select(
        "day", "day_pos", F.coalesce(F.col("tx"), F.lit(0)).cast("long").alias("tx"), total.alias("total"),
        ratio(total, F.coalesce(F.col("tx"), F.lit(0))).alias("avg_ticket"),
        F.when(F.coalesce(grand, F.lit(0)) == 0, F.lit(0.0)).otherwise(pct(total, grand)).alias("share_pct"))


def category_weekday_profile(shaped: DataFrame) -> DataFrame:
    """Purchases of every category by weekday of purchase, all 7 days shown.

    ``share`` is the day's fraction of the category's purchases; those without a purchase date
    count on no day but stay in that sum.
    """
    per_day = purchases(shaped).groupBy("category", "day_of_week").agg(
        F.count(F.lit(1)).alias("tx"), F.sum("cost").alias("total"))
    dated = F.when(F.col("day_of_week").isNotNull(), F.struct("day_of_week", F.struct("tx", "total")))
    # at most seven entries for each category
    listed = per_day.groupBy("category").agg(F.sum("total").alias("all"), F.map_from_entries(F.collect_list(dated)).alias("days"))
    rows = listed.select("category", "all", "days", F.explode(F.lit(WEEKDAYS)).alias("day")).withColumn(
        "found", F.try_element_at("days", F.col("day")))
    tx, total = F.coalesce("found.tx", F.lit(0)).cast("long"), F.coalesce("found.total", F.lit(0)).cast("decimal(18,2)")
    return rows.select("category", "day", tx.alias("tx"), total.alias("total"), ratio(total, tx).alias("avg_ticket"),
                       ratio(total, F.col("all")).alias("share"))


def ticket_band(cost: F.Column) -> F.Column:
    """Band position (1..6) of an amount; bands are left-closed."""
    expr = None
    for pos in range(len(TICKET_BANDS), 0, -1):
        low = TICKET_BANDS[pos - 1][1]
        cond = cost >= low
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(1))


def ticket_bands(shaped: DataFrame) -> DataFrame:
    """Purchases per amount band: count, total and share; the six bands always shown."""
    pos = purchases(shaped)
    per_band = pos.groupBy(ticket_band(F.col("cost")).alias("band_pos")).agg(
        F.count(F.lit(1)).alias("tx"), F.sum("cost").alias("t"))
    grand = pos.select(F.sum("cost")).scalar()
    spine = _spine(shaped.sparkSession, [b for b, _ in TICKET_BANDS], "band", "band_pos")
    total = F.coalesce(F.col("t"), F.lit(0)).cast("decimal(18,2)")
    return spine.join(F.broadcast(per_band), "band_pos", "left").select(
        "band", "band_pos", F.coalesce(F.col("tx"), F.lit(0)).cast("long").alias("tx"), total.alias("total"),
        F.when(F.coalesce(grand, F.lit(0)) == 0, F.lit(0.0)).otherwise(pct(total, grand)).alias("share_pct"))


def payment_method_by_month(shaped: DataFrame, months: DataFrame) -> DataFrame:
    """Per chosen month: purchases paid at once versus in installments."""
    rows = in_months(purchases(shaped), months)
    per = rows.groupBy("year_month").agg(
        F.sum(F.when(~F.col("is_installment"), F.col("cost"))).alias("s"),
        F.sum(F.when(F.col("is_installment"), F.col("cost"))).alias("i"))
    return months.select("year_month").join(per, "year_month", "left").select(
        "year_month", F.coalesce(F.col("s"), F.lit(0)).cast("decimal(18,2)").alias("single"),
        F.coalesce(F.col("i"), F.lit(0)).cast("decimal(18,2)").alias("installments"))


def holder_month_spend(shaped: DataFrame, months: DataFrame) -> DataFrame:
    """Purchase spending per (chosen month, cardholder); blank holders are 'No cardholder'.

    Every holder with purchases in the period gets a row for every chosen
    month (0 when none), built by exploding the month list per holder.
    """
    rows = in_months(purchases(shaped), months).withColumn(
        "holder", F.when(F.col("holder") == "", F.lit(NO_HOLDER)).otherwise(F.col("holder")))
    cells = rows.groupBy("year_month", "holder").agg(F.sum("cost").alias("c"))
    month_list = months.select(F.collect_list("year_month")).scalar()
    spine = cells.select("holder").distinct().select("holder", F.explode(month_list).alias("year_month"))
    return spine.join(cells, ["year_month", "holder"], "left").select(
        "year_month", "holder", F.coalesce(F.col("c"), F.lit(0)).cast("decimal(18,2)").alias("cost"))


def exact_median(values: DataFrame, col: str) -> F.Column:
    """Exact median of a numeric column (mean of the two middle values for an even count).

    Distinct values are counted, sorted by a range partition and given
    running counts; the middle positions are then looked up.  No task ever
    holds more than its range of distinct values.
    """
    counts = values.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    n = values.select(F.count(F.col(col))).scalar()
    run = running_sum(counts, [F.col("_v")], "_c", "_cum")
    lo_pos = F.floor((n + 1) / 2)
    hi_pos = F.floor(n / 2) + 1
    covers = lambda p: (F.col("_cum") - F.col("_c") < p) & (F.col("_cum") >= p)
    picked = run.agg(F.max(F.when(covers(lo_pos), F.col("_v"))).alias("lo"),
                     F.max(F.when(covers(hi_pos), F.col("_v"))).alias("hi"))
    return picked.select((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2).scalar()


def habit_kpis(shaped: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Total, count, purchases per month, average and median ticket, installment share, merchants."""
    pos = in_months(purchases(shaped), months)
    n_months = (months.select(F.count(F.lit(1))) if months is not None
                else shaped.select(F.count_distinct("year_month"))).scalar()
    median = exact_median(pos, "cost")
    base = pos.agg(money_sum("cost").alias("total"), F.count(F.lit(1)).alias("count"),
                   F.sum(F.when(F.col("is_installment"), F.col("cost"))).alias("_inst"),
                   F.count_distinct("id").alias("merchants"))
    return base.select(
        "total", "count",
        (F.col("count") / F.greatest(F.lit(1), n_months)).cast("double").alias("per_month"),
        ratio(F.col("total"), F.col("count")).alias("avg_ticket"),
        F.coalesce(median, F.lit(0.0)).alias("median_ticket"),
        pct(F.coalesce(F.col("_inst"), F.lit(0)), F.col("total")).alias("installment_share"),
        F.col("merchants").cast("long"))


def approx_ticket_quantiles(shaped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, median, p90 and p99 of purchase amounts per category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the count) and merges sketches map-side, so cost stays flat
    at any scale and a hot category is not a problem.
    """
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    per = purchases(shaped).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("cost").cast("double"), qs, accuracy).alias("_q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return per.select("category", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_merchant_reach(shaped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct merchants and cardholders buying per invoice month (HyperLogLog++)."""
    return purchases(shaped).groupBy("year_month").agg(
        F.approx_count_distinct("id", rsd).alias("merchants"),
        F.approx_count_distinct("holder", rsd).alias("holders"),
        F.count(F.lit(1)).alias("purchases"))
