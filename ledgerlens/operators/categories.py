"""Category reports: ranking, month history, category × month matrix, momentum, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import money, money_sum
from ledgerlens.operators.filters import in_months
from ledgerlens.operators.shaping import purchases


def category_ranking(shaped: DataFrame) -> DataFrame:
    """Categories by purchase spending, largest first (ties by key)."""
    per = purchases(shaped).groupBy("category", "category_label").agg(money_sum("cost").alias("total"))
    return per.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total").desc(), "category")).cast("int"))


def chosen_category(shaped: DataFrame, choice: str | None = None) -> F.Column:
    """The chosen category key if it has purchases, else the top-ranked one (a scalar subquery)."""
    ranking = category_ranking(shaped)
    fallback = ranking.filter(F.col("rank") == 1).select(F.max("category")).scalar()
    if not choice:
        return fallback
    known = ranking.filter(F.col("category") == choice).select(F.max("category")).scalar()
    return F.coalesce(known, fallback)


def category_month_history(shaped: DataFrame, months: DataFrame, choice: str | None = None) -> DataFrame:
    """Monthly purchase spending of one category over the chosen months, zero-filled."""
    category = chosen_category(shaped, choice)
    rows = in_months(purchases(shaped), months).filter(F.col("category") == category)
    per_month = rows.groupBy("year_month").agg(F.sum("cost").alias("c"))
    return (months.select("year_month").join(per_month, "year_month", "left")
            .select("year_month", F.coalesce(F.col("c"), F.lit(0)).cast("decimal(18,2)").alias("cost")))


def category_month_matrix(shaped: DataFrame, months: DataFrame, top_n: int = 12) -> DataFrame:
    """Purchase spending of the top ``top_n`` categories in each chosen month, long form, zero-filled.

    The (category, month) spine is built by exploding the month list on the
    kept categories, a few hundred rows at most.
    """
    rows = in_months(purchases(shaped), months)
    cells = rows.groupBy("category", "category_label", "year_month").agg(F.sum("cost").alias("c"))
    ranked = (cells.groupBy("category", "category_label").agg(F.sum("c").alias("t"))
              .withColumn("_r", F.row_number().over(Window.orderBy(F.col("t").desc(), "category")))
              .filter(F.col("_r") <= top_n))
    month_list = months.select(F.collect_list("year_month")).scalar()
    spine = ranked.select("category", "category_label", F.explode(month_list).alias("year_month"))
    return (spine.join(cells.select("category", "year_month", "c"), ["category", "year_month"], "left")
            .select("category_label", "year_month",
                    F.coalesce(F.col("c"), F.lit(0)).cast("decimal(18,2)").alias("cost")))


def category_momentum(shaped: DataFrame, window: int = 3) -> DataFrame:
    """Categories whose purchase spending rose or fell steadily over their last ``window`` months.

    Works on (category, month) totals: the per-category window sees a few
    dozen rows, never ledger lines.
    """
    monthly = purchases(shaped).groupBy("category", "category_label", "year_month").agg(
        F.sum("cost").alias("v"))
    by_cat = Window.partitionBy("category", "category_label")
    recent = Window.partitionBy("category", "category_label").orderBy(F.col("year_month").desc())
    tail = (monthly.withColumn("_n", F.count(F.lit(1)).over(by_cat))
            .withColumn("_r", F.row_number().over(recent))
            .filter((F.col("_r") <= window) & (F.col("_n") >= window))
            .withColumn("x", (F.lit(window) - F.col("_r")).cast("double")))
    asc = Window.partitionBy("category", "category_label").orderBy("year_month")
    tail = tail.withColumn("_step", F.col("v") - F.lag("v").over(asc))
    y = F.col("v").cast("double")
    stats = tail.groupBy("category", "category_label").agg(
        F.max("_n").alias("months_available"),
        F.regr_slope(y, F.col("x")).alias("slope"),
        F.avg(y).alias("mean"),
        F.min("_step").alias("min_step"),
        F.max("_step").alias("max_step"),
        F.min_by("v", "x").alias("first"),
        F.max_by("v", "x").alias("last"))
    rising = F.col("min_step") > 0
    falling = F.col("max_step") < 0
    rel = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.col("slope") / F.abs(F.col("mean")))
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    direction = (F.when(rising, F.lit("rising")).when(falling, F.lit("falling"))
                 .when(rel > 0.05, F.lit("rising")).when(rel < -0.05, F.lit("falling"))
                 .otherwise(F.lit("stable")))
    first = F.col("first").cast("double")
    return stats.select(
        "category", "category_label", F.col("months_available").cast("int"),
        direction.alias("direction"),
        F.when(rising | falling, F.lit(window)).otherwise(F.lit(0)).cast("int").alias("streak"),
        slope.alias("slope_per_month"),
        money(F.col("last")).alias("last_month_value"),
        F.when(first == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("last").cast("double") - first) / first)
        .alias("pct_change_over_window"))


def spending_anomalies(shaped: DataFrame, z: float = 2.5, min_tx: int = 5) -> DataFrame:
    """Purchases whose z-score within their category exceeds ``z``.

    Category statistics are one row per category (a bounded dimension) and
    are broadcast back to the purchases: no per-category window over lines,
    so a hot category does not land in one task.
    """
    pos = purchases(shaped)
    c = F.col("cost").cast("double")
    stats = (pos.groupBy("category").agg(F.avg(c).alias("category_avg"), F.stddev_pop(c).alias("_std"),
                                         F.count(F.lit(1)).alias("_n"))
             .filter((F.col("_n") >= min_tx) & (F.col("_std") > 0)))
    scored = pos.join(F.broadcast(stats), "category").withColumn(
        "z_score", (c - F.col("category_avg")) / F.col("_std"))
    return scored.filter(F.col("z_score") > z).select(
        "line_id", "date_buy", "id", "cost", "category", "category_label", "z_score", "category_avg")
