"""Multi-output views of one selection (overview, category detail, watchlist and trends).

A view is a dict of DataFrames computed from one shaped slice; the slice
is persisted once so the parts share its scan and shuffle.  ``as_sections``
turns a view into one DataFrame of (section, row as JSON) for transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import categories, compare, installments, merchants, spend
from ledgerlens.operators.common import money, money_sum
from ledgerlens.operators.filters import FilterSpec, apply_filters, default_months, in_months
from ledgerlens.operators.shaping import purchases

TOP_MERCHANTS = 8
LARGEST = 10


def dashboard_overview(shaped: DataFrame, period: str = "6", limit: float = 10000.0) -> dict[str, DataFrame]:
    """KPIs, moving average, category spend, top merchants, largest purchases, commitments and
    the last-month change of the period's selection."""
    months = default_months(shaped, period)
    selection = apply_filters(shaped, FilterSpec(months=months, tx_type="all")).persist()
    future = installments.future_installments(shaped)
    return {
        "kpis": spend.kpi_summary(selection),
        "moving_average": spend.moving_average_spend(selection),
        "category_spend": spend.category_spend(selection),
        "top_merchants": merchants.top_merchants(selection, TOP_MERCHANTS),
        "largest_purchases": spend.largest_purchases(selection, LARGEST),
        "commitments": installments.future_commitment_by_month(future, limit),
        "next_month": installments.next_month_commitment(future, limit),
        "last_month_change": spend.latest_month_change(selection),
    }


def category_detail(shaped: DataFrame, choice: str | None = None, period: str = "12") -> dict[str, DataFrame]:
    """One category: totals and share, ticket, momentum, month history, top merchants, largest purchases."""
    months = default_months(shaped, period)
    category = categories.chosen_category(shaped, choice)
    pos = in_months(purchases(shaped), months)
    rows = pos.filter(F.col("category") == category)
    grand = pos.select(F.sum("cost")).scalar()
    summary = rows.agg(
        F.first("category_label").alias("category_label"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("count")).select(
        category.alias("category"), "category_label", "total", "count",
        F.when(F.col("count") > 0, F.col("total") / F.col("count")).otherwise(0).cast("double").alias("avg_ticket"),
        F.when(F.coalesce(grand, F.lit(0)) > 0, 100.0 * F.col("total") / grand).otherwise(0).cast("double")
        .alias("share_pct"))
    momentum = categories.category_momentum(shaped).filter(F.col("category") == category)
    return {
        "summary": summary,
        "momentum": momentum,
        "month_history": categories.category_month_history(shaped, months, choice),
        "top_merchants": merchants.top_merchants(rows, TOP_MERCHANTS),
        "largest_purchases": spend.largest_purchases(rows, LARGEST),
    }


def watchlist_and_trend_views(shaped: DataFrame, period: str = "6", limit: float = 10000.0) -> dict[str, DataFrame]:
    """Recurring charges, anomalies, uncategorized, frequency shifts, new merchants, comparisons
    and commitments of one selection."""
    months = default_months(shaped, period)
    recurring = merchants.recurring_merchants(shaped)
    future = installments.future_installments(shaped)
    return {
        "recurring": recurring,
        "fixed_cost": merchants.fixed_monthly_cost(recurring),
        "anomalies": categories.spending_anomalies(shaped),
        "uncategorized": merchants.uncategorized_merchants(shaped),
        "frequency_change": merchants.merchant_frequency_change(shaped),
        "new_merchants": merchants.new_merchants(shaped, default_months(shaped, "3")),
        "year_over_year": compare.year_over_year(shaped),
        "period_totals": compare.period_comparison_totals(shaped, months),
        "period_by_category": compare.period_comparison_by_category(shaped, months),
        "momentum": categories.category_momentum(shaped),
        "commitments": installments.future_commitment_by_month(future, limit),
    }


def as_sections(view: dict[str, DataFrame]) -> DataFrame:
    """All parts of a view as one DataFrame of (section, row) with each row as JSON text."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in view.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def selection_overview(shaped: DataFrame, period: str, holders: DataFrame | None, chosen: list[str], limit: float) -> DataFrame:
    """Headline figures of one selection as a single row: spending, its latest change, next month's installments.

    The months of ``period`` come from the whole ledger; ``holders`` (column ``holder``) and ``chosen`` categories
    limit all figures.  Rising spending is 'bad', falling 'good', changes below half a percent 'neutral'.
    """
    scope = apply_filters(shaped, FilterSpec(months=None, categories=chosen))
    if holders is not None:
        scope = scope.join(holders, "holder", "left_semi")
    months = in_months(scope, default_months(shaped, period)).groupBy("year_month").agg(
        F.sum("cost").alias("cost"), F.count_if(F.col("cost") > 0).alias("tx"))
    ordered = F.sort_array(F.collect_list(F.struct("year_month", "cost")), asc=False)  # one entry for each month
    totals = months.agg(money_sum("cost").alias("total_spent"), F.coalesce(F.sum("tx"), F.lit(0)).alias("tx"), ordered.alias("m"))
    last, before = F.get("m", F.lit(0)), F.get("m", F.lit(1))["cost"].cast("double")
    change = F.when(before > 0, 100 * (last["cost"].cast("double") - before) / before)
    following = installments.next_month_commitment(installments.future_installments(scope), limit).select(
        F.when(F.col("has_data"), F.col("next_month")).otherwise("").alias("next_month"), F.col("next_month_cost").alias("next_cost"),
        F.col("pct_of_limit").alias("limit_pct"), F.when(F.col("pct_of_limit") > 100, "bad").otherwise("neutral").alias("limit_tone"))
    return totals.select(
        "total_spent", "tx", (F.col("total_spent").cast("double") / F.greatest(F.size("m"), F.lit(1))).alias("avg_monthly"),
        F.coalesce(last["year_month"], F.lit("")).alias("last_month"), money(F.coalesce(last["cost"], F.lit(0))).alias("last_value"),
        change.alias("delta_pct"),
        F.when(change.isNull() | (F.abs(change) < 0.5), "neutral").when(change > 0, "bad").otherwise("good").alias("delta_tone"),
    ).crossJoin(following)  # one row each
