"""Selections of the shaped ledger: period resolution, filter choices and row filters."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import NOT_FOUND

# Period choices resolved to the latest N months present; other text → 6.
PERIOD_MONTHS = {"3": 3, "6": 6, "12": 12}
DEFAULT_PERIOD_MONTHS = 6

TX_TYPES = ("net", "gross", "refunds", "all")
METHODS = ("all", "single", "installments")


def months_present(shaped: DataFrame) -> DataFrame:
    """Distinct invoice months of the rows, one row each (a small dimension)."""
    return shaped.select("year_month").distinct()


def default_months(shaped: DataFrame, period: str = "6") -> DataFrame:
    """(year_month, rank) of the months a period covers; rank 1 = latest month present.

    '3', '6', '12' keep the latest 3/6/12 months present, 'all' keeps every
    month, anything else the latest 6.  The window runs over distinct months
    only, never over ledger rows.
    """
    ranked = months_present(shaped).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("year_month").desc())).cast("int"))
    if period == "all":
        return ranked
    return ranked.filter(F.col("rank") <= PERIOD_MONTHS.get(period, DEFAULT_PERIOD_MONTHS))


def in_months(df: DataFrame, months: DataFrame | list[str] | None) -> DataFrame:
    """Rows whose year_month is one of ``months`` (a list, or a DataFrame with a year_month column).

    A month DataFrame is a handful of rows, so it is broadcast into a
    semi-join: no shuffle of the ledger.
    """
    if months is None:
        return df
    if isinstance(months, DataFrame):
        return df.join(F.broadcast(months.select("year_month")), "year_month", "left_semi")
    if not months:
        return df
    return df.filter(F.col("year_month").isin(list(months)))


@dataclass
class FilterSpec:
    """What a user selected; an empty value means no filter on that field."""

    months: list[str] | DataFrame | None = None
    holders: list[str] = field(default_factory=list)
    categories: list[str] = field(default_factory=list)
    tx_type: str = "net"
    method: str = "all"
    search: str = ""


def tx_type_predicate(tx_type: str) -> F.Column:
    if tx_type == "gross":
        return ~F.col("is_payment") & (F.col("cost") > 0)
    if tx_type == "refunds":
        return F.col("is_refund")
    if tx_type == "all":
        return F.lit(True)
    return ~F.col("is_payment")


def method_predicate(method: str) -> F.Column:
    if method == "single":
        return ~F.col("is_installment")
    if method == "installments":
        return F.col("is_installment")
    return F.lit(True)


def apply_filters(shaped: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows passing every given filter; columns unchanged.  Predicates reach the scan where they can."""
    df = in_months(shaped, spec.months)
    cond = tx_type_predicate(spec.tx_type) & method_predicate(spec.method)
    if spec.holders:
        cond = cond & F.col("holder").isin(list(spec.holders))
    if spec.categories:
        cond = cond & F.col("category").isin(list(spec.categories))
    search = (spec.search or "").strip()
    if search:
        cond = cond & (F.instr(F.lower("id"), search.lower()) > 0)
    return df.filter(cond)


def filter_options(shaped: DataFrame) -> DataFrame:
    """(kind, value, label, position): holders present sorted by name, categories by label with not_found last."""
    holders = (shaped.select(F.col("holder").alias("value")).filter(F.trim("value") != "").distinct()
               .select(F.lit("holder").alias("kind"), "value", F.col("value").alias("label"),
                       F.row_number().over(Window.orderBy("value")).cast("int").alias("position")))
    cats = (shaped.select(F.col("category").alias("value"), F.col("category_label").alias("label")).distinct()
            .select(F.lit("category").alias("kind"), "value", "label",
                    F.row_number().over(Window.orderBy((F.col("value") == NOT_FOUND), "label", "value"))
                    .cast("int").alias("position")))
    return holders.unionByName(cats)
