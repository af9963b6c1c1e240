"""Small shared building blocks of the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY


def money(c: Column) -> Column:
    """A money value as decimal(18,2)."""
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum as decimal(18,2); the sum of no rows is 0.00, not null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def ratio(num: Column, den: Column, scale: float = 1.0, when_zero: float = 0.0) -> Column:
    """``scale * num / den`` as double, ``when_zero`` when the denominator is 0 or null."""
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(when_zero)).otherwise(F.lit(scale) * num.cast("double") / d)


def pct(num: Column, den: Column) -> Column:
    """Percentage, 0 when the denominator is 0."""
    return ratio(num, den, 100.0)


def scalar(df: DataFrame, expr: Column) -> Column:
    """One value computed over ``df`` as a scalar subquery: usable in any other DataFrame
    without a join; Spark runs it once and ships the value to the tasks."""
    return df.select(expr).scalar()


def one_row(base: DataFrame, *columns: Column) -> DataFrame:
    """A single-row DataFrame of scalar expressions.

    ``base`` must be a one-row aggregate; the columns may be scalar
    subqueries over other DataFrames.
    """
    return base.select(*columns)
