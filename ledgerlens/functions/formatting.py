"""Display text for reports: Brazilian-real amounts, month labels, installment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_text(cost: Column) -> Column:
    """``R$ 1,234.50``; negative amounts get a leading ``-`` (``-R$ 1,500.00``); null is ``R$ 0.00``."""
    body = F.concat(F.lit("R$ "), F.format_number(F.abs(cost), 2))
    return (F.when(cost.isNull(), F.lit("R$ 0.00"))
            .when(cost < 0, F.concat(F.lit("-"), body))
            .otherwise(body))


def month_label(date: Column) -> Column:
    """Three-letter English month and two-digit year, e.g. ``Mar 26``."""
    return F.date_format(date, "MMM yy")


def installment_label(installment: Column, total_installments: Column) -> Column:
    """``k/n`` for installment lines (n > 1), otherwise ``Single payment``."""
    return F.when(total_installments > 1,
                  F.concat(installment.cast("string"), F.lit("/"), total_installments.cast("string"))
                  ).otherwise(F.lit("Single payment"))
