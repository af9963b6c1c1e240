"""Raw text lines → typed bronze lines, and their type-independent identity key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parsing


def clean_raw_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed bronze lines (no dedup): purchase date, merchant, holder, amount, installments.

    ``keep`` lists extra input columns to carry along (e.g. ``row_seq``).
    """
    keep = keep if keep is not None else [c for c in ("row_seq",) if c in raw.columns]
    inst, total = parsing.installment_parts(F.col("raw_installment"))
    return raw.select(
        *keep,
        F.col("invoice_date").alias("date"),
        parsing.purchase_date(F.col("raw_date"), F.col("invoice_date")).alias("date_buy"),
        F.upper(F.trim("raw_id")).alias("id"),
        F.trim("raw_portador").alias("source_debt"),
        parsing.money(F.col("raw_cost")).alias("cost"),
        inst.alias("installment"),
        total.alias("total_installments"),
        "source_file",
    )


def with_row_key(bronze: DataFrame, name: str = "row_key") -> DataFrame:
    """Add the charge identity key of each bronze line."""
    return bronze.withColumn(name, parsing.row_key(
        F.col("date"), F.col("date_buy"), F.col("id"), F.col("cost"), F.col("installment"),
        F.col("total_installments"), F.col("source_debt"), F.col("source_file")))
