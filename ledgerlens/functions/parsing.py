"""Typed values from invoice text, as Spark Column expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY

# Purchase-date text formats tried in order: day first with a 4-digit year,
# day first with a 2-digit year (20yy), then ISO.
PURCHASE_DATE_FORMATS = ["d/M/yyyy", "d/M/yy", "yyyy-MM-dd"]


def purchase_date(raw: Column, fallback: Column) -> Column:
    """Purchase date of a raw date text; empty, impossible or unknown text gives ``fallback``.

    Each row is parsed on its own, so one row's format never changes another's.
    """
    text = F.trim(raw)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in PURCHASE_DATE_FORMATS], fallback)


def money(raw: Column) -> Column:
    """Amount text such as ``R$ 1.234,56`` or ``-R$ 1.500,00`` as decimal(18,2); unreadable gives 0.00.

    Every dot is a thousands separator and the comma is the decimal mark, so
    ``12.34`` reads as 1234.00.
    """
    return F.coalesce(readable_money(raw), F.lit(0).cast(MONEY))


def readable_money(raw: Column) -> Column:
    """As ``money``, but null when the text is unreadable."""
    text = F.regexp_replace(raw, r"R\$", "")
    text = F.regexp_replace(text, r"(?U)\s", "")  # no-break spaces as well
    text = F.regexp_replace(text, r"\.", "")
    text = F.regexp_replace(text, ",", ".")
    return text.try_cast(MONEY)


def _truncated_int(text: Column) -> Column:
    """The number in a text, truncated, or null."""
    number = F.trim(text).try_cast("double")
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < 2147483648.0)
    return F.when(finite, number.cast("int"))


def _parts(raw: Column) -> tuple[Column, Column]:
    parts = F.split(F.replace(raw, F.lit("/"), F.lit(" de ")), " de ")
    return _truncated_int(F.get(parts, 0)), _truncated_int(F.get(parts, 1))


def has_two_numbers(raw: Column) -> Column:
    """Whether an installment text gives both its number and the total."""
    first, second = _parts(raw)
    return F.coalesce(first.isNotNull() & second.isNotNull(), F.lit(False))


def installment_parts(raw: Column) -> tuple[Column, Column]:
    """(installment, total_installments) of texts like ``1 de 3``, ``01/03``, ``-`` or ``''``.

    ``/`` is read as `` de ``; each part is a number truncated to int and a
    missing or unreadable part gives 0.
    """
    first, second = _parts(raw)
    return F.coalesce(first, F.lit(0)), F.coalesce(second, F.lit(0))


def row_key(date: Column, date_buy: Column, merchant: Column, cost: Column,
            installment: Column, total_installments: Column,
            holder: Column, source_file: Column) -> Column:
    """Type-independent identity of a charge: the same text whether values were typed or text.

    Parts joined by ``_``: dates as yyyy-MM-dd, texts trimmed, numbers with two
    decimals; a null part is empty.
    """
    def two_decimals(c: Column) -> Column:
        return c.cast("decimal(22,2)").cast("string")

    parts = [
        F.date_format(date, "yyyy-MM-dd"),
        F.date_format(date_buy, "yyyy-MM-dd"),
        F.trim(merchant),
        two_decimals(cost),
        two_decimals(installment),
        two_decimals(total_installments),
        F.trim(holder),
        F.trim(source_file),
    ]
    return F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in parts])
