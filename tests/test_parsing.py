"""Typed values from invoice text: dates, amounts, installments and the row key."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import parsing
from ledgerlens.operators.bronze import clean_raw_lines, with_row_key


def test_money_rules(spark):
    values = ["R$ 1.200,00", "-R$ 1.500,00", "58,00", "1234,56", "12.34", "", "abc", " R$  7,5 ", None]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parsing.money(F.col("raw"))).collect()]
    assert got == [Decimal("1200.00"), Decimal("-1500.00"), Decimal("58.00"), Decimal("1234.56"),
                   Decimal("1234.00"), Decimal("0.00"), Decimal("0.00"), Decimal("7.50"), Decimal("0.00")]


def test_installment_forms(spark):
    values = ["1 de 3", "1/3", "01 de 03", "-", "", "1 of 3", "2.7/12", "x/4"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    inst, total = parsing.installment_parts(F.col("raw"))
    got = [tuple(r) for r in df.select(inst, total).collect()]
    assert got == [(1, 3), (1, 3), (1, 3), (0, 0), (0, 0), (0, 0), (2, 12), (0, 4)]


def test_purchase_dates_each_row_on_its_own(spark):
    fallback = datetime.date(2026, 1, 5)
    values = ["29/01/2025", "14/1/25", "2025-12-01", " 06/01/2026 ", "31/02/2025", "13/13/2025",
              "00/00/0000", "", "junk"]
    df = spark.createDataFrame([(v, fallback) for v in values], "raw string, inv date")
    got = [r[0] for r in df.select(parsing.purchase_date(F.col("raw"), F.col("inv"))).collect()]
    assert got == [datetime.date(2025, 1, 29), datetime.date(2025, 1, 14), datetime.date(2025, 12, 1),
                   datetime.date(2026, 1, 6)] + [fallback] * 5


def test_row_key_example(spark):
    df = spark.createDataFrame(
        [(datetime.date(2026, 1, 5), datetime.date(2025, 12, 1), " X ", Decimal("10"), 0, 0, "R", " f ")],
        "date date, date_buy date, id string, cost decimal(18,2), installment int, total_installments int, "
        "source_debt string, source_file string")
    assert with_row_key(df).first().row_key == "2026-01-05_2025-12-01_X_10.00_0.00_0.00_R_f"


def test_row_key_nulls_are_empty(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None, None, None)],
                               "date date, date_buy date, id string, cost decimal(18,2), installment int, "
                               "total_installments int, source_debt string, source_file string")
    assert with_row_key(df).first().row_key == "_______"


def test_clean_raw_lines(spark):
    rows = [(1, "05/01/2026", "  padaria central ", " ANA ", "R$ 1.200,00", "1 de 3", datetime.date(2026, 1, 5), "f.csv"),
            (2, "", "X", "", "-R$ 1.500,00", "-", datetime.date(2026, 1, 5), "f.csv")]
    raw = spark.createDataFrame(rows, "row_seq long, raw_date string, raw_id string, raw_portador string, "
                                      "raw_cost string, raw_installment string, invoice_date date, source_file string")
    got = clean_raw_lines(raw).orderBy("row_seq").collect()
    assert got[0].id == "PADARIA CENTRAL" and got[0].source_debt == "ANA"
    assert (got[0].installment, got[0].total_installments) == (1, 3)
    assert got[1].date_buy == datetime.date(2026, 1, 5) and got[1].cost == Decimal("-1500.00")
