"""Small hand-made tables for operator tests (merchant names are made up for the tests)."""

from __future__ import annotations

import datetime
from decimal import Decimal

LEDGER_DDL = ("line_id long, date date, date_buy date, id string, source_debt string, cost decimal(18,2), "
              "installment int, total_installments int, source_file string, category string, motivation string, "
              "categorized_by string, ingested_at timestamp")

LABELS = [("food", "Food & Dining", 1), ("groceries", "Groceries", 2), ("shopping", "Shopping", 3),
          ("transport", "Transportation", 4), ("not_found", "Uncategorized", 5)]


def d(s: str) -> datetime.date:
    return datetime.date.fromisoformat(s)


def ts(s: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(s)


def line(line_id, date, date_buy, merchant, cost, inst=0, total=0, category="shopping", holder="ANA",
         source="f.csv", ingested="2026-01-10 00:00:00", motivation=None, by=None):
    return (line_id, d(date), d(date_buy) if date_buy else None, merchant, holder, Decimal(str(cost)), inst, total,
            source, category, motivation, by, ts(ingested))


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_DDL)


def labels(spark):
    return spark.createDataFrame(LABELS, "category string, label string, position int")


def aliases(spark, rows=None):
    rows = rows if rows is not None else [("CASA ALFA", ["CASA ALFA", "CASA-ALFA"], 1)]
    return spark.createDataFrame(rows, "canonical string, patterns array<string>, position int")


def small_sample(spark):
    """Four purchases: 150 and 400 (1 of 3) shopping and 230.50 groceries in 2026-01; 50 transport in 2026-02."""
    return ledger(spark, [
        line(1, "2026-01-05", "2025-12-10", "LOJA UM", "150.00"),
        line(2, "2026-01-05", "2025-12-12", "LOJA DOIS", "400.00", 1, 3),
        line(3, "2026-01-05", "2025-12-15", "MERCADO TRES", "230.50", category="groceries"),
        line(4, "2026-02-05", "2026-01-20", "APP CORRIDA", "50.00", category="transport"),
    ])
