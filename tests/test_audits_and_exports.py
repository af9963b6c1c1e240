"""Quarantined cells, installment plans, the full export, the overview and alias proposals, with known answers."""

from __future__ import annotations

import csv
import glob
import itertools

from pyspark.sql import functions as F

from ledgerlens import jobs, tables as t
from ledgerlens.operators.aliases import suggest_merchant_aliases
from ledgerlens.operators.audits import audit_installment_plans, unreadable_cells
from ledgerlens.operators.shaping import SHAPED_COLUMNS, shape_ledger
from ledgerlens.plans.reports import invoice_date_totals, write_full_export
from ledgerlens.plans.views import selection_overview
from ledgerlens.session import new_work_dir
from tests.fixtures import aliases, labels, ledger, line, small_sample


def test_unreadable_cells(spark):
    # cells made up for the test
    rows = [(1, "01/02/2025", "BAR", "0,00", "-"), (2, " ", "  ", "", ""), (3, "31/02/2025", "X", "R$ abc", "1 de"), (4, "2025-02-01", "X", "12.34", "1/3"),
            (5, "1/2/25", "X", "-R$ 1.500,00", "um de tres"), (5, "1/2/25", "X", "-R$ 1.500,00", "um de tres"), (6, None, None, None, None)]
    raw = spark.createDataFrame([(*r, "f.csv") for r in rows], "row_seq long, raw_date string, raw_id string, raw_cost string, raw_installment string, source_file string")
    found = sorted((r.row_seq, r.field, r.value, r.issue) for r in unreadable_cells(raw).collect() if r.row_seq < 6)
    assert found == [(2, "cost", "", "missing"), (2, "date", " ", "missing"), (2, "merchant", "  ", "missing"),
                     (3, "cost", "R$ abc", "unreadable"), (3, "date", "31/02/2025", "unreadable"), (3, "installment", "1 de", "unreadable"),
                     (5, "installment", "um de tres", "unreadable"), (5, "installment", "um de tres", "unreadable")]
    assert unreadable_cells(raw).where("row_seq = 6").count() == 3


def test_quarantine_agrees_with_the_defaults_of_bronze(spark, odd_dir):
    cells = jobs.quarantine_raw_lines(spark, odd_dir)
    bronze = jobs.clean_raw_lines(spark, odd_dir)
    assert bronze.join(cells.where("field = 'cost'"), "row_seq", "left_semi").where("cost != 0").isEmpty()
    assert bronze.join(cells.where("field = 'date'"), "row_seq", "left_semi").where("date_buy != date").isEmpty()


def test_installment_plans(spark):
    bill = lambda i, month, buy, name, k, n: line(i, f"2026-{month:02}-05", buy, name, "100.00", k, n)
    rows = [bill(1, 1, "2025-12-01", "GAPS", 1, 6), bill(2, 4, "2025-12-01", "GAPS", 4, 6), bill(3, 5, "2025-12-01", "GAPS", 4, 6),
            bill(4, 2, "2025-12-02", "STOPPED", 2, 4), bill(5, 3, "2025-12-03", "PAID", 2, 2), bill(6, 5, None, "UNDATED", 1, 2), bill(7, 5, "2026-05-01", "SINGLE", 1, 1)]
    shaped = shape_ledger(ledger(spark, rows), labels(spark), aliases(spark))
    found = {r.id: (r.first_no, r.last_no, r.missing, r.repeated, r.last_month, r.idle_months, r.status, str(r.open_cost)) for r in audit_installment_plans(shaped).collect()}
    assert found == {"GAPS": (1, 4, 2, 1, "2026-05", 0, "open", "200.00"), "STOPPED": (2, 2, 0, 0, "2026-02", 3, "stopped", "200.00"),
                     "PAID": (2, 2, 0, 0, "2026-03", 2, "finished", "0.00")}


def test_every_exported_cell_reads_back(spark):
    texts = ['a;b', 'say "hi"', '"', 'two\nlines', 'two\r\nlines', ' outer ', 'back\\slash\\', '\\"', "", None, "é漢🙂", "'", "tab\there"]
    rows = [line(i, "2026-01-05", None if i % 2 else "2025-12-10", f"SHOP {i}", "-1.50" if i % 3 else "2.00", motivation=text) for i, text in enumerate(texts)]
    shaped = shape_ledger(ledger(spark, rows), labels(spark), aliases(spark)).repartition(3)
    folder = new_work_dir(spark, "test-export") + "/out"
    write_full_export(shaped, folder)
    records = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as lines:
            records += list(csv.DictReader(lines, delimiter=";"))
    as_text = {r.line_id: r for r in shaped.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in shaped.columns]).collect()}
    assert {r["line_id"]: r for r in records} == {i: r.asDict() for i, r in as_text.items()} and len(records) == len(texts)
    total, = invoice_date_totals(shaped).collect()
    assert total.transactions == len(texts) and total.net == total.gross + total.refunds and str(total.gross) == "10.00"


def test_the_whole_ledger_is_exported_compressed(spark):
    data = new_work_dir(spark, "test-export")
    folder = f"{data}/out"
    for name, table in zip(jobs.SHAPED_FROM, (small_sample(spark), labels(spark), aliases(spark))):
        table.write.parquet(t.table_path(data, name))
    totals = jobs.export_full_ledger(spark, data, folder).collect()
    assert glob.glob(f"{folder}/part-*.csv.gz") and not glob.glob(f"{folder}/part-*.csv")
    records = spark.read.csv(folder, sep=";", header=True, escape='"', multiLine=True)
    assert sorted(records.columns) == sorted(SHAPED_COLUMNS) and records.count() == sum(r.transactions for r in totals) == 4


def test_overview_of_a_selection(spark):
    rows = [line(1, "2026-01-05", "2025-12-10", "A", "100.00", category="food"), line(2, "2026-02-05", "2026-01-10", "B", "150.00", 1, 3, "food"),
            line(3, "2026-02-05", "2026-01-11", "C", "-30.00", category="food"), line(4, "2026-02-05", "2026-01-12", "D", "999.00", category="transport"),
            line(5, "2026-02-05", "2026-01-12", "E", "999.00", category="food", holder="ZOE"), line(6, "2026-03-05", "2026-02-12", "F", "1.00", holder="ZOE")]
    shaped = shape_ledger(ledger(spark, rows), labels(spark), aliases(spark))
    one = selection_overview(shaped, "12", spark.createDataFrame([("ANA",)], "holder string"), ["food"], 100.0).first()
    assert (str(one.total_spent), one.tx, one.avg_monthly, one.last_month, str(one.last_value)) == ("220.00", 2, 110.0, "2026-02", "120.00")
    assert (round(one.delta_pct, 6), one.delta_tone, one.next_month, str(one.next_cost), one.limit_pct, one.limit_tone) == (20.0, "bad", "2026-03", "150.00", 150.0, "bad")
    none = selection_overview(shaped, "12", None, ["groceries"], 100.0).first()
    assert tuple(map(str, none)) == ("0.00", "0", "0.0", "", "0.00", "None", "neutral", "", "0.00", "0.0", "neutral")


def test_alias_proposals_match_all_pairs(spark):
    names = ["MERCADO CENTRAL SP", "MERCADO CENTRAL SP1", "MERCADO CENTRAL SP12", " mercado central sp ", "POSTO SHELL NORTE 01", "POSTO SHELL NORTE 02", "AB", "AB", "ABC",
             "PAGAMENTO FATURA X", "PAGAMENTO FATURA XY", "CASA ALFA CENTRO NORTE", "CASA ALFA CENTRO NORTE1", "BAR", ""]
    df = ledger(spark, [line(i, "2026-01-05", "2025-12-10", name, "1.00") for i, name in enumerate(names)])
    found = {r.id: (r.canonical, r.lines) for r in suggest_merchant_aliases(df, aliases(spark)).collect()}

    clean = [n.strip().upper() for n in names]
    grams = {n: {n[i:i + 3] for i in range(len(n) - 2)} for n in clean if n and "PAGAMENTO" not in n and "CASA ALFA" not in n}
    group = {n: n for n in grams}
    for _ in grams:
        for a, b in itertools.permutations(grams, 2):
            if grams[a] and 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b]):
                group[a] = group[b] = min(group[a], group[b])
    expected = {}
    for n in grams:
        members = [m for m in grams if group[m] == group[n]]
        if len(members) > 1:
            expected[n] = (min(members, key=lambda m: (-clean.count(m), m)), clean.count(n))
    assert found == expected and found["MERCADO CENTRAL SP12"] == ("MERCADO CENTRAL SP", 1)
