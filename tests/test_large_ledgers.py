"""Large ledgers: work is dealt to as many tasks as the lines need, and repeats are dropped once."""

from __future__ import annotations

import glob

import pytest

from ledgerlens.operators import shaping
from ledgerlens.plans import reports
from ledgerlens.session import new_work_dir
from ledgerlens.sources.layers import LayerStore
from ledgerlens.streaming import ledger_stream
from tests.fixtures import aliases, labels, ledger, line


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lines(spark):
    return ledger(spark, [line(i, "2026-01-05", f"2025-12-{1 + i % 28:02}", f"SHOP {i % 90:02}", "1.00") for i in range(100)]
                  + [line(100, "2026-01-05", "2025-12-01", "SHOP 00", "1.00")])


def test_the_writer_of_the_export_only_reads_sorted_ranges(spark, lines, monkeypatch):
    seen, coalesce = [], type(lines).coalesce
    monkeypatch.setattr(type(lines), "coalesce", lambda df, n: seen.append(plan(df)) or coalesce(df, n))
    rows = reports.export_rows(shaping.shape_ledger(lines, labels(spark), aliases(spark)))
    path = reports.write_export_csv(rows, new_work_dir(spark, "test-csv") + "/selection.csv")
    assert "InMemoryTableScan" in seen[0].splitlines()[0] + seen[0].splitlines()[1]
    file, = glob.glob(f"{path}/*.csv")
    with open(file, encoding="utf-8") as text:
        head, *body = text.read().splitlines()
    assert head.startswith("\ufeffinvoice;") and len(body) == 100
    cells = [r.split(";") for r in body]
    assert cells == sorted(sorted(cells, key=lambda c: c[3]), key=lambda c: c[2], reverse=True)


def test_streamed_lines_of_a_month_are_stored_in_few_files(spark, lines):
    work = new_work_dir(spark, "test-files")
    lines.write.parquet(f"{work}/in")
    store = LayerStore(spark, f"{work}/store", {})
    ledger_stream.run_ledger_stream(spark, f"{work}/in", store, f"{work}/checkpoint", aliases(spark))
    assert ledger_stream.kept_lines(store).count() == 100
    assert len(glob.glob(f"{work}/store/kept_lines/seg=*/invoice_month=2026-01/*.parquet")) <= ledger_stream.MONTH_FILES


def test_streamed_lines_are_moved_once_and_merchant_rules_see_merchants_only(spark, lines):
    stored = lines.where("line_id < 50").selectExpr("*", "date_format(date, 'yyyy-MM') invoice_month")
    new = ledger_stream.first_arrivals(lines, stored)
    assert plan(new).count("Exchange") == 1
    assert sorted(r.line_id for r in new.collect()) == list(range(50, 100))
    twice = lines.unionByName(lines.withColumn("line_id", lines.line_id + 1000))
    assert ledger_stream.shaped_lines(twice, aliases(spark)).count() == 90
